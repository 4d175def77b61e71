from wardstar.cli import main

raise SystemExit(main())
