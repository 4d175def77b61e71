"""Load, query, audit and repair the star schema."""
