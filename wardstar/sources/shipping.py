"""Distribute this package to Python workers so that it does not have to be installed on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardstar.session import get_shared_root
from wardstar.sources.filesystem import ManagedFolder, SharedPath

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, once per application.

    Call this before running worker code that references the package. It is a no-op if the package was
    imported from an archive, since `--py-files` has then already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = ManagedFolder(spark, f"{get_shared_root(spark)}/library")
        folder.remove_at_exit()
        archive_path = SharedPath(spark, f"{folder}/{_PACKAGE_DIR.name}-source.zip")
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(archive_path))
        _shipped_app_ids.add(app_id)
