"""Distribute this library to executors, so that only its dependencies need to be installed there."""

from __future__ import annotations

import io
from functools import cache
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import farehouse
from farehouse.sources.files import FileSystem, scratch_folder


@cache
def ship_library(sc: SparkContext) -> None:
    """Zip the library to shared storage and add it to the Python path of all tasks, once per application.

    This is a no-op if the library was imported from an archive, as it was already shipped at job submission.
    """
    package_dir = Path(farehouse.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    archive_uri = FileSystem(spark).uri(
        f"{scratch_folder(spark, 'code')}/farehouse-{uuid4().hex}.zip"
    )
    FileSystem(spark).publish_bytes(archive_uri, buffer.getvalue())
    sc.addPyFile(archive_uri)
