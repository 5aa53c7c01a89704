"""Distribute the leadmart package to executors so it does not need to be installed on them."""

import zipfile
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import leadmart

_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors with `addPyFile`.

    Call this before defining a function that runs on executors. Later calls in the same session are
    no-ops. Spark keeps the archive for the application's lifetime and sends it to new executors.
    """
    package_dir = Path(leadmart.__file__).parent
    archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", "leadmart-code.zip")
    with _lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        spark.sparkContext.addPyFile(str(archive_path))
