"""Makes the package importable in Python workers, whether or not it is installed on executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from examlake.sources.scratch import new_temporary_folder

_PACKAGE_DIR = Path(__file__).parent
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_LOCK = Lock()


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application."""
    sc = spark.sparkContext
    with _LOCK:
        # If the package is not a directory, it was imported from an archive passed via --py-files.
        if sc in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        temp_dir = new_temporary_folder(spark)
        temp_dir.discard_at_exit()
        sc.addPyFile(temp_dir.write_file("examlake-modules.zip", _build_archive()))
        _SHIPPED_CONTEXTS.add(sc)
