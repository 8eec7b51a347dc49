"""Hadoop FileSystem API helpers for operations that Spark's readers and writers do not provide."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Top-level entries that a completed or interrupted write leaves in its output folder.
_OUTPUT_ENTRY_PATTERNS = ("_SUCCESS", "_temporary", "part-*", "*=*", "metadata")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    fs, path = _resolve(spark, pattern)
    return bool(fs.globStatus(path))


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def require_input(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Fail if overwriting ``folder`` would delete anything other than previous Spark output or a saved model."""
    fs, path = _resolve(spark, folder)
    if fs.exists(path) and fs.listStatusIterator(path).hasNext():
        if not exists(spark, f"{folder}/{{{','.join(_OUTPUT_ENTRY_PATTERNS)}}}"):
            raise FileExistsError(
                f"{folder} holds other files than an earlier output, and is not replaced"
            )


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. Fails if it already exists."""
    fs, path = _resolve(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_created_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created earlier in this run."""
    fs, path = _resolve(spark, folder)
    fs.delete(path, True)


def claim(spark: SparkSession, marker: str) -> bool:
    """Create an empty marker file. Return True if this call created it, or False if it already exists."""
    fs, path = _resolve(spark, marker)
    return fs.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve(spark, source)
    if not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def move_into(spark: SparkSession, folder: str, parent: str) -> bool:
    """Move a non-empty folder into ``parent`` unless the target already exists. Return whether it was moved.

    Uses ``FileContext.rename`` because ``FileSystem.rename`` would nest the folder inside an existing target.
    """
    fs, source = _resolve(spark, folder)
    target = _resolve(spark, f"{parent}/{source.getName()}")[1]
    fs.mkdirs(target.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    try:
        file_context.rename(
            source,
            target,
            spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0),
        )
    except Py4JJavaError:
        if not fs.exists(target):
            raise
        return False
    return True


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same on every node and outside Spark."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
