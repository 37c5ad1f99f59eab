"""Small-file utilities built on the Hadoop FileSystem API to support both HDFS and object stores."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def join(folder: str, *names: str) -> str:
    """Join path parts with forward slashes, leaving a URI scheme intact."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location.removesuffix("/."))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def find_last_file_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Find the last file number by exponential search, without listing. Assumes consecutive numbers from 1."""
    upper_bound = 1
    while exists(spark, path_of(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not exists(spark, path_of(n)),
        )
        - 1
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same way in any application."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, excluding hidden ones that Spark readers skip."""
    fs, path = _resolve_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return [name for name in names if not name.startswith(("_", "."))]


def move_once(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder idempotently, doing nothing if the target already exists."""
    fs, target_path = _resolve_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(
            _resolve_path(spark, source)[1], target_path
        ) and not fs.exists(target_path):
            raise OSError(f"cannot rename {source} to {target}")


def depth(spark: SparkSession, location: str) -> int:
    """Return the depth of a path relative to its file system root."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).depth()


def count_entries(spark: SparkSession, folder: str) -> int:
    """Return the number of entries in a folder, or 0 if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    return len(fs.listStatus(path)) if fs.exists(path) else 0


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, location: str, text: str, draft_folder: str
) -> bool:
    """Write a small file atomically by renaming a temporary file. Return False if the target exists."""
    fs, path = _resolve_path(spark, location)
    _, temp_path = _resolve_path(
        spark, join(draft_folder, f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs.mkdirs(path.getParent())
    return not fs.exists(path) and fs.rename(temp_path, path)


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.location = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._system, self._path = _resolve_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Remove the folder that this object created."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
