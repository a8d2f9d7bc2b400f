"""Folder operations that need no Spark job, on any file system that Spark supports."""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import SparkSession

# Spark writes this file last, after all other output files are committed.
SUCCESS_MARKER = "_SUCCESS"

# An append leaves the previous success marker in place, so it needs its own in-progress marker.
APPEND_MARKER = "_APPENDING"

# Sibling folders of a dataset, holding staged writes and replaced versions.
UNFINISHED, REPLACED = "_unfinished", "_replaced"

OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")


class Folder:
    """Listing, marker file and rename operations using the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, on the default file system unless the path specifies another."""
        return self._files.makeQualified(self._as_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the entry names in the folder or a subfolder. Returns an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._child(subfolder))
            if self.has(subfolder)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def set_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    def clear_marker(self, name: str) -> None:
        """Delete a marker file created by :meth:`set_marker`."""
        self._files.delete(self._child(name), False)

    def move(self, source: str, target: str) -> None:
        """Rename one relative path to another, which must not exist yet."""
        target_path = self._child(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._child(source), target_path
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, and replace this folder with its output on success.

        Nothing is deleted: the previous version moves to the sibling ``_replaced`` folder. Raises
        ``FileExistsError`` if this folder contains anything other than Spark output.
        """
        existing = self.names()
        unexpected = [name for name in existing if not name.startswith(OUTPUT_PREFIXES)]
        if unexpected:
            raise FileExistsError(
                f"will not replace {self.path}: it holds {unexpected[0]}, which is not job output"
            )

        parent, _, name = self.uri.rpartition("/")
        version = (
            f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(f"{parent}/{UNFINISHED}/{version}")
        if self.has("."):
            self.move(".", f"../{REPLACED}/{version}")
        self.move(f"../{UNFINISHED}/{version}", ".")

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the equivalent PyArrow file system and path, as Python tasks cannot use Spark's JVM file systems."""
        scheme, _, location = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), location.removeprefix("//")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{location}"
        )

    def _child(self, name: str):
        return self._as_path(self.path if name == "." else f"{self.path}/{name}")
