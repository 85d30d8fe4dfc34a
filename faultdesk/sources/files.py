"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so paths can point to any storage that Spark can access.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Replaced files and folders are archived here; Spark's readers skip underscore-prefixed paths.
RETIRED_SUBFOLDER = "_retired"


class Folder:
    """A folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(path)
        self._files = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(folder_path).toString()

    def create(self, name: str = "") -> None:
        """Create this folder or the named subfolder, including any missing parents."""
        self._files.mkdirs(self._entry(name))

    def contains(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it doesn't exist."""
        if not self.contains(name):
            return ""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; safe with concurrent writers of the same text."""
        staging_name = _generate_staging_name()
        try:
            self.write_text(staging_name, text)
            self._files.rename(self._entry(staging_name), self._entry(name))
        finally:
            self._files.delete(self._entry(staging_name), False)

    def move(self, name: str, target: str) -> None:
        """Rename a file or subfolder to ``target``, which must not already exist."""
        self._files.mkdirs(self._entry(target).getParent())
        if self.contains(target) or not self._files.rename(
            self._entry(name), self._entry(target)
        ):
            raise OSError(f"Could not rename {name} to {target} in {self.path}")

    def displace(self, name: str, target: str) -> None:
        """Move ``name`` to ``target``, first archiving any existing target under ``_retired``."""
        if self.contains(target):
            now = datetime.now(timezone.utc)
            self.move(
                target, f"{RETIRED_SUBFOLDER}/{now:%Y-%m-%d}/{target}-{now:%H%M%S%f}"
            )
        self.move(name, target)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path whose contents replace ``name`` only if the block succeeds."""
        with self.draft() as staging_name:
            yield f"{self.path}/{staging_name}"
            self.displace(staging_name, name)

    @contextmanager
    def draft(self, keep: Callable[[str], bool] = lambda _: False) -> Iterator[str]:
        """Yield a unique hidden staging name, deleting its path on exit unless ``keep(name)``."""
        name = _generate_staging_name()
        try:
            yield name
        finally:
            if not keep(name):
                self._files.delete(self._entry(name), True)

    def numbers(self, key: str) -> list[int]:
        """List the numbers of the ``key=number`` subfolders in ascending order."""
        statuses = self._files.globStatus(self._entry(f"{key}=*")) or []
        values = (status.getPath().getName().partition("=")[2] for status in statuses)
        return sorted(int(value) for value in values if value.isdecimal())

    def next_number(self, key: str) -> int:
        """Return the highest existing number for ``key`` plus one, or 1 if there are none."""
        return max(self.numbers(key), default=0) + 1

    def publish(
        self,
        key: str,
        candidate_numbers: Iterable[int],
        write_fn: Callable[[str], None],
    ) -> int | None:
        """Atomically commit a ``key=number`` subfolder and return its number.

        ``write_fn`` is called once to populate a hidden staging folder, which is then renamed using
        the first unused number in ``candidate_numbers``. Returns ``None`` if all are taken. If
        concurrent writers race for a number, exactly one succeeds, provided that the file system
        renames folders atomically.
        """
        staging_name = staging_location = _generate_staging_name()
        try:
            write_fn(f"{self.path}/{staging_name}")
            for number in candidate_numbers:
                target = f"{key}={number}"
                if self.contains(target):
                    continue
                if not self._files.rename(
                    self._entry(staging_location), self._entry(target)
                ):
                    raise OSError(
                        f"Could not rename {staging_location} to {target} in {self.path}"
                    )
                # If another writer won, the rename still succeeds but nests staging in the target.
                staging_location = f"{target}/{staging_name}"
                if not self.contains(staging_location):
                    return number
            return None
        finally:
            self._files.delete(self._entry(staging_location), True)

    def publish_next(self, key: str, write_fn: Callable[[str], None]) -> int:
        """Publish a subfolder under the next available number and return that number."""
        return self.publish(key, count(self.next_number(key)), write_fn)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        subfolder = self._entry(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(subfolder)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()

    def _entry(self, name: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


def _generate_staging_name() -> str:
    return f"_draft-{uuid4().hex}"
