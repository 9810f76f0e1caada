"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_made_by_this_process: set[str] = set()


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.spark = spark
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._hadoop_path = self._files.makeQualified(raw_path)
        self.path: str = self._hadoop_path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_own(self) -> bool:
        """Whether this process owns the directory, i.e. allocated it with :meth:`fresh`."""
        return self.path in _made_by_this_process

    def fresh(self, purpose: str) -> Folder:
        """Allocate a unique subdirectory path. Names with the same purpose sort chronologically."""
        now = datetime.now(timezone.utc)
        folder = self / f"{purpose}-{now:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:12]}"
        _made_by_this_process.add(folder.path)
        return folder

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._hadoop_path):
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob, without fetching every match from the JVM."""
        entries = self._files.globStatus(self._hadoop_path.suffix(f"/{pattern}"))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._hadoop_path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, failing if it already exists."""
        target_path = self._hadoop_path.suffix(f"/{name}")
        temp_path = self._hadoop_path.suffix(f"/.{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def largest_file(self, min_bytes: int) -> int:
        """Return the largest file size in bytes, or 0 if no file reaches ``min_bytes``."""
        entries = self._files.globStatus(self._hadoop_path) or []
        sizes = [0]
        for path in (entry.getPath() for entry in entries):
            if self._files.getContentSummary(path).getLength() >= min_bytes:
                sizes += [file.getLen() for file in self._files.listStatus(path)]
        return max(sizes) if max(sizes) >= min_bytes else 0

    def remove(self) -> None:
        """Recursively delete the directory, which must be owned by this process."""
        self._require_own()
        self._files.delete(self._hadoop_path, True)
        _made_by_this_process.discard(self.path)

    def prune(self, names: Collection[str]) -> list[str]:
        """Delete the named subdirectories if this process owns the parent, else return their paths."""
        existing_folders = [self / name for name in self.names() if name in names]
        if not self.is_own:
            return [folder.path for folder in existing_folders]
        for folder in existing_folders:
            self._files.delete(folder._hadoop_path, True)
        return []

    def purge(self, purpose: str, keep: Collection[str]) -> list[str]:
        """Delete owned ``purpose`` subdirectories not in ``keep``; return paths of unowned ones."""
        unowned_paths = []
        for name in self.names():
            if name.startswith(f"{purpose}-") and name not in keep:
                folder = self / name
                if folder.is_own:
                    folder.remove()
                else:
                    unowned_paths.append(folder.path)
        return unowned_paths

    def remove_at_exit(self) -> None:
        """Mark a directory owned by this process for deletion when the application exits."""
        self._require_own()
        self._files.deleteOnExit(self._hadoop_path)

    def _require_own(self) -> None:
        if not self.is_own:
            raise PermissionError(
                f"{self.path} was not made by this run, so it is left alone"
            )
