"""Shared file system access, including work and scratch folders for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import SparkSession

WorkDir = str | os.PathLike | None

# Scratch folders created in the current thread's innermost ``scratch_scope``.
_scoped_scratch_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scoped", default=None
)


class Folder:
    """A path on any Hadoop-compatible file system, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return type(self)(self.spark, f"{self.path}/{name}")

    def __fspath__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def url(self) -> str:
        """The fully qualified URL. Paths without a scheme use the cluster's default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    def new_child(self, prefix: str) -> Folder:
        """Return a unique child path. Names with the same prefix sort by timestamp."""
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return self / f"{prefix}-{timestamp}-{uuid.uuid4().hex[:12]}"

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file at this path, or of all files under it."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._file_system.exists((self / name)._hadoop_path)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, without overwriting an existing file."""
        temp_file = self.new_child("_draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_into(self, name)

    def move_into(self, parent: Folder, name: str) -> None:
        """Rename this path to ``parent/name``, which must not already exist."""
        target = parent / name
        if not parent.exists():
            self._file_system.mkdirs(parent._hadoop_path)
        if parent.holds(name):
            raise FileExistsError(f"{target.path} exists; is another run writing here?")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class _ScratchFolder(Folder):
    """A path within a folder from ``create_scratch_folder``. Only these paths can be deleted."""

    def remove(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder in ``spark.checkpoint.dir``, which all executors reach and none takes along.

    Afterwards ``DataFrame.checkpoint`` is ready for use. Only a session on a single machine may
    leave the setting out, and then gets a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="feira-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> _ScratchFolder:
    """Create a folder on shared storage, deleted on application or ``scratch_scope`` exit."""
    folder = _ScratchFolder(spark, shared_folder(spark) / "feira").new_child("scratch")
    folder._file_system.mkdirs(folder._hadoop_path)
    folder._file_system.deleteOnExit(folder._hadoop_path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders this thread creates in the block and delete them on exit."""
    scoped_folders: list[_ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def resolve_work_folder(spark: SparkSession, work_dir: WorkDir) -> Folder:
    """Resolve a job's ``work_dir`` argument, defaulting to a new folder on shared storage."""
    if work_dir is None:
        return (shared_folder(spark) / "feira").new_child("run")
    return Folder(spark, work_dir)
