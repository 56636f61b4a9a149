"""Path helpers for Spark's configured file system and the cluster's shared scratch directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# By default, a file stream ignores files over a week older than its latest one, which can skip moved or restored files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}


class Location:
    """A file or directory accessed through the Hadoop FileSystem API. Use only for listings and very small files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def glob(self, pattern: str) -> list[Location]:
        """List the paths under this directory that match the glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def rename(self, target: Location) -> None:
        """Move to ``target``, which must not exist yet."""
        renamed = not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If a concurrent job has just created the target, Hadoop moves the source directory into it instead of failing.
        if (
            renamed
            and self._file_system.isDirectory(target._hadoop_path)
            and (target / self.name).exists()
        ):
            (target / self.name).rename(self)
            renamed = False
        if not renamed and target.exists():
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )
        if not renamed:
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller wrote during the current run."""
        self._file_system.delete(self._hadoop_path, True)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text_once(self, text: str) -> None:
        """Create the file atomically. Do nothing if it already exists."""
        if self.exists():
            return
        with suppress(FileExistsError), self.parent.draft() as staging_file:
            with closing(self._file_system.create(staging_file._hadoop_path)) as stream:
                stream.write(text.encode())
            staging_file.rename(self)

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a hidden staging path in this directory to write and rename into place. Delete it on failure."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        except Exception:
            staging_path.remove()
            raise

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def checkpoint_root(spark: SparkSession) -> Location:
    """Return the executors' shared directory for intermediate data, and configure it for ``checkpoint()`` if needed.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode falls back to
    a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="castledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return Location(spark, root)


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the shared checkpoint directory."""
    return checkpoint_root(spark) / f"{label}-{uuid.uuid4().hex}"
