"""Path and checkpoint utilities for the cluster's shared file system."""

import tempfile
import uuid
from copy import copy
from os import PathLike
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A Hadoop FileSystem path that uses the same URI schemes and credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, location: str | PathLike):
        sc = spark.sparkContext
        self.spark = spark
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._path = self._new_path(f"{self}/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def delete(self) -> None:
        """Delete the path recursively. Use only on paths the caller created during this run."""
        self._files.delete(self._path, True)

    def draft(self) -> "SharedPath":
        """Return a unique temporary path in this directory that Spark's readers ignore until it is renamed."""
        return self / f"_draft-{uuid.uuid4().hex}"


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to a PyArrow file system and path for Python workers, which can't access Hadoop."""
    return FileSystem.from_uri(
        quote(location, safe="/:@") if ":/" in location else location
    )


def scratch_path(spark: SparkSession) -> SharedPath:
    """Return a unique scratch path under the session's checkpoint directory."""
    return SharedPath(spark, _checkpoint_root(spark)) / f"kerbstream-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpointed data survives executor loss."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _checkpoint_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may go without, and gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbstream-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
