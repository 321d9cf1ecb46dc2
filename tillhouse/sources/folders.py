"""Folder and scratch space utilities for any file system Spark is configured to use."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or any other Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._location.depth()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    @contextmanager
    def creating(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to ``name`` if the block succeeds.

        Readers never see partial output, provided the file system supports atomic renames,
        which streaming checkpoints also require.
        """
        staging = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        try:
            yield staging
            if target.exists() or not self._files.rename(
                staging._location, target._location
            ):
                raise FileExistsError(f"{target.path} was created by another writer")
        except BaseException:
            self._files.delete(staging._location, True)
            raise


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted by ``discard`` or on application exit."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the temporary folder. Call only when nothing will read from it again."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TemporaryFolder(Folder(spark, checkpoint_dir), prefix)
