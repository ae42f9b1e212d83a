"""Scratch directories on the cluster's shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import is_local, configure_session
from tickflow.sources.files import FileSystem


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's `spark.checkpoint.dir`.

    A local session that names none gets a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tickflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class Workspace:
    """A unique scratch directory owned by one job, and the only place where the job deletes files.

    When used as a context manager, it is deleted on exit. A workspace from
    `create_session_workspace` is deleted when the application ends; any other is left in place.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.spark = configure_session(spark)
        self.root = f"{parent or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        self.files = FileSystem(spark, self.root)

    def path(self, name: str) -> str:
        """Return the path of `name` inside the workspace."""
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet to truncate its lineage. The data survives executor loss."""
        path = self.path(f"kept-{uuid.uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, path: str) -> None:
        """Recursively delete `path`. Raise `ValueError` if it is outside the workspace."""
        if not f"{path}/".startswith(f"{self.root}/") or ".." in path[len(self.root) :]:
            raise ValueError(f"{path} does not belong to the workspace {self.root}")
        self.files.hadoop.delete(self.files.resolve(path), True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove(self.root)


def create_session_workspace(spark: SparkSession, prefix: str) -> Workspace:
    """Create a workspace that lasts until the application ends, so its DataFrames stay readable."""
    workspace = Workspace(spark, prefix)
    workspace.files.make_folder(workspace.root)
    workspace.files.hadoop.deleteOnExit(workspace.files.resolve(workspace.root))
    return workspace
