"""Per-run working directories on shared storage."""

from __future__ import annotations

import copy
import itertools
import tempfile
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillstream.storage.files import ManagedFolder, SharedPath


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


class Workspace:
    """Output and scratch directories for a single run.

    Exiting the ``with`` block deletes the scratch directory. Outputs are retained because the
    DataFrames returned by a run read them lazily.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = ManagedFolder(get_shared_root(spark), "tillstream")
        self.scratch = ManagedFolder(self.root, "scratch")
        self._serial = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.scratch.remove()
        if not self.root.last_name("*"):
            self.root.remove()

    def output(self, name: str) -> SharedPath:
        return self.root / name

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Truncate lineage by materializing ``df`` to a scratch table that survives executor loss."""
        path = self.scratch / f"stage-{next(self._serial)}"
        return self._written(df, path, partitionBy=list(partition_by) or None)

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` like ``stage``, but retain the files after the run."""
        path = self.output(f"result-{next(self._serial)}")
        return self._written(df, path, compression=compression)

    def tuned(self, conf_overrides: Mapping[str, object]) -> Workspace:
        """Return a view of this workspace that reads in a cloned session with ``conf_overrides``."""
        workspace = copy.copy(self)
        workspace.spark = self.spark.newSession()
        inherited_conf = dict(
            self.spark.conf.getAll.items() - workspace.spark.conf.getAll.items()
        )
        for key, value in (inherited_conf | dict(conf_overrides)).items():
            if not key.startswith("spark.") or workspace.spark.conf.isModifiable(key):
                workspace.spark.conf.set(key, value)
        return workspace

    def _written(self, df: DataFrame, path: SharedPath, **options: object) -> DataFrame:
        df.write.parquet(str(path), **options)
        return self.spark.read.schema(df.schema).parquet(str(path))
