"""Spark session settings and shared working folders.

The engine relies on a handful of session settings:

* UTC session time zone, so ``timestamp_ntz`` values and dates never shift;
* adaptive query execution with skew-join splitting, so a hot business key
  (one customer holding a third of all events) is split across tasks and
  small join sides are broadcast only once their real size is known;
* ANSI mode stays on, so every division is written with ``try_divide``.

Stateful jobs (streaming checkpoints, written intermediate tables) need a
folder that every executor can reach. That folder comes from the session's
``spark.checkpoint.dir``; only when it is unset (local runs and tests) does
:func:`work_dir` create a private temporary one; a cluster without one is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from martflow.sources import fs

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "martflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the engine depends on on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, SESSION_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, created here only if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martflow-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the written table.

    Used between layers: it cuts the lineage, so later plans read a small
    columnar table (with column pruning, filter pushdown and real size
    statistics for join planning) instead of re-deriving it from the raw feeds,
    and a lost executor costs a re-read rather than a recomputation of
    everything before. Unlike an RDD checkpoint, the data is computed once."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class WrittenTables:
    """Tables that one job writes on its way and takes away once a later one stands in for them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`materialize`; the table can be removed later."""
        path = work_dir(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        table = self.spark.read.parquet(path)
        self.paths[id(table)] = table, path
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete ``tables`` that :meth:`write` returned; nothing that is still to run may read them. Others stay."""
        for table in tables:
            if id(table) in self.paths:
                fs.delete(self.spark, self.paths.pop(id(table))[1])
