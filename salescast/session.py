"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables, as
    named by ``spark.checkpoint.dir``. Jobs write intermediate tables,
    models and stream checkpoints only below it."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # single-machine session: every task runs on this host, so a
        # folder of its own here is shared by all of them
        d = tempfile.mkdtemp(prefix="salescast-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "salescast", name, uuid.uuid4().hex)


def _table_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), "salescast", "tables", name)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as the newest version of table ``name`` below the shared
    folder and returns it read back. Readers see a version once it is whole;
    earlier ones stay for those that still read them."""
    spark, version = df.sparkSession, os.path.join(_table_dir(df.sparkSession, name), uuid.uuid4().hex)
    df.write.parquet(version)
    entry = spark.range(1, numPartitions=1).select(F.current_timestamp().alias("written_at"), F.lit(version).alias("path"))
    entry.write.mode("append").parquet(os.path.join(_table_dir(spark, name), "versions"))
    return spark.read.parquet(version)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of table ``name``."""
    versions = spark.read.parquet(os.path.join(_table_dir(spark, name), "versions"))
    return spark.read.parquet(versions.agg(F.max_by("path", "written_at")).first()[0])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Registers the configured shared folder for ``DataFrame.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: adaptive execution (runtime join
    strategy, partition coalescing and skew splitting) and ANSI SQL."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # streaming aggregation state kept on local disk per executor and
        # snapshotted to the checkpoint, instead of in the JVM heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # one BLAS thread per Python worker: the grouped NumPy steps already
        # run one worker per core
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
        "spark.executorEnv.MKL_NUM_THREADS": "1",
    }


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers by adding a zip of
    it to the application once (``addPyFile``), for grouped steps that run
    library code on executors whose path does not hold it."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="salescast-pkg-")
    archive = shutil.make_archive(os.path.join(out, "salescast"), "zip", os.path.dirname(pkg_dir), "salescast")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread_groups(df, key: list[str], partitions: int | None = None):
    """Hash-partitions ``df`` by the group key into an explicit number of
    partitions before a grouped Python step.

    Series groups are small in bytes but slow to process, so adaptive
    execution, which coalesces shuffle partitions by size, would pack them
    into a few tasks. A repartition with an explicit count is kept as is,
    and the grouped step reuses its partitioning without another shuffle.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or max(2, spark.sparkContext.defaultParallelism * 2)
    # an exchange identical to the one before it (same key, same count as
    # the shuffle setting) is dropped as redundant, and that earlier one may
    # have been coalesced; a distinct count keeps this one
    if n == int(spark.conf.get("spark.sql.shuffle.partitions")):
        n += 1
    return df.repartition(n, *key)


def materialize(df):
    """Eagerly checkpoints ``df`` into the shared checkpoint folder and
    returns the checkpointed frame. Used for small intermediate tables that
    several branches of a plan read: each branch pushes its own filters,
    which would otherwise make Spark compute the table once per branch."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
