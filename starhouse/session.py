"""Session helpers: building a session, the shared scratch folder and table reads."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "starhouse", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own, so jobs run
    the same way in tests; on a cluster the setting is required.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="starhouse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, for namespaces made by one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def pin(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialise a frame as Parquet in the shared checkpoint folder and cut its
    lineage.

    Used where two readers of one plan must see identical rows (for instance
    after a sampled range partitioning).  The copy lives in the folder every
    executor shares, so it survives the loss of executors, and reading it back
    is a plain columnar scan.  ``zstd`` stores long texts in less space.
    """
    path = scratch_dir(df.sparkSession, "pinned")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the Parquet tables of one folder: ``Tables(spark, d).payment``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
