"""Session helpers: a local session for tests and the shared working folder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A local session for tests and timing runs (UTC, AQE on, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write their tables and stream checkpoints under.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, set as its checkpoint folder;
    on a cluster a missing setting is an error, since a machine-local folder would not be shared.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or _context_checkpoint_dir(spark)
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(path)
    return _context_checkpoint_dir(spark) or path


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a job reads one intermediate table several times, so the plan that builds it
    runs once; the checkpoint is reliable storage, so a lost executor does not recompute it.
    """
    root = work_dir(spark)
    if _context_checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the shared work folder."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return the table read back.

    Like a checkpoint it cuts the lineage and survives lost executors; being columnar and
    compressed, later steps read only the columns they need.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")
