"""Session helpers: building a local session and locating the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fieldcast") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering ``spark.checkpoint.dir`` if needed.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldcast-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fieldcast jobs")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for outputs this run writes itself."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "fieldcast-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that cuts lineage and freezes partitioning (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new run folder and read it back.

    Cuts lineage like a checkpoint, but later readers still prune columns and push
    filters into the scan, so a table read by many jobs is computed only once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
