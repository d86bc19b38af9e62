"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs: adaptive execution re-plans joins from runtime
# sizes, splits skewed join partitions and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir), set on the context.

    On a cluster it raises when the session names none: lineage is cut only in
    a folder that every executor can reach. A local session without one gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
        # A single-machine session: its own temporary folder is shared by all its tasks.
        configured = tempfile.mkdtemp(prefix="trafficsentry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and cut its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write df as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage like checkpoint() does, and the columnar copy is
    cheaper to write and to scan than checkpointed rows. Each call writes a new
    folder; a lost executor re-reads the files instead of recomputing inputs.
    """
    base = checkpoint_folder(df.sparkSession).rstrip("/")
    path = f"{base}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
