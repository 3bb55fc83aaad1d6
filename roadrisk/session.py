"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions (hot road cells) and turn joins against small tables
    # (region cover cells, cell status, hexagon offsets) into broadcasts
    # after their real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Wide spatial joins multiply rows; keep shuffle blocks near 128 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
}


def configure(builder):
    """Apply :data:`RECOMMENDED_CONF` to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stage tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    single-machine ``local`` session gets a fresh temporary folder; any other
    master raises, because a machine-local folder would not survive executor
    loss on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        path = tempfile.mkdtemp(prefix="roadrisk-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for steps that repeat.

    A checkpoint keeps the size estimate of the plan it was made from.  Joins
    multiply those estimates, so after a dozen rounds planning alone takes
    minutes.  Written files have a size of their own.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/written/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
