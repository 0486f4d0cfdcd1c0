"""Session helpers shared by every job: time zone, shared work folders, sizes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so timestamps mean the same everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It comes from ``spark.checkpoint.dir``.  When that is unset and the
    session runs in local mode (tests, a laptop), a fresh temporary folder is
    made and registered.  On a cluster an unset setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="rillet-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/rillet/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def order_buckets(spark: SparkSession) -> int:
    """Bucket count for ordered computations: several buckets per shuffle
    partition so that hashing the bucket number spreads work evenly."""
    return max(8, 4 * shuffle_partitions(spark))
