"""Where stored tables live.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder is read from the session; this library
never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: configure a shared folder (for example on HDFS or an "
            "object store) where jobs may store tables and checkpoints"
        )
    return root.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/aerolake/{name}-{uuid.uuid4().hex[:12]}"
