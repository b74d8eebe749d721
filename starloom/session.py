"""Session settings the jobs rely on: the checkpoint folder and job warehouses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_ROOT_CONF = "spark.starloom.warehouse.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, activated on the context.

    Checkpoints cut lineage so a lost executor never forces a long recomputation
    and sampled partitionings are read back identically. The folder must be on
    storage every executor sees. Only when the session names none, a
    ``_checkpoints`` folder under the job warehouse root (itself under the
    cluster's table location) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = f"{job_warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def job_warehouse_root(spark: SparkSession) -> str:
    """Folder under which self-contained jobs create their warehouses.

    ``spark.starloom.warehouse.root`` when set, else a ``starloom`` folder under
    ``spark.sql.warehouse.dir`` (the cluster's shared table location).
    """
    root = spark.conf.get(WAREHOUSE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starloom"
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one job run (never reused)."""
    return f"{job_warehouse_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
