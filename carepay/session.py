"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, used to cut lineage and as
    the default home of tables and stream checkpoints.

    It is read from the session (``SparkContext.setCheckpointDir`` or
    ``spark.checkpoint.dir``). Only when neither is set, and only in a local
    session, does the library set one, under the session's warehouse
    directory. On a cluster that folder may be local to one machine, so there
    the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) only have the setting.
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        return configured.rstrip("/")
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")
