"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "staffline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables, logs or streaming checkpoints and are not given
    an explicit location put them under this folder. It must be visible to every
    executor (HDFS, object store or a shared mount), so a missing setting is an
    error rather than a silent fall-back to a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job outputs")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/staffline/{job}/{uuid.uuid4().hex}"


def stored_once(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and read back from Parquet files under the shared folder.

    Unlike a checkpoint the files are compressed, later steps read only the columns
    they need, and Spark knows the rows' size when it plans a join.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt by ``columns`` into as many tasks as a shuffle has, before they are summed.

    For sums nearly as many as the rows: tasks that scan would keep one for all they read,
    and adaptive execution would merge shuffled partitions by their packed size, which
    is far less than what the sums take in memory. Partitions of a given number stay apart.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
