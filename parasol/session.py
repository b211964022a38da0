"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "parasol",
                  extra: dict | None = None) -> SparkSession:
    """A session with UTC days, adaptive execution and skew-join splitting on."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All day boundaries in the rules are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def hand_over_texts(spark: SparkSession, rows: int = 2000) -> None:
    """Let Python workers get at most ``rows`` rows at a time; whole texts in Spark's 10,000 fill both sides' memory."""
    now = int(spark.conf.get(BATCH_ROWS))
    if now <= 0 or now > rows:
        spark.conf.set(BATCH_ROWS, rows)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that keep models, ledgers or stream state write below it. When the
    setting is missing in a local run, a fresh folder is made and set as the
    checkpoint folder of the context. On a cluster executors couldn't read
    such a folder, so the setting is needed there.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="parasol-")
        sc.setCheckpointDir(path)
    return path.removeprefix("file:")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    Later steps read the files, so a lost executor costs only its own tasks
    and the lineage before this point is never run twice. Spark removes the
    shuffle files of the write when it ends, so that those of several steps
    don't pile up on the disks.
    """
    spark, path = df.sparkSession, job_dir(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
