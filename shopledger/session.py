"""Session helpers: a tuned local session for tools and tests, and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shopledger.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "shopledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Reliable checkpoints (``DataFrame.checkpoint``) need it; jobs also place their written tables under it when
    no output folder is configured. It is never invented here: a session without it is a configuration error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(configured)
    return configured or sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's written tables: ``shopledger.output.dir`` or a folder under the checkpoint dir.

    ``run`` names one run; a new unique name is used when it is not given.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/shopledger-output"
    return f"{base.rstrip('/')}/{job}/{run or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder and return it.

    The plan is cached while the checkpoint is written, because writing a reliable checkpoint otherwise
    computes the plan a second time. The cache is released once the checkpoint exists; a lost executor then
    re-reads checkpoint files instead of replaying the lineage.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done
