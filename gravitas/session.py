"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at run time
# (small sides become broadcasts only when their measured size is under
# spark.sql.autoBroadcastJoinThreshold), coalesces small shuffle partitions and
# splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "gravitas", **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, stream progress and job tables.

    This is ``spark.checkpoint.dir`` as the session names it. If the session
    names none, jobs use a folder inside the session's warehouse location,
    which a cluster also keeps on shared storage.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_gravitas_jobs"
    return d.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint dir for one run of job ``name``."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint dir and read it back.

    Cuts the lineage so that a small result reused several times (a summary
    ranked by a multi-pass operator, say) is computed once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_together(*jobs) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Each job is a no-argument callable that triggers one or more Spark jobs (a
    write, say). Spark schedules jobs from several threads side by side, so
    small independent writes overlap instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(j) for j in jobs]
        return [f.result() for f in futures]
