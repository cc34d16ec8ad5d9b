"""Structured Streaming jobs that keep scenario tables current from their logs.

Both jobs are streaming aggregations. Spark keeps their state and progress in the stream's
checkpoint, so a restart neither loses nor re-applies rows. The aggregates are minima and
maxima: the order of the log does not matter, a late row lands in its place, and a redelivered
row changes nothing. Each micro-batch writes the groups that it changed to a folder of its own;
a batch that runs again after a failure replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sites import apply_summaries, request_summaries
from ..operators.uploads import latest_upload
from ..sources.tables import SCHEMAS

SID = "scenario_id"
BATCH = "batch"
# Log files read in one micro-batch. Each batch costs a fixed number of tasks and state files, so
# their number follows the size of the log, not the number of its files.
BYTES_PER_BATCH = 1 << 30
# A stream's state has no more partitions than this. In every batch each state task reports metrics
# for all partitions to Spark's driver, so what the driver gets grows with the square of their number.
STATE_PARTITIONS = 64
PARTITIONS = "spark.sql.shuffle.partitions"


def _follow(spark: SparkSession, groups: DataFrame, out_root: str, name: str) -> DataFrame:
    """Take in all that is new in the log and return every change of ``groups`` so far, with its batch."""
    changes = f"{out_root}/{name}"

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/{BATCH}={number}")

    # An empty log has no batches; the table of changes exists all the same.
    write(spark.createDataFrame([], groups.schema), -1)
    stream = (groups.writeStream.queryName(name).outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{out_root}/_checkpoint").trigger(availableNow=True))
    # A stream copies the session's settings when it starts and keeps them.
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(partitions), STATE_PARTITIONS))
    try:
        query = stream.start()
    finally:
        spark.conf.set(PARTITIONS, partitions)
    query.awaitTermination()
    return spark.read.schema(groups.schema.add(BATCH, "long")).parquet(changes)


def _log(spark: SparkSession, table: str, path: str, bytes_per_batch: int) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def site_request_stream(spark: SparkSession, sites: DataFrame, requests_path: str,
                        out_root: str, *, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Keep the sites table current from the request log read as a stream.

    ``requests_path`` is the log (a parquet file, a folder or a glob). The stream's state is each
    scenario's request summary; the newest one is applied to the ``sites`` snapshot. Returns the
    current sites, also written to ``sites`` under ``out_root``.
    """
    summaries = request_summaries(_log(spark, "site_requests", requests_path, bytes_per_batch))
    changes = _follow(spark, summaries, out_root, "request_summaries")
    newest = changes.groupBy(SID).agg(F.max_by(F.struct(*[c for c in summaries.columns if c != SID]), BATCH).alias("s"))
    apply_summaries(sites, newest.select(SID, "s.*")).write.mode("overwrite").parquet(f"{out_root}/sites")
    return spark.read.schema(SCHEMAS["sites"]).parquet(f"{out_root}/sites")


def block_filter_stream(spark: SparkSession, uploads_path: str, out_root: str, *,
                        bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Keep each scenario's block filter in force while uploads arrive as a stream.

    The stream's state is the latest upload that lists each block of a scenario; in force are the
    blocks of the scenario's latest one. An older upload arriving late never replaces it.
    """
    listed = (_log(spark, "block_filter", uploads_path, bytes_per_batch)
              .groupBy(SID, "block_id").agg(F.max("uploaded_at").alias("uploaded_at")))
    return latest_upload(_follow(spark, listed, out_root, "listed_blocks"), "block_id")
