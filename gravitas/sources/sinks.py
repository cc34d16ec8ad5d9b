"""Writing scenario tables: per-scenario replace, versioned snapshots, resumable runs.

Plain Parquet has no UPDATE or DELETE, and a job cannot safely overwrite the path it
reads. Long-lived tables are therefore kept as versions in folders of their own, and a
commit record beside them says which version holds: a version counts once its record is
written, one without rows included. Long jobs keep the tables that they have finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SID = "scenario_id"
VERSION = "v"
BUCKET = "bucket"


def read_records(spark: SparkSession, path: str, schema: str) -> list:
    """All records written to ``path`` by :func:`add_records`; none if there is no such folder."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return []


def add_records(spark: SparkSession, path: str, schema: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(path)


def replace_scenario_rows(old: DataFrame, rows: DataFrame, scenario_ids: DataFrame) -> DataFrame:
    """``old`` with the listed scenarios' rows replaced by ``rows``; no rows clears a scenario."""
    ids = scenario_ids.select(SID).distinct()
    return old.join(ids, SID, "left_anti").unionByName(rows.select(*old.columns))


def replace_if_nonempty(old: DataFrame, rows: DataFrame) -> DataFrame:
    """As :func:`replace_scenario_rows` for the scenarios present in ``rows``; others keep theirs."""
    return replace_scenario_rows(old, rows, rows.select(SID))


class VersionedTable:
    """A table kept as numbered snapshots under one root."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def newest(self) -> int | None:
        versions = read_records(self.spark, f"{self.root}/commits", "v long")
        return max((r[VERSION] for r in versions), default=None)

    def read(self) -> DataFrame:
        v = self.newest()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version-{v}")

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        last = self.newest()
        v = 0 if last is None else last + 1
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/version-{v}")
        add_records(self.spark, f"{self.root}/commits", "v long", [(v,)])
        return v

    def replace_scenarios(self, rows: DataFrame, scenario_ids: DataFrame) -> int:
        return self.publish(replace_scenario_rows(self.read(), rows, scenario_ids))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished, by the marker that Spark leaves with it."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


class Run:
    """The tables of a long job under one folder, each written for all scenarios at once.

    A run that was stopped keeps the tables it has finished and goes on from there; after a
    finished run, the next one starts afresh in a new folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.finished = f"{root}/finished"
        self.number = max((r["run"] for r in read_records(spark, self.finished, "run long")), default=0) + 1
        self.folder = f"{root}/run-{self.number}"

    def table(self, name: str, make: Callable[[], DataFrame], by_scenario: bool = False) -> DataFrame:
        """Write the table that ``make`` returns, unless this run has it, and read it.

        With ``by_scenario`` it is laid out so that reading one scenario touches one folder.
        """
        path = f"{self.folder}/{name}"
        if not is_written(self.spark, path):
            if by_scenario:
                write_by_scenario(make(), path)
            else:
                make().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).drop(BUCKET)

    def finish(self) -> None:
        add_records(self.spark, self.finished, "run long", [(self.number,)])


def scenario_bucket(buckets: int) -> Column:
    """Stable hash bucket of the scenario id."""
    return F.pmod(F.xxhash64(F.col(SID)), F.lit(buckets)).cast("int")


def export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result for analysts: Parquet, or CSV with a header; one folder per
    scenario when the result has a scenario column."""
    writer = df.write.mode("overwrite")
    if SID in df.columns:
        writer = writer.partitionBy(SID)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, scenario_bucket(buckets))


# Scenario hash folders of the per-scenario result tables.
RESULT_BUCKETS = 64


def write_by_scenario(df: DataFrame, path: str, buckets: int = RESULT_BUCKETS) -> None:
    """Write a per-scenario result: one folder per scenario hash bucket, so that reading one
    scenario touches one folder.

    A folder per scenario would mean millions of folders for millions of scenarios. Spark
    splits a large bucket, or a large scenario, over as many tasks as its size asks for.
    """
    (with_bucket(df, buckets).hint("rebalance", BUCKET)
        .write.mode("overwrite").partitionBy(BUCKET).parquet(path))


def read_scenario(spark: SparkSession, path: str, scenario_id: str,
                  buckets: int = RESULT_BUCKETS) -> DataFrame:
    """One scenario's rows of a table written by :func:`write_by_scenario`."""
    one = spark.createDataFrame([(scenario_id,)], f"{SID} string")
    bucket = one.select(scenario_bucket(buckets)).first()[0]
    return (spark.read.parquet(path).filter(F.col(BUCKET) == bucket)
            .filter(F.col(SID) == scenario_id).drop(BUCKET))


def overwrite_scenarios(rows: DataFrame, path: str) -> None:
    """Replace the scenarios of ``rows`` in a table that keeps a folder for each scenario.

    Spark overwrites only the folders that it has rows for; the files of all other scenarios
    stay as they are. A scenario is cleared by a row that holds nothing but its id.
    """
    (rows.hint("rebalance", SID).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(SID).parquet(path))
