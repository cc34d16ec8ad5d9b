"""Analyst uploads in force: the latest upload per scenario supersedes older ones.

An upload is the set of rows sharing one ``uploaded_at`` within a scenario. An
empty upload writes no rows, so the previous list stays in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_upload(rows: DataFrame, value_col: str) -> DataFrame:
    """Distinct ``(scenario_id, value_col)`` of each scenario's latest upload.

    The latest timestamp is found with a partial aggregation and joined back, so
    a scenario with a huge upload is split by adaptive skew handling instead of
    being sorted in one window task.
    """
    latest = rows.groupBy("scenario_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    return (
        rows.select("scenario_id", value_col, "uploaded_at")
        .join(latest, ["scenario_id", "uploaded_at"], "left_semi")
        .select("scenario_id", value_col, "uploaded_at")
        .distinct()
    )


def format_selection_in_force(format_selection: DataFrame) -> DataFrame:
    """Formats each scenario's discovery uses, values kept as stored."""
    return latest_upload(format_selection, "format")


def block_filter_in_force(block_filter: DataFrame) -> DataFrame:
    """Block allow-list each scenario's evaluation uses, ids kept as stored."""
    return latest_upload(block_filter, "block_id")
