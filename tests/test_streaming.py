"""Streaming jobs equal their batch rules, and a restart neither loses nor repeats rows."""

from __future__ import annotations

from glob import glob
from gravitas.operators.uploads import block_filter_in_force
from gravitas.sources.tables import read_table
from gravitas.streaming.logs import  block_filter_stream, site_request_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_block_filter_stream_late_upload_does_not_replace(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    rows = read_table(spark, root, "block_filter")
    landing = f"{scratch}/landing"
    newest = rows.groupBy("scenario_id").agg({"uploaded_at": "max"})
    latest = rows.join(newest, "scenario_id").filter("uploaded_at = `max(uploaded_at)`").drop(
        "max(uploaded_at)")
    older = rows.exceptAll(latest)
    latest.write.parquet(f"{landing}/a")
    block_filter_stream(spark, f"{landing}/*", f"{scratch}/out")
    older.write.parquet(f"{landing}/b")
    got = block_filter_stream(spark, f"{landing}/*", f"{scratch}/out")
    assert _rows(got.select("scenario_id", "block_id", "uploaded_at")) == _rows(
        block_filter_in_force(rows))


def _batches(changes):
    """Micro-batches that a stream has written, without the empty table of its start."""
    return {int(p.rsplit("=", 1)[1]) for p in glob(f"{changes}/batch=*")} - {-1}


def test_many_small_block_filter_files_are_one_batch(spark, data_dir, scratch):
    rows = read_table(spark, f"{data_dir}/sf0.01", "block_filter")
    rows.repartition(6).write.parquet(f"{scratch}/log")
    for limit, batches in (({}, 1), ({"bytes_per_batch": 1}, 6)):
        out = f"{scratch}/out-{batches}"
        assert _rows(block_filter_stream(spark, f"{scratch}/log", out, **limit)) == _rows(block_filter_in_force(rows))
        assert len(_batches(f"{out}/listed_blocks")) == batches
