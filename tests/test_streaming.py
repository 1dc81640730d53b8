"""Streaming jobs: stopping and restarting over landed files neither loses nor repeats rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kindred.plans.sales import qualifying_lines, sales_extract
from kindred.sources.io import read_table
from kindred.streaming.sales_stream import (
    activity_totals,
    compact_activity,
    current_activity,
    start_customer_activity_stream,
    start_sales_extract_stream,
)
from tests.oracle import canonical


def _land(src: str, landing: str, parts: int) -> list[str]:
    """Split the invoice lines into files in load order, as a loader would land them."""
    table = pq.read_table(src).sort_by("LoadedAt")
    os.makedirs(landing, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_extract_stream_restart(spark, sf0001, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    _land(os.path.join(sf0001, "invoice_lines.parquet"), staging, 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for i in range(3):
        os.rename(os.path.join(staging, f"part-{i:03d}.parquet"), os.path.join(landing, f"part-{i:03d}.parquet"))
        # Each run is a fresh query on the same checkpoint: a stop and a restart.
        start_sales_extract_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    want = sales_extract(read_table(spark, sf0001, "invoice_lines"))
    assert canonical(got.toPandas()) == canonical(want.toPandas())


def test_activity_stream_restart(spark, sf0001, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    _land(os.path.join(sf0001, "invoice_lines.parquet"), staging, 4)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch_dir, "activity"), os.path.join(scratch_dir, "ckpt")
    for i in range(4):
        os.rename(os.path.join(staging, f"part-{i:03d}.parquet"), os.path.join(landing, f"part-{i:03d}.parquet"))
        start_customer_activity_stream(spark, landing, table, ckpt).awaitTermination()
        if i == 1:
            # A snapshot part way through: later batches must still update it.
            assert compact_activity(spark, table) is not None
    got = current_activity(spark, table).select("CustomerKey", "n_lines", F.round("amount", 6).alias("a"),
                                                "last_invoice_date")
    want = activity_totals(read_table(spark, sf0001, "invoice_lines")).select(
        "CustomerKey", "n_lines", F.round("amount", 6).alias("a"), "last_invoice_date")
    assert canonical(got.toPandas()) == canonical(want.toPandas())
    assert qualifying_lines(read_table(spark, sf0001, "invoice_lines")).count() == sum(
        r["n_lines"] for r in got.collect())


def test_compaction_leaves_a_batch_in_progress_alone(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")

    def batch(number: int, lines: int) -> str:
        folder = os.path.join(log, "batches", f"batch_id={number}")
        spark.createDataFrame([(number, lines, 1.0, 20190101)], "CustomerKey long, n_lines long, amount double, last_invoice_date int").write.parquet(folder)
        return folder

    made = {batch(0, 1)}
    unfinished = os.path.join(batch(1, 2), "_SUCCESS")
    os.rename(unfinished, unfinished + "-later")
    batch(2, 3)
    assert compact_activity(spark, log, made) == 0
    assert not os.path.exists(os.path.join(log, "batches", "batch_id=0")) and os.path.exists(os.path.join(log, "batches", "batch_id=2"))
    os.rename(unfinished + "-later", unfinished)
    assert compact_activity(spark, log, made) == 2
    assert sorted(r["n_lines"] for r in current_activity(spark, log).collect()) == [1, 2, 3]
    assert os.path.exists(os.path.join(log, "batches", "batch_id=1"))  # not written by this run


def test_compaction_on_a_schedule(spark, sf0001, scratch_dir):
    landing, log = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "log")
    _land(os.path.join(sf0001, "invoice_lines.parquet"), landing, 5)
    start_customer_activity_stream(spark, landing, log, os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert len([f for f in os.listdir(os.path.join(log, "batches")) if f.startswith("batch_id")]) <= 2
    columns = ["CustomerKey", "n_lines", F.round("amount", 6).alias("a"), "last_invoice_date"]
    want = activity_totals(read_table(spark, sf0001, "invoice_lines")).select(*columns)
    assert canonical(current_activity(spark, log).select(*columns).toPandas()) == canonical(want.toPandas())
