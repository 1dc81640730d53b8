"""Structured Streaming jobs over landed invoice lines.

* :func:`start_sales_extract_stream` keeps the sales extract current: each new
  file of invoice lines is filtered and appended to a Parquet folder. The file
  sink's commit log and the checkpoint make the output exactly-once across stops
  and restarts; a line loaded twice arrives twice and is kept twice, and a late
  line is kept whenever its date key passes the fixed cut-off.
* :func:`start_customer_activity_stream` keeps per-customer totals of
  qualifying lines. The running totals live in checkpointed streaming state (no
  watermark, so a line however late still updates its customer); each
  micro-batch upserts the changed customers into a merge-on-read table
  (one folder per batch, rewritten whole if a batch is replayed), and
  :func:`current_activity` reads the latest row per customer.

Both take the as-of date as a parameter, fixed for the life of the query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kindred.plans.sales import SalesCriteria, qualifying_lines, sales_extract
from kindred.session import new_run_dir
from kindred.sources.io import table_path
from kindred.sources.schemas import INVOICE_LINES


def landed_files(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of landed Parquet files as a stream, oldest file first.

    ``source`` is a landing folder, or a single Parquet file (its folder is then
    watched for files of that name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source.rstrip("/")))
        source = os.path.dirname(source.rstrip("/"))
    return reader.parquet(source)


def invoice_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines as a stream of landed Parquet files (see :func:`landed_files`)."""
    return landed_files(spark, source, INVOICE_LINES, max_files_per_trigger)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file, asked of the cluster's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_appending(rows: DataFrame, output_dir: str, checkpoint_dir: str, name: str, available_now: bool = True,
                    interval: str | None = None) -> StreamingQuery:
    """Append the rows of a stream to a Parquet folder, each exactly once."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{name}_{os.path.basename(output_dir)}")
    )
    return _trigger(writer, available_now, interval).start()


def start_sales_extract_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    criteria: SalesCriteria = SalesCriteria(),
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the extract rows of newly landed lines to ``output_dir``."""
    rows = sales_extract(invoice_line_stream(spark, source, max_files_per_trigger), criteria)
    return start_appending(rows, output_dir, checkpoint_dir, "sales_extract", available_now, interval)


def activity_totals(lines: DataFrame, criteria: SalesCriteria = SalesCriteria()) -> DataFrame:
    """Per-customer count, amount and latest invoice date of qualifying lines (batch or stream)."""
    return qualifying_lines(lines, criteria).groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("InvoiceAmount").alias("amount"),
        F.max("InvoiceDateKey").alias("last_invoice_date"),
    )


def start_customer_activity_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    criteria: SalesCriteria = SalesCriteria(),
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep per-customer activity current in ``table_dir``.

    The table is an upsert log: each micro-batch writes the customers it changed
    to ``batches/batch_id=<n>``; :func:`compact_activity` folds the log into
    ``snapshots/upto=<n>`` so readers need not scan every batch. With ``compact_every``
    that happens by itself after every so many batches, and folders that this run wrote
    and has folded are removed.
    """
    totals = activity_totals(invoice_line_stream(spark, source, max_files_per_trigger), criteria)
    batches = os.path.join(table_dir, "batches")

    made: set[str] = set()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites its own folder, so no update is applied twice.
        folder = os.path.join(batches, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(folder)
        made.add(folder)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_activity(spark, table_dir, made)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"customer_activity_{os.path.basename(table_dir)}")
    )
    return _trigger(writer, available_now, interval).start()


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, bool]:
    """Numbers n of the sub-folders ``<prefix>=<n>`` of ``path``, ascending, and whether each was written to its end."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return {}
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "=") and name[len(prefix) + 1:].isdigit():
            done = _file_system(spark, os.path.join(path, name, "_SUCCESS"))[1]
            out[int(name[len(prefix) + 1:])] = fs.exists(done)
    return dict(sorted(out.items()))


ACTIVITY_COLUMNS = ["CustomerKey", "n_lines", "amount", "last_invoice_date"]


def current_activity(spark: SparkSession, table_dir: str, last_batch: int | None = None) -> DataFrame:
    """The latest row of every customer: the newest snapshot, updated by the finished batches after it.

    Batches after ``last_batch`` are left out, if it is given.
    """
    snapshots = [n for n, done in _numbered_folders(spark, os.path.join(table_dir, "snapshots"), "upto").items() if done]
    upto = snapshots[-1] if snapshots else -1
    folders = {n: os.path.join(table_dir, "batches", f"batch_id={n}")
               for n, done in _numbered_folders(spark, os.path.join(table_dir, "batches"), "batch_id").items()
               if done and n > upto and (last_batch is None or n <= last_batch)}
    rows = spark.createDataFrame([], "CustomerKey bigint, n_lines bigint, amount double, last_invoice_date int, batch_id bigint")
    if snapshots:
        snap = spark.read.parquet(os.path.join(table_dir, "snapshots", f"upto={upto}"))
        rows = rows.unionByName(snap.select(*ACTIVITY_COLUMNS, F.lit(upto).cast("long").alias("batch_id")))
    if folders:
        log = spark.read.option("basePath", os.path.join(table_dir, "batches")).parquet(*folders.values())
        rows = rows.unionByName(log.select(*ACTIVITY_COLUMNS, F.col("batch_id").cast("long")))
    latest = rows.groupBy("CustomerKey").agg(
        F.max_by(F.struct(*ACTIVITY_COLUMNS[1:]), "batch_id").alias("_row")
    )
    return latest.select("CustomerKey", "_row.n_lines", "_row.amount", "_row.last_invoice_date")


def compact_activity(spark: SparkSession, table_dir: str, made: set[str] | None = None) -> int | None:
    """Fold the upsert log into a new snapshot ``snapshots/upto=<last batch>``; returns that batch id.

    Only batches written to their end are folded, and none after an unfinished one, so a
    batch in progress counts once it has finished. ``made`` holds the folders that the calling
    run wrote itself: those no longer needed are removed, all others stay and are ignored by
    readers.
    """
    batches = _numbered_folders(spark, os.path.join(table_dir, "batches"), "batch_id")
    snapshots = _numbered_folders(spark, os.path.join(table_dir, "snapshots"), "upto")
    before = max((n for n, done in snapshots.items() if done), default=None)
    upto = before
    for n, done in batches.items():
        if upto is None or n > upto:
            if not done:
                break
            upto = n
    if upto is None or upto == before:
        return upto
    folder = os.path.join(table_dir, "snapshots", f"upto={upto}")
    current_activity(spark, table_dir, upto).write.mode("overwrite").parquet(folder)
    if made is not None:
        folded = {os.path.join(table_dir, "batches", f"batch_id={n}") for n in batches if n <= upto}
        folded |= {os.path.join(table_dir, "snapshots", f"upto={n}") for n in snapshots if n < upto}
        for old in folded & made:
            fs, hpath = _file_system(spark, old)
            fs.delete(hpath, True)
            made.discard(old)
        made.add(folder)
    return upto


# Jobs over a folder of Parquet tables -------------------------------------------------------


def sales_extract_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the extract stream over the whole invoice-line table and read what it committed."""
    run = new_run_dir(spark, "sales-extract-stream")
    query = start_sales_extract_stream(
        spark, table_path(root, "invoice_lines"), os.path.join(run, "extract"), os.path.join(run, "checkpoint")
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(run, "extract"))


def customer_activity_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the activity stream over the whole invoice-line table and read the current totals."""
    run = new_run_dir(spark, "customer-activity-stream")
    query = start_customer_activity_stream(
        spark, table_path(root, "invoice_lines"), os.path.join(run, "activity"), os.path.join(run, "checkpoint")
    )
    query.awaitTermination()
    return current_activity(spark, os.path.join(run, "activity"))
