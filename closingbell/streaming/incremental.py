"""Incremental ingest: landed feed files as a stream, each file once.

A file-source stream over the landing folder feeds ``foreachBatch``; every
micro-batch is one ingest run over all of its bars, whatever their age (no
watermark: backfills years late are valid input, and the fact table's keys
are the de-duplication state). The checkpoint records which files were
processed, so a stop and restart resumes where it left off.

Each micro-batch takes the next free run id from the ledger, like any other
ingest, and notes it with its start time beside the checkpoint. A replayed
batch finds its note and repeats its own run: it replaces that run's quarantine
rows and still counts the facts it stored before it stopped. A FAILED run
raises inside ``foreachBatch``, so the stream stops before the checkpoint
advances past unloaded files; so does an unreadable file. The health checks run
after every batch; their failure never fails the ingest.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.plans.ledger import ledger_view, next_run_id, open_run
from closingbell.plans.loading import run_ingest, run_quality
from closingbell.schemas import FEED
from closingbell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


BATCH_RUNS = "batch_id bigint, run_id bigint, started timestamp_ntz"


def batch_runs(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The runs that the stream's micro-batches opened."""
    notes = f"{checkpoint}/runs"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(notes)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], BATCH_RUNS)
    return spark.read.schema(BATCH_RUNS).parquet(notes)


def _run_of(wh: Warehouse, checkpoint: str, batch_id: int) -> tuple[int, dt.datetime, bool]:
    """A batch's run id and start time, and whether it ran before."""
    known = batch_runs(wh.spark, checkpoint).filter(F.col("batch_id") == batch_id).first()
    if known:
        return known["run_id"], known["started"], True
    run_id, started = next_run_id(wh), dt.datetime.now()
    # The ledger entry comes first, so that no other ingest can take the id.
    open_run(wh, run_id, started)
    wh.spark.createDataFrame([(batch_id, run_id, started)], BATCH_RUNS).write.mode("append").parquet(f"{checkpoint}/runs")
    return run_id, started, False


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed feed rows; ``files_per_batch`` caps files per micro-batch."""
    reader = spark.readStream.schema(FEED).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def run_stream(spark: SparkSession, wh: Warehouse, landing_dir: str, checkpoint: str,
               files_per_batch: int | None = None, today=None, run_checks: bool = True) -> None:
    """Processes every file available now and stops."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        run_id, started, again = _run_of(wh, checkpoint, batch_id)
        result = run_ingest(wh, batch, today=today, lookback_days=None, now=started, run_id=run_id, replay=again)
        if result["status"] == "FAILED":
            raise RuntimeError(f"ingest run {run_id} FAILED; stopping before the checkpoint advances")
        if run_checks:
            try:
                run_quality(wh, today)
            except Exception as exc:
                log.warning("quality report after run %s failed: %s", run_id, exc)

    query = (landed_stream(spark, landing_dir, files_per_batch).writeStream
             .foreachBatch(ingest_batch)
             .option("checkpointLocation", f"{checkpoint}/stream")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_totals(wh: Warehouse, checkpoint: str) -> DataFrame:
    """Totals over the stream's runs: fetched, rejected and inserted rows and the run count."""
    runs = ledger_view(wh.table("pipeline_runs")).join(batch_runs(wh.spark, checkpoint), "run_id", "left_semi")
    return runs.agg(
        F.coalesce(F.sum("rows_fetched"), F.lit(0)).cast("long").alias("rows_fetched"),
        F.coalesce(F.sum("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
        F.count(F.lit(1)).cast("long").alias("runs"),
    )


def incremental_ingest(spark: SparkSession, tables_dir: str, landing_dir: str, warehouse_root: str,
                       checkpoint: str, files_per_batch: int | None = None, today=None) -> DataFrame:
    """Streams the landing folder into a warehouse seeded from ``tables_dir``;
    returns the stream's totals."""
    wh = Warehouse(spark, root=warehouse_root, seed=tables_dir)
    run_stream(spark, wh, landing_dir, checkpoint, files_per_batch, today)
    return stream_totals(wh, checkpoint)
