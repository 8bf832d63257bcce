"""The run ledger: one logical row per ingest run.

Runs are recorded as events appended to ``pipeline_runs``: a RUNNING event
when the run opens and a final event (SUCCESS, PARTIAL or FAILED, with its
counters) when it closes. The logical ledger keeps, per run, the newest
event's state and the first event's start time, so a run that never closed
stays RUNNING with null counters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.sources.warehouse import Warehouse

ID_MARKS = {"fact_prices": ("fact_version", "last_price_id"), "error_log": ("error_version", "last_error_id")}
_NOTES = {"recorded_at", *[c for pair in ID_MARKS.values() for c in pair]}
LEDGER_COLUMNS = [f.name for f in schemas.PIPELINE_RUNS.fields if f.name not in _NOTES]
_STATE = [c for c in LEDGER_COLUMNS if c not in ("run_id", "run_timestamp")]


def ledger_view(events: DataFrame) -> DataFrame:
    """Latest state of each run, keeping its start time.

    Events without ``recorded_at`` (rows of an exported ledger) sort before
    recorded ones, so a later event always wins.
    """
    newest = F.max(F.struct("recorded_at", *_STATE)).alias("e")
    return (events.groupBy("run_id")
            .agg(F.min("run_timestamp").alias("run_timestamp"), newest)
            .select("run_id", "run_timestamp", *[F.col(f"e.{c}").alias(c) for c in _STATE]))


def ledger_state(wh: Warehouse) -> tuple[int, dict[str, tuple[int, int]]]:
    """The next free run id, and per table the last version that a run has noted with the largest row id up to it.

    Tables without a note are missing.
    """
    notes = [F.max(F.when(F.col(top).isNotNull(), F.struct(version, top))).alias(name) for name, (version, top) in ID_MARKS.items()]
    state = wh.table("pipeline_runs").agg(F.max("run_id").alias("run_id"), *notes).first()
    return int(state["run_id"] or 0) + 1, {name: tuple(state[name]) for name in ID_MARKS if state[name]}


def next_run_id(wh: Warehouse) -> int:
    """One above the largest run id in the ledger (1 for an empty ledger)."""
    return ledger_state(wh)[0]


def _event(wh: Warehouse, row: dict) -> DataFrame:
    values = {c: row.get(c) for c in schemas.PIPELINE_RUNS.fieldNames()}
    return wh.spark.createDataFrame([tuple(values.values())], schemas.PIPELINE_RUNS)


def open_run(wh: Warehouse, run_id: int, started: dt.datetime) -> None:
    """Appends the RUNNING event of a run."""
    wh.append("pipeline_runs", _event(wh, {"run_id": run_id, "run_timestamp": started,
                                           "status": "RUNNING", "recorded_at": started}))


def close_run(wh: Warehouse, run_id: int, started: dt.datetime, finished: dt.datetime, *,
              tickers_fetched: int, rows_fetched: int, rows_inserted: int, rows_rejected: int,
              duration_seconds: float, status: str, error_message: str | None = None,
              marks: dict[str, tuple[int, int]] | None = None) -> None:
    """Appends the final event of a run with its counters, its status and the row ids used so far."""
    wh.append("pipeline_runs", _event(wh, {
        "run_id": run_id, "run_timestamp": started, "tickers_fetched": tickers_fetched,
        "rows_fetched": rows_fetched, "rows_inserted": rows_inserted, "rows_rejected": rows_rejected,
        "duration_seconds": duration_seconds, "status": status, "error_message": error_message,
        "recorded_at": max(finished, started + dt.timedelta(microseconds=1)),
    } | {c: v for name, mark in (marks or {}).items() for c, v in zip(ID_MARKS[name], mark)}))
