"""Replay scheduled runs against an event table, to backfill missed runs or measure the data an update policy misses."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.sources.filesystem import FileSystem
from tillwise.sources.warehouse import WriteStep, Table

Cutoffs = Sequence[datetime | None]

# Default replay schedule: two runs an hour apart, then one with no cutoff.
DEFAULT_CUTOFFS: Cutoffs = (
    datetime(2025, 6, 18, 18, 30, tzinfo=UTC),
    datetime(2025, 6, 18, 19, 30, tzinfo=UTC),
    None,
)


def filter_received_before(events: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the events received before ``cutoff``, or all events if it is None."""
    return events if cutoff is None else events.where(col("received_at") < cutoff)


class Run(NamedTuple):
    """A single job run. ``step.number`` is the job's 1-based run number across all invocations."""

    step: WriteStep
    cutoff: datetime | None

    def sees(self, events: DataFrame) -> DataFrame:
        return filter_received_before(events, self.cutoff)


def iter_scheduled_runs(
    table: Table,
    job: str,
    cutoffs: Cutoffs,
    run_id: str | None = None,
    full_refresh: bool = False,
) -> Iterator[Run]:
    """Yield one run per cutoff for a job whose final write is to ``table``. A retry reuses its original step.

    A run is identified by its cutoff and the optional ``run_id``. A run with neither is always new, unless it resumes
    an interrupted run that also had neither. A full refresh is always a new run and executes once, at the last cutoff.
    """
    for cutoff in cutoffs[-1:] if full_refresh else cutoffs:
        if full_refresh:
            run_key = uuid4().hex
        elif cutoff or run_id:
            run_key = f"{run_id} before {cutoff and cutoff.timestamp()}"
        else:
            run_key = f"the run after {table.last_step(job).number}"
        yield Run(
            WriteStep(job, _get_or_register_run_number(table, job, run_key)), cutoff
        )


def _get_or_register_run_number(table: Table, job: str, run_key: str) -> int:
    """Return the run number from the job's registry (one empty marker file per run), registering the run if new."""
    fs = FileSystem(table.spark, table.path)
    registry_dir = f"{table.path}/_runs/{job}"
    run_numbers = (
        dict(name.split("-") for name in fs.names(registry_dir))
        if fs.exists(registry_dir)
        else {}
    )
    if (digest := sha256(run_key.encode()).hexdigest()[:24]) not in run_numbers:
        run_numbers[digest] = len(run_numbers) + 1
        fs.write_text(f"{registry_dir}/{digest}-{run_numbers[digest]}", "")
    return int(run_numbers[digest])
