"""A persistent audit trail of export policy decisions, loaded incrementally by upload date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import with_columns, literal
from logwarden.operators import policy
from logwarden.operators.features import with_earliest_flag
from logwarden.operators.skew import Lookup
from logwarden.operators.standardise import standardise_log
from logwarden.plans.audit_data import AuditData
from logwarden.plans.enforcement import DEFAULT_CLOCK
from logwarden.plans.frozen import FrozenHistory, Scorer
from logwarden.sources.inputs import Source
from logwarden.sources.nights import overwrite_night_partitions
from logwarden.sources.records import get_accepted_records
from logwarden.sources.store import Store, materialise, scratch_scope
from logwarden.sources.uploads import parse_uploads

_RECORD_KEY = ("file_id", "record_no")


@dataclass(frozen=True)
class AuditTrailRun:
    """The inclusive date range that a run processes and the evaluation timestamp it records."""

    first_night: date = date.min
    last_night: date = date.max
    clock: datetime = DEFAULT_CLOCK


# Process the dates before May, then all later dates, then reprocess the second half of April.
DEFAULT_RUNS = (
    AuditTrailRun(last_night=date(2026, 4, 30), clock=datetime(2026, 5, 1)),
    AuditTrailRun(first_night=date(2026, 5, 1), clock=datetime(2026, 6, 14)),
    AuditTrailRun(date(2026, 4, 16), date(2026, 4, 30), clock=datetime(2026, 6, 15)),
)


def extend_dlp_trail(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    history: str | None = None,
    run: AuditTrailRun = AuditTrailRun(),
) -> DataFrame:
    """Apply or reapply the policy to the uploads in a date range and return the full audit trail."""
    return dlp_trail_by_night(spark, source, output, history, runs=[run])


def dlp_trail_by_night(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    history: str | None = None,
    *,
    runs: Sequence[AuditTrailRun] = DEFAULT_RUNS,
) -> DataFrame:
    """Apply ``runs`` to the ``audit_trail`` table in order and return the full audit trail.

    The table is partitioned by ``night``, the upload arrival date. Each night is scored against
    ``history`` as a separate batch, as in ``score_new_batch``, and written with all scored columns.
    A run overwrites only the partitions in its range that have events; the files of all other
    partitions are left untouched.
    """
    if not runs:
        raise ValueError("A trail needs at least one run")
    data = AuditData(spark, source)
    path = Store(spark, output).path("audit_trail")
    score = FrozenHistory(
        None if history else data, Store(spark, history)
    ).forest_scorer()
    files = with_columns(data.read("landing_files"), night="date(arrived_at)")
    for run in runs:
        date_condition = (
            f"night BETWEEN {literal(run.first_night)} AND {literal(run.last_night)}"
        )
        with scratch_scope(spark):
            scored = _score_each_night(files.filter(date_condition), score)
            trail = overwrite_night_partitions(
                policy.audit_entries(scored, run.clock), path
            )
    timestamp, user_id, is_export, *decision_columns = policy.AUDIT_COLUMNS
    event_columns = (
        *_RECORD_KEY,
        "night",
        timestamp,
        user_id,
        is_export,
        "is_first_time_resource",
    )
    return trail.select(*event_columns, *decision_columns, "dlp_evaluated_at")


def _score_each_night(files: DataFrame, score: Scorer) -> DataFrame:
    events = standardise_log(get_accepted_records(parse_uploads(files, "log")))
    events = materialise(
        Lookup(files.select("file_id", "night"), ["file_id"]).attach(events)
    )
    events_with_flag = with_earliest_flag(events, _RECORD_KEY, by=["night"])
    return score(events_with_flag, may_be_first="is_earliest").drop("is_earliest")
