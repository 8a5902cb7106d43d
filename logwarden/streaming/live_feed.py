"""Streaming jobs on the JSON feed: ingestion, features, scoring, alerts and the export policy.

Live events are evaluated against a history snapshot frozen before the stream starts. Events are
independent of each other, so ordering and batch boundaries do not affect the results. The
``history`` folder holds published nightly snapshots or the output of a nightly run, and defaults
to a job-specific folder. ``stream_nightly_handover`` switches between runs at a set cutover time.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone
from functools import cache, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import with_columns, literal
from logwarden.operators import policy
from logwarden.operators.features import FEATURE_CONTEXT, FEATURES
from logwarden.operators.narratives import with_recommendation
from logwarden.operators.standardise import standardise_log
from logwarden.plans.audit_data import AuditData
from logwarden.plans.detection import NEW_EVENT_METRICS
from logwarden.plans.frozen import FrozenHistory, Scorer
from logwarden.plans.nightly import open_completed_run, nightly_audit_run
from logwarden.sources.feed import parse_messages
from logwarden.sources.inputs import Source, as_inputs
from logwarden.sources.records import get_accepted_records, get_rejected_records
from logwarden.sources.store import Store, map_concurrently, tidy_scope
from logwarden.streaming.runner import Pace, StreamJob

ALERT_CONDITION = "severity IN ('CRITICAL', 'HIGH')"
DEFAULT_CUTOVER = datetime(2026, 5, 16)

_RECORD_KEY = ("message_id", "record_no")


def stream_ingest_feed(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Continuously parse, validate and standardise the feed into the ``events`` table."""
    job = StreamJob(spark, "ingest_feed", output, pace)
    events = job.append_table("events")
    _run_on_new_events(job, source, events.append)
    return events.read()


def stream_feed_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    history: str | None = None,
) -> DataFrame:
    """Compute live event features from the stored baselines and append them to ``features``."""
    job = StreamJob(spark, "feed_features", output, pace)
    frozen_history = _load_frozen_history(job, source, history)
    features = job.append_table("features")
    _run_on_new_events(
        job,
        source,
        lambda batch_id, batch_df: features.append(
            batch_id, frozen_history.features(batch_df)
        ),
    )
    return features.read().select(*_RECORD_KEY, *FEATURE_CONTEXT, *FEATURES)


def stream_score_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    history: str | None = None,
    summaries: str | None = None,
) -> DataFrame:
    """Score live events with the saved forest model and append them to ``scores``.

    CRITICAL and HIGH events are also appended to ``alerts``. ``summaries`` points to an output of
    ``merged_score_ranks``, which is used to estimate the ranks.
    """
    job = StreamJob(spark, "score_feed", output, pace)
    scores = _score_and_alert(
        job, source, _load_frozen_history(job, source, history).forest_scorer(summaries)
    )
    metric_columns = (
        "boost",
        "is_routine",
        "anomaly_score",
        "percentile",
        "risk_score",
        "severity",
    )
    return scores.select(*_RECORD_KEY, "timestamp", "user_id", *metric_columns)


def stream_nightly_handover(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    first_run: str | None = None,
    second_run: str | None = None,
    changeover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Score the feed with one nightly run before ``changeover`` and with the next from then on.

    Messages are routed by ``received_at``. The second run is loaded for scoring only when a message
    needs it; if it is still incomplete, the stream stops before writing that batch and resumes
    there on restart. Any run not supplied is built up front: the first from the access log, the
    second from the log plus the feed up to the cutover.
    """
    job = StreamJob(spark, "nightly_handover", output, pace)

    def get_or_create_run(run_no: int) -> str:
        if provided_path := (first_run, second_run)[run_no - 1]:
            return provided_path
        run_path = job.store.path(f"run_{run_no}")
        history_source = (
            source if run_no == 1 else _with_feed_in_log(job, source, changeover)
        )
        nightly_audit_run(spark, history_source, run_path)
        return run_path

    # Build the runs sequentially, so at most one run's intermediate files are on disk at a time.
    run_paths = {run_no: get_or_create_run(run_no) for run_no in (1, 2)}
    has_history = (
        not open_completed_run(spark, run_paths[1])
        .read("anomaly_score_counts")
        .isEmpty()
    )

    @cache
    def get_scorer(run_no: int) -> Scorer:
        return FrozenHistory(
            None, open_completed_run(spark, run_paths[run_no])
        ).forest_scorer()

    def score_batch(batch_df: DataFrame) -> DataFrame:
        run_no_expr = f"if(received_at < {literal(changeover)}, 1, 2)"
        events = with_columns(
            batch_df if has_history else batch_df.limit(0), run_no=run_no_expr
        )
        required_runs = [
            run_no for (run_no,) in events.select("run_no").distinct().collect()
        ] or [1]
        scored_dfs = (
            get_scorer(run_no)(events.filter(f"run_no = {run_no}"))
            for run_no in required_runs
        )
        return reduce(DataFrame.unionByName, scored_dfs)

    scores = _score_and_alert(job, source, score_batch)
    return scores.select(
        *_RECORD_KEY, "run_no", "timestamp", "user_id", *NEW_EVENT_METRICS
    )


def stream_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    history: str | None = None,
) -> DataFrame:
    """Append live events with a CRITICAL or HIGH deviation score to ``alerts``."""
    job = StreamJob(spark, "deviation_alerts", output, pace)
    score = _load_frozen_history(job, source, history).deviation_scorer()
    alerts = job.append_table("alerts")
    event_columns = (*_RECORD_KEY, "timestamp", "user_id", "resource")

    def write_alerts(batch_id: int, batch_df: DataFrame) -> None:
        severe_events = score(batch_df).filter(ALERT_CONDITION)
        new_alerts = severe_events.select(
            *event_columns, "raw_score", "percentile", "risk_score", "severity"
        )
        alerts.append(batch_id, with_recommendation(new_alerts))

    _run_on_new_events(job, source, write_alerts)
    return alerts.read()


def stream_dlp_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    history: str | None = None,
) -> DataFrame:
    """Apply the export policy to live events, writing to ``audit_log`` and ``review_queue``."""
    job = StreamJob(spark, "dlp_audit", output, pace)
    score = _load_frozen_history(job, source, history).forest_scorer()
    audit_log = job.append_table("audit_log")
    review_queue = job.append_table("review_queue")

    def apply_policy(batch_id: int, batch_df: DataFrame) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        stored_entries = audit_log.append(
            batch_id, policy.audit_entries(score(batch_df), now)
        )
        review_queue.append(
            batch_id, stored_entries.filter("dlp_action = 'QUARANTINE'")
        )

    _run_on_new_events(job, source, apply_policy)
    return audit_log.read().select(*_RECORD_KEY, *policy.AUDIT_COLUMNS)


def _load_frozen_history(
    job: StreamJob, source: Source, folder: str | None
) -> FrozenHistory:
    store = Store(job.spark, folder or job.store.path("history"))
    return FrozenHistory(AuditData(job.spark, source), store)


def _score_and_alert(job: StreamJob, source: Source, score: Scorer) -> DataFrame:
    scores = job.append_table("scores")
    alerts = job.append_table("alerts")

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        stored_scores = scores.append(batch_id, score(batch_df))
        alerts.append(
            batch_id, with_recommendation(stored_scores.filter(ALERT_CONDITION))
        )

    _run_on_new_events(job, source, write_batch)
    return scores.read()


def _with_feed_in_log(job: StreamJob, source: Source, cutoff: datetime) -> Source:
    """Return the source with feed events received before ``cutoff`` appended to its access log.

    Events are numbered in that order: log events first, then feed events.
    """
    if not job.store.has("extended_log"):
        audit_data = AuditData(job.spark, source)
        cutoff_condition = f"received_at < {literal(cutoff)}"
        with tidy_scope(job.spark):
            job.store.write(
                "extended_log", audit_data.log_followed_by_feed(cutoff_condition)
            )
    return replace(as_inputs(source), access_log=job.store.path("extended_log"))


def _run_on_new_events(
    job: StreamJob, source: Source, batch_handler: Callable[[int, DataFrame], object]
) -> None:
    """Deduplicate redelivered messages and pass their standardised events to ``batch_handler``.

    The ``records`` table stores every element received, with the reason and text of rejected ones.
    """
    records = job.append_table("records")
    quarantine = job.append_table("quarantine")

    def process_batch(batch_id: int, messages: DataFrame) -> None:
        stored_records = records.append(batch_id, parse_messages(messages))
        tasks = (
            lambda: quarantine.append(
                batch_id, get_rejected_records(stored_records, "api", "message_id")
            ),
            lambda: batch_handler(
                batch_id, standardise_log(get_accepted_records(stored_records))
            ),
        )
        map_concurrently(job.spark, call, tasks)

    job.run(job.read_messages(source), process_batch, records.has)
