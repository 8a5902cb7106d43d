"""The nightly pipeline: ten stages from raw inputs to the audit log, each reading upstream output.

Once a stage has written all its tables, it marks each of them with a fingerprint of the inputs and
the as-of date; see ``logwarden.sources.run_marks``.

The output folder also serves as a complete history for the streaming jobs and ``score_new_batch``.
They reject it while another run is overwriting it. ``logwarden.plans.publication`` instead writes a
separate snapshot per night, so the previous snapshot is served until the next is complete.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import literal, alias_expressions
from logwarden.operators.baselines import build_role_baselines, build_user_baselines
from logwarden.operators.detector import detect
from logwarden.operators.features import (
    FirstAccesses,
    BaselineLookup,
    accessed_resources,
    all_accounts,
    build_log_features,
)
from logwarden.operators.forest import IsolationForest
from logwarden.operators.percentiles import score_counts
from logwarden.operators.profiles import DEFAULT_AS_OF
from logwarden.operators.risk import with_deviation_score
from logwarden.plans.alerting import store_incidents
from logwarden.plans.audit_data import AuditData
from logwarden.plans.enforcement import store_audit_log
from logwarden.plans.frozen import stored_accesses, stored_accounts
from logwarden.plans.quality import store_evaluation
from logwarden.sources.inputs import Source
from logwarden.sources.nights import resolve_serving_store
from logwarden.sources.run_marks import RunMarks, whole_run
from logwarden.sources.store import Store, map_concurrently, tidy_scope


class Stage(NamedTuple):
    """A pipeline stage. ``size`` is the SQL aggregate reported for the first of its ``tables``."""

    name: str
    tables: tuple[str, ...]
    needs: tuple[str, ...]
    run: Callable[[AuditData, Store], object]
    size: str = "count(*)"


def _ingest_log(data: AuditData, store: Store) -> None:
    store.write_by_month("standard_log", data.log)


def _ingest_profiles(data: AuditData, store: Store) -> None:
    store.write("standard_profiles", data.profiles)


def _build_user_baselines(_: AuditData, store: Store) -> None:
    log = store.read("standard_log")
    profiles = store.read("standard_profiles")
    store_baselines(build_user_baselines(log, profiles), store)


def store_baselines(baselines: DataFrame, store: Store) -> None:
    """Write ``user_baselines``, then combine it with the stored profiles into ``accounts`` for scoring."""
    baselines = store.write("user_baselines", baselines)
    stored_accounts(store).write(
        all_accounts(baselines, store.read("standard_profiles"))
    )


def _build_role_baselines(_: AuditData, store: Store) -> None:
    store.write("role_baselines", build_role_baselines(store.read("user_baselines")))


def _derive_features(data: AuditData, store: Store) -> None:
    baseline_lookup = BaselineLookup(
        store.read("user_baselines"), store.read("role_baselines")
    )
    log = store.read("standard_log")
    first_accesses = FirstAccesses(log)
    features = store.write(
        "features",
        build_log_features(log, first_accesses, baseline_lookup, data.systems),
    )
    stored_accesses(store).write(accessed_resources(first_accesses.pairs))
    store.write_all(
        {
            "expected_systems": lambda: data.dept_resources,
            "raw_score_counts": lambda: score_counts(
                with_deviation_score(features), "raw_score"
            ),
        }
    )


def _train_forest(_: AuditData, store: Store) -> None:
    IsolationForest.train(store.read("features"), store).save_settings(store)


def _score_events(_: AuditData, store: Store) -> None:
    store.write(
        "scored_events",
        detect(store.read("features"), IsolationForest.load(store), store),
    )


def _evaluate(_: AuditData, store: Store) -> None:
    store_evaluation(store.read("scored_events"), store)


def _report_incidents(_: AuditData, store: Store) -> None:
    store_incidents(store.read("scored_events"), store)


def _apply_policy(data: AuditData, store: Store) -> None:
    store_audit_log(
        store.read("scored_events"), store, datetime.combine(data.as_of, time.min)
    )


PROFILES_STAGE = Stage(
    "ingest_user_profiles", ("standard_profiles",), (), _ingest_profiles
)
ROLE_BASELINES_STAGE = Stage(
    "role_baselines", ("role_baselines",), ("user_baselines",), _build_role_baselines
)

STAGES = (
    Stage("ingest_access_log", ("standard_log",), (), _ingest_log),
    PROFILES_STAGE,
    Stage(
        "user_baselines",
        ("user_baselines", "accounts"),
        ("standard_log", "standard_profiles"),
        _build_user_baselines,
    ),
    ROLE_BASELINES_STAGE,
    Stage(
        "event_features",
        ("features", "known_accesses", "expected_systems", "raw_score_counts"),
        ("standard_log", "user_baselines", "role_baselines"),
        _derive_features,
    ),
    Stage(
        "train_isolation_forest",
        ("forest_nodes", "forest_settings"),
        ("features",),
        _train_forest,
        size="count_if(node_id = 0)",
    ),
    Stage(
        "score_events",
        ("scored_events", "anomaly_score_counts"),
        ("features", "forest_nodes"),
        _score_events,
    ),
    Stage(
        "evaluate_detector",
        (
            "evaluated_events",
            "detection_metrics",
            "threshold_sweep",
            "severity_precision",
        ),
        ("scored_events",),
        _evaluate,
    ),
    Stage(
        "incident_report",
        ("incidents", "incident_report.csv", "incident_prompts.csv"),
        ("scored_events",),
        _report_incidents,
    ),
    Stage(
        "dlp_audit_log",
        ("audit_log", "decisions_by_action", "decisions_by_rule", "riskiest_blocked"),
        ("scored_events",),
        _apply_policy,
    ),
)


def nightly_audit_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    stages: tuple[str, ...] = (),
) -> DataFrame:
    """Run all incomplete stages and report the output size of each completed stage.

    If ``stages`` is given, only those run, even if already complete, using the stored output of
    upstream stages. Scratch tables and shuffle files are cleaned up when the run ends.
    """
    store = Store(spark, output)
    with tidy_scope(spark):
        completed_stages = run_stages(
            STAGES, AuditData(spark, source, as_of), store, stages
        )

    def build_report_row(stage: Stage) -> DataFrame:
        stage_no = str(STAGES.index(stage) + 1)
        report_columns = alias_expressions(
            stage=literal(stage.name), stage_no=stage_no, stored_rows=stage.size
        )
        return store.read(stage.tables[0]).select(*report_columns)

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, build_report_row, completed_stages),
    )


def run_stages(
    stages: Sequence[Stage],
    data: AuditData,
    store: Store,
    selected_names: Sequence[str] = (),
) -> list[Stage]:
    """Run the incomplete stages, or only ``selected_names``, and return all completed stages."""
    if unknown_names := set(selected_names) - {stage.name for stage in stages}:
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown_names))}")
    data.validate()
    markers = RunMarks(store, data.fingerprint)

    def run_if_needed(stage: Stage) -> None:
        should_run = (
            stage.name in selected_names
            if selected_names
            else not markers.on_all(stage.tables)
        )
        if not should_run:
            return
        if not markers.on_all(stage.needs):
            raise RuntimeError(
                f"Stage {stage.name} needs finished {', '.join(stage.needs)}"
            )
        stage.run(data, store)
        markers.put_on(stage.tables)

    # Adjacent stages with the same dependencies are independent, so they can run concurrently.
    for _, independent_stages in groupby(stages, key=lambda stage: stage.needs):
        map_concurrently(data.spark, run_if_needed, independent_stages)
    return [stage for stage in stages if markers.on_all(stage.tables)]


def open_completed_run(spark: SparkSession, folder: str) -> Store:
    """Open a published snapshot, or nightly output whose tables were all completed by one run."""
    store = Store(spark, folder)
    if (serving_store := resolve_serving_store(store)) is not store:
        return serving_store
    whole_run(store, [table for stage in STAGES for table in stage.tables])
    return store
