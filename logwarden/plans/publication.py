"""Jobs that publish each night's profiles, baselines and model as one versioned snapshot.

Any job that takes a ``history`` can be given the output folder to score against the latest complete
snapshot, or one of its ``night=N`` subfolders to use that specific snapshot.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import literal, alias_expressions
from logwarden.operators.baselines import build_user_baselines
from logwarden.operators.detector import save_distribution, score_vectors
from logwarden.operators.features import accessed_resources
from logwarden.operators.forest import IsolationForest
from logwarden.operators.profiles import DEFAULT_AS_OF
from logwarden.operators.risk import with_deviation_score
from logwarden.operators.skew import Lookup
from logwarden.plans.audit_data import AuditData, UpdatedAuditData
from logwarden.plans.frozen import stored_accesses
from logwarden.plans.nightly import (
    PROFILES_STAGE,
    ROLE_BASELINES_STAGE,
    Stage,
    run_stages,
    store_baselines,
)
from logwarden.sources.inputs import Source
from logwarden.sources.nights import Night, SnapshotStore
from logwarden.sources.store import Store

_SERVED_BASELINE_COLUMNS = (
    "department",
    "privilege_level",
    "stale_account",
    "total_events",
    "n_unique_resources",
    "pct_offhours",
    "pct_export",
    "pct_failure",
    "mean_sensitivity",
    "last_seen",
    "role_pct_export",
)


def _store_user_baselines(data: AuditData, store: Store) -> None:
    store_baselines(
        build_user_baselines(data.log, store.read("standard_profiles")), store
    )


def _store_forest(data: AuditData, store: Store) -> None:
    data.train_forest(store).save_settings(store)


def _store_systems(data: AuditData, store: Store) -> None:
    stored_accesses(store).write(accessed_resources(data.firsts.pairs))
    store.write("expected_systems", data.dept_resources)


def _store_distributions(data: AuditData, store: Store) -> None:
    vectors = score_vectors(data.features, IsolationForest.load(store))
    save_distribution(vectors, store)
    by_raw_score = with_deviation_score(vectors).groupBy("raw_score")
    store.write(
        "raw_score_counts", by_raw_score.agg(*alias_expressions(events="sum(load)"))
    )


# Stages that build the tables needed for scoring. Unlike the nightly run, they write no event-level tables.
SNAPSHOT_STAGES = (
    PROFILES_STAGE,
    Stage(
        "user_baselines",
        ("user_baselines", "accounts"),
        ("standard_profiles",),
        _store_user_baselines,
    ),
    ROLE_BASELINES_STAGE,
    Stage(
        "forest",
        ("forest_nodes", "forest_settings"),
        ("user_baselines",),
        _store_forest,
    ),
    Stage(
        "systems",
        ("known_accesses", "expected_systems"),
        ("forest_nodes",),
        _store_systems,
    ),
    Stage(
        "score_distributions",
        ("anomaly_score_counts", "raw_score_counts"),
        ("forest_nodes",),
        _store_distributions,
    ),
)


def publish_night(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    night_no: int = 1,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the source's history as a nightly snapshot and return its baselines.

    An interrupted build is resumed, or restarted if its inputs have changed. A snapshot that is
    already published is left unchanged.
    """
    snapshots = SnapshotStore(Store(spark, output))
    build_snapshot(AuditData(spark, source, as_of), snapshots, night_no)
    return read_served_baselines(snapshots.serve(night_no))


def publish_nightly_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the log as snapshot 1, then add the feed and profile updates as snapshot 2.

    Returns the baselines served to readers at three points: with snapshot 2 ``interrupted`` after
    its user baselines, once it is ``finished``, and when the ``earlier`` snapshot is then requested.
    """
    snapshots = SnapshotStore(Store(spark, output))
    updated_data = UpdatedAuditData(spark, source, as_of)
    build_snapshot(AuditData(spark, source, as_of), snapshots, 1)
    build_snapshot(
        updated_data, snapshots, 2, parts=(PROFILES_STAGE.name, "user_baselines")
    )
    served_baselines = {"interrupted": read_served_baselines(snapshots.serve())}
    build_snapshot(updated_data, snapshots, 2)
    served_baselines["finished"] = read_served_baselines(snapshots.serve())
    served_baselines["earlier"] = read_served_baselines(snapshots.serve(1))
    labelled = (
        df.select(*alias_expressions(reading=literal(name)), "*")
        for name, df in served_baselines.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def build_snapshot(
    data: AuditData, snapshots: SnapshotStore, number: int, parts: tuple[str, ...] = ()
) -> None:
    """Run a snapshot's incomplete stages, or only those in ``parts``, and publish it once complete."""
    if number in snapshots.numbers():
        return
    if run_stages(SNAPSHOT_STAGES, data, snapshots.draft(number), parts) == list(
        SNAPSHOT_STAGES
    ):
        snapshots.publish(number)


def read_served_baselines(night: Night) -> DataFrame:
    """Return each account's baseline with its role baseline and the snapshot's total event count."""
    read = night.store.read
    event_count = (
        read("anomaly_score_counts").selectExpr("coalesce(sum(events), 0)").first()[0]
    )
    role_lookup = Lookup(read("role_baselines"), ["privilege_level"])
    metadata_columns = alias_expressions(
        night_no=str(night.number), history_events=f"{event_count}L"
    )
    return role_lookup.attach(read("user_baselines")).select(
        "user_id", *metadata_columns, *_SERVED_BASELINE_COLUMNS
    )
