"""A load test that measures this cluster's detection throughput for a log of a given size."""

from operator import call

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators.baselines import (
    SCORING_BASELINE_COLUMNS,
    build_role_baselines,
    build_user_baselines,
)
from logwarden.operators.features import FEATURES, BaselineLookup, build_log_features
from logwarden.operators.forest import IsolationForest
from logwarden.operators.scale_up import replicate_directory, replicate_log
from logwarden.plans.audit_data import AuditData
from logwarden.plans.timing import Stopwatch
from logwarden.sources.inputs import Source
from logwarden.sources.store import Store, map_concurrently


def measure_capacity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    events: int = 1_000_000,
) -> DataFrame:
    """Scale the inputs up to ``events`` and write the seconds per stage to ``stage_timings``."""
    source_data = AuditData(spark, source)
    temp_store = Store(spark)
    stopwatch = Stopwatch()
    with stopwatch.stage("generation"):
        temp_store.write_all(
            {
                "access_log": lambda: replicate_log(
                    source_data.read("access_log"), events
                ),
                "user_profiles": lambda: replicate_directory(
                    source_data.read("user_profiles")
                ),
                "dept_resources": lambda: source_data.dept_resources,
            }
        )
    scaled_data = AuditData(spark, temp_store.folder)
    with stopwatch.stage("baselines"):
        account_baselines = temp_store.write(
            "user_baselines",
            build_user_baselines(scaled_data.log, scaled_data.profiles),
        )
        role_baselines = temp_store.write(
            "role_baselines", build_role_baselines(account_baselines)
        )
    with stopwatch.stage("features"):
        lookup_builders = (
            lambda: scaled_data.firsts,
            lambda: BaselineLookup(
                account_baselines.select(*SCORING_BASELINE_COLUMNS), role_baselines
            ),
        )
        enriched_df = build_log_features(
            scaled_data.log,
            *map_concurrently(spark, call, lookup_builders),
            scaled_data.systems,
        )
        features = temp_store.write(
            "features", enriched_df.select("event_id", *FEATURES)
        )
    with stopwatch.stage("training"):
        forest = IsolationForest.train(features, temp_store)
    with stopwatch.stage("scoring"):
        scores = temp_store.write(
            "scores", forest.score(features).select("event_id", "anomaly_score")
        )
    return Store(spark, output).write(
        "stage_timings", stopwatch.as_table(spark, scores.count())
    )
