"""Walk-forward backtest of the detector's out-of-sample performance with monthly retraining.

Months are indexed from 0, and model ``m`` is trained on all months before ``m``. Only deviations
depend on the model, so the log is reduced once to event counts by type, account and month, plus a
small set of candidate events for the training samples. Each model then scores distinct feature
vectors. Models are processed in bounded batches, with ``model`` as an additional key.
For shuffling and storage, features are packed into two integers, ``kind`` and ``deviations``.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from logwarden.functions.numeric import flag
from logwarden.functions.sql import (
    with_columns,
    literals,
    alias_expressions,
    add_codegen_barrier,
)
from logwarden.operators.baselines import (
    build_role_baselines,
    aggregate_event_totals,
    baselines_from_totals,
    with_profiles,
)
from logwarden.operators.evaluation import metric_exprs, with_label
from logwarden.operators.features import (
    DEVIATIONS,
    FEATURES,
    BaselineLookup,
    with_deviations,
)
from logwarden.operators.forest import (
    ForestSettings,
    IsolationForest,
    sample_candidates,
)
from logwarden.operators.percentiles import rank_against_distribution
from logwarden.operators.risk import with_boost, with_risk
from logwarden.operators.standardise import pack_labels, unpack_labels
from logwarden.sources.store import Store, map_concurrently, materialise

# Number of forests per broadcast. Each forest is about 2 MB.
MODEL_BATCH_SIZE = 16

_FIXED_FEATURES = tuple(name for name in FEATURES if name not in DEVIATIONS)

# Each fixed feature is a single digit. Each deviation is below 5 and has four decimal places.
_DEVIATION_STEPS = 50_000
_ENCODE_KIND_EXPR = " + ".join(
    f"{name} * {10**i}L" for i, name in enumerate(_FIXED_FEATURES)
)
_DECODE_KIND_EXPRS = {
    name: f"int(kind DIV {10**i} % 10)" for i, name in enumerate(_FIXED_FEATURES)
}
_PACKED_DEVIATIONS = " + ".join(
    f"bigint(rint({name} * 10000)) * {_DEVIATION_STEPS**i}"
    for i, name in enumerate(DEVIATIONS)
)
_UNPACKED_DEVIATIONS = {
    name: f"deviations DIV {_DEVIATION_STEPS**i} % {_DEVIATION_STEPS} / 10000"
    for i, name in enumerate(DEVIATIONS)
}

_MONTHLY_ACCESS_KEYS = ("user_id", "resource", "month_no")
_RULE_LABELS = ("action", "time_classification")
_EVALUATION_INPUTS = ("boost", "is_routine", "y_true_pseudo")


class _AggregatedLog(NamedTuple):
    """``kinds`` counts events by type; ``is_new`` flags an account-resource pair's first month."""

    totals: DataFrame
    candidates: DataFrame
    kinds: DataFrame


def backtest_by_month(
    log: DataFrame,
    profiles: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """For each month after the first, evaluate a detector trained on all preceding months.

    ``add_features`` derives event features in the context of the full log.
    """
    dated_events = log.filter("timestamp IS NOT NULL")
    monthly_counts = dict(sorted(dated_events.groupBy("year_month").count().collect()))
    months = f"cast(array({literals(monthly_counts)}) AS array<string>)"
    dated_events = with_columns(
        dated_events, month_no=f"int(array_position({months}, year_month)) - 1"
    )
    training_sizes = list(accumulate(monthly_counts.values(), initial=0))
    aggregated_log = _aggregate_log(
        dated_events, add_features, training_sizes, settings
    )

    model_ids = range(1, max(len(monthly_counts), 2))
    batches = (
        model_ids[start : start + MODEL_BATCH_SIZE]
        for start in range(0, len(model_ids), MODEL_BATCH_SIZE)
    )
    scored_batches = (
        _score_months(aggregated_log, batch, training_sizes, profiles, settings)
        for batch in batches
    )
    metrics = reduce(DataFrame.unionByName, scored_batches).groupBy("model")
    metrics = metrics.agg(
        *alias_expressions(
            year_month=f"{months}[model]",
            training_events=f"bigint(array({literals(training_sizes)})[model])",
            events="sum(count)",
            labelled="sum(count * y_true_pseudo)",
            flagged="sum(count * is_anomaly)",
            tp="sum(count * is_anomaly * y_true_pseudo)",
        )
    )
    return with_columns(metrics, **metric_exprs("tp", "flagged", "labelled")).drop(
        "model", "f1_score"
    )


def _aggregate_log(
    dated_events: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    training_sizes: Sequence[int],
    settings: ForestSettings,
) -> _AggregatedLog:
    min_training_size = f"array({literals(training_sizes)})[month_no + 1]"
    candidates = add_features(
        sample_candidates(dated_events, min_training_size, settings)
    )
    events = add_features(dated_events).select(
        *_MONTHLY_ACCESS_KEYS, *_RULE_LABELS, *alias_expressions(kind=_ENCODE_KIND_EXPR)
    )
    events = pack_labels(events)
    tables = (
        aggregate_event_totals(dated_events, "user_id", "month_no"),
        candidates.select("event_id", "user_id", "month_no", *_FIXED_FEATURES),
        events.groupBy(*events.columns).count(),
    )
    totals, candidates, event_counts = map_concurrently(
        dated_events.sparkSession, materialise, tables
    )

    # An account-resource pair counts as new for the whole month of its first access. Each pair has
    # few event types per month, so the window partitions are small.
    in_first_month = f"max({_DECODE_KIND_EXPRS['is_first_time_resource']}) OVER (PARTITION BY {', '.join(_MONTHLY_ACCESS_KEYS)})"
    is_new = flag(f"{in_first_month} = 1 OR user_id IS NULL OR resource IS NULL")
    flagged_counts = with_columns(event_counts, is_new=is_new).drop("resource")
    return _AggregatedLog(
        totals,
        candidates,
        _sum_counts(flagged_counts, *flagged_counts.drop("count").columns),
    )


def _score_months(
    log: _AggregatedLog,
    model_ids: range,
    training_sizes: Sequence[int],
    profiles: DataFrame,
    settings: ForestSettings,
) -> DataFrame:
    """Train a batch of models and return each one's test event ``count`` by risk and label."""
    spark = profiles.sparkSession
    first_model = model_ids[0]
    last_model = model_ids[-1]

    def get_training_rows(df: DataFrame) -> DataFrame:
        later_models = (
            f"explode(sequence(greatest(month_no + 1, {first_model}), {last_model}))"
        )
        return with_columns(df.filter(f"month_no < {last_model}"), model=later_models)

    def get_test_rows(df: DataFrame) -> DataFrame:
        return with_columns(
            df.filter(f"month_no BETWEEN {first_model} AND {last_model}"),
            model="month_no",
        )

    baselines = _build_model_baselines(
        get_test_rows(log.totals), get_training_rows(log.totals), profiles
    )
    training_size_by_model = dict(zip(model_ids, training_sizes[first_model:]))
    forests = IsolationForest.train(
        get_training_rows(log.candidates),
        Store(spark),
        settings,
        baselines.compare,
        "model",
        training_size_by_model,
    )

    # Each row is test data for its own month's model and training data for every later model.
    event_counts = log.kinds.filter(f"month_no <= {last_model}")
    applicable_models = (
        f"explode(sequence(greatest(month_no, {first_model}), {last_model}))"
    )
    null_account_counts = with_columns(
        event_counts.filter("user_id IS NULL"), model=applicable_models
    )
    account_counts = baselines.join_each(event_counts, "model >= month_no")
    joined = add_codegen_barrier(
        account_counts.unionByName(null_account_counts, allowMissingColumns=True)
    )
    is_first_access = (
        f"if(model = month_no, is_new, {_DECODE_KIND_EXPRS['is_first_time_resource']})"
    )
    features = with_columns(
        unpack_labels(joined),
        **(_DECODE_KIND_EXPRS | {"is_first_time_resource": is_first_access}),
    )
    labelled = add_codegen_barrier(with_label(with_boost(with_deviations(features))))

    evaluation_exprs = {
        name: f"if(model = month_no, {name}, NULL)" for name in _EVALUATION_INPUTS
    }
    packed = with_columns(
        labelled,
        kind=_ENCODE_KIND_EXPR,
        deviations=_PACKED_DEVIATIONS,
        **evaluation_exprs,
    )
    vectors = _sum_counts(packed, "model", "kind", "deviations", *evaluation_exprs)
    scores = forests.score(
        with_columns(vectors, **_DECODE_KIND_EXPRS, **_UNPACKED_DEVIATIONS)
    )
    scores = materialise(
        _sum_counts(scores, "model", "anomaly_score", *evaluation_exprs)
    )

    training_scores = (
        scores.filter("boost IS NULL")
        .drop(*evaluation_exprs)
        .withColumnRenamed("count", "events")
    )
    test_scores = scores.filter("boost IS NOT NULL")
    return with_risk(
        rank_against_distribution(
            test_scores, "anomaly_score", training_scores, by=["model"]
        )
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*alias_expressions(count="sum(count)"))


def _build_model_baselines(
    test_totals: DataFrame, training_totals: DataFrame, profiles: DataFrame
) -> BaselineLookup:
    """Build per-model baselines. Accounts first seen in the test month get only profile columns."""
    keys = ["model", "user_id"]
    baselines = baselines_from_totals(training_totals, *keys).join(
        test_totals.select(keys), keys, "full"
    )
    account_baselines = materialise(with_profiles(baselines, profiles))
    role_baselines = build_role_baselines(
        account_baselines.filter("log_rows IS NOT NULL"), by=["model"]
    )
    return BaselineLookup(
        account_baselines.drop("log_rows"), role_baselines, by=["model"]
    )
