"""Summary statistics and drift reports for the fifteen features."""

from pyspark.sql import DataFrame

from logwarden.functions.numeric import ratio
from logwarden.functions.sql import (
    with_columns,
    inline,
    literal,
    literals,
    alias_expressions,
    struct,
)
from logwarden.operators.features import FEATURES
from logwarden.operators.statistics import (
    unpivot_columns,
    correlations,
    describe,
    rank_low_cardinality_values,
    value_counts,
    fill_missing_keys,
)

_QUARTILE_PERCENTS = (25, 50, 75)


def describe_features(features: DataFrame) -> DataFrame:
    """Compute exact summary statistics for each feature, including how often it is non-zero.

    Features have at most four decimals and lie between 0 and 4, so each has low cardinality.
    """
    counts = value_counts(unpivot_columns(features, FEATURES, "feature"), "feature")
    stats = describe(rank_low_cardinality_values(counts, "feature"), "feature")
    stats = stats.withColumnRenamed("observations", "events")
    return fill_missing_keys(stats, "feature", FEATURES, "events")


def estimate_feature_quartiles(features: DataFrame) -> DataFrame:
    """Estimate each feature's quartiles from mergeable sketches, with at most 0.05% rank error."""
    probabilities = literals(percent / 100 for percent in _QUARTILE_PERCENTS)
    quartile_exprs = {
        name: f"approx_percentile(double({name}), array({probabilities}), 2000)"
        for name in FEATURES
    }
    row_structs = (
        struct(
            feature=literal(name),
            quantile_pct=str(percent),
            events="events",
            estimate=f"{name}[{index}]",
        )
        for name in FEATURES
        for index, percent in enumerate(_QUARTILE_PERCENTS)
    )
    return features.select(
        *alias_expressions(events="count(*)", **quartile_exprs)
    ).selectExpr(inline(row_structs))


def correlate_features(features: DataFrame) -> DataFrame:
    """Return the correlation matrix in long format, with one row per feature pair."""
    return correlations(features, FEATURES).selectExpr(
        "column_a AS feature_a", "column_b AS feature_b", "correlation"
    )


def rank_features(scored: DataFrame) -> DataFrame:
    """Rank features by absolute correlation with the risk score.

    The unpartitioned window is safe because it spans only fifteen rows.
    """

    def importance_sql(name: str) -> str:
        # Compare min and max, because rounding can give a constant a variance just above zero.
        both_vary = f"min({name}) < max({name}) AND min(risk_score) < max(risk_score)"
        stddev_product = f"stddev_pop({name}) * stddev_pop(risk_score)"
        abs_correlation = (
            f"least(abs({ratio(f'covar_pop({name}, risk_score)', stddev_product)}), 1D)"
        )
        return f"if({both_vary}, {abs_correlation}, NULL)"

    row_structs = {
        f"_{name}": struct(
            feature=literal(name), events="count(*)", importance=importance_sql(name)
        )
        for name in FEATURES
    }
    importances = scored.select(*alias_expressions(**row_structs)).selectExpr(
        inline(row_structs)
    )
    rank = "row_number() OVER (ORDER BY importance DESC NULLS LAST, feature)"
    return with_columns(
        with_columns(importances, importance_rank=rank),
        in_top_five="importance_rank <= 5",
    )


def compare_distributions(
    history: DataFrame, live: DataFrame, weight: str = "1"
) -> DataFrame:
    """Compute each feature's historical and live means and exact Kolmogorov-Smirnov distance.

    Both inputs are aggregated to low-cardinality value counts, so the windows stay small.
    ``weight`` is a SQL expression for the number of events that each ``history`` row represents.
    """
    sides = {
        "history": with_columns(history, load=weight),
        "live": with_columns(live, load="1"),
    }
    unpivoted = (
        with_columns(
            unpivot_columns(df, FEATURES, "feature", "load"), side=literal(side)
        )
        for side, df in sides.items()
    )
    counts = DataFrame.unionByName(*unpivoted).groupBy("feature", "value")
    count_exprs = {side: f"sum(if(side = {literal(side)}, load, 0))" for side in sides}
    counts = counts.agg(*alias_expressions(**count_exprs))

    def cdf_sql(side: str) -> str:
        window_prefix = f"sum({side}) OVER (PARTITION BY feature"
        return ratio(f"{window_prefix} ORDER BY value)", f"{window_prefix})")

    def mean_sql(side: str) -> str:
        return ratio(
            f"double(sum(cast(value AS decimal(5, 4)) * {side}))", f"sum({side})"
        )

    cdf_gaps = with_columns(
        counts, gap=f"abs({cdf_sql('history')} - {cdf_sql('live')})"
    )
    sizes = {f"{side}_events": f"sum({side})" for side in sides}
    means = {f"{side}_mean": mean_sql(side) for side in sides}
    comparison = cdf_gaps.groupBy("feature").agg(
        *alias_expressions(**sizes, **means, distance="max(gap)")
    )
    return fill_missing_keys(comparison, "feature", FEATURES, *sizes)
