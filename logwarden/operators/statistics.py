"""Exact descriptive statistics, computed from value counts instead of from collected values."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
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
from logwarden.operators.ordering import (
    sum_before,
    sum_overall,
    with_running_aggregates,
)
from logwarden.sources.store import materialise

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], name_column: str, *id_columns: str
) -> DataFrame:
    """Unpivot to long format, with column names in ``name_column`` and ``value`` as a double."""
    structs = (
        struct(**{name_column: literal(column)}, value=f"double({column})")
        for column in columns
    )
    return df.selectExpr(inline(structs), *id_columns)


def value_counts(df: DataFrame, group_key: str) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` per group."""
    return df.groupBy(group_key, "value").agg(
        *alias_expressions(occurrences="count(*)")
    )


def rank_values(counts_df: DataFrame, *group_keys: str) -> DataFrame:
    """Add the row count ``below`` each value and the group ``total`` and ``mean`` to value counts.

    Safe for high-cardinality values.
    """
    ranked_df = with_running_aggregates(
        materialise(counts_df),
        "value",
        group_keys,
        below=sum_before("occurrences"),
        total=sum_overall("occurrences"),
        mean=sum_overall("value * occurrences"),
    )
    return with_columns(ranked_df, mean="mean / total")


def rank_low_cardinality_values(counts_df: DataFrame, group_key: str) -> DataFrame:
    """Like ``rank_values``, for low-cardinality values where one window per group is safe."""
    return with_columns(
        counts_df,
        below=f"sum(occurrences) OVER (PARTITION BY {group_key} ORDER BY value) - occurrences",
        total=f"sum(occurrences) OVER (PARTITION BY {group_key})",
        mean=f"sum(value * occurrences) OVER (PARTITION BY {group_key})"
        f" / sum(occurrences) OVER (PARTITION BY {group_key})",
    )


def quantile(probability: float) -> str:
    """Return a SQL aggregate for the exact, linearly interpolated quantile of ranked values."""

    def position_expr(total: str) -> str:
        return f"({literal(probability)} * ({total} - 1))"

    lower = f"max(if(below <= floor({position_expr('total')}), value, NULL))"
    upper = f"max(if(below <= ceil({position_expr('total')}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position_expr('max(total)')} % 1)"


def describe(ranked_df: DataFrame, group_key: str) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, quartiles and fraction above 0 per group."""
    variance = ratio("sum(occurrences * pow(value - mean, 2))", "max(total) - 1")
    return ranked_df.groupBy(group_key).agg(
        *alias_expressions(
            observations="max(total)",
            mean_value="max(mean)",
            std_dev=f"sqrt({variance}) * sign(max(value) - min(value))",
            min_value="min(value)",
            **{name: quantile(probability) for name, probability in QUARTILES.items()},
            max_value="max(value)",
            nonzero_rate="sum(if(value > 0, occurrences, 0)) / max(total)",
        )
    )


def fill_missing_keys(
    counts_df: DataFrame, key: str, values: Sequence, *count_columns: str
) -> DataFrame:
    """Return one row per key in ``values``; missing keys get zero counts and nulls elsewhere."""
    keys_df = counts_df.sparkSession.sql(
        f"SELECT explode(array({literals(values)})) AS {key}"
    )
    joined_df = keys_df.join(counts_df, key, "left")
    return with_columns(
        joined_df, **{name: f"coalesce({name}, 0)" for name in count_columns}
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in the JVM. The columns must not contain nulls.

    The correlation is null for constant columns. These are detected by comparing min and max,
    because floating-point rounding can leave their variance just above zero.
    """
    df = materialise(df.select(*columns))
    num_columns = len(columns)
    variation_checks = (f"(min({name}) < max({name})) IS TRUE" for name in columns)
    observations, *varying_mask = df.selectExpr("count(*)", *variation_checks).first()
    matrix = np.full((num_columns, num_columns), np.nan)
    if any(varying_mask):
        varying_columns = [
            name for name, is_varying in zip(columns, varying_mask) if is_varying
        ]
        vectors = VectorAssembler(
            inputCols=varying_columns, outputCol="_vector"
        ).transform(df)
        matrix[np.ix_(varying_mask, varying_mask)] = (
            Correlation.corr(vectors, "_vector").first()[0].toArray()
        )
    result_columns = {
        "column_a": np.repeat(columns, num_columns),
        "column_b": np.tile(columns, num_columns),
        "observations": np.full(matrix.size, observations),
        "correlation": pa.array(matrix.clip(-1, 1).ravel(), from_pandas=True),
    }
    return df.sparkSession.createDataFrame(pa.table(result_columns))
