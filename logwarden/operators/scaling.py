"""Standardise features to zero mean and unit variance for scale-sensitive detectors.

The isolation forest needs no scaling because its splits are uniform within each feature's range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logwarden.functions.sql import (
    with_columns,
    inline,
    literal,
    alias_expressions,
    struct,
)
from logwarden.operators.features import FEATURES


def fit_scaling(events: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each feature's mean and population standard deviation (exactly 0 if constant)."""
    feature_stats = {
        f"_{name}": struct(
            feature=literal(name),
            mean_value=f"avg({name})",
            std_dev=f"if(min({name}) < max({name}), stddev_pop({name}), 0D)",
        )
        for name in features
    }
    return events.select(*alias_expressions(**feature_stats)).selectExpr(
        inline(feature_stats)
    )


def apply_scaling(events: DataFrame, scaling: DataFrame) -> DataFrame:
    """Replace each feature listed in ``scaling`` with its z-score; constant features become 0."""
    z_scores = {
        feature: (
            f"({feature} - {literal(mean)}) / {literal(std_dev)}" if std_dev else "0D"
        )
        for feature, mean, std_dev in scaling.select(
            "feature", "mean_value", "std_dev"
        ).collect()
    }
    return with_columns(events, **z_scores)
