"""Gradient-boosted trees for binary labels, trained by aggregations and scored as one expression.

Features are discretized into quantile bins, and rows with identical bins are pre-aggregated. Each
tree level then needs one aggregation, which returns at most nodes x features x bins rows regardless
of the training set size. Training examples are never sampled or collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, count, expr

from logwarden.functions.sql import case_when, identifier, literal
from logwarden.llm.tables import materialize

_ROOT = 1


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """Decision tree where node n has left child 2n (value <= threshold) and right child 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {_ROOT: 0.0})

    def sql(self, leaf_values: Mapping[int, float], node: int = _ROOT) -> str:
        """Build a SQL expression that returns the ``leaf_values`` entry for each row's leaf."""
        if node not in self.splits:
            return literal(leaf_values[node])
        feature, threshold = self.splits[node]
        left = self.sql(leaf_values, 2 * node)
        right = self.sql(leaf_values, 2 * node + 1)
        return f"if({identifier(feature)} <= {literal(threshold)}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    prior_log_odds: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Predict the probability of label 1. Null feature values take the right branch."""
        terms = [
            literal(self.prior_log_odds),
            *(tree.sql(tree.values) for tree in self.trees),
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit boosted trees to the 0/1 ``label`` column, minimizing logistic loss with Newton steps.

    ``train_df`` is scanned twice. Rows with a null label are ignored; if no labelled rows remain,
    every score is 0.5. Training stops early once no split's gain exceeds ``min_gain``.
    """
    binned_df = materialize(
        _binned_counts(train_df.filter("label IS NOT NULL"), features, config.bins)
    )
    n_rows, n_positives = (
        n or 0 for n in binned_df.select(F.sum("rows"), F.sum("positives")).first()
    )
    model = BoostedTrees(math.log((n_positives + 1) / (n_rows - n_positives + 1)))
    for _ in range(config.trees):
        tree = _grow_tree(binned_df, features, model, config)
        if not tree.splits:
            break
        model = BoostedTrees(model.prior_log_odds, (*model.trees, tree))
    return model


def _binned_counts(
    train_df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Count rows and positive labels for each combination of quantile bins.

    Bins are represented by their upper edge, so split thresholds also apply to raw values.
    """
    percentiles = [i / n_bins for i in range(1, n_bins)]
    quantiles = train_df.select(
        [
            approx_percentile(col(name).cast("double"), percentiles, 1000)
            for name in features
        ]
    ).first()

    def bucketize(name: str, cut_points: list[float] | None) -> Column:
        edges = map(literal, sorted(set(cut_points or ())))
        cases = ((f"{identifier(name)} <= {edge}", edge) for edge in edges)
        return expr(case_when(cases, literal(math.inf))).alias(name)

    return train_df.groupBy(*map(bucketize, features, quantiles)).agg(
        count("*").alias("rows"), F.sum("label").alias("positives")
    )


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    tree = Tree()
    predictions_df = binned_df.withColumn("chance", model.probability())
    for level in range(config.depth):
        best_splits = {}
        for (node, feature), histogram in _build_histograms(
            predictions_df, features, tree, level
        ).items():
            gain, *split = _find_best_split(histogram, config.l2)
            if gain > best_splits.get(node, (config.min_gain,))[0]:
                best_splits[node] = (gain, feature, *split)
        if not best_splits:
            break
        for node, (
            _,
            feature,
            threshold,
            left_value,
            right_value,
        ) in best_splits.items():
            tree.splits[node] = (feature, threshold)
            tree.values[2 * node] = config.learning_rate * left_value
            tree.values[2 * node + 1] = config.learning_rate * right_value
    return tree


def _build_histograms(
    predictions_df: DataFrame, features: Sequence[str], tree: Tree, level: int
) -> dict:
    """Build a sorted (bin edge, residual, Hessian) histogram per node and feature at this level.

    Sums use decimals so that the histograms and the model do not depend on row order.
    """
    node_stats_df = predictions_df.selectExpr(
        f"{tree.sql({node: node for node in tree.values})} AS node",
        "CAST(positives - rows * chance AS DECIMAL(22, 8)) AS residual",
        "CAST(rows * chance * (1 - chance) AS DECIMAL(22, 8)) AS curvature",
        f"array({', '.join(map(identifier, features))}) AS edges",
    )
    bin_totals_df = (
        node_stats_df.filter(f"node >= {2**level}")
        .selectExpr(
            "node", "residual", "curvature", "posexplode(edges) AS (feature, edge)"
        )
        .groupBy("node", "feature", "edge")
        .agg(F.sum("residual").cast("double"), F.sum("curvature").cast("double"))
    )
    histograms = defaultdict(list)
    for node, feature_index, *totals in sorted(bin_totals_df.collect()):
        histograms[node, features[feature_index]].append(totals)
    return histograms


def _find_best_split(histogram: list, l2: float) -> tuple[float, float, float, float]:
    """Return the best split's gain, threshold, and left and right Newton steps."""
    residual, hessian = (sum(totals[i] for totals in histogram) for i in (1, 2))
    parent_score = residual**2 / (hessian + l2)
    best_split = (0.0, math.inf, 0.0, 0.0)
    left_residual = left_hessian = 0.0
    for edge, bin_residual, bin_hessian in histogram[:-1]:
        left_residual += bin_residual
        left_hessian += bin_hessian
        left_value = left_residual / (left_hessian + l2)
        right_value = (residual - left_residual) / (hessian - left_hessian + l2)
        gain = (
            left_value * left_residual
            + right_value * (residual - left_residual)
            - parent_score
        )
        best_split = max(best_split, (gain, edge, left_value, right_value))
    return best_split
