"""Distributed isolation forest training and scoring on Spark.

Spark draws each tree's sample from the whole table and grows the trees in parallel. The model is a
table of at most 511 nodes per tree, regardless of data size, so it is safe to broadcast.
Samples depend only on the seed and on ``event_id``, never on the order or partitioning of rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from logwarden.functions.numeric import flag
from logwarden.functions.sql import (
    with_columns,
    literal,
    literals,
    alias_expressions,
    translate,
)
from logwarden.operators import trees
from logwarden.operators.features import FEATURES
from logwarden.operators.statistics import quantile, rank_values
from logwarden.sources.store import Store

# Serialise the tree module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

_NODE_SCHEMA = pa.schema(
    [
        ("forest", pa.int32()),
        ("tree_id", pa.int32()),
        ("node_id", pa.int32()),
        ("depth", pa.int32()),
        ("node_size", pa.int32()),
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        ("left_id", pa.int32()),
        ("right_id", pa.int32()),
    ]
)


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters. ``contamination`` is the fraction of events treated as outliers."""

    trees: int = 200
    seed: int = 42
    sample_size: int = 256
    contamination: float = 0.10
    features: tuple[str, ...] = FEATURES


@dataclass(frozen=True)
class IsolationForest:
    """A trained forest. After calibration, ``score_offset`` is the outlier score threshold."""

    nodes: DataFrame
    features: tuple[str, ...]
    by: str
    score_offset: float | None = None

    @classmethod
    def train(
        cls,
        events: DataFrame,
        store: Store,
        settings: ForestSettings = ForestSettings(),
        add_features: Callable[[DataFrame], DataFrame] = lambda events: events,
        by: str = "0",
        totals: Mapping[int, int] | None = None,
    ) -> "IsolationForest":
        """Train a forest and write its nodes to ``store``.

        ``add_features`` is applied after sampling, so features are derived for the sample only.
        ``by`` is a low-cardinality integer SQL expression; one forest is trained per value. If
        ``events`` holds only the ``sample_candidates``, ``totals`` gives each forest's full event
        count.
        """
        events = with_columns(events, _forest=by)
        candidates = _assign_sample_buckets(
            events, settings.trees, settings.sample_size, str(settings.seed), totals
        )
        nodes = store.write(
            "forest_nodes", _grow_trees(add_features(candidates), settings)
        )
        return cls(nodes, settings.features, by)

    @classmethod
    def load(cls, store: Store) -> "IsolationForest":
        settings = store.read("forest_settings").collect()[0]
        return cls(
            store.read("forest_nodes"),
            tuple(settings.features),
            settings.by,
            settings.score_offset,
        )

    def save_settings(self, store: Store) -> None:
        """Persist the feature order and score offset alongside the nodes, as ``load`` requires."""
        settings = alias_expressions(
            features=f"array({literals(self.features)})",
            by=literal(self.by),
            score_offset=f"double({literal(self.score_offset)})",
        )
        store.write(
            "forest_settings",
            store.spark.range(0, 1, numPartitions=1).select(*settings),
        )

    def calibrated(
        self, scored: DataFrame, contamination: float, weight: str = "1"
    ) -> "IsolationForest":
        """Return a copy whose offset flags a ``contamination`` fraction of the scored events.

        ``weight`` is a SQL expression for the number of events that each row represents.
        """
        counts = scored.groupBy(*alias_expressions(value="anomaly_score"))
        counts = counts.agg(*alias_expressions(occurrences=f"sum({weight})"))
        offset = (
            rank_values(counts).selectExpr(quantile(1 - contamination)).collect()[0][0]
        )
        return replace(self, score_offset=offset)

    def with_decision(self, scored: DataFrame) -> DataFrame:
        """Add ``decision_value`` (the offset minus the anomaly score) and ``is_outlier``."""
        decision = f"{literal(self.score_offset)} - anomaly_score"
        return with_columns(
            scored, decision_value=decision, is_outlier=flag(f"{decision} < 0")
        )

    def score(self, df: DataFrame, input_columns: Sequence[Column] = ()) -> DataFrame:
        """Add ``mean_path_length`` and ``anomaly_score`` (0 to 1, higher is more anomalous).

        Feature columns are resolved by name, unless ``input_columns`` supplies them in order.
        """
        forests_bc = self._shared_trees

        @arrow_udf("double")
        def mean_path_length(forest_ids: pa.Array, *features: pa.Array) -> pa.Array:
            forest_ids = forest_ids.to_numpy()
            matrix = trees.as_matrix(features)
            lengths = np.full(len(forest_ids), np.nan)
            for forest_id in forests_bc.value.keys() & set(np.unique(forest_ids)):
                mask = forest_ids == forest_id
                lengths[mask] = trees.mean_path_lengths(
                    forests_bc.value[forest_id], matrix[mask]
                )
            return pa.array(lengths, mask=np.isnan(lengths))

        expected_lengths = {
            forest_id: packed["typical_length"]
            for forest_id, packed in forests_bc.value.items()
        }
        # A forest trained on one event has no expected path length, so use a neutral ratio of 1.
        normalised_length = f"coalesce(try_divide(mean_path_length, {translate(self.by, expected_lengths)}), 1)"
        path_length = mean_path_length(expr(self.by), *(input_columns or self.features))
        lengths_df = df.withColumn("mean_path_length", path_length)
        return with_columns(lengths_df, anomaly_score=f"pow(2D, -{normalised_length})")

    def attribute(self, df: DataFrame) -> DataFrame:
        """Add per-feature ``contributions`` and ``top_feature``, the largest contributor.

        A split that sends an event to a child with 1/2^b of the node's samples attributes b bits to
        the split feature. A contribution is the feature's total bits along the event's path,
        averaged over the trees. Ties go to the first feature; ``top_feature`` is null if all are 0.
        """
        forests_bc = self._shared_trees
        num_features = len(self.features)
        attributions = {
            forest_id: trees.path_attributions(nodes, num_features)
            for forest_id, nodes in self._node_arrays.items()
        }
        attributions = self.nodes.sparkSession.sparkContext.broadcast(attributions)

        @arrow_udf("array<double>")
        def contributions(forest_ids: pa.Array, *features: pa.Array) -> pa.Array:
            forest_ids = forest_ids.to_numpy()
            matrix = trees.as_matrix(features)
            bits = np.zeros(matrix.shape)
            for forest_id in forests_bc.value.keys() & set(np.unique(forest_ids)):
                mask = forest_ids == forest_id
                bits[mask] = trees.mean_attributions(
                    forests_bc.value[forest_id],
                    attributions.value[forest_id],
                    matrix[mask],
                )
            offsets = np.arange(0, bits.size + 1, num_features, np.int32)
            return pa.ListArray.from_arrays(offsets, bits.ravel())

        df = df.withColumn(
            "contributions", contributions(expr(self.by), *self.features)
        )
        max_contribution = "array_max(contributions)"
        feature_name = f"array({literals(self.features)})[array_position(contributions, {max_contribution}) - 1]"
        return with_columns(
            df, top_feature=f"if({max_contribution} > 0, {feature_name}, NULL)"
        )

    @cached_property
    def _shared_trees(self) -> Broadcast:
        packed = {
            forest_id: trees.pack(nodes)
            for forest_id, nodes in self._node_arrays.items()
        }
        return self.nodes.sparkSession.sparkContext.broadcast(packed)

    @cached_property
    def _node_arrays(self) -> dict[int, dict[str, np.ndarray]]:
        """Each forest's node table, sorted by tree and node, with features encoded as indices."""
        feature_index = f"array_position(array({literals(self.features)}), feature) - 1"
        nodes = with_columns(self.nodes, feature=feature_index).fillna(-1).toArrow()
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        return {
            forest_id: {
                name: values[columns["forest"] == forest_id]
                for name, values in columns.items()
            }
            for forest_id in np.unique(columns["forest"]).tolist()
        }


def sample_events(events: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``sample_size`` events, or all if there are fewer."""
    candidates = _assign_sample_buckets(
        with_columns(events, _forest="0"), 1, sample_size, f"'subset', {seed}"
    )
    return (
        candidates.orderBy("_draw", "event_id")
        .limit(sample_size)
        .select(*events.columns)
    )


def sample_candidates(
    events: DataFrame, min_total: str, settings: ForestSettings
) -> DataFrame:
    """Filter to events that could be sampled from any table of at least ``min_total`` (SQL) rows."""
    num_buckets = f"greatest(1, {min_total} DIV {_bucket_size(settings.sample_size)})"
    event_hash = f"xxhash64({settings.seed}, 0L, event_id)"
    return events.where(f"{_bucket_id_sql(event_hash, num_buckets)} < {settings.trees}")


def _assign_sample_buckets(
    events: DataFrame,
    num_samples: int,
    sample_size: int,
    seed: str,
    totals: Mapping[int, int] | None = None,
) -> DataFrame:
    """Assign candidate events to samples by hash bucketing.

    Within each ``_sample``, the ``sample_size`` rows with the lowest ``_draw`` are a uniform sample.
    Buckets are ten standard deviations larger than ``sample_size``, and each sample uses one. A
    large table has enough buckets, so this is a plain filter; a small one is rehashed over several
    rounds until every sample has a bucket.
    """
    if totals is None:
        totals = dict(events.groupBy("_forest").count().collect())
    bucket_counts = {
        forest_id: max(1, total // _bucket_size(sample_size))
        for forest_id, total in totals.items()
    }
    num_buckets = translate("_forest", bucket_counts, 1)
    has_enough_buckets = all(count >= num_samples for count in bucket_counts.values())
    rounds = (
        "0L"
        if has_enough_buckets
        else f"explode(sequence(0L, {num_samples - 1} DIV {num_buckets}))"
    )
    bucketed = with_columns(events, _deal=rounds)
    bucketed = with_columns(bucketed, _draw=f"xxhash64({seed}, _deal, event_id)")
    bucketed = with_columns(
        bucketed,
        _sample=f"_deal * {num_buckets} + {_bucket_id_sql('_draw', num_buckets)}",
    )
    return bucketed.where(f"_sample < {num_samples}").drop("_deal")


def _bucket_size(sample_size: int) -> int:
    return math.ceil(sample_size + 10 * math.sqrt(sample_size) + 30)


def _bucket_id_sql(event_hash: str, num_buckets: str) -> str:
    """Build SQL that buckets by hash range, so a bucket ID never decreases as the table grows."""
    return f"floor(shiftrightunsigned({event_hash}, 12) / {2**52}D * {num_buckets})"


def _grow_trees(candidates: DataFrame, settings: ForestSettings) -> DataFrame:
    features = settings.features
    seed = settings.seed % 2**64
    sample_size = settings.sample_size

    def fit_tree(bucket: pa.Table) -> pa.Table:
        tree_key = {
            "forest": bucket["_forest"][0].as_py(),
            "tree_id": bucket["_sample"][0].as_py(),
        }
        sample_indices = np.lexsort(
            [bucket["event_id"].to_numpy(), bucket["_draw"].to_numpy()]
        )[:sample_size]
        sample = trees.as_matrix([bucket[name] for name in features])[sample_indices]
        nodes = trees.grow_tree(sample, features, [seed, tree_key["tree_id"]])
        return pa.Table.from_pylist(
            [{**tree_key, **node} for node in nodes], _NODE_SCHEMA
        )

    # Repartition explicitly, or Spark would coalesce these tiny buckets into a single task.
    num_partitions = min(
        settings.trees, candidates.sparkSession.sparkContext.defaultParallelism
    )
    return (
        candidates.select("_forest", "_sample", "_draw", "event_id", *features)
        .repartition(num_partitions, "_forest", "_sample")
        .groupBy("_forest", "_sample")
        .applyInArrow(fit_tree, from_arrow_schema(_NODE_SCHEMA))
    )
