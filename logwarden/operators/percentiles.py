"""Percentile ranks of scores. Ties get their average rank, and the maximum percentile is 1."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from logwarden.functions.sql import with_columns, alias_expressions, add_codegen_barrier
from logwarden.operators.ordering import (
    sum_before,
    sum_overall,
    sum_through,
    with_running_aggregates,
    with_slice_id,
)
from logwarden.operators.skew import Lookup
from logwarden.session import broadcast_bytes
from logwarden.sources.store import materialise

# The rank error is at most half a grid step plus the sketch's own error.
_GRID_POINTS = 1_000
_SKETCH_ERROR = 0.0001

_BYTES_PER_SCORE = 24
_MAX_SCORES_IN_ONE_WINDOW = 100_000


def score_counts(events: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Count events for each non-null score value, per ``by`` group."""
    return (
        events.groupBy(*by, score)
        .agg(*alias_expressions(events=f"count({score})"))
        .filter("events > 0")
    )


class ScoreDistribution:
    """Exact percentile ranks computed from materialised ``score_counts``.

    Only distinct scores are sorted, and their cardinality decides the strategy: a small table is
    ranked in a single window and broadcast, and a large one is ranked in slices. If the table is
    too large to broadcast, its most frequent scores are still broadcast, so that only events with
    a rare score are shuffled.
    """

    def __init__(self, counts: DataFrame, score: str):
        self._counts = counts
        self._score = score
        self.distinct_scores = counts.count()
        estimated_bytes = self.distinct_scores * _BYTES_PER_SCORE
        self._fits_broadcast = estimated_bytes < broadcast_bytes(counts.sparkSession)

    def rank(self, events: DataFrame) -> DataFrame:
        """Add ``percentile`` to events already in the distribution; null if the score is null."""
        if self._fits_broadcast and self.distinct_scores <= _MAX_SCORES_IN_ONE_WINDOW:
            cumulative_count = f"sum(events) OVER (ORDER BY {self._score})"
            percentile = _percentile(
                f"{cumulative_count} - events", "events", "sum(events) OVER ()"
            )
            ranked = with_columns(self._counts, percentile=percentile)
        else:
            ranked = _rank_in_slices(self._counts, self._score)
        if not self._fits_broadcast and (min_count := self._least_common_count()):
            return self._attach_common_first(events, materialise(ranked), min_count)
        return self._lookup(ranked, self._counts, self._fits_broadcast).attach(events)

    def place(self, events: DataFrame) -> DataFrame:
        """Add ``percentile`` to new events without adding them to the distribution."""
        if self._fits_broadcast:
            return events.withColumn("percentile", self._search(self._score))
        return rank_against_distribution(materialise(events), self._score, self._counts)

    def _lookup(self, ranked: DataFrame, counts: DataFrame, small: bool) -> Lookup:
        key_counts = counts.withColumnRenamed("events", "load")
        return Lookup(ranked.drop("events"), [self._score], small, key_counts)

    def _least_common_count(self) -> int | None:
        """Return the lowest count such that all scores at least that frequent can be broadcast."""
        max_scores = broadcast_bytes(self._counts.sparkSession) // _BYTES_PER_SCORE
        # Safe to collect: n events produce fewer than sqrt(2n) distinct counts.
        histogram = sorted(
            self._counts.groupBy("events").count().collect() if max_scores else []
        )[::-1]
        running_totals = accumulate(num_scores for _, num_scores in histogram)
        return min(
            (
                count
                for (count, _), total in zip(histogram, running_totals)
                if total <= max_scores
            ),
            default=None,
        )

    def _attach_common_first(
        self, events: DataFrame, ranked: DataFrame, min_count: int
    ) -> DataFrame:
        common = ranked.filter(f"events >= {min_count}")
        rare = ranked.filter(f"events < {min_count}")
        common_joined = add_codegen_barrier(
            self._lookup(common, common, small=True).attach(events)
        )
        rare_joined = self._lookup(rare, rare, small=False).attach(
            common_joined.filter("percentile IS NULL")
        )
        return common_joined.filter("percentile IS NOT NULL").unionByName(rare_joined)

    @cached_property
    def _search(self) -> Callable[[str], Column]:
        table = self._counts.toArrow().sort_by(self._score)
        arrays = table[self._score].to_numpy(), np.append(
            0, table["events"].to_numpy().cumsum()
        )
        broadcast_arrays = self._counts.sparkSession.sparkContext.broadcast(arrays)

        @arrow_udf("double")
        def percentile(scores: pa.Array) -> pa.Array:
            (sorted_scores, cumulative_counts), values = (
                broadcast_arrays.value,
                scores.to_numpy(zero_copy_only=False),
            )
            below, at_or_below = (
                cumulative_counts[sorted_scores.searchsorted(values, side)]
                for side in ("left", "right")
            )
            percentiles = np.minimum(
                (below + (at_or_below - below + 1) / 2) / cumulative_counts[-1], 1
            )
            return pa.array(
                percentiles, mask=scores.is_null().to_numpy(zero_copy_only=False)
            )

        return percentile


def rank_against_distribution(
    events: DataFrame, score: str, counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each new event's ``percentile`` against a ``score_counts`` table of any size, per group.

    The events are ranked together with the counts at zero weight, so they do not affect the
    distribution. Both inputs should be materialised.
    """
    zero_weight = with_columns(events.filter(f"{score} IS NOT NULL"), events="0L")
    ranked = _rank_in_slices(
        zero_weight.unionByName(counts, allowMissingColumns=True), score, by
    )
    unscored = with_columns(
        events.filter(f"{score} IS NULL"), percentile="double(NULL)"
    )
    return ranked.filter("events = 0").drop("events").unionByName(unscored)


def with_approximate_percentile(events: DataFrame, score: str) -> DataFrame:
    """Add an approximate ``percentile``, accurate to within 0.001, without shuffling the events.

    Each score is ranked against an evenly spaced grid of quantiles computed from a sketch.
    """
    probabilities = [(i + 0.5) / _GRID_POINTS for i in range(_GRID_POINTS)]
    quantiles = events.approxQuantile(score, probabilities, _SKETCH_ERROR)
    total = events.filter(f"{score} IS NOT NULL").count()
    if not total:
        return with_columns(events, percentile="double(NULL)")
    percentile = f"least(_half_steps / {2 * _GRID_POINTS} + 0.5D / {total}, 1D)"
    binned = with_slice_id(events, "_half_steps", score, quantiles)
    return with_columns(
        binned, percentile=f"if({score} IS NULL, NULL, {percentile})"
    ).drop("_half_steps")


def _rank_in_slices(counts: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    ranked = with_running_aggregates(
        counts,
        score,
        by,
        _below=sum_before("events"),
        _up_to=sum_through("events"),
        _total=sum_overall("events"),
    )
    percentile = _percentile("_below", "_up_to - _below", "_total")
    return with_columns(ranked, percentile=percentile).drop(
        "_below", "_up_to", "_total"
    )


def _percentile(num_below: str, num_tied: str, total: str) -> str:
    return f"least(try_divide({num_below} + ({num_tied} + 1) / 2, {total}), 1D)"
