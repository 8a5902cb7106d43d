"""Maintain a bounded-size score distribution by merging nightly KLL sketches.

A sketch retains a few thousand values regardless of input size and tracks the exact count. Its
rank error stays below 0.002 with 99% confidence in any merge order, and the quantile table adds
at most 0.00025. Sketches are randomised, so reruns may differ within that error.
"""

from pyspark.sql import DataFrame

from logwarden.functions.sql import literals, alias_expressions
from logwarden.sources.nights import overwrite_night_partitions
from logwarden.sources.store import Store

SKETCH_SIZE = 2_048
MAX_QUANTILES = 2_000


class ScoreSketchStore:
    """Stores the nightly sketches, the merged sketch and its quantile table in one folder."""

    def __init__(self, store: Store, score: str = "anomaly_score"):
        self._store = store
        self._score = score

    def add(self, scored: DataFrame) -> None:
        """Build one sketch per ``timestamp`` date, then merge all stored nightly sketches.

        Existing partitions for those dates are overwritten, so each date's input must be complete.
        Events with a null timestamp form their own partition. For other dates, only the stored
        sketches are read.
        """
        new_sketches = (
            scored.filter(f"{self._score} IS NOT NULL")
            .groupBy(*alias_expressions(night="date(timestamp)"))
            .agg(
                *alias_expressions(
                    sketch=f"kll_sketch_agg_double({self._score}, {SKETCH_SIZE})"
                )
            )
        )
        all_sketches = overwrite_night_partitions(
            new_sketches, self._store.path("nightly_sketches")
        )
        merged = all_sketches.select(
            *alias_expressions(sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})")
        )
        merged = self._store.write("merged_sketch", merged)
        self._store.write("score_quantiles", self._quantiles(merged))

    def counts(self) -> DataFrame:
        """Return the distribution in ``score_counts`` format, in at most ``MAX_QUANTILES`` rows."""
        if not self._store.has("score_quantiles"):
            raise FileNotFoundError(
                f"No score summaries have been merged in {self._store.folder}"
            )
        return self._store.read("score_quantiles")

    def events(self) -> int:
        """Return the exact number of scores summarised by the merged sketch."""
        return self.counts().selectExpr("coalesce(sum(events), 0)").first()[0]

    def _quantiles(self, merged: DataFrame) -> DataFrame:
        """Split the scores into equal-frequency bins, each represented by its midpoint quantile."""
        total = merged.selectExpr("kll_sketch_get_n_double(sketch)").first()[0]
        num_bins = min(total, MAX_QUANTILES)
        midpoints = f"array({literals((i + 0.5) / num_bins for i in range(num_bins))})"
        quantiles = (
            f"kll_sketch_get_quantile_double(sketch, {midpoints})"
            if total
            else midpoints
        )
        bin_size = f"(share + 1) * {total}L DIV {num_bins or 1} - share * {total}L DIV {num_bins or 1}"
        return (
            merged.selectExpr(
                f"posexplode(cast({quantiles} AS array<double>)) AS (share, value)"
            )
            .groupBy(*alias_expressions(**{self._score: "value"}))
            .agg(*alias_expressions(events=f"sum({bin_size})"))
        )
