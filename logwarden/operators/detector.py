"""The full detector: isolation forest, percentile rank and risk rules.

Ranking requires all scores up front. Only distinct feature vectors are scored, materialised and
ranked, so the wide log rows are written at most once and are not shuffled to join with the scores.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from logwarden.functions.sql import (
    with_columns,
    identifier,
    literals,
    alias_expressions,
    add_codegen_barrier,
)
from logwarden.operators.features import (
    DEVIATIONS,
    EVENT_FEATURES,
    FEATURES,
    pack_digits,
    join_by_account_salt,
)
from logwarden.operators.forest import IsolationForest
from logwarden.operators.percentiles import ScoreDistribution
from logwarden.operators.risk import with_boost, with_risk
from logwarden.operators.skew import Lookup, fits_broadcast
from logwarden.sources.store import Store, materialise, run_concurrently

# These columns and the feature vector together determine an event's risk.
RULE_OUTCOMES = ("boost", "is_routine")

# The event-level features are three scores with four values each, and three binary flags.
_MAX_EVENT_TYPES = 4**3 * 2**3

# Within an account, the deviations are determined by the other features, each a single digit.
_VECTOR_CODE = pack_digits([name for name in FEATURES if name not in DEVIATIONS])


def count_vectors(features: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Return each distinct vector of ``columns`` with its event count as ``load``."""
    return features.groupBy(*columns).agg(*alias_expressions(load="count(*)"))


def score_counted_vectors(vectors: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``anomaly_score`` to the output of ``count_vectors`` and materialise the result."""
    return materialise(forest.score(vectors).drop("mean_path_length"))


def score_vectors(features: DataFrame, forest: IsolationForest) -> DataFrame:
    """Materialise distinct feature vectors with their event count (``load``) and anomaly score."""
    return score_counted_vectors(count_vectors(features, forest.features), forest)


def save_distribution(vectors: DataFrame, store: Store) -> DataFrame:
    """Save and return the ``score_vectors`` score distribution, also used to rank later events."""
    counts = vectors.groupBy("anomaly_score").agg(
        *alias_expressions(events="sum(load)")
    )
    return store.write(
        "anomaly_score_counts", counts.filter("anomaly_score IS NOT NULL")
    )


def detect(features: DataFrame, forest: IsolationForest, store: Store) -> DataFrame:
    """Score every event, keeping all its columns, and save the score distribution."""
    return RankedVectors(score_vectors(features, forest), store, forest).rate(features)


def score_by_account(
    features: DataFrame, vectors: DataFrame, forest: IsolationForest, store: Store
) -> DataFrame:
    """Like ``detect``, for features salted with ``_part`` and their ``count_account_vectors``.

    Vectors are scored, ranked and joined back by account and salt. Regardless of the vector count,
    no event passes through Python or is reshuffled.
    """
    encoded = with_columns(forest.score(vectors), _code=_VECTOR_CODE)
    scored = materialise(
        encoded.select("user_id", "_part", "_code", "load", "anomaly_score")
    )
    distribution = ScoreDistribution(save_distribution(scored, store), "anomaly_score")
    events = with_columns(with_boost(features), _own_code=_VECTOR_CODE)
    # Spark would treat an equality as a join key and reshuffle the events. The range condition
    # stays cheap because an account has at most a few vectors per event type.
    join_condition = "_own_code >= _code AND _own_code <= _code"
    ranked = join_by_account_salt(
        events, distribution.rank(scored.drop("load")), join_condition
    )
    return with_risk(ranked.drop("_part", "_code", "_own_code"))


class RankedVectors:
    """A log's scored vectors with their percentiles. The score distribution is saved in ``store``.

    If the vectors are too large to broadcast, events are scored directly by the same ``forest`` to
    avoid a shuffle. Without a forest, this falls back to a shuffle join with the vectors.
    """

    def __init__(
        self, vectors: DataFrame, store: Store, forest: IsolationForest | None = None
    ):
        self._forest = forest
        key_columns = [
            name for name in vectors.columns if name not in ("load", "anomaly_score")
        ]
        self._key = f"struct({', '.join(key_columns)})"
        self._vectors = with_columns(vectors, _vector=self._key)
        self._distribution, self._small = run_concurrently(
            store.spark,
            lambda: ScoreDistribution(
                save_distribution(vectors, store), "anomaly_score"
            ),
            lambda: fits_broadcast(vectors),
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        return self._distribution.rank(self._vectors)

    def rate(self, features: DataFrame, vector_filter: str = "true") -> DataFrame:
        """Add score, percentile, boost and risk columns to events.

        Each event's vector must be among the scored vectors and match ``vector_filter``.
        """
        if self._forest and not self._small:
            scored = self._forest.score(with_boost(features)).drop(
                "mean_path_length", "percentile"
            )
            ranked = self._distribution.rank(scored)
            return with_risk(
                ranked.selectExpr(*map(identifier, scored.columns), "percentile")
            )
        ranks = self._ranked.filter(vector_filter).select(
            "_vector", "anomaly_score", "percentile"
        )
        lookup = Lookup(ranks, ["_vector"], self._small, loads=self._vectors)
        keyed_events = with_columns(with_boost(features), _vector=self._key)
        return with_risk(lookup.attach(keyed_events).drop("_vector"))

    def rate_contenders(
        self, log: DataFrame, add_features: Callable[[DataFrame], DataFrame], limit: int
    ) -> DataFrame:
        """Like ``rate``, but score only the events that could rank in the top ``limit`` by risk.

        The vectors must include all features and ``RULE_OUTCOMES``, so the cutoff can be derived
        from their risk scores and event counts. The event type (``kind``) encodes the features that
        need no baseline. Types that never reach the cutoff are filtered on read, before any join.
        """
        event_type_expr = " + ".join(
            f"{name} * {10**i}" for i, name in enumerate(EVENT_FEATURES)
        )
        scored = with_columns(
            with_risk(self._ranked),
            kind=event_type_expr,
            standing="array(risk_score, ml_score)",
        )
        score_counts = scored.groupBy("kind", "standing").agg(
            *alias_expressions(events="sum(load)")
        )
        # Each event type appears at most once per sort key, which bounds the ties at the cutoff.
        top_rows = score_counts.orderBy(desc("standing")).take(limit + _MAX_EVENT_TYPES)
        cumulative_counts = accumulate(row.events for row in top_rows)
        cutoff = next(
            (
                row.standing
                for row, total in zip(top_rows, cumulative_counts)
                if total >= limit
            ),
            [],
        )
        candidate_types = sorted(
            {row.kind for row in top_rows if row.standing >= cutoff}
        )
        candidate_filter = (
            f"{event_type_expr} IN ({literals(candidate_types)})"
            if candidate_types
            else "false"
        )
        return self.rate(
            add_features(add_codegen_barrier(log).filter(candidate_filter)),
            candidate_filter,
        )
