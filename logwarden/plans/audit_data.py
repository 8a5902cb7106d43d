"""Lazily built input and derived tables for a single run."""

import hashlib
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import (
    with_columns,
    literal,
    alias_expressions,
    add_codegen_barrier,
)
from logwarden.operators.alerts import AlertFilter, get_top_risk_candidates
from logwarden.operators.baselines import (
    SCORING_BASELINE_COLUMNS,
    compute_account_baselines,
    build_role_baselines,
    with_profiles,
)
from logwarden.operators.detector import (
    RULE_OUTCOMES,
    RankedVectors,
    count_vectors,
    score_by_account,
    score_counted_vectors,
    score_vectors,
)
from logwarden.operators.evaluation import LABEL_INPUTS, with_label
from logwarden.operators.features import (
    EVENT_FEATURES,
    FEATURES,
    BASELINE_SOURCE_COLUMNS,
    ExpectedSystems,
    FirstAccesses,
    BaselineLookup,
    count_account_event_types,
    count_account_vectors,
    build_log_features,
)
from logwarden.operators.forest import ForestSettings, IsolationForest
from logwarden.operators.ordering import with_row_number
from logwarden.operators.percentiles import ScoreDistribution, score_counts
from logwarden.operators.profiles import (
    DEFAULT_AS_OF,
    standardise_profiles,
    apply_profile_updates,
)
from logwarden.operators.risk import (
    RISK_COLUMNS,
    with_boost,
    with_deviation_score,
    with_risk,
)
from logwarden.operators.skew import KeyFilter
from logwarden.operators.standardise import pack_labels, standardise_log, unpack_labels
from logwarden.schemas import LOG_FIELDS
from logwarden.sources.feed import deduplicate_messages, parse_messages
from logwarden.sources.filesystem import Location
from logwarden.sources.inputs import (
    Source,
    as_inputs,
    locate,
    open_input,
    read_input,
    require_columns,
)
from logwarden.sources.records import get_accepted_records
from logwarden.sources.store import (
    Store,
    map_concurrently,
    materialise,
    run_concurrently,
)
from logwarden.sources.uploads import parse_uploads


class AuditData:
    """Shared data access for jobs. Only the inputs of the tables that a job uses are read.

    If the source provides precomputed ``scored_events``, all ``scored_`` methods return those.
    """

    _HISTORY_INPUTS = ("access_log", "user_profiles", "dept_resources")

    def __init__(
        self, spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
    ):
        self.spark = spark
        self.source = source
        self.as_of = as_of
        self._has_stored_run = bool(as_inputs(source).scored_events)

    def read(self, table: str) -> DataFrame:
        """Read and validate a raw input table."""
        return read_input(self.spark, self.source, table)

    def validate(self) -> list[DataFrame]:
        """Open the three detection inputs to fail fast if any is invalid."""
        return self.side_by_side("log", "profiles", "dept_resources")

    @cached_property
    def fingerprint(self) -> str:
        """A hash of the as-of date and the detection inputs, which changes when they do."""
        paths = (
            locate(self.spark, self.source, table) for table in self._HISTORY_INPUTS
        )
        signatures = [
            (path, Location(self.spark, path).signature()) for path in paths if path
        ]
        return hashlib.sha256(repr((signatures, self.as_of)).encode()).hexdigest()[:16]

    @cached_property
    def log(self) -> DataFrame:
        """The standardised access log."""
        return standardise_log(self._raw_log)

    @cached_property
    def event_count(self) -> int:
        return self.log.count()

    @cached_property
    def profiles(self) -> DataFrame:
        """The standardised user profiles, one row per account."""
        return standardise_profiles(self.read("user_profiles"), self.as_of)

    @cached_property
    def dept_resources(self) -> DataFrame:
        return self.read("dept_resources")

    @cached_property
    def feed_records(self) -> DataFrame:
        """All records parsed from the deduplicated feed messages, including rejected records."""
        return parse_messages(deduplicate_messages(self.read("api_messages")))

    @cached_property
    def feed(self) -> DataFrame:
        """The feed's accepted events, standardised."""
        return standardise_log(get_accepted_records(self.feed_records))

    def log_followed_by_feed(self, feed_condition: str = "true") -> DataFrame:
        """Append feed events matching ``feed_condition`` to the raw log and reassign event ids."""
        log_events = self.read("access_log").selectExpr(
            "0 AS part", "event_id AS id", "0 AS place", *LOG_FIELDS
        )
        feed_events = get_accepted_records(self.feed_records).filter(feed_condition)
        events = log_events.union(
            feed_events.selectExpr("1", "message_id", "record_no", *LOG_FIELDS)
        )
        numbered_df = with_row_number(events, "event_id", ["part", "id", "place"])
        return numbered_df.select("event_id", *LOG_FIELDS)

    def deliveries(
        self, include_extras: bool = False, ingested_df: DataFrame | None = None
    ) -> DataFrame:
        """Return standardised events from the uploads and the feed, whichever are available.

        Includes ``origin``, ``origin_id``, ``record_no`` and, optionally, ``extra_fields``.
        Files and messages whose origin and id appear in ``ingested_df`` are not parsed.
        """
        has_feed = locate(self.spark, self.source, "api_messages")
        has_uploads = as_inputs(self.source).upload_folder or locate(
            self.spark, self.source, "landing_files"
        )

        def exclude_ingested(df: DataFrame, origin: str, key: str) -> DataFrame:
            if ingested_df is None:
                return df
            ingested_ids = ingested_df.filter(f"origin = {literal(origin)}").select(
                *alias_expressions(**{key: "origin_id"})
            )
            return df.join(ingested_ids.distinct(), key, "left_anti")

        def select_accepted_with_origin(
            records: DataFrame, origin: str, key: str
        ) -> DataFrame:
            fields = ("record_no", *LOG_FIELDS, *["extra_fields"] * include_extras)
            return get_accepted_records(records).select(
                *alias_expressions(origin=literal(origin), origin_id=key), *fields
            )

        source_dfs = []
        if has_uploads or not has_feed:
            files = exclude_ingested(self.read("landing_files"), "csv_log", "file_id")
            source_dfs.append(
                select_accepted_with_origin(
                    parse_uploads(files, "log", include_extras), "csv_log", "file_id"
                )
            )
        if has_feed:
            messages = exclude_ingested(
                deduplicate_messages(self.read("api_messages")), "api", "message_id"
            )
            source_dfs.append(
                select_accepted_with_origin(
                    parse_messages(messages, include_extras), "api", "message_id"
                )
            )
        return standardise_log(reduce(DataFrame.unionByName, source_dfs))

    @cached_property
    def accounts(self) -> DataFrame:
        """The ``SCORING_BASELINE_COLUMNS`` of every account in the log, materialised.

        Each task shuffles partial aggregates for every account it reads, so unused ones are pruned.
        """
        baselines = with_profiles(compute_account_baselines(self.log), self.profiles)
        return materialise(baselines.select(*SCORING_BASELINE_COLUMNS))

    @cached_property
    def habits(self) -> BaselineLookup:
        return BaselineLookup(self.accounts, build_role_baselines(self.accounts))

    @cached_property
    def systems(self) -> ExpectedSystems:
        return ExpectedSystems(self.dept_resources)

    @cached_property
    def firsts(self) -> FirstAccesses:
        """The log's first accesses, materialised."""
        return FirstAccesses(self.log)

    @cached_property
    def features(self) -> DataFrame:
        """The log with its features and their baseline context. Not materialised."""
        return self.add_features(self.log)

    @cached_property
    def vectors(self) -> DataFrame:
        """Distinct feature vectors per account, with event counts in ``load``. Not materialised."""
        self.validate()
        return count_account_vectors(
            self.log, *self.side_by_side("firsts", "habits", "systems")
        )

    def add_features(self, events: DataFrame) -> DataFrame:
        """Compute features for the full log or a subset of its events."""
        self.validate()
        return build_log_features(
            events, *self.side_by_side("firsts", "habits", "systems")
        )

    def add_features_to_few(self, events: DataFrame) -> DataFrame:
        """Like ``add_features``, for a small subset of accounts. Scans ``events`` twice."""
        self.validate()
        first_accesses, baseline_lookup, expected_systems = self.side_by_side(
            "firsts", "habits", "systems"
        )
        return build_log_features(
            events,
            first_accesses.narrowed_to(events),
            baseline_lookup,
            expected_systems,
        )

    def train_forest(
        self, store: Store, settings: ForestSettings = ForestSettings()
    ) -> IsolationForest:
        """Train an isolation forest on the log's features and write its nodes to ``store``."""
        totals = {0: self._prepare_training()}
        return IsolationForest.train(
            self.log, store, settings, self.add_features_to_few, totals=totals
        )

    def vector_scores(self, forest: IsolationForest) -> DataFrame:
        """Return the ``anomaly_score`` and event count (``load``) of the log's feature vectors."""
        if not set(forest.features) <= set(FEATURES):
            return score_vectors(self.features, forest)
        return add_codegen_barrier(forest.score(self.vectors))

    def scored_in_full(
        self, store: Store, settings: ForestSettings = ForestSettings()
    ) -> DataFrame:
        """Score events with the full detector, keeping all columns, and save the detector."""
        if self._has_stored_run:
            return self.stored_run()
        if not set(settings.features) <= set(FEATURES):
            # With custom features, the number of distinct vectors per account is unbounded.
            return self._ranked_vectors(store, settings).rate(self.features)

        def train_and_save_forest() -> IsolationForest:
            forest = self.train_forest(store, settings)
            forest.save_settings(store)
            return forest

        self._prepare_training()
        features = self.add_features(self.firsts.with_part(self.log))
        forest, vectors = run_concurrently(
            self.spark, train_and_save_forest, lambda: materialise(self.vectors)
        )
        return score_by_account(features, vectors, forest, store)

    def scored_contenders(self, count: int, *columns: str) -> DataFrame:
        """Like ``scored_by_forest``, but only guaranteed to include the ``count`` riskiest events.

        They are ranked against all events without writing an event-level table.
        """
        if self._has_stored_run:
            return self.stored_run(*columns)
        vectors = self._ranked_vectors(
            Store(self.spark), ForestSettings(), *RULE_OUTCOMES
        )
        scored_df = vectors.rate_contenders(self.log, self.add_features, count)
        output_columns = (
            "anomaly_score",
            "event_id",
            *columns,
            *RULE_OUTCOMES,
            "percentile",
            *RISK_COLUMNS,
        )
        return scored_df.select(*dict.fromkeys(output_columns))

    def scored_by_forest(self, *columns: str) -> DataFrame:
        """Like ``scored_in_full``, but faster because unrequested columns are pruned.

        ``columns`` may include any column of ``features`` and the analyst label ``y_true_pseudo``.
        """
        if self._has_stored_run:
            return self.stored_run(*columns)
        scores = self.stored_scores(*columns)
        counts_df = materialise(score_counts(scores, "anomaly_score"))
        # If the distribution is too large to broadcast, ranking shuffles events with rare scores.
        ranked_df = unpack_labels(
            ScoreDistribution(counts_df, "anomaly_score").rank(pack_labels(scores))
        )
        return with_risk(ranked_df)

    def stored_run(self, *columns: str) -> DataFrame:
        """Read the source's ``scored_events``, requiring the score columns and ``columns``."""
        scored_df = open_input(self.spark, self.source, "scored_events")
        required_columns = {
            "event_id",
            "anomaly_score",
            "boost",
            "is_routine",
            *RISK_COLUMNS,
            *columns,
        }
        needs_label = "y_true_pseudo" in required_columns
        if needs_label:
            required_columns = required_columns - {"y_true_pseudo"} | set(LABEL_INPUTS)
        require_columns(scored_df, "scored_events", sorted(required_columns))
        return with_label(scored_df) if needs_label else scored_df

    def stored_scores(
        self, *columns: str, settings: ForestSettings = ForestSettings()
    ) -> DataFrame:
        """Materialise each event's unranked anomaly score and boost, along with ``columns``."""
        forest = self.train_forest(Store(self.spark), settings)
        scores = with_label(with_boost(forest.score(self.features)))
        output_columns = dict.fromkeys(
            ("event_id", *columns, "anomaly_score", "boost", "is_routine")
        )
        return materialise(scores.select(*output_columns))

    def scored_by_deviation(
        self, only: str = "true", top: tuple[AlertFilter, int] | None = None
    ) -> DataFrame:
        """Score events by their summed deviations instead of the forest, keeping all columns.

        No model is trained, so every value can be verified by hand. Baselines and ranks come from
        the full log, but are joined just to the events that match the SQL predicate ``only``.

        Alternatively, pass an alert filter and a count N as ``top``. Every event is still scored,
        but the result is only guaranteed to include the N riskiest events that pass the filter.
        """
        if top and only != "true":
            raise ValueError("Give either only or top, not both")
        if self._has_stored_run:
            return with_columns(
                self.stored_run(*FEATURES).filter(only), raw_score="anomaly_score"
            )
        if top:
            features, distribution = self._deviation_contenders(*top)
        else:
            features = self.add_features(self.log.filter(only))
            distribution = ScoreDistribution(
                materialise(self.deviation_counts()), "raw_score"
            )
        return with_risk(distribution.rank(with_boost(with_deviation_score(features))))

    def deviation_counts(self) -> DataFrame:
        """Count the events per deviation score.

        Scores depend on few columns besides the account, so events are aggregated before the join.
        """
        event_groups = self.log.groupBy(
            "user_id", *BASELINE_SOURCE_COLUMNS.values()
        ).count()
        scores = with_deviation_score(self.habits.compare(event_groups))
        return scores.groupBy("raw_score").agg(*alias_expressions(events="sum(count)"))

    def side_by_side(self, *properties: str) -> list:
        """Evaluate properties concurrently. They must not share a dependency not yet cached."""
        return map_concurrently(
            self.spark, lambda name: getattr(self, name), properties
        )

    def _prepare_training(self) -> int:
        """Build the dependencies of the training sample and return the event count."""
        self.validate()
        return self.side_by_side("firsts", "habits", "systems", "event_count")[-1]

    def _deviation_contenders(
        self, alert_filter: AlertFilter, count: int
    ) -> tuple[DataFrame, ScoreDistribution]:
        """Return features for top alert candidates and the overall deviation score distribution.

        Equivalent events are scored together per account to avoid shuffling timestamps and strings.
        """
        self.validate()
        keys = ("user_id", *EVENT_FEATURES)
        event_groups = count_account_event_types(
            self.log, *self.side_by_side("firsts", "habits", "systems")
        )
        event_groups = with_boost(with_deviation_score(event_groups))
        event_groups = materialise(
            event_groups.select(
                *keys, "department", "raw_score", *RULE_OUTCOMES, "load"
            )
        )
        counts_df = materialise(
            event_groups.groupBy("raw_score").agg(
                *alias_expressions(events="sum(load)")
            )
        )
        distribution = ScoreDistribution(counts_df, "raw_score")
        candidates = get_top_risk_candidates(
            alert_filter.apply(with_risk(distribution.rank(event_groups))), count
        )
        events = KeyFilter(candidates, keys).apply(add_codegen_barrier(self.log))
        return self.add_features_to_few(events), distribution

    def _ranked_vectors(
        self, store: Store, settings: ForestSettings, *extra_columns: str
    ) -> RankedVectors:
        """Train and save a forest while counting feature vectors, then score and rank them."""

        def build_vector_counts() -> DataFrame:
            features = with_boost(self.add_features(self.log))
            return materialise(
                count_vectors(features, (*settings.features, *extra_columns))
            )

        self._prepare_training()
        forest, vectors = run_concurrently(
            self.spark, lambda: self.train_forest(store, settings), build_vector_counts
        )
        scored_df, _ = run_concurrently(
            self.spark,
            lambda: score_counted_vectors(vectors, forest),
            lambda: forest.save_settings(store),
        )
        return RankedVectors(scored_df, store, forest)

    @cached_property
    def _raw_log(self) -> DataFrame:
        return self.read("access_log")


class UpdatedAuditData(AuditData):
    """``AuditData`` with feed events appended to the log and profile updates applied."""

    _HISTORY_INPUTS = (*AuditData._HISTORY_INPUTS, "api_messages", "profile_updates")

    @cached_property
    def profiles(self) -> DataFrame:
        base_profiles = standardise_profiles(self.read("user_profiles"), self.as_of)
        return apply_profile_updates(
            base_profiles, self.read("profile_updates"), self.as_of
        )

    @cached_property
    def _raw_log(self) -> DataFrame:
        return self.log_followed_by_feed()
