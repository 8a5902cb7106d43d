"""Jobs that train the anomaly model and compute risk scores from features."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logwarden.functions.sql import literal, alias_expressions
from logwarden.operators.estimators import detector_pipeline
from logwarden.operators.features import DEVIATIONS, FEATURES, with_earliest_flag
from logwarden.operators.forest import ForestSettings, IsolationForest, sample_events
from logwarden.operators.percentiles import with_approximate_percentile
from logwarden.operators.risk import (
    BOOST_RULES,
    RISK_COLUMNS,
    with_boost,
    with_risk,
    with_rule_points,
)
from logwarden.operators.score_summaries import ScoreSketchStore
from logwarden.operators.skew import Lookup
from logwarden.operators.standardise import standardise_log
from logwarden.plans.audit_data import AuditData
from logwarden.plans.frozen import FrozenHistory
from logwarden.plans.timing import Stopwatch
from logwarden.sources.filesystem import Location
from logwarden.sources.inputs import Source, as_inputs, open_input, require_columns
from logwarden.sources.records import get_accepted_records
from logwarden.sources.store import Store, materialise
from logwarden.sources.uploads import parse_uploads

# Output metric columns for events scored against a stored history.
NEW_EVENT_METRICS = (
    "total_events",
    *DEVIATIONS,
    "is_first_time_resource",
    "boost",
    "is_routine",
    "anomaly_score",
    "percentile",
    "risk_score",
    "severity",
)


def score_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute a risk score and severity for every event from the raw log and profiles.

    This is the main detection job. It writes ``scored_events`` with all feature columns and saves
    the detector for later scoring.
    """
    store = Store(spark, output)
    scored = store.write(
        "scored_events", AuditData(spark, source).scored_in_full(store, settings)
    )
    event_columns = ("event_id", "timestamp", "user_id", "department")
    return scored.select(
        *event_columns, "anomaly_score", "boost", "is_routine", *RISK_COLUMNS
    )


def train_isolation_forest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the anomaly model, save it for scoring jobs, and return its table of tree nodes."""
    store = Store(spark, output)
    forest = AuditData(spark, source).train_forest(store, settings)
    forest.save_settings(store)
    return forest.nodes.drop("forest")


def forest_anomaly_scores(
    spark: SparkSession, source: Source, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score every event with the forest and flag the most anomalous fraction (10% by default)."""
    data = AuditData(spark, source)
    forest = data.train_forest(Store(spark), settings)
    scored = forest.score(data.features)
    scored = materialise(
        scored.select("event_id", "user_id", "mean_path_length", "anomaly_score")
    )
    return forest.calibrated(scored, settings.contamination).with_decision(scored)


def forest_score_attribution(
    spark: SparkSession, source: Source, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute each feature's contribution to the anomaly score of every event."""
    data = AuditData(spark, source)
    forest = data.train_forest(Store(spark), settings)
    attributions = forest.attribute(forest.score(data.features))
    return attributions.select(
        "event_id", "user_id", "anomaly_score", "contributions", "top_feature"
    )


def apply_saved_detector(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    history: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Scale and score feed events with the Spark ML model saved as ``detector_model``.

    If no model exists, one is first fitted on the log and saved; an existing model is never
    modified. Event features are computed against the baselines in ``history``.
    """
    data = AuditData(spark, source)
    store = Store(spark, output)
    path = store.path("detector_model")
    if not store.has("detector_model"):
        if Location(spark, path).exists():
            raise FileNotFoundError(f"The model in {path} was not saved to the end")
        training = materialise(data.features.select("event_id", *settings.features))
        detector_pipeline(settings).fit(training).write().session(spark).save(path)
        Location(spark, f"{path}/_SUCCESS").touch()

    model = PipelineModel.read().session(spark).load(path)
    assembler, forest_model, _ = model.stages
    events = materialise(
        data.feed.limit(0) if forest_model.forest.score_offset is None else data.feed
    )
    frozen_history = FrozenHistory(data, Store(spark, history or store.path("history")))
    scaled = vector_to_array(col("scaled_features"))
    feature_columns = (
        scaled[index].alias(name) for index, name in enumerate(assembler.getInputCols())
    )
    return model.transform(frozen_history.features(events)).select(
        "message_id",
        "record_no",
        *feature_columns,
        "anomaly_score",
        "decision_value",
        "is_outlier",
    )


def merged_score_ranks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Store a score sketch per night and rank feed events against the merged sketches.

    By default, the nights come from the access log. If the source provides ``scored_events``, such
    as the output of ``score_new_batch``, only its nights are added and the log is not scored.
    """
    data = AuditData(spark, source)
    store = Store(spark, output)
    frozen_history = FrozenHistory(data, Store(spark, history or store.path("history")))
    if as_inputs(source).scored_events:
        scored = open_input(spark, source, "scored_events")
        require_columns(scored, "scored_events", ["timestamp", "anomaly_score"])
    else:
        scored = frozen_history.forest.score(data.features)
    sketches = ScoreSketchStore(store)
    sketches.add(scored)

    metric_columns = (
        "anomaly_score",
        "percentile",
        "boost",
        "is_routine",
        "risk_score",
        "severity",
    )
    return frozen_history.forest_scorer(store.folder)(materialise(data.feed)).select(
        "message_id",
        "record_no",
        *alias_expressions(history_events=f"{sketches.events()}L"),
        *metric_columns,
    )


def score_with_saved_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    training_events: int = 1_200,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on a small sample, save and reload the model, and score the log without retraining.

    Writes ``model_scores``, and the duration and throughput of each stage as ``stage_timings``.
    """
    store = Store(spark, output)
    data = AuditData(spark, source)
    stopwatch = Stopwatch()
    with stopwatch.stage("features"):
        features = materialise(data.features.select("event_id", "user_id", *FEATURES))
    with stopwatch.stage("training"):
        sample = materialise(sample_events(features, training_events, settings.seed))
        trained_forest = IsolationForest.train(sample, store, settings)
        trained_forest.calibrated(
            trained_forest.score(sample), settings.contamination
        ).save_settings(store)
    with stopwatch.stage("scoring"):
        forest = IsolationForest.load(store)
        sample_lookup = Lookup(
            sample.selectExpr("event_id", "1 AS in_sample"), ["event_id"]
        )
        scores = forest.score(sample_lookup.attach(features)).selectExpr(
            "event_id",
            "user_id",
            "coalesce(in_sample, 0) AS in_sample",
            "anomaly_score",
            f"anomaly_score - {literal(forest.score_offset)} AS ml_score",
        )
        stored = store.write("model_scores", scores)
    store.write("stage_timings", stopwatch.as_table(spark, stored.count()))
    return stored


def score_new_batch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Score the source's uploaded logs against a stored history and write ``scored_batch``.

    ``history`` holds published snapshots or the output of a nightly run. It must be complete and is
    not modified; no access log is read and nothing is trained. If omitted, a history is first built
    from the source's access log. Within the batch, only an account's earliest access to a resource
    can be flagged as a first-time access.
    """
    data = AuditData(spark, source)
    score = FrozenHistory(
        None if history else data, Store(spark, history)
    ).forest_scorer()
    events = materialise(
        standardise_log(
            get_accepted_records(parse_uploads(data.read("landing_files"), "log"))
        )
    )
    record_key = ("file_id", "record_no")
    scored = score(with_earliest_flag(events, record_key), may_be_first="is_earliest")
    stored = Store(spark, output).write("scored_batch", scored.drop("is_earliest"))
    return stored.select(
        *record_key, "timestamp", "user_id", "resource", *NEW_EVENT_METRICS
    )


def rule_boosts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's risk points per rule, total boost and routine-activity flag."""
    boosted = with_boost(with_rule_points(AuditData(spark, source).features))
    return boosted.select(
        "event_id", *(rule.name for rule in BOOST_RULES), "boost", "is_routine"
    )


def risk_from_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Convert raw scores (summed deviations) to exact percentiles, risk scores and severities."""
    scored = AuditData(spark, source).scored_by_deviation()
    return scored.select("event_id", "raw_score", "percentile", *RISK_COLUMNS)


def approx_risk_scores(
    spark: SparkSession, source: Source, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score events with percentiles from a sketch, for logs too large to rank exactly."""
    scores = AuditData(spark, source).stored_scores(settings=settings)
    return with_risk(with_approximate_percentile(scores, "anomaly_score")).select(
        "event_id",
        "anomaly_score",
        "percentile",
        "boost",
        "is_routine",
        "risk_score",
        "severity",
    )
