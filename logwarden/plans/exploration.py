"""Exploratory analysis jobs for the log, baselines and features.

``exploratory_report`` runs the full analysis; the other jobs each produce one report.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import alias_expressions
from logwarden.operators import evaluation, feature_reports, log_reports, risk_reports
from logwarden.operators.baselines import compute_account_baselines, with_profiles
from logwarden.operators.features import FEATURES
from logwarden.plans.audit_data import AuditData
from logwarden.plans.frozen import FrozenHistory
from logwarden.sources.inputs import Source
from logwarden.sources.store import Store, materialise


def exploratory_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Analyse the log, baselines, features and model, write the reports and return a summary."""
    data = AuditData(spark, source)
    log, accounts = data.log, data.accounts
    scored = materialise(data.scored_by_forest(*FEATURES, "y_true_pseudo"))
    report_builders = {
        "feature_correlation": lambda: feature_reports.correlate_features(scored),
        "label_shares": lambda: log_reports.count_labels(log),
        "baseline_statistics": lambda: log_reports.describe_baselines(accounts),
        "offhours_by_privilege": lambda: log_reports.describe_offhours_by_role(
            accounts
        ),
        "feature_statistics": lambda: feature_reports.describe_features(scored),
        "feature_importance": lambda: feature_reports.rank_features(scored),
        "inactivity_histogram": lambda: log_reports.bin_inactivity(accounts),
        "hourly_activity": lambda: log_reports.count_by_hour(log),
        "monthly_volume": lambda: log_reports.count_by_month(log),
        "risk_summary": lambda: risk_reports.summarise_risk(scored),
        "risk_histogram": lambda: risk_reports.bin_risk(scored),
        "detection_metrics": lambda: evaluation.compute_metrics(scored),
        "threshold_sweep": lambda: evaluation.sweep_thresholds(scored),
    }
    return _build_final_summary(
        accounts, Store(spark, output).write_all(report_builders)
    )


def ingest_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the ingested data: volume, date range, accounts, systems and key rates."""
    data = AuditData(spark, source)
    return log_reports.summarise_ingestion(data.log, data.read("user_profiles"))


def label_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Break the log down by action, time class and sensitivity."""
    return log_reports.count_labels(AuditData(spark, source).log)


def hourly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count events by hour of day."""
    return log_reports.count_by_hour(AuditData(spark, source).log)


def monthly_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per month to identify volume spikes."""
    return log_reports.count_by_month(AuditData(spark, source).log)


def approx_monthly_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct account, system and IP address counts per month and overall."""
    return log_reports.estimate_monthly_reach(AuditData(spark, source).log)


def approx_feed_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily delivery latency per sender to check if five-minute alerting is feasible."""
    return log_reports.estimate_feed_latency(AuditData(spark, source).feed)


def baseline_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare baseline behaviour and stale accounts across privilege levels."""
    data = AuditData(spark, source)
    return log_reports.summarise_roles(
        with_profiles(compute_account_baselines(data.log), data.profiles)
    )


def baseline_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the distribution of the four baseline metrics across accounts."""
    return log_reports.describe_baselines(
        compute_account_baselines(AuditData(spark, source).log)
    )


def offhours_by_privilege(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box-plot statistics of account off-hours rates for each privilege level."""
    data = AuditData(spark, source)
    accounts = with_profiles(compute_account_baselines(data.log), data.profiles)
    return log_reports.describe_offhours_by_role(accounts)


def inactivity_histogram(
    spark: SparkSession, source: Source, bins: int = 30
) -> DataFrame:
    """Build a histogram of days inactive for the accounts in the log, with stale account counts."""
    return log_reports.bin_inactivity(AuditData(spark, source).accounts, bins)


def feature_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact summary statistics and the activation rate of each feature."""
    return feature_reports.describe_features(AuditData(spark, source).features)


def approx_feature_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of every feature from sketches."""
    return feature_reports.estimate_feature_quartiles(AuditData(spark, source).features)


def feature_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the feature correlation matrix to identify redundant features."""
    return feature_reports.correlate_features(AuditData(spark, source).features)


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each feature's drift between the log and the feed, as a signal for retraining."""
    data = AuditData(spark, source)
    feed_features = FrozenHistory(data, Store(spark)).features(materialise(data.feed))
    return feature_reports.compare_distributions(data.vectors, feed_features, "load")


def feature_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank features by the strength of their correlation with the full detector's risk score."""
    return feature_reports.rank_features(
        AuditData(spark, source).scored_by_forest(*FEATURES)
    )


def _build_final_summary(
    accounts: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    """Union the account totals with a few small reports and aggregate them into one row."""
    summary_inputs = (
        accounts.select(
            *alias_expressions(
                users="count(*)",
                stale="count_if(stale_account = 1)",
                share="avg(stale_account)",
            )
        ),
        reports["risk_histogram"].select("severity", "events"),
        reports["risk_summary"].select("median_risk"),
        reports["detection_metrics"].select("recall_score", "critical_precision"),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_inputs
    ).select(
        *alias_expressions(
            events_analysed="sum(events)",
            users_profiled="max(users)",
            stale_users="max(stale)",
            stale_share="max(share)",
            critical_events="sum(if(severity = 'CRITICAL', events, 0))",
            high_events="sum(if(severity = 'HIGH', events, 0))",
            median_risk="max(median_risk)",
            recall_score="max(recall_score)",
            critical_precision="max(critical_precision)",
        )
    )
