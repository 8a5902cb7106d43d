"""Summary reports for the standardised log and the account baselines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from logwarden.functions.dates import MICROS_PER_SECOND, micros_between
from logwarden.functions.numeric import ratio
from logwarden.functions.sql import (
    with_columns,
    inline,
    literal,
    alias_expressions,
    struct,
)
from logwarden.operators.ordering import with_row_number
from logwarden.operators.statistics import (
    QUARTILES,
    unpivot_columns,
    describe,
    rank_values,
    value_counts,
    fill_missing_keys,
)

LABEL_FIELDS = ("action", "time_classification", "resource_sensitivity")
BASELINE_MEASURES = ("pct_offhours", "pct_export", "pct_failure", "mean_sensitivity")
ALERT_DEADLINE_SECONDS = 300

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def summarise_ingestion(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row of counts, the date range, and the failure, off-hours and export rates."""
    user_resource_stats = log.groupBy("user_id", "resource").agg(
        *alias_expressions(
            events="count(*)",
            earliest="min(timestamp)",
            latest="max(timestamp)",
            failures="sum(is_failure)",
            offhours="sum(is_offhours)",
            exports="sum(is_export)",
        )
    )
    profile_count = directory.select(*alias_expressions(profile_rows="count(*)"))
    return user_resource_stats.unionByName(
        profile_count, allowMissingColumns=True
    ).select(
        *alias_expressions(
            events="coalesce(sum(events), 0)",
            profile_rows="sum(profile_rows)",
            first_date="date(min(earliest))",
            last_date="date(max(latest))",
            users="count(DISTINCT user_id)",
            resources="count(DISTINCT resource)",
            failure_rate="sum(failures) / sum(events)",
            offhours_rate="sum(offhours) / sum(events)",
            export_rate="sum(exports) / sum(events)",
        )
    )


def count_labels(log: DataFrame) -> DataFrame:
    """Return each label's count, share and rank in its field. Label cardinality is unbounded."""
    label_structs = (
        struct(field_name=literal(field), label=field) for field in LABEL_FIELDS
    )
    counts = (
        log.selectExpr(inline(label_structs))
        .filter("label IS NOT NULL")
        .groupBy("field_name", "label")
        .agg(
            *alias_expressions(
                events="count(*)", share=ratio("count(*)", str(log.count()))
            )
        )
    )
    ranked = with_row_number(
        counts, "label_rank", [desc("events"), "label"], by=["field_name"]
    )
    return with_columns(ranked, label_rank="int(label_rank)")


def count_by_hour(log: DataFrame) -> DataFrame:
    """Count events by hour of day, including hours with no events."""
    counts = log.groupBy("hour").agg(*alias_expressions(events="count(*)"))
    return fill_missing_keys(counts, "hour", range(24), "events")


def count_by_month(log: DataFrame) -> DataFrame:
    """Count events per month and compute the ratio to the previous calendar month.

    The unpartitioned window is safe because it covers only one row per month.
    """
    counts = (
        with_columns(
            log.filter("timestamp IS NOT NULL"), month_no="year(timestamp) * 12 + month"
        )
        .groupBy("month_no", "year_month")
        .agg(*alias_expressions(n_events="count(*)"))
    )
    previous_count = "max(n_events) OVER (ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return with_columns(counts, ratio_to_previous=f"n_events / {previous_count}").drop(
        "month_no"
    )


def estimate_monthly_reach(log: DataFrame) -> DataFrame:
    """Estimate distinct users, resources and IP addresses per month and overall ("all").

    The log is scanned once; the overall estimates come from merging the monthly HLL sketches.
    """
    distinct_columns = {
        "users": "user_id",
        "resources": "resource",
        "addresses": "source_ip",
    }
    # Hash the values first because the sketch ignores empty strings.
    sketches = {
        name: f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_DISTINCT_SKETCH_BITS})"
        for name, column in distinct_columns.items()
    }
    monthly_sketches = log.groupBy("year_month").agg(
        *alias_expressions(events="count(*)", **sketches)
    )
    # Merging a sketch with itself discards its running estimate, which depends on row order.
    estimates = {
        name: f"hll_sketch_estimate(hll_union(hll_union_agg({name}), hll_union_agg({name})))"
        for name in distinct_columns
    }
    placeholder_row = log.sparkSession.sql("SELECT 0L AS events")
    periods = with_columns(
        monthly_sketches.unionByName(placeholder_row, allowMissingColumns=True),
        year_month="explode(array_compact(array(year_month, 'all')))",
    )
    return periods.groupBy("year_month").agg(
        *alias_expressions(events="sum(events)", **estimates)
    )


def estimate_feed_latency(feed: DataFrame) -> DataFrame:
    """Summarise ingestion latency by topic and arrival date, with approximate percentiles."""
    delays = with_columns(
        feed.filter("timestamp IS NOT NULL"),
        received_date="date(received_at)",
        delay=f"{micros_between('timestamp', 'received_at')} / {MICROS_PER_SECOND}",
    )
    quantiles = "approx_percentile(delay, array(0.5, 0.95, 0.99), 10000)"
    return delays.groupBy("topic", "received_date").agg(
        *alias_expressions(
            events="count(*)",
            over_five_minutes=f"count_if(delay > {ALERT_DEADLINE_SECONDS})",
            max_delay="max(delay)",
            p50_delay=f"{quantiles}[0]",
            p95_delay=f"{quantiles}[1]",
            p99_delay=f"{quantiles}[2]",
        )
    )


def summarise_roles(baselines: DataFrame) -> DataFrame:
    """Return total, active and stale account counts and mean baselines per privilege level."""
    metrics = ("pct_offhours", "pct_weekend", "pct_export", "mean_sensitivity")
    return (
        baselines.filter("privilege_level IS NOT NULL")
        .groupBy("privilege_level")
        .agg(
            *alias_expressions(
                users="count(*)",
                active_users="count_if(total_events > 0)",
                stale_users="count_if(stale_account = 1)",
                **{metric: f"avg({metric})" for metric in metrics},
            )
        )
    )


def describe_baselines(baselines: DataFrame) -> DataFrame:
    """Return summary statistics for each baseline measure across accounts."""
    counts = value_counts(
        unpivot_columns(baselines, BASELINE_MEASURES, "measure"), "measure"
    )
    stats = describe(rank_values(counts, "measure"), "measure").drop("nonzero_rate")
    stats = stats.withColumnRenamed("observations", "users")
    return fill_missing_keys(stats, "measure", BASELINE_MEASURES, "users")


def describe_offhours_by_role(baselines: DataFrame) -> DataFrame:
    """Return box-plot statistics of account off-hours rates for each privilege level."""
    rates = with_columns(
        baselines.filter("privilege_level IS NOT NULL"), value="pct_offhours"
    )
    ranked = rank_values(value_counts(rates, "privilege_level"), "privilege_level")
    return describe(ranked, "privilege_level").selectExpr(
        "privilege_level", "observations AS users", "min_value", *QUARTILES, "max_value"
    )


def bin_inactivity(baselines: DataFrame, bins: int = 30) -> DataFrame:
    """Count total and stale accounts in equal-width bins of ``days_inactive``.

    ``baselines`` is scanned twice.
    """
    non_null = baselines.filter("days_inactive IS NOT NULL")
    min_days, max_days = non_null.selectExpr(
        "min(days_inactive)", "max(days_inactive)"
    ).collect()[0]
    min_days, span, output_bins = (
        (0, 0, 0) if min_days is None else (min_days, max_days - min_days, bins)
    )
    bin_index = f"{bins} * (bigint(days_inactive) - ({min_days})) DIV {span or 1}"
    counts = (
        with_columns(non_null, bin=f"int(least({bin_index}, {bins - 1}))")
        .groupBy("bin")
        .agg(
            *alias_expressions(
                users="count(*)", stale_users="count_if(stale_account = 1)"
            )
        )
    )
    edges = alias_expressions(
        lower_edge=f"{min_days} + bin * {span}L / {bins}",
        upper_edge=f"{min_days} + (bin + 1) * {span}L / {bins}",
    )
    filled = fill_missing_keys(counts, "bin", range(bins), "users", "stale_users")
    return filled.filter(f"bin < {output_bins}").select(
        "bin", *edges, "users", "stale_users"
    )
