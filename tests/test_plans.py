"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from logwarden.functions.sql import add_codegen_barrier
from logwarden.plans import baselining, exploration, investigation
from logwarden.plans.audit_data import AuditData
from logwarden.sources.store import Store

JIT_METHOD_LIMIT = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_report_prunes_unused_columns(spark, sample_inputs, plan_of):
    plan = plan_of(exploration.hourly_activity(spark, sample_inputs))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<timestamp:timestamp_ntz>"]


def test_regulated_systems_filter_is_pushed_down(spark, sample_inputs, plan_of):
    plan = plan_of(investigation.regulated_system_audit(spark, sample_inputs))
    assert "PushedFilters: [In(resource, [GL_System,HRIS])]" in plan


def test_profiles_are_partially_deduplicated_before_shuffle(
    spark, sample_inputs, plan_of
):
    plan = plan_of(AuditData(spark, sample_inputs).profiles, "simple")
    assert re.search(r"Exchange .*WindowGroupLimit .* Partial", plan, re.DOTALL)


def test_feature_plan_has_no_windows_python_udfs_or_unused_columns(
    spark, sample_inputs, plan_of
):
    plan = plan_of(
        AuditData(spark, sample_inputs).features.drop("username", "source_ip")
    )
    assert not re.search(r"Window|Python|Cartesian|NestedLoop|username|source_ip", plan)


def test_features_shuffle_log_once_even_without_broadcast_joins(
    strained_spark, sample_inputs
):
    data = AuditData(strained_spark, sample_inputs)
    node = (
        data.add_features(data.log)._jdf.queryExecution().executedPlan().initialPlan()
    )
    operators_above_scan = []
    while node.children().size():
        operators_above_scan.append(node.nodeName())
        node = node.children().head()

    assert "time_classification" in node.toString()
    assert operators_above_scan.count("Exchange") == 1


def test_ranking_reads_materialised_scores_without_rescoring(
    spark, sample_inputs, plan_of
):
    plan = plan_of(AuditData(spark, sample_inputs).scored_in_full(Store(spark)))

    assert "Python" not in plan
    wide_scans = re.findall(r"Location: (.*)\n(?:.*\n)?ReadSchema: .*source_ip", plan)
    assert len(wide_scans) == 1 and "access_log" in wide_scans[0]


def test_feature_reports_use_built_in_aggregates_without_coalesce(
    spark, sample_inputs, plan_of
):
    reports = (exploration.approx_feature_quartiles, exploration.feature_importance)
    for job in (*reports, exploration.feature_correlation):
        assert not re.search(
            "Coalesce|Arrow|Python", plan_of(job(spark, sample_inputs))
        )


def test_trailing_activity_shuffles_log_once(spark, sample_inputs, plan_of):
    plan = plan_of(baselining.trailing_user_activity(spark, sample_inputs), "simple")
    assert plan.count("Exchange") == 1


def test_codegen_barrier_supports_self_join(spark):
    df = add_codegen_barrier(spark.range(5))
    assert df.join(df.filter("id > 1"), "id").union(df).count() == 8
