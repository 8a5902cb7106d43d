"""Tests that pre-scoring aggregations shuffle only the data that scoring needs."""

import random

import pytest

from logwarden.operators.features import ExpectedSystems
from logwarden.plans.audit_data import AuditData
from tests.support import make_input_df, collect_by_key
from tests.tables import make_event, write_inputs
from tests.traffic import sum_shuffle_metric


def test_vector_counts_do_not_shuffle_unlisted_resources(spark, tmp_path):
    rng = random.Random(3)
    log = [make_event(n, resource=rng.randbytes(1_000).hex()) for n in range(100)]
    dept_resources = [{"department": "Legal", "resource": "Wiki"}]
    data = AuditData(
        spark, write_inputs(tmp_path, access_log=log, dept_resources=dept_resources)
    )

    assert 0 < sum_shuffle_metric(data.vectors, "event_id", "dataSize") < 100 * len(log)


@pytest.mark.parametrize("pairs", [[], [("Legal", "Wiki"), ("Sales", "It's ${x}")]])
def test_blanking_unlisted_resources_preserves_cross_department_flags(spark, pairs):
    dept_resources = [
        {"department": department, "resource": resource}
        for department, resource in pairs
    ]
    systems = ExpectedSystems(make_input_df(spark, "dept_resources", dept_resources))
    accesses = [
        (f"{department}/{resource}", department, resource)
        for department in ("Legal", "Sales", "Other", None)
        for resource in ("Wiki", "wiki", "It's ${x}", "", None)
    ]
    accesses_df = spark.createDataFrame(
        accesses, "name string, department string, resource string"
    )

    def collect_flags(df):
        return collect_by_key(
            systems.flag_cross_department(df), "name", "cross_dept_access"
        )

    assert collect_flags(systems.blank_unlisted(accesses_df)) == collect_flags(
        accesses_df
    )
