"""Tests for bucketed history tables, which are joined without being shuffled."""

import pytest

from logwarden.operators.account_history import AccountHistory
from logwarden.plans.audit_data import AuditData
from logwarden.plans.investigation import account_history_lookup
from logwarden.session import BROADCAST_BYTES
from logwarden.sources.buckets import BucketedTable
from logwarden.sources.inputs import Inputs
from logwarden.sources.store import Store
from tests.support import collect_by_key, list_data_files
from tests.tables import MONDAY, make_feed_event, make_event, make_message, write_inputs


def get_operators_above_bucketed_scan(joined_df):
    node = joined_df._jdf.queryExecution().executedPlan().initialPlan()
    operators = []
    while node.children().size():
        operators.append(node.nodeName())
        node = node.children().head()
    assert "Bucketed: true" in node.toString()
    return operators


def test_large_table_is_filtered_by_semi_join_on_small_batch_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "10000")
    table = BucketedTable(Store(session), "values", ["key"])
    table.write(session.range(12_000).selectExpr("id AS key", "-id AS value"))
    batch = session.range(30).selectExpr("nullif(id % 5 * 4000, 0) AS key")

    lookup_values = table.narrowing(lambda df: collect_by_key(df, "key", "value"))

    assert lookup_values(batch) == {4_000: -4_000, 8_000: -8_000}
    assert (
        "LeftSemi, BuildRight" in table.matching(batch)._jdf.queryExecution().toString()
    )


def test_history_lookup_is_read_only_and_does_not_require_log(spark, tmp_path):
    log = [
        make_event(1, action="export_data"),
        make_event(2, resource=None),
        make_event(3, user_id=None),
    ]
    log += [make_event(4, timestamp=None, source_ip="x", status="failure")]
    feed_events = [
        make_feed_event(source_ip="x"),
        make_feed_event(resource=None),
        make_feed_event(user_id=None),
    ]
    source = write_inputs(
        tmp_path / "in", access_log=log, api_messages=[make_message(1, feed_events)]
    )
    AccountHistory(Store(spark, f"{tmp_path}/history")).store(
        AuditData(spark, source).log
    )
    files_before = list_data_files(tmp_path / "history")

    feed_only = Inputs(api_messages=f"{source}/api_messages.parquet")
    result_df = account_history_lookup(spark, feed_only, history=f"{tmp_path}/history")

    assert [row[7:] for row in result_df.orderBy("record_no").collect()] == [
        (3, 2, 1, MONDAY, 1, 1, None),
        (3, 0, 0, None, 2, 0, MONDAY),
        (0, 0, 0, None, 0, 0, None),
    ]
    assert list_data_files(tmp_path / "history") == files_before
