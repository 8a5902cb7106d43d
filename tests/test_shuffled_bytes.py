"""Tests that values repeated across an account's events compress well in a shuffle."""

import random
from datetime import timedelta

from logwarden.operators import features
from logwarden.plans.audit_data import AuditData
from tests.support import assert_same_rows
from tests.tables import MONDAY, make_event, write_inputs
from tests.traffic import sum_shuffle_metric


def test_adjacent_account_columns_reduce_shuffle_bytes_without_changing_rows(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    accounts = [
        {
            "user_id": f"u{n}",
            "username": rng.randbytes(3 + n % 9).hex(),
            "source_ip": f"::{n}",
        }
        for n in range(120)
    ]
    log = [
        make_event(
            n,
            timestamp=MONDAY + timedelta(seconds=n),
            resource=rng.choice(["Wiki", "Vault", "Ledger", "File_Share"]),
            action=rng.choice(["login", "export_data", "sql_query"]),
            **rng.choice(accounts),
        )
        for n in range(4_000)
    ]
    data = AuditData(spark, write_inputs(tmp_path, access_log=log))
    reordered_df = data.add_features(data.log)
    monkeypatch.setattr(features, "_SHARED_FIRST", ())
    baseline_df = data.add_features(data.log)

    shuffle_bytes = [
        sum_shuffle_metric(df, "source_ip", "shuffleBytesWritten")
        for df in (reordered_df, baseline_df)
    ]

    assert shuffle_bytes[0] < 0.95 * shuffle_bytes[1]
    assert reordered_df.columns == baseline_df.columns
    assert_same_rows(reordered_df, baseline_df)
