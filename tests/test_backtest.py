from logwarden.operators.baselines import ROLE_BASELINE_COLUMNS
from logwarden.operators.evaluation import with_label
from logwarden.operators.features import BaselineLookup
from logwarden.sources.store import materialise
from tests.support import collect_by_key, get_shuffle_columns
from tests.tables import make_edge_case_rows

OTHER_TABLES = {
    "user_profiles": make_edge_case_rows()["user_profiles"],
    "dept_resources": [{"department": "Legal", "resource": "File_Share"}],
}


def test_event_types_are_shuffled_before_per_model_fan_out(spark):
    key_exprs = ("id AS model", "'user' AS privilege_level")
    account_exprs = (
        "'u1' AS user_id",
        "9 AS total_events",
        *(f"id / 4 AS {name}" for name in ROLE_BASELINE_COLUMNS),
    )
    account_baselines = spark.range(4).selectExpr(*key_exprs, *account_exprs)
    role_baselines = spark.range(4).selectExpr(
        *key_exprs, *(f"0D AS {name}" for name in ROLE_BASELINE_COLUMNS.values())
    )
    event_types = spark.createDataFrame([("u1", 2)], "user_id string, month_no int")

    joined_df = BaselineLookup(
        materialise(account_baselines), role_baselines, ["model"]
    ).join_each(event_types, "model >= month_no")

    assert collect_by_key(joined_df, "model", "pct_export") == {2: 0.5, 3: 0.75}
    assert {"user_id", "month_no"} in get_shuffle_columns(joined_df)
