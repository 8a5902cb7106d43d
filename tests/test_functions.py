import sys
from datetime import datetime

import numpy as np
import pyarrow as pa

from logwarden.functions import dates
from logwarden.functions.numeric import round_half_even, stable_mean
from logwarden.functions.sql import literal
from logwarden.functions.text import normalize_label, render_template, strict_cast


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"x": values}))
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_rounding_matches_numpy_on_ties_and_near_ties(spark):
    ties = np.arange(0, 2_000) / 1e4 + 0.00005
    values = np.concatenate([ties, np.nextafter(ties, 0), np.nextafter(ties, 1)])
    assert evaluate(spark, round_half_even("x", 4), values) == list(values.round(4))


def test_stable_mean_is_bitwise_identical_across_partition_counts(spark):
    df = spark.range(5_000).selectExpr("1 / (id + 1) AS x")
    means = {
        df.repartition(n).selectExpr(stable_mean("x")).first()[0] for n in (1, 3, 7)
    }
    assert len(means) == 1


def test_normalize_label_strips_only_surrounding_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    labels = [f"{space}NÏGHT{space}Shift{space * 2}" for space in spaces]
    labels += ["", " ", "night", "\u200bnight", "İ"]
    expected = [label.lower().strip() for label in labels]
    assert evaluate(spark, normalize_label("x", ["night"]), [*labels, None]) == [
        *expected,
        None,
    ]


def test_date_parsing_requires_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024",
        "",
        None,
    ]
    date_strings = ["2024-02-29", *invalid_dates]
    parsed = evaluate(spark, strict_cast("x", dates.DATE_PATTERN, "date"), date_strings)
    assert [str(day) for day in parsed] == ["2024-02-29"] + ["None"] * 7


def test_literals_preserve_quotes_backslashes_and_variable_syntax(spark):
    values = ["it's", "a\\'b", "\\n\n", "${spark.app.name}", "—"]
    values += [0.1, -3, datetime(2026, 3, 8, 2, 30)]
    row = spark.range(1).selectExpr(*map(literal, values)).first()
    assert list(row) == values


def test_templates_insert_values_verbatim(spark):
    rendered = evaluate(
        spark, render_template("100% '{x}' and {y}", y="1 + 1"), ["{y} %s", None]
    )
    assert rendered == ["100% '{y} %s' and 2", "100% 'unknown' and 2"]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    ts = datetime(2026, 3, 8, 2, 30, 0, 250_000)
    expr_builders = (dates.timestamp_text, dates.epoch_micros, dates.year_month)
    row = (
        spark.range(1)
        .selectExpr(*(build_expr(literal(ts)) for build_expr in expr_builders))
        .first()
    )
    assert list(row) == ["2026-03-08 02:30:00", 1_772_937_000_250_000, "2026-03"]
