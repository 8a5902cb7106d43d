"""Tests for the URL filter. All URLs are synthetic."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, crc32, lit

from logwarden.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from logwarden.llm.jobs import UNWANTED_HOST_WORDS, URL_RULES, url_verdicts
from logwarden.llm.tables import read_table
from logwarden.llm.url_filter import (
    fit_url_model,
    classify_urls,
    label_by_host_words,
    lexical_features,
    url_host,
)
from tests.llm.corpora import (
    assert_native_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

PAGES_SCHEMA = "page_id long, url string"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        label_by_host_words(spark.createDataFrame([], PAGES_SCHEMA), ["casino"])
    )


@pytest.fixture(scope="module")
def many_pages(sample_inputs):
    return str(Path(sample_inputs).with_name("sf0.1"))


def is_unwanted(host):
    return not set(re.split("[.-]", host)).isdisjoint(UNWANTED_HOST_WORDS)


def test_job_applies_rules_and_otherwise_blocks_only_unwanted_hosts(spark, many_pages):
    urls = collect_by_key(read_table(spark, many_pages, "pages"), "page_id", "url")

    results = collect_rows(url_verdicts(spark, many_pages))

    assert len(results) == len(urls)
    assert {row["verdict"] for row in results if row["rule"] is None} == {
        "allow",
        "block",
    }
    for row in results:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row["page_id"]]).groups()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        _, *decision = max(
            matching_rules, default=(0, None, "block" if is_unwanted(host) else "allow")
        )
        assert list(row.values())[1:5] == [host, path, *decision]


def test_held_out_hosts_are_classified_by_lexical_features(spark, many_pages):
    pages = read_table(spark, many_pages, "pages")
    host = url_host(col("url"))
    is_held_out = host.rlike("casino|pills") | ~host.contains("-") & (
        crc32(host) % 3 == 0
    )

    model = fit_url_model(
        label_by_host_words(pages.filter(~is_held_out), UNWANTED_HOST_WORDS)
    )

    results = collect_rows(classify_urls(pages.filter(is_held_out), (), model))
    for unwanted, expected_verdict in ((True, "block"), (False, "allow")):
        verdicts = [
            row["verdict"] for row in results if is_unwanted(row["host"]) == unwanted
        ]
        assert verdicts.count(expected_verdict) >= 0.95 * len(verdicts) > 0


def test_longest_matching_rule_takes_precedence(spark, untrained):
    long_path = "/" + "é" * 20_000
    cases = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://m.example.com/en/?q#f": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://É.net/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org?to=http://b.net/es/": ("a.org", "", None, "allow"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(cases)), PAGES_SCHEMA)
    )

    results = collect_by_key(classify_urls(pages, URL_RULES, untrained), "page_id")

    assert [tuple(results[i].values())[1:5] for i in range(len(cases))] == list(
        cases.values()
    )
    assert {row["block_score"] for row in results.values()} == {0.5}


def test_preserves_duplicate_rows_and_handles_empty_input(spark, untrained):
    pages = spark.createDataFrame([(None, "http://a.net/es/")] * 2, PAGES_SCHEMA)

    results = classify_urls(pages, URL_RULES, untrained).collect()

    assert [row.verdict for row in results] == ["block"] * 2
    assert classify_urls(pages.limit(0), (), untrained).collect() == []


def test_extracts_lexical_features_from_url(spark):
    features = lexical_features(lit("ab://a-1.cd22/x/y?p=1&q#r&s"))

    values = dict(zip(features, spark.range(1).select(*features.values()).first()))

    assert values.pop("url_entropy") > 4
    assert values == pytest.approx(
        {
            "url_length": 27,
            "host_length": 8,
            "path_length": 4,
            "query_length": 5,
            "host_depth": 2,
            "path_depth": 2,
            "host_hyphens": 1,
            "parameters": 2,
            "digit_ratio": 4 / 27,
            "host_digit_ratio": 3 / 8,
            "host_entropy": 2.75,
        }
    )


def test_model_distinguishes_held_out_spam_from_benign_urls(spark):
    rng = random.Random(7)

    def make_url(seed, kind):
        name, page = generate_text(2, seed).split()
        return {
            "ordinary": f"https://{name}.example/{page}/{seed}.html?p=1",
            "generated": f"https://{rng.getrandbits(64):x}.example/{page}/{seed}.html",
            "bad suffix": f"https://{name}.invalid/{page}/{seed}.html?p=1",
            "tracking": f"https://{name}.example/{page}?" + "a=1&" * rng.randint(4, 7),
        }[kind]

    kinds = rng.choices(
        ["ordinary"] * 3 + ["generated", "bad suffix", "tracking"], k=1500
    )
    rows = [
        (i, make_url(i, kind), int(kind != "ordinary")) for i, kind in enumerate(kinds)
    ]
    pages = spark.createDataFrame(rows, f"{PAGES_SCHEMA}, label int")

    model = fit_url_model(pages.filter("page_id >= 300"), BoostingConfig(trees=4))
    predictions_df = classify_urls(pages.filter("page_id < 300"), (), model)

    assert_native_plan(predictions_df)
    is_correct = [
        (row["verdict"] == "block") == rows[row["page_id"]][2]
        for row in collect_rows(predictions_df)
    ]
    assert sum(is_correct) >= 0.98 * 300


def test_boosting_reduces_errors_and_is_independent_of_partitioning(spark):
    grid_df = spark.range(900).selectExpr(
        "id % 30 AS x", "id DIV 30 AS y", "int(x + y > 29) AS label"
    )
    stump_config = BoostingConfig(trees=8, depth=1, learning_rate=1.0)

    def count_errors(model):
        return grid_df.filter(
            (model.probability() > 0.5) != (col("label") == 1)
        ).count()

    model = fit_boosted_trees(grid_df, ["x", "y"], stump_config)
    single_stump = fit_boosted_trees(
        grid_df, ["x", "y"], BoostingConfig(trees=1, depth=1)
    )

    assert count_errors(model) < count_errors(single_stump) / 2
    assert fit_boosted_trees(grid_df.repartition(5), ["x", "y"], stump_config) == model
