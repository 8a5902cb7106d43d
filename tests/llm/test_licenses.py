"""Tests for license detection. The notices are synthetic, based on public license wording."""

import random
import re

from logwarden.llm.license_signatures import SIGNATURES, Evidence, Signature
from logwarden.llm.licenses import detect_licenses, summarise_licenses
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_native_plan,
    make_documents_df,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "Licensed under the Apache\n * License, Version 2.0": "apache-2.0",
    "the GNU General Public License, version 3.": "gpl-3.0",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Affero General Public License": "agpl",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Copyright (c) 2020 Nobody. All Rights Reserved.": "copyright,reserved",
    "Tous droits réservés. Alle Rechte vorbehalten.": "reserved",
    "dual GPLv2 / BSD 3-Clause License": "bsd-3-clause,gpl-2.0",
    "Das Auto mit Anhänger hat eine general inspection und eine public licence plate": "",
}


def reference_matches(text):
    """Match every signature against the text, without the keyword prefilter."""
    lowercased = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    normalised = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))
    return {
        (
            rule,
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()),
        )
        for rule, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalised
        )
    }


def generate_matching_text(pattern, rng):
    """Generate a random string that matches the regex pattern."""
    pattern = (
        pattern.replace("[^ ]+", "word").replace("[0-9]{2}", "20").replace("[1-4]", "4")
    )
    pattern = re.sub(r"\[(\w+)\]", lambda match: rng.choice(match[1]), pattern)
    while group := re.search(r"\(\?:([^()]*)\)(\?|\{(\d),\d\})?", pattern):
        repetitions = (
            int(group[3]) if group[3] else rng.randint(0, 1) if group[2] else 1
        )
        replacement = rng.choice(group[1].split("|")) * repetitions
        pattern = pattern[: group.start()] + replacement + pattern[group.end() :]
    alternative = rng.choice(pattern.split("|")).replace(".", " ")
    return re.sub(r"(.)\?", lambda match: rng.choice(["", match[1]]), alternative)


def test_notices_resolve_to_most_specific_label(spark):
    summary = summarise_licenses(
        detect_licenses(make_documents_df(spark, list(NOTICES)))
    )

    labels = collect_by_key(summary, "doc_id", "resolved_labels")

    assert_native_plan(summary)
    assert {notice: labels[i] for i, notice in enumerate(NOTICES)} == NOTICES


def test_every_signature_matches_and_keyword_prefilter_has_no_false_negatives(spark):
    rng = random.Random(8)
    texts = [
        " ; x ".join(generate_matching_text(s.pattern, rng) for _ in range(12))
        for s in SIGNATURES
    ]
    texts += sorted(
        {generate_matching_text(s.pattern, rng) for s in SIGNATURES for _ in range(12)}
    )

    detections = collect_rows(detect_licenses(make_documents_df(spark, texts)))

    actual = {
        (row["doc_id"], row["rule"], row["start"], row["end"]) for row in detections
    }
    expected = {
        (i, *match) for i, text in enumerate(texts) for match in reference_matches(text)
    }
    assert {texts[mismatch[0]] for mismatch in actual ^ expected} == set()
    assert len({row["rule"] for row in detections}) == len(SIGNATURES) > 200


def test_overlaps_resolve_by_containment_then_priority_then_order(spark):
    signatures = [
        Signature(label, (pattern[0],), pattern, evidence)
        for label, pattern, evidence in [
            ("long", "a b c", Evidence.HINT),
            ("inside", "b", Evidence.WORDING),
            ("weak", "d e", Evidence.NAME),
            ("strong", "e f", Evidence.TAG),
            ("later", "f g", Evidence.NAME),
            ("first", "h", Evidence.NAME),
            ("second", "h", Evidence.NAME),
        ]
    ]
    docs = make_documents_df(spark, ["a b c", "b", "d e f g", "d e x f g", "h"])

    labels = collect_by_key(
        summarise_licenses(detect_licenses(docs, signatures)), "doc_id", "labels"
    )

    assert labels == {0: "long", 1: "inside", 2: "strong", 3: "later,weak", 4: "first"}


def test_base_phrases_are_counted_even_when_suppressed(spark):
    texts = [
        "x: CC-BY-NC, cc by; Lesser GENERAL\npublic license. acc by",
        "cc by\n" * 20_000,
    ]

    mixed, repeated = sorted(
        summarise_licenses(detect_licenses(make_documents_df(spark, texts))).collect()
    )

    assert mixed[1:7] == (12, 3, 1, 7, "cc-by,gpl", "cc-by,cc-by-nc,gpl,lgpl")
    assert repeated[1:7] == (40_000, 20_000, 0, 39_998, "cc-by", "cc-by")


def test_summary_includes_documents_without_license(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_texts()))

    rows = summarise_licenses(detect_licenses(docs)).collect()

    assert [row[2:] for row in rows] == [(0, None, None, "", "", 0.0, "")] * len(
        make_edge_case_texts()
    )


def test_summary_deduplicates_rows_and_handles_empty_input(spark):
    docs = spark.createDataFrame([(None, "cc by", None)] * 2, DOCUMENTS_SCHEMA)

    assert [
        row.n_base for row in summarise_licenses(detect_licenses(docs)).collect()
    ] == [1]
    assert summarise_licenses(detect_licenses(docs.limit(0))).collect() == []
