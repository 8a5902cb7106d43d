"""Finding licence statements in texts with ordered signature rules, in built-in functions.

A text is reduced to its words: A-Z in lower case, and every other ASCII character but digits a
separator. Punctuation, line breaks and comment marks therefore never hide a statement. One pass
finds the keywords that the text holds, and only the signatures of those keywords are run.

Overlaps are resolved in two steps. A detection that lies inside another is suppressed, so "GNU
Lesser General Public License" is not also a GPL. Of the remaining ones that still overlap, those of
a lower priority are suppressed. Equal intervals go to the higher priority, then the earlier rule.

A null text is an empty one. Rows that repeat both id and text are one document. Other input columns
are ignored. Only detections are shuffled, never texts. An empty table gives an empty one.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    flatten,
    from_json,
    inline,
    inline_outer,
    lit,
    map_keys,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logwarden.llm.expressions import ascii_lower, indices, let, null_to_empty
from logwarden.llm.license_signatures import SIGNATURES, Evidence, Signature

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KEYWORD_RULES_SCHEMA = (
    "map<string, array<struct<rule: int, label: string, priority: int, base: boolean, "
    "pattern: string>>>"
)
_DOCUMENT_KEYS = ("doc_id", "text_hash")


def detect_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """A row per detection, and a row of nulls for a document without any.

    Beside ``doc_id``, ``text_hash`` and ``n_words`` it has the signature's place in the list as
    ``rule``, its ``label``, ``priority`` and ``base`` flag, the ``start`` and ``end`` word (from 0,
    both included), and whether it is ``suppressed``.
    """
    tokens = array_remove(split(ascii_lower(null_to_empty("text")), _SEPARATORS), "")
    scanned = let(tokens, lambda bound: _scan_signatures(bound, signatures))
    found = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), inline(array(scanned))
    )
    detections = found.select(
        *_DOCUMENT_KEYS, "n_words", inline_outer("detections")
    ).distinct()
    return _with_suppression(detections)


def summarise_licenses(detections: DataFrame) -> DataFrame:
    """One row per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe all places of the base
    signatures, suppressed or not. ``labels`` adds those of the detections that stand, which alone
    make up ``resolved_labels``. ``score`` grows from 0 to 1 with the strongest evidence that
    stands.
    """
    is_base = col("base")
    stands = ~col("suppressed")

    def labels(included: Column) -> Column:
        return concat_ws(",", sort_array(collect_set(when(included, col("label")))))

    strongest = coalesce(F.max(when(stands, col("priority"))), lit(0))
    summary = detections.groupBy(*_DOCUMENT_KEYS, "n_words").agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("start"))).cast("long").alias("first_word"),
        F.max(when(is_base, col("start"))).cast("long").alias("last_word"),
        labels(is_base).alias("base_labels"),
        labels(is_base | stands).alias("labels"),
        (strongest / int(max(Evidence))).alias("score"),
        labels(stands).alias("resolved_labels"),
    )
    return summary.drop("text_hash")


def _scan_signatures(tokens: Column, signatures: Sequence[Signature]) -> Column:
    by_keyword = defaultdict(list)
    for place, signature in enumerate(signatures):
        rule = {
            "rule": place,
            "label": signature.label,
            "priority": signature.evidence,
            "base": signature.base,
            "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])",
        }
        for keyword in signature.keywords:
            by_keyword[keyword].append(rule)
    rules = from_json(lit(json.dumps(by_keyword)), _KEYWORD_RULES_SCHEMA)

    keywords = array_intersect(tokens, map_keys(rules))
    triggered = array_distinct(
        flatten(transform(keywords, lambda keyword: rules[keyword]))
    )
    detections = let(
        concat_ws(" ", tokens),
        lambda plain: flatten(
            transform(triggered, lambda rule: _match_rule(plain, rule))
        ),
    )
    return struct(
        size(tokens).cast("long").alias("n_words"), detections.alias("detections")
    )


def _match_rule(plain: Column, rule: Column) -> Column:
    """All matches of one rule. Bracketing them yields their word positions in one linear pass."""

    def detection(start: Column, end: Column) -> Column:
        about = (
            rule[name].alias(name) for name in ("rule", "label", "priority", "base")
        )
        return struct(*about, start.alias("start"), end.alias("end"))

    def located(marked: Column) -> Column:
        starts = F.filter(
            indices(size(marked)), lambda place: marked[place].startswith("<")
        )
        ends = F.filter(
            indices(size(marked)), lambda place: marked[place].endswith(">")
        )
        return zip_with(starts, ends, detection)

    bracketed = split(regexp_replace(plain, rule["pattern"], "<$0>"), " ")
    return when(rlike(plain, rule["pattern"]), let(bracketed, located)).otherwise(
        array()
    )


def _with_suppression(detections: DataFrame) -> DataFrame:
    def earlier(*order: Column | str) -> Window:
        ordered = Window.partitionBy(*_DOCUMENT_KEYS).orderBy(*order)
        return ordered.rowsBetween(Window.unboundedPreceding, -1)

    start = col("start")
    end = col("end")
    priority = col("priority")
    before = earlier("start", desc("end"), desc("priority"), "rule")
    after = earlier(desc("start"))
    contained = coalesce(F.max(end).over(before) >= end, lit(False))

    suppressed = col("contained")
    for level in sorted(Evidence)[:-1]:
        is_stronger = ~col("contained") & (priority > int(level))
        overlapped = (F.max(when(is_stronger, end)).over(before) >= start) | (
            F.min(when(is_stronger, start)).over(after) <= end
        )
        suppressed |= (priority == int(level)) & overlapped
    resolved = detections.withColumn("contained", contained)
    return resolved.withColumn("suppressed", coalesce(suppressed, lit(False))).drop(
        "contained"
    )
