"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail, its remaining documents are rejected too. Raw failure rates
would reject a small host for one bad page, so each rate is shrunk towards a beta prior fitted
across all hosts. Only built-in Spark functions are used.

Null text is treated as empty and fails as too short. Documents with a null host are evaluated on
the document-level rules only. Duplicate rows are each counted and get the same result. Other
columns are not read, whatever their names. Empty input produces empty output.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logwarden.llm.expressions import (
    WORD,
    count_matches,
    indices,
    let,
    null_to_empty,
    split_words,
)
from logwarden.llm.tables import join_lookup, materialize, unique_column_name
from logwarden.operators.skew import Lookup

REPEAT_WINDOW = 5

# SQL predicates over the ``compute_text_metrics`` fields. A document fails each rule it matches.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbol_heavy": "n_symbols >= 10 AND 10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines >= 3 AND 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "shouting": "n_upper_words >= 10 AND 2 * n_upper_words > n_words",
}

# Measured in documents. The lower bound stops one page from determining its host's result. The
# upper bound applies when hosts differ only by sampling noise, and still lets a large low-quality
# host be detected.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate: ``strength`` pseudo-documents that fail at rate ``mean``."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, text metrics, failed rules and filter flags for each input row.

    ``kept`` is true if the document fails no rule and its host's smoothed failure rate is at most
    ``max_host_failure_rate``. Other input columns are ignored. The texts are read once and never
    shuffled.
    """
    metrics = docs.select(
        "doc_id",
        _row_key(host).alias("row_key"),
        col(host).alias("host"),
        inline(array(compute_text_metrics(col("text")))),
    )
    failed_rules = array(
        *(when(expr(predicate), name) for name, predicate in rules.items())
    )
    rule_results = materialize(
        metrics.withColumn("failed_rules", array_compact(failed_rules))
    )

    host_stats = materialize(host_failure_rates(rule_results))
    loads = host_stats.selectExpr("host", "documents AS load")
    with_rates = Lookup(
        host_stats.select("host", "host_failure_rate"), ["host"], loads=loads
    ).attach(rule_results)
    host_rejected = coalesce(
        col("host_failure_rate") > max_host_failure_rate, lit(False)
    )
    return with_rates.withColumns(
        {
            "host_rejected": host_rejected,
            "kept": (size("failed_rules") == 0) & ~host_rejected,
        }
    )


def filter_by_quality(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all their columns."""
    key_col = unique_column_name(docs, "row_key")
    results = evaluate_quality_rules(docs, host, **options)
    rejected_keys = materialize(
        results.filter("NOT kept").select(col("row_key").alias(key_col)).distinct()
    )
    return join_lookup(
        docs.withColumn(key_col, _row_key(host)), rejected_keys, [key_col], "left_anti"
    ).drop(key_col)


def host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Return ``documents``, ``failures`` and the smoothed ``host_failure_rate`` per ``host``."""
    counts = (
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    smoothed_rate = fit_beta_prior(counts).shrink(col("failures"), col("documents"))
    return counts.withColumn("host_failure_rate", smoothed_rate)


def fit_beta_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``documents`` and ``failures`` by method of moments.

    The overdispersion of the rates gives the within-host correlation (Kleinman, "Proportions with
    Extraneous Variance", 1973), which determines the prior's strength.
    """
    num_hosts, documents, failures, squared_sizes, weighted_squares = counts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if not num_hosts:
        return BetaPrior(0.0, min_strength)
    mean = failures / documents
    variance = mean * (1 - mean)
    excess_variance = (
        weighted_squares - documents * mean**2 - variance * (num_hosts - 1)
    )
    max_excess_variance = variance * (
        documents - squared_sizes / documents - (num_hosts - 1)
    )
    if excess_variance <= 0 or max_excess_variance <= 0:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean,
        min(max(max_excess_variance / excess_variance - 1, min_strength), max_strength),
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines that contain a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    five-word windows that occur more than once in the text, including the first occurrence.
    """
    lines = F.filter(split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_upper_words": size(
                F.filter(tokens, lambda word: word.rlike(r"^\p{Lu}{2}"))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(tokens), _count_repeated_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        split_words(text),
        lambda tokens: let(
            lines, lambda bound_lines: build_metrics(tokens, bound_lines)
        ),
    )


def _row_key(host: str) -> Column:
    """Build a join key that distinguishes rows even when ids are duplicated or null."""
    return struct(col("doc_id"), xxhash64(host, "text").alias("content"))


def _window_hashes(tokens: Column) -> Column:
    return transform(
        indices(size(tokens) - REPEAT_WINDOW + 1),
        lambda start: xxhash64(
            *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Most texts have none and skip the sort.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                [get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    windows = transform(
        hashes, lambda h, start: struct(h.alias("hash"), start.alias("start"))
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    starts = let(sort_array(windows), find_repeated_starts)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))
