"""Vocabulary divergence between the sources of each language, and the terms that drive it.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
vocabulary is the V terms that meet a minimum document frequency. For each source, and for the whole
language, a term's smoothed share is ``1 + floor(SCALE * (count + 1) / (N + V))``, where N is the
total count of vocabulary terms. The chi-squared divergence of two shares p and q is
``floor((p - q)^2 / q)``. All arithmetic is exact.

Counts are sparse: only observed terms have rows. Sources are compared in tiles of two source blocks
and one term shard, which bounds task size regardless of language or source size. A task returns one
partial sum per source pair rather than one row per shared term (see ``kernels.term_rows``).

To process a corpus incrementally, store each batch's ``term_counts`` and pass their union to
``audit_counts``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.llm.expressions import null_to_empty
from logwarden.llm.kernels import term_rows
from logwarden.llm.tables import materialize, materialize_narrow
from logwarden.operators.skew import Lookup

SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "shard", "low_block", "high_block"]
_COUNT_SCHEMA = "lang string, source string, term string, count long, documents long"
_COUNT_AGGREGATES = {"count": "sum(count)", "documents": "sum(documents)"}
_PAIR_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class TilingConfig:
    """Maximum sources per block, and the target number of postings per block in each task."""

    sources: int = 128
    postings: int = 100_000


@dataclass(frozen=True)
class TermShares:
    """``groups`` has one row per (lang, source); ``postings`` one per vocabulary term in a group."""

    groups: DataFrame
    postings: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return two rankings of ``item`` by ``value`` for each ``lang`` and ``source``.

    Rows with ``part`` "pair" give the divergence from every other source in the language, summed
    over the vocabulary. Rows with ``part`` "term" give the source's most overrepresented terms
    relative to its language. Ties are broken by item.

    A null text, language or source is treated as an empty string. Sources without terms are still
    compared, and pairs in a language with an empty vocabulary have value 0. Every row counts as a
    document, including duplicates. Other columns are ignored. Empty input returns an empty result.
    """
    return _audit(term_shares(docs, min_documents), top_terms, tiling)


def term_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` and number of ``documents`` per ``lang``, ``source`` and ``term``.

    Rare terms are included because later documents may push them over the vocabulary threshold.
    Each group also gets a marker row with a null term, so groups without terms are not lost. Nulls
    and duplicates are handled as in ``audit_sources``.
    """
    texts = _select_texts(docs)
    counts = _partial_counts(texts).unionByName(
        texts.select(*_GROUP_KEYS), allowMissingColumns=True
    )
    return counts.groupBy(*_GROUP_KEYS, "term").agg(
        *alias_expressions(**_COUNT_AGGREGATES)
    )


def audit_counts(
    counts: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Compute ``audit_sources`` across several tables from the union of their ``term_counts``."""
    shares = _compute_shares(
        counts.filter("term IS NOT NULL"), counts.filter("term IS NULL"), min_documents
    )
    return _audit(shares, top_terms, tiling)


def term_shares(docs: DataFrame, min_documents: int) -> TermShares:
    """Compute term shares over the full texts, materializing the counts of vocabulary terms."""
    texts = _select_texts(docs)
    return _compute_shares(_partial_counts(texts), texts, min_documents)


def find_overrepresented_terms(shares: TermShares) -> DataFrame:
    """Return observed terms, as ``item``, whose share in a source exceeds that in its language."""
    score_expr = "(share - lang_share) * (share - lang_share) DIV lang_share"
    overrepresented = shares.postings.filter("share > lang_share")
    return overrepresented.select(
        *_GROUP_KEYS, *alias_expressions(item="term", value=score_expr)
    )


def pair_divergences(
    shares: TermShares, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Compute each source's divergence from every other source (``item``) in its language."""
    lang_window = "OVER (PARTITION BY lang)"
    groups = with_columns(
        shares.groups, number="row_number() OVER (PARTITION BY lang ORDER BY source)"
    )
    groups = with_columns(groups, block=f"(number - 1) DIV {tiling.sources}")
    groups = with_columns(
        groups, block_load="sum(load) OVER (PARTITION BY lang, block)"
    )
    groups = with_columns(
        groups,
        last_block=f"max(block) {lang_window}",
        shards=f"max(block_load) {lang_window} DIV {tiling.postings} + 1",
    )
    groups = materialize_narrow(groups)
    block_columns = ("number", "block", "last_block")

    postings = _with_group_columns(
        shares.postings, groups, *block_columns, "shards"
    ).select(
        "lang",
        *block_columns,
        "term",
        "share",
        *alias_expressions(shard="pmod(xxhash64(term), shards)"),
    )
    source_rows = with_columns(
        groups, shard="explode(sequence(0L, shards - 1))"
    ).select(
        *_GROUP_KEYS,
        *block_columns,
        "shard",
        *alias_expressions(share="baseline", absent="if(shard = 0, vocabulary, 0)"),
    )
    tile_rows = postings.unionByName(source_rows, allowMissingColumns=True)
    tile_rows = with_columns(tile_rows, other="explode(sequence(0L, last_block))")
    tiles = with_columns(
        tile_rows, low_block="least(block, other)", high_block="greatest(block, other)"
    )
    partial_sums = (
        tiles.drop("other", "last_block")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(term_rows.compare_tile, _PAIR_SCHEMA)
        .filter("source != item")
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(
        *alias_expressions(value="sum(value)")
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(null_to_empty(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )


def _partial_counts(texts: DataFrame) -> DataFrame:
    return texts.mapInArrow(term_rows.count_terms, _COUNT_SCHEMA)


def _audit(shares: TermShares, top_terms: int, tiling: TilingConfig) -> DataFrame:
    pairs = _ranked(pair_divergences(shares, tiling), "pair")
    return pairs.unionByName(
        _ranked(find_overrepresented_terms(shares), "term").filter(
            f"rank <= {top_terms}"
        )
    )


def _compute_shares(
    partial_counts: DataFrame, group_rows: DataFrame, min_documents: int
) -> TermShares:
    """Aggregate partial counts into shares. ``group_rows`` needs at least one row per group."""
    term_window = "OVER (PARTITION BY term, lang)"
    lang_window = "OVER (PARTITION BY lang)"
    by_term = partial_counts.repartition("term", "lang").groupBy("term", *_GROUP_KEYS)
    counts = with_columns(
        by_term.agg(*alias_expressions(**_COUNT_AGGREGATES)),
        documents=f"sum(documents) {term_window}",
        lang_count=f"sum(count) {term_window}",
        leads_term=f"source = first(source) {term_window}",
    )
    counts = materialize(
        counts.filter(f"documents >= {min_documents}").drop("documents")
    )

    totals = counts.groupBy(*_GROUP_KEYS).agg(
        *alias_expressions(
            words="sum(count)", load="count(*)", led="count_if(leads_term)"
        )
    )
    groups = (
        group_rows.select(*_GROUP_KEYS)
        .distinct()
        .join(totals, _GROUP_KEYS, "left")
        .fillna(0)
    )
    groups = with_columns(
        groups,
        lang_words=f"sum(words) {lang_window}",
        vocabulary=f"sum(led) {lang_window}",
    )
    groups = materialize_narrow(
        with_columns(groups, baseline=_scaled_share("0", "words")).drop("led")
    )

    postings = _with_group_columns(
        counts, groups, "words", "lang_words", "vocabulary"
    ).select(
        *_GROUP_KEYS,
        "term",
        *alias_expressions(
            share=_scaled_share("count", "words"),
            lang_share=_scaled_share("lang_count", "lang_words"),
        ),
    )
    return TermShares(groups, postings)


def _scaled_share(count_expr: str, total_expr: str) -> str:
    """Build the SQL for a share. Decimals are slow, so they are used only to avoid 64-bit overflow."""

    def build_share_expr(count_expr: str) -> str:
        return f"1 + ({count_expr} + 1) * {SCALE}L DIV greatest({total_expr} + vocabulary, 1)"

    decimal_expr = f"cast({count_expr} AS decimal(19))"
    return f"if({count_expr} < {2**62 // SCALE}, {build_share_expr(count_expr)}, {build_share_expr(decimal_expr)})"


def _with_group_columns(
    postings: DataFrame, groups: DataFrame, *columns: str
) -> DataFrame:
    return Lookup(
        groups.select(*_GROUP_KEYS, *columns), _GROUP_KEYS, loads=groups
    ).attach(postings)


def _ranked(items: DataFrame, part: str) -> DataFrame:
    """Rank items per group. With a rank limit, Spark keeps each task's top rows before the shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    )
    return items.select(
        *_GROUP_KEYS,
        *alias_expressions(part=f"'{part}'"),
        "item",
        "value",
        *alias_expressions(rank=rank_expr),
    )
