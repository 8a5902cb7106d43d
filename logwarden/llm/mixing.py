"""Mixing sources to target weights by capped water-filling, in built-in functions.

Each source gets a share of the word budget by its weight, but no more than ``max_epochs`` times
what it has; the excess goes to the others by weight. A source with 2.3 epochs gives every document
twice, and a seeded choice of documents that hold 30% of its words a third time.

A null text has no words, and a document without words is never taken. Null is a source like any
other. A source without a weight, or without words, gets nothing. If the caps together are below the
budget, every source stops at its cap. Repeated rows each count, and are taken equally often. Other
columns pass through, whatever their names. An empty table gives an empty one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.llm.expressions import WORD, count_matches, share
from logwarden.llm.tables import materialize, materialize_narrow
from logwarden.operators.ordering import with_row_number
from logwarden.operators.skew import Lookup

_DRAW_BITS, _DIGIT_BITS = 56, 8


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is the size of the mix as a multiple of all words of the input."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight``: the pattern, repeated in code point order, null last."""
    sources = materialize_narrow(docs.select("source").distinct())
    ranked = with_row_number(sources, "rank", [col("source").asc_nulls_last()])
    place = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in pattern])[place].alias("weight")
    )


def plan_sampling(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Each row as a struct ``document``, with how much of it the mix takes.

    The other columns are its ``size`` in words, its source's ``source_size`` and ``target``, and
    its ``copies`` and ``taken`` words. A source's taken words miss its target by at most half a
    document. The choice depends on the seed, ids and sizes, never on partitioning.
    """
    size = count_matches("text", WORD)
    draw = shiftrightunsigned(
        xxhash64(lit(mix.seed), "doc_id", "size"), 64 - _DRAW_BITS
    )
    sized = docs.select(
        struct("*").alias("document"), _stratum(), "doc_id", size.alias("size")
    )
    sized = sized.withColumn("draw", draw)

    sizes = materialize(sized.select("stratum", "size", "draw"))
    sources = sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), count("*").alias("load")
    )
    wanted = weights.groupBy(_stratum()).agg(F.sum("weight").alias("weight"))
    targets = materialize(
        allocate_word_budgets(
            materialize_narrow(sources.join(wanted, "stratum", "left")), mix
        )
    )
    quotas = materialize_narrow(_with_cutoffs(targets, sizes))

    lookup = Lookup(quotas.drop("load"), ["stratum"], loads=quotas)
    drawn = coalesce(col("draw") <= col("cutoff"), lit(False)).cast("int")
    copies = when(col("size") > 0, col("whole_epochs") + drawn).otherwise(0)
    return lookup.attach(sized).select(
        "document",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """The mix itself: each row, unchanged, as many times as ``plan_copies`` says."""
    copies = array_repeat("document", col("copies"))
    return plan_sampling(docs, weights, mix).select(inline(copies))


def allocate_word_budgets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add the ``target`` in words to sources that have a ``source_size`` and a ``weight``.

    The level is the number of words per unit of weight. Each round clamps the sources that it would
    overfill and spreads the rest of the budget over the others, until no further source overflows.
    Only four totals per round leave the cluster, however many sources there are.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = (col("source_size") * mix.max_epochs).cast("double")
    level, clamped_before = 0.0, -1
    while True:
        is_clamped = weight * level >= cap
        words, clamped, clamped_words, open_weight = sources.select(
            F.sum("source_size"),
            count_if(is_clamped),
            F.sum(when(is_clamped, cap).otherwise(0.0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if clamped <= clamped_before or not open_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = (mix.budget * words - clamped_words) / open_weight
        clamped_before = clamped


def _stratum() -> Column:
    """The source as a struct, so that null joins to itself."""
    return struct("source").alias("stratum")


def _with_cutoffs(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``whole_epochs``, and the largest draw that still belongs to the fractional epoch.

    Documents are taken in the order of their draws for as long as that brings the source nearer to
    its target. Independent coin flips would miss the target of a small source by far more.

    Nothing is sorted. The draw at which the words run out is found a digit at a time, from the
    words under each of its 256 possible next digits, so even a huge source is only ever summed.
    """
    whole_epochs = floor(share(col("target"), col("source_size"))).cast("int")
    quotas = targets.withColumn("whole_epochs", whole_epochs)
    rest = "target - whole_epochs * source_size AS rest"
    edges = quotas.selectExpr("stratum", rest, "0L AS prefix")
    for shift in reversed(range(0, _DRAW_BITS, _DIGIT_BITS)):
        lookup = Lookup(
            edges.select("stratum", "rest", "prefix"), ["stratum"], loads=targets
        )
        digits = (
            lookup.attach(sizes)
            .filter(shiftright("draw", shift + _DIGIT_BITS) == col("prefix"))
            .groupBy("stratum", "rest", shiftright("draw", shift).alias("prefix"))
            .agg(
                *alias_expressions(
                    words="sum(size)", lowest="min(draw)", highest="max(draw)"
                )
            )
        )
        before = "sum(words) OVER (PARTITION BY stratum ORDER BY prefix) - words"
        digits = with_columns(digits, rest=f"rest - ({before})")
        edges = materialize_narrow(digits.filter("0 < rest AND rest <= words"))
        if edges.filter("lowest < highest").isEmpty():
            break
    cutoffs = edges.selectExpr(
        "stratum", "if(words / 2 < rest, lowest, lowest - 1) AS cutoff"
    )
    return quotas.join(cutoffs, "stratum", "left")
