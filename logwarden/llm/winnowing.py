"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

Every run of ``k`` words is hashed, and of every ``window`` consecutive hashes the smallest is kept
with its position. Two texts that share ``window + k - 1`` consecutive words therefore share a
hash, and the positions say where. About ``2 / (window + 1)`` of the hashes are kept.

Null and blank texts have the empty fingerprint. A text of fewer than ``k`` words is one k-gram, and
one of fewer than ``window`` k-grams is one window. The work is linear in the length of the text.
Repeated rows get equal fingerprints, and an empty table gives an empty one.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_repeat,
    array_union,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from logwarden.llm.expressions import let, split_words

_OFFSET_BITS = 8


@dataclass(frozen=True)
class WinnowingConfig:
    """Matches shorter than ``k`` words are noise; those of ``guarantee`` words are always found."""

    k: int = 5
    window: int = 8

    def __post_init__(self):
        if not (1 <= self.k <= 24 and 2 <= self.window <= 2**_OFFSET_BITS):
            raise ValueError("k must be from 1 to 24, and window from 2 to 256")

    @property
    def guarantee(self) -> int:
        return self.window + self.k - 1

    def fingerprint(self, text: Column | str) -> Column:
        """An array of (``hash``, ``position``) by position, which counts words from 0."""
        return let(self.gram_hashes(text), self._select)

    def gram_hashes(self, text: Column | str) -> Column:
        """The rolling hash of each k-gram: its word hashes as a polynomial over GF(2).

        Rolling one word on is ``(hash ^ leaving << k - 1) << 1 ^ entering``. SQL has no scan over
        an array, so all k-grams take in their words side by side, which gives the same values.
        Words are hashed once, and the low byte is left free for ``_select``.
        """

        def enter(gram: Column, word: Column) -> Column:
            return shiftleft(gram, 1).bitwiseXOR(word)

        def roll(tokens: Column) -> Column:
            count = greatest(size(tokens) - self.k + 1, lit(0))
            places = (F.slice(tokens, step + 1, count) for step in range(self.k))
            return reduce(
                lambda grams, entering: zip_with(grams, entering, enter), places
            )

        def padded(tokens: Column) -> Column:
            filled = concat(tokens, array_repeat(lit(0), self.k - size(tokens)))
            return when(size(tokens).between(1, self.k), filled).otherwise(tokens)

        hashed = transform(
            split_words(text), lambda word: shiftleft(xxhash64(word), _OFFSET_BITS)
        )
        return let(let(hashed, padded), roll)

    def _select(self, grams: Column) -> Column:
        def position(minimum: Column, start: Column) -> Column:
            return (
                start
                + (self.window - 1)
                - minimum.bitwiseAND(2**_OFFSET_BITS - 1).cast("int")
            )

        minima, width = grams, 1
        while width < self.window:
            step = min(width, self.window - width)
            minima = let(minima, partial(_extend_window_minima, step=step))
            width = width + step
        windows = greatest(size(grams) - self.window + 1, lit(1))
        return transform(
            array_distinct(transform(F.slice(minima, 1, windows), position)),
            lambda at: struct(grams[at].alias("hash"), at.alias("position")),
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add each row's ``fingerprint``, replacing any column of that name. Nothing is shuffled."""
    return docs.withColumn("fingerprint", winnowing.fingerprint("text"))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes; 1 if both are empty."""
    shared = size(array_intersect(first["hash"], second["hash"]))
    either = size(array_union(first["hash"], second["hash"]))
    return coalesce(try_divide(shared, either), lit(1.0))


def matches(first: Column, second: Column) -> Column:
    """Where two texts agree: a ``position`` in the first and the earliest ``other_position``."""

    def locate(by_hash: Column) -> Column:
        powers = sequence(log2(size(by_hash) + 1).cast("int"), lit(0))
        steps = transform(powers, lambda power: F.pow(2, power).cast("int"))

        def pair(mark: Column) -> Column:
            def advance(found: Column, step: Column) -> Column:
                is_below = get(by_hash, found + step - 1)["hash"] < mark["hash"]
                return when(is_below, found + step).otherwise(found)

            def position(found: Column) -> Column:
                other = get(by_hash, found)
                return when(other["hash"] == mark["hash"], other["position"])

            searched = aggregate(steps, lit(0), advance, position)
            return struct(
                mark["position"].alias("position"), searched.alias("other_position")
            )

        return F.filter(
            transform(first, pair), lambda found: found["other_position"].isNotNull()
        )

    return let(sort_array(second), locate)


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as space-separated ``HEX@position`` entries."""
    entries = transform(
        fingerprint,
        lambda mark: concat_ws(
            "@", F.hex(mark["hash"]), mark["position"].cast("string")
        ),
    )
    return concat_ws(" ", entries)


def _extend_window_minima(minima: Column, step: int) -> Column:
    """From the minimum of the window at each place, those of windows that are ``step`` wider.

    The low byte holds the distance to the window's end, so the rightmost of a tie wins.
    """
    later = F.slice(minima, step + 1, size(minima))
    return zip_with(minima, later, lambda left, right: least(left + step, right))
