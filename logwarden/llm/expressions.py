"""String and array column expressions shared by the operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    split,
    transform,
    translate,
    trim,
    try_divide,
    when,
)

WHITESPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITESPACE}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark may inline a column into a lambda and re-evaluate it for every array element, making the
    cost quadratic in the text length. A lambda's own argument is never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return array_remove(split(_whitespace_to_spaces(text), " "), "")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim and collapse ASCII whitespace to single spaces, without allocating a string per word."""

    def collapse_spaces(col: Column) -> Column:
        return when(col.contains("  "), regexp_replace(col, "  +", " ")).otherwise(col)

    return trim(let(_whitespace_to_spaces(text), collapse_spaces))


def count_spaced_words(text: Column | str) -> Column:
    """Count the words in text already processed by ``normalize_whitespace``."""
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return when(octet_length(text) > 0, n_spaces + 1).otherwise(0).cast("long")


def count_matches(text: Column | str, pattern: str) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def indices(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def share(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _whitespace_to_spaces(text: Column | str) -> Column:
    """Replace ASCII whitespace with spaces so the text can be split without a regex."""
    result = null_to_empty(text)
    for char in "\t\n\v\f\r":
        result = replace(result, lit(char), lit(" "))
    return result
