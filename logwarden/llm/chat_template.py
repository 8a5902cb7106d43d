r"""Format conversations as training text with a loss mask, and parse them back into turns.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANS]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

Control tokens inside a text are escaped with a backslash after their first character, even if
backslashes are already there: ``</s>`` becomes ``<\/s>``. This prevents a text from injecting a
turn, leaves all other content unchanged, and is fully reversible.

Null roles and texts are treated as empty strings. Only built-in Spark functions are used. An empty
input produces an empty output.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from logwarden.llm.expressions import let, null_to_empty

START = "<s>"
TRAINED_ROLE = "assistant"
# Opening and closing markers for each role's text. For any other role, the role name is written
# between the first two OTHER_MARKERS.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[ANS]", "</s>"),
}
OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")


def _regex_alternation(strings: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values())
_NAME_OPENER, _NAME_CLOSER, _OTHER_CLOSER = OTHER_MARKERS
_CONTROL_SUFFIX_PATTERN = _regex_alternation(
    [marker[1:] for marker in (START, *_OPENERS, *_CLOSERS, *OTHER_MARKERS)]
)
_TURN_START_PATTERN = f"{_regex_alternation(_OPENERS)}|{re.escape(_NAME_OPENER)}(.*?){re.escape(_NAME_CLOSER)}"
_TURN_PATTERN = (
    f"(?s)({_TURN_START_PATTERN})(.*?){_regex_alternation([*_CLOSERS, _OTHER_CLOSER])}"
)


def format_conversations(
    turns_df: DataFrame, keys: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Group turns by ``keys`` and return each conversation's ``formatted`` text and ``loss_spans``.

    Each span is the zero-based (``start``, ``length``) of an assistant text within ``formatted``,
    in UTF-8 bytes. Turns are ordered by ``turn`` (nulls last), then by their formatted text. Other
    columns are ignored.
    """
    role = null_to_empty("role")
    opener = concat(lit(_NAME_OPENER), escape(role), lit(_NAME_CLOSER))
    closer = lit(_OTHER_CLOSER)
    for name, markers in ROLE_MARKERS.items():
        opener = when(role == name, markers[0]).otherwise(opener)
        closer = when(role == name, markers[1]).otherwise(closer)
    body = escape(null_to_empty("text"))
    formatted_turns_df = turns_df.select(
        *keys,
        "turn",
        concat(opener, body, closer).alias("piece"),
        octet_length(opener).alias("lead"),
        when(role == TRAINED_ROLE, octet_length(body)).alias("length"),
    )

    window = Window.partitionBy(*keys).orderBy(col("turn").asc_nulls_last(), "piece")
    preceding_bytes = F.sum(octet_length("piece")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = len(START) + coalesce(preceding_bytes, lit(0)) + col("lead")
    conversations_df = (
        formatted_turns_df.withColumn("start", start.cast("int"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("start", "length", "piece"))).alias("pieces")
        )
    )
    assistant_turns = F.filter("pieces", lambda turn: turn["length"].isNotNull())
    return conversations_df.select(
        *keys,
        concat_ws("", lit(START), "pieces.piece").alias("formatted"),
        transform(assistant_turns, lambda turn: turn.dropFields("piece")).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""
    role_by_opener = map_from_arrays(lit(list(_OPENERS)), lit(list(ROLE_MARKERS)))
    captures = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group).alias(name)
        for group, name in enumerate(("opener", "name", "body"), start=1)
    )
    return transform(
        arrays_zip(*captures),
        lambda turn: struct(
            coalesce(role_by_opener[turn["opener"]], unescape(turn["name"])).alias(
                "role"
            ),
            unescape(turn["body"]).alias("text"),
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def extract_span(encoded: Column, span: Column) -> Column:
        return unescape(
            substring(encoded, span["start"] + 1, span["length"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda encoded: transform(loss_spans, lambda span: extract_span(encoded, span)),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_SUFFIX_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_SUFFIX_PATTERN})", "$1")
