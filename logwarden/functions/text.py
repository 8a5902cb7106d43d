"""SQL expressions for label normalization, strict casting and template rendering."""

from collections.abc import Collection
from string import Formatter

from logwarden.functions.sql import literal, literals

MISSING_TEXT = "unknown"

_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def normalize_label(label: str, canonical_labels: Collection[str]) -> str:
    """Lowercase a label and trim leading and trailing Unicode whitespace.

    Nearly all values are already in ``canonical_labels``, so a fast path skips the regex for them.
    """
    normalized = f"lower(regexp_replace({label}, {literal(_OUTER_WHITE_SPACE)}, ''))"
    return f"if({label} IN ({literals(canonical_labels)}), {label}, {normalized})"


def strict_cast(text: str, pattern: str, sql_type: str) -> str:
    """Cast text to ``sql_type``, returning null unless it fully matches and is a valid value."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"if({text} RLIKE {anchored_pattern}, try_cast({text} AS {sql_type}), NULL)"


def format_as_integer(value: str) -> str:
    """Format a double as an integer string, rounding half to even."""
    return f"string(bigint(rint({value})))"


def render_template(template: str, **fields: str) -> str:
    """Fill each ``{name}`` placeholder from ``fields``, falling back to the column of that name.

    Nulls are rendered as "unknown" so they do not make the entire result null.
    """
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(literal(text))
        if name:
            parts.append(
                f"coalesce(string({fields.get(name, name)}), {literal(MISSING_TEXT)})"
            )
    return f"concat({', '.join(parts)})"
