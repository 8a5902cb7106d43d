"""Access event standardisation. Stateless, so batch and streaming jobs share it."""

from pyspark.sql import DataFrame

from logwarden.functions.dates import year_month
from logwarden.functions.numeric import flag
from logwarden.functions.sql import with_columns, literal, literals, switch, translate
from logwarden.functions.text import normalize_label
from logwarden.schemas import LOG_FIELDS

# The score of each known label.
SENSITIVITY_SCORES = {"low": 1, "medium": 2, "high": 3, "restricted": 4}
TIME_RISK_SCORES = {"business_hours": 0, "weekend": 1, "unusual_hours": 2, "night": 3}
ACTION_RISK_SCORES = {
    "login": 1,
    "api_call": 1,
    "file_access": 2,
    "sql_query": 2,
    "admin_operation": 3,
    "export_data": 4,
}

_USUAL_LABELS = {
    "action": tuple(ACTION_RISK_SCORES),
    "resource_sensitivity": tuple(SENSITIVITY_SCORES),
    "status": ("success", "failure"),
    "time_classification": tuple(TIME_RISK_SCORES),
}
_CLEAN_LABELS = {
    name: normalize_label(name, labels) for name, labels in _USUAL_LABELS.items()
}

_DERIVED = {
    "sensitivity_score": translate(
        "resource_sensitivity", SENSITIVITY_SCORES, default=2
    ),
    "time_risk_score": translate("time_classification", TIME_RISK_SCORES, default=0),
    "action_risk_score": translate("action", ACTION_RISK_SCORES, default=1),
    "hour": "hour(timestamp)",
    "dow": "weekday(timestamp)",
    "month": "month(timestamp)",
    "year_month": year_month("timestamp"),
    "is_weekend": flag("weekday(timestamp) >= 5"),
    "is_offhours": flag("time_classification IN ('night', 'unusual_hours')"),
    "is_export": flag("action = 'export_data'"),
    "is_failure": flag("status = 'failure'"),
}

STANDARD_COLUMNS = (*LOG_FIELDS, *_DERIVED)


def standardise_log(events: DataFrame) -> DataFrame:
    """Normalise the four label columns and add label scores, date parts and four 0/1 flags.

    ``is_offhours`` comes from the source label and ``is_weekend`` from the date; they may disagree.
    No rows are dropped and other columns pass through.
    """
    return with_columns(with_columns(events, **_CLEAN_LABELS), **_DERIVED)


def compact_events(events: DataFrame) -> DataFrame:
    """Drop derived columns and encode labels to reduce shuffle size. See ``restore_events``."""
    return pack_labels(events.drop(*_DERIVED))


def restore_events(compact_df: DataFrame) -> DataFrame:
    """Reverse ``compact_events`` by decoding the labels and recomputing the derived columns."""
    return with_columns(unpack_labels(compact_df), **_DERIVED)


def pack_labels(df: DataFrame) -> DataFrame:
    """Encode known labels as decimal digits of ``_labels``, leaving only unknown ones in place."""
    digit_exprs, fallback_exprs = ["0"], {}
    for name, labels, place_value in _label_digits(df):
        digit_exprs.append(
            translate(
                name,
                {label: code * place_value for code, label in enumerate(labels, 1)},
                0,
            )
        )
        fallback_exprs[name] = f"if({name} IN ({literals(labels)}), NULL, {name})"
    return with_columns(df, _labels=" + ".join(digit_exprs), **fallback_exprs)


def unpack_labels(packed_df: DataFrame) -> DataFrame:
    """Decode the label columns encoded by ``pack_labels``."""
    label_exprs = {
        name: switch(
            f"_labels DIV {place_value} % 10",
            dict(enumerate(map(literal, labels), 1)),
            name,
        )
        for name, labels, place_value in _label_digits(packed_df)
    }
    return (with_columns(packed_df, **label_exprs) if label_exprs else packed_df).drop(
        "_labels"
    )


def _label_digits(df: DataFrame) -> list[tuple[str, tuple[str, ...], int]]:
    label_columns = enumerate(_USUAL_LABELS.items())
    return [
        (name, labels, 10**index)
        for index, (name, labels) in label_columns
        if name in df.columns
    ]
