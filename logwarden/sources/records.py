"""Split parsed records into accepted and rejected records.

The upload and feed readers return every record, setting ``reason`` and ``refused_text`` on rejected
ones. A file or message that is rejected entirely yields a single row with ``record_no`` 0. Each
record therefore ends up in exactly one of the two output tables.

The readers can optionally add ``extra_fields``, a map from each additional named, non-null field to
its value as a VARIANT. This lets a field's type vary between records, and new fields require no
schema change.
"""

from pyspark.sql import DataFrame

from logwarden.functions.sql import literal, alias_expressions


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the accepted records without the rejection columns."""
    return records.filter("reason IS NULL").drop("reason", "refused_text")


def get_rejected_records(
    records: DataFrame, origin: str, origin_id_col: str
) -> DataFrame:
    """Return the rejected records in the quarantine schema shared by all origins."""
    return records.filter("reason IS NOT NULL").select(
        *alias_expressions(origin=literal(origin), origin_id=origin_id_col),
        "record_no",
        "reason",
        "refused_text"
    )
