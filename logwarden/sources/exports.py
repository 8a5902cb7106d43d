"""CSV and JSON readers and writers for exchanging data with other systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import StructType

from logwarden.schemas import struct_type

# RFC 4180 quoting, with no whitespace trimming on read or write.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false"}
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
# Exclude whitespace-only lines, which Spark skips when multiLine is disabled.
_WHOLE_RECORD = rf"\A(?![\x00-\x20]++\z){_FIELD}(?:,{_FIELD})*+\z"


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", gzip: bool = False
) -> None:
    """Write CSV files, preserving quotes, whitespace and newlines. Arrays are encoded as JSON."""
    array_cols = [name for name, sql_type in df.dtypes if sql_type.startswith("array")]
    output_df = df.withColumns({name: to_json(name) for name in array_cols})
    output_df.write.options(**_CSV_OPTIONS).csv(
        path, mode=mode, compression="gzip" if gzip else None
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that may contain multiline values.

    A ``write_csv`` export round-trips exactly when its schema is supplied. Without a schema, as for
    files from other systems, all columns are strings and empty fields are null even when quoted.
    Mismatched headers raise an error rather than silently misaligning columns.

    Multiline mode makes files unsplittable. If that would reduce parallelism, the files are first
    scanned in parallel for multiline values and read in single-line mode if there are none.
    """

    def read(multi_line: bool) -> DataFrame:
        reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
        return reader.csv(path, schema, nullValue="\0") if schema else reader.csv(path)

    multiline_df = read(multi_line=True)
    lines = spark.read.text(path)
    improves_parallelism = (
        lines.rdd.getNumPartitions() > multiline_df.rdd.getNumPartitions()
    )
    if (
        improves_parallelism
        and lines.filter(~col("value").rlike(_WHOLE_RECORD)).count() == 0
    ):
        return read(multi_line=False)
    return multiline_df


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, using microsecond-precision timestamps."""
    df.write.options(**_JSON_OPTIONS).json(path, mode="overwrite")


def read_json_records(
    spark: SparkSession, path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse JSON Lines into the declared fields, keeping the raw line as ``json_record``."""
    record = from_json(
        "value", struct_type(fields), {**_JSON_OPTIONS, "mode": "FAILFAST"}
    )
    lines = spark.read.text(path).withColumn("record", record)
    return lines.selectExpr("record.*", "value AS json_record")
