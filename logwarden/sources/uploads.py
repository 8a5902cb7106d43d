"""Parse uploaded CSV exports whose column layout varies by file.

Spark's CSV parser applies a single schema per read. Files are therefore grouped by column count
and read by position, and each file's header maps those positions to column names. Uploads that
arrive as table rows are first staged to disk by the executors, with many uploads per file. Files in
an upload folder are never fully loaded into memory, so they can be any size; in those files, a
trailing carriage return in a record's last value is always treated as part of the line ending.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import xxhash64

from logwarden.functions.dates import CSV_TIMESTAMP_PATTERN, DATE_PATTERN
from logwarden.functions.sql import (
    with_columns,
    case_when,
    literal,
    literals,
    alias_expressions,
    add_codegen_barrier,
    switch,
)
from logwarden.functions.text import strict_cast
from logwarden.operators.skew import Lookup
from logwarden.schemas import LOG_FIELDS, PROFILE_FIELDS, required_columns
from logwarden.sources.filesystem import escape_glob
from logwarden.sources.store import materialise, scratch_path

UPLOAD_SCHEMAS = {
    "log": LOG_FIELDS,
    "profiles": {**PROFILE_FIELDS, "hire_date": "date"},
}

# Each staged file is parsed by one task. Aim for one file per core, within these size limits.
_MIN_STAGED_FILE_BYTES = 1024 * 1024
_MAX_STAGED_FILE_BYTES = 32 * 1024 * 1024

_TYPE_PATTERNS = {
    "timestamp_ntz": CSV_TIMESTAMP_PATTERN,
    "date": DATE_PATTERN,
    "int": r"-?\d+",
    "boolean": r"(?i)true|false",
}

_RECORD_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
# The parser only preserves line breaks inside quotes when lineSep is set explicitly.
_FILE_OPTIONS = {**_RECORD_OPTIONS, "multiLine": "true", "lineSep": "\n"}
_CSV_LOOKUP_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
_RECORDS_SCHEMA = (
    "file_id bigint, record_no bigint, fields array<string>, misfit string"
)

_BYTE_ORDER_MARK = literal("\ufeff")
_CONTENT_WITHOUT_BOM = (
    f"if(startswith(content, {_BYTE_ORDER_MARK}), substring(content, 2), content)"
)
# Used for headers only. Possessive quantifiers keep both patterns linear and free of recursion.
_FIRST_RECORD_PATTERN = literal(r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++')
_FIELD_PATTERN = literal(r',("(?:[^"]++|"")*+"|[^,]*+)')
_QUOTED_OR_TRAILING_CR_PATTERN = literal(r'("[^"]*+")|\r(?=\n)')

_RELATIVE_PATH_PATTERN = literal(rf".*/((?:{'|'.join(UPLOAD_SCHEMAS)})/.*)")
_FILE_NAME = f"regexp_extract(_metadata.file_path, {_RELATIVE_PATH_PATTERN})"
_FILE_ID = (
    f"xxhash64({_FILE_NAME}, _metadata.file_size, _metadata.file_modification_time)"
)
_MODIFIED_MICROS = "unix_micros(_metadata.file_modification_time)"


def list_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``folder/log/**.csv`` and ``folder/profiles/**.csv`` as ``landing_files`` rows.

    The rows have a ``folder`` column instead of ``content``. The file id is a hash of the name,
    size and modification time, so it is stable across runs until the file is re-uploaded.
    """
    files = spark.read.load(
        _build_folder_glob(folder, UPLOAD_SCHEMAS), "binaryFile", **_CSV_LOOKUP_OPTIONS
    )
    return files.select(
        *alias_expressions(
            file_id=_FILE_ID,
            file_name=_FILE_NAME,
            kind=f"substring_index({_FILE_NAME}, '/', 1)",
            arrived_at="convert_timezone('UTC', modificationTime)",
            modified=_MODIFIED_MICROS,
            folder=literal(folder),
        )
    )


def check_columns(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, its missing and extra columns, and an ``accepted`` flag."""
    required_expr = (
        f"if(kind = 'profiles', array({literals(required_columns(PROFILE_FIELDS))}),"
        f" array({literals(required_columns(LOG_FIELDS))}))"
    )
    if "content" not in files.columns:
        files = files.join(_read_first_lines(files), "file_id", "left")
    files = with_columns(
        files,
        header=f"coalesce(regexp_extract({_CONTENT_WITHOUT_BOM}, {_FIRST_RECORD_PATTERN}, 0), '')",
    )
    files = with_columns(files, header=_parse_header("header"))
    files = with_columns(
        files,
        missing_columns=f"sort_array(array_except({required_expr}, header))",
        extra_columns=f"sort_array(array_except(array_remove(header, ''), {required_expr}))",
    )
    return with_columns(files, accepted="size(missing_columns) = 0")


def parse_uploads(
    files: DataFrame, kind: str, include_extras: bool = False
) -> DataFrame:
    """Parse all files of the given kind and cast their records to that kind's schema.

    See ``logwarden.sources.records`` for how rejections and extra fields are represented. When a
    whole file is rejected, ``refused_text`` holds its content, or only its header if the file was
    read from an upload folder.
    """
    spark = files.sparkSession
    schema = UPLOAD_SCHEMAS[kind]
    checked_files = materialise(check_columns(files.filter(f"kind = {literal(kind)}")))
    accepted = with_columns(checked_files.filter("accepted"), width="size(header)")
    size_by_width = accepted.groupBy("width").agg(
        *alias_expressions(size="sum(octet_length(content))")
    )
    widths = dict(size_by_width.collect())
    read_records = _read_staged if "content" in files.columns else _read_in_place
    records = materialise(
        read_records(accepted, widths)
        if widths
        else spark.createDataFrame([], _RECORDS_SCHEMA)
    )

    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in schema
    )
    layout_columns = alias_expressions(positions=f"array({positions})")
    if include_extras:
        extra_names = f"array_except(header, array('', {literals(schema)}))"
        extra_positions = (
            f"transform({extra_names}, name -> int(array_position(header, name)) - 1)"
        )
        layout_columns += alias_expressions(
            extra_positions=f"map_from_arrays({extra_names}, {extra_positions})"
        )
    file_layouts = accepted.select("file_id", *layout_columns).join(
        records.groupBy("file_id").agg(*alias_expressions(header_no="min(record_no)")),
        "file_id",
    )
    records_with_layout = Lookup(materialise(file_layouts), ["file_id"]).attach(records)
    raw_records = with_columns(
        records_with_layout.filter("record_no > header_no"),
        record_no="int(record_no - header_no)",
        **{
            name: f"nullif(get(fields, positions[{i}]), '')"
            for i, name in enumerate(schema)
        },
    )
    rejected_files = checked_files.filter("NOT accepted").select(
        "file_id",
        *alias_expressions(
            record_no="0", reason="'missing_columns'", refused_text="content"
        ),
    )
    typed_records = _cast_and_validate(raw_records, schema, include_extras)
    return add_codegen_barrier(
        typed_records.unionByName(rejected_files, allowMissingColumns=True)
    )


def _read_staged(accepted: DataFrame, widths: Mapping[int, int]) -> DataFrame:
    """Stage the uploads to disk and read back all records, including headers.

    A record with the wrong field count keeps its raw text in ``misfit``. ``widths`` maps each
    column count to the total size of its uploads in bytes.

    Each upload is wrapped in two delimiter lines that start with a random marker, to avoid
    collisions with its content. The first holds the file id. The second ends in a quote that closes
    any unterminated quoted field, so a malformed upload cannot corrupt the next one.
    """
    spark = accepted.sparkSession
    marker = uuid.uuid4().hex
    staging_path = scratch_path(spark)
    normalised_content = f"regexp_replace({_CONTENT_WITHOUT_BOM}, {_QUOTED_OR_TRAILING_CR_PATTERN}, '$1')"
    framed_content = (
        rf"""'{marker}' || file_id || '\n' || {normalised_content} || '\n{marker}"'"""
    )
    total_bytes = sum(widths.values())
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, total_bytes // _MIN_STAGED_FILE_BYTES),
        total_bytes // _MAX_STAGED_FILE_BYTES + 1,
    )
    repartitioned = accepted.repartitionByRange(
        num_partitions, "width", xxhash64("file_id")
    )
    repartitioned.selectExpr("width", framed_content).write.partitionBy("width").text(
        staging_path
    )

    def read_partition(width: int) -> DataFrame:
        columns = [f"field_{i}" for i in range(width)]
        lines = spark.read.csv(
            f"{staging_path}/width={width}",
            _build_string_schema(columns),
            **_FILE_OPTIONS,
        )
        unframed_fields = ", ".join(
            rf"replace({name}, '\n{marker}')" for name in columns
        )
        return lines.select(
            *alias_expressions(
                frame=f"if(startswith(field_0, '{marker}'), replace(field_0, '{marker}'), NULL)",
                fields=f"array({unframed_fields})",
                misfit=rf"""btrim(replace(misfit, '\n{marker}"'), '\r\n')""",
            )
        )

    lines = reduce(DataFrame.union, map(read_partition, widths)).filter(
        "NOT misfit <=> ''"
    )
    # One task reads each file from start to end, so its records get consecutive numbers.
    lines = with_columns(
        lines, task="spark_partition_id()", record_no="monotonically_increasing_id()"
    )
    file_id_expr = "last(try_cast(frame AS bigint), true) OVER (PARTITION BY task ORDER BY record_no)"
    records = with_columns(lines, file_id=file_id_expr).filter("frame IS NULL")
    return records.select("file_id", "record_no", "fields", "misfit")


def _read_in_place(accepted: DataFrame, widths: Mapping[int, int]) -> DataFrame:
    """Read records directly from the upload folder, with the same output as ``_read_staged``.

    A single scan splits all files into records, each then parsed using its file's column count.
    """
    reader = accepted.sparkSession.read.format("csv").schema(
        _build_string_schema(["single"])
    )
    lines = _read_listed_files(accepted, reader.options(**_FILE_OPTIONS))
    single_field_expr = (
        r"""if(single = '\r', '', '"' || replace(nvl(single, ''), '"', '""') || '"')"""
    )
    text_expr = rf"coalesce(btrim(misfit, '\r\n'), {single_field_expr})"
    lines = lines.select(*alias_expressions(file_id=_FILE_ID, text=text_expr)).filter(
        "text != ''"
    )
    numbered_lines = with_columns(lines, record_no="monotonically_increasing_id()")
    lines_with_width = Lookup(accepted.select("file_id", "width"), ["file_id"]).attach(
        materialise(numbered_lines)
    )

    def build_parse_expr(width: int) -> str:
        columns = [f"field_{i}" for i in range(width)]
        options = literals(
            part for option in _RECORD_OPTIONS.items() for part in option
        )
        record_expr = (
            f"from_csv(text, '{_build_string_schema(columns)}', map({options}))"
        )
        fields = ", ".join(f"r.{name}" for name in columns)
        return f"transform(array({record_expr}), r -> struct(array({fields}) AS fields, r.misfit))[0]"

    record_expr = switch("width", {width: build_parse_expr(width) for width in widths})
    records = with_columns(
        lines_with_width.filter("width IS NOT NULL"), record=record_expr
    )
    return records.select("file_id", "record_no", "record.*")


def _read_first_lines(files: DataFrame) -> DataFrame:
    """Return the first non-empty line of each listed file as ``content``."""
    lines = _read_listed_files(
        files, files.sparkSession.read.format("text").option("lineSep", "\n")
    )
    lines = lines.filter(r"_metadata.file_block_start = 0 AND value NOT IN ('', '\r')")
    numbered_lines = with_columns(
        lines, file_id=_FILE_ID, place="monotonically_increasing_id()"
    )
    return numbered_lines.groupBy("file_id").agg(
        *alias_expressions(content=r"btrim(min_by(value, place), '\r')")
    )


def _read_listed_files(files: DataFrame, reader: DataFrameReader) -> DataFrame:
    """Read an upload folder, pruning files outside the listed files' modification time range."""
    agg_exprs = ("first(folder)", "collect_set(kind)", "min(modified)", "max(modified)")
    folder, kinds, min_modified, max_modified = files.selectExpr(*agg_exprs).first()
    if not kinds:
        return reader.load([])
    df = reader.load(_build_folder_glob(folder, kinds), **_CSV_LOOKUP_OPTIONS)
    return df.filter(f"{_MODIFIED_MICROS} BETWEEN {min_modified} AND {max_modified}")


def _build_folder_glob(folder: str, kinds: Sequence[str]) -> str:
    return f"{escape_glob(folder)}/{{{','.join(kinds)}}}"


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in (*columns, "misfit"))


def _cast_and_validate(
    raw_records: DataFrame, schema: Mapping[str, str], include_extras: bool
) -> DataFrame:
    column_exprs = {
        name: (
            name
            if data_type == "string"
            else strict_cast(name, _TYPE_PATTERNS[data_type], data_type)
        )
        for name, data_type in schema.items()
    }
    if include_extras:
        non_empty_extras = (
            "map_filter(extra_positions, (_, at) -> get(fields, at) != '')"
        )
        column_exprs["extra_fields"] = (
            f"transform_values({non_empty_extras}, (_, at) -> fields[at]::variant)"
        )
    rejection_rules = [("misfit IS NOT NULL", "'field_count'")]
    if "timestamp" in schema:
        invalid_timestamp = (
            f"timestamp IS NOT NULL AND {column_exprs['timestamp']} IS NULL"
        )
        rejection_rules.append((invalid_timestamp, "'bad_timestamp'"))
    quoted_field = r"""if(f RLIKE '[",\r\n]', '"' || replace(f, '"', '""') || '"', f)"""
    csv_line = (
        f"coalesce(misfit, array_join(transform(fields, f -> {quoted_field}), ',', ''))"
    )
    return with_columns(raw_records, reason=case_when(rejection_rules)).select(
        "file_id",
        "record_no",
        *alias_expressions(
            **column_exprs,
            reason="reason",
            refused_text=f"if(reason IS NULL, NULL, {csv_line})",
        ),
    )


def _parse_header(header: str) -> str:
    """Build a SQL expression that splits a header into unquoted column names."""
    unquoted_field = """replace(substring(f, 2, length(f) - 2), '""', '"')"""
    return (
        f"transform(regexp_extract_all(',' || {header}, {_FIELD_PATTERN}),"
        f""" f -> if(startswith(f, '"'), {unquoted_field}, f))"""
    )
