import csv
import io
import random

import pytest
from logwarden.schemas import LOG_FIELDS
from logwarden.sources import uploads
from logwarden.sources.records import get_accepted_records, get_rejected_records
from logwarden.sources.uploads import list_upload_folder, parse_uploads
from tests.support import assert_same_rows, make_input_df, collect_by_key
from tests.tables import LOG_HEADER, MONDAY, make_upload

RECORD = "2026-03-02 10:00:00,u1,ada,login,Wiki,low,success,192.0.2.1,night"
# Synthetic test data: one valid record and one deliberately truncated record.
CSV_WITH_MALFORMED_ROW = f"{LOG_HEADER}\n{RECORD}\ncut,short\n"


def write_folder(folder, files):
    for file in files:
        path = folder / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["content"] or "").encode())
    return str(folder)


def test_csv_round_trips_with_any_column_order_and_quoting(spark, tmp_path):
    rng = random.Random(3)
    files, expected = [], []
    for file_id in range(60):
        columns = [*LOG_FIELDS, "note"][: 9 + file_id % 2]
        rng.shuffle(columns)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            columns,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for record_no in range(1, rng.randrange(8)):
            values = {
                name: "".join(rng.choices('a ,"\n\r\\é🔒', k=rng.randrange(5))) or None
                for name in LOG_FIELDS
            } | {"timestamp": rng.choice([MONDAY, None])}
            writer.writerow(values)
            expected.append({"file_id": file_id, "record_no": record_no, **values})
        files.append(make_upload(file_id, buffer.getvalue()))

    assert_same_rows(
        get_accepted_records(
            parse_uploads(make_input_df(spark, "landing_files", files), "log")
        ),
        expected,
    )
    files_df = list_upload_folder(spark, write_folder(tmp_path, files))
    expected_without_file_id = [
        {name: row[name] for name in row if name != "file_id"} for row in expected
    ]
    assert_same_rows(
        get_accepted_records(parse_uploads(files_df, "log")).drop("file_id"),
        expected_without_file_id,
    )


def test_malformed_upload_does_not_affect_others_in_same_staging_file(
    spark, tmp_path, monkeypatch
):
    # Synthetic test data: records with deliberately misplaced quotes.
    malformed_lines = [
        'a,"never closed',
        '"',
        'a"b,"c"d',
        '"a""',
        f'{RECORD[:-5]}"night',
    ]
    files = [
        make_upload(
            n, f"{LOG_HEADER}\n{RECORD}\n{malformed_lines[n % 5] if n % 2 else RECORD}"
        )
        for n in range(-100, 200)
    ]
    monkeypatch.setattr(uploads, "scratch_path", lambda _: f"{tmp_path}/staged")

    records = parse_uploads(
        make_input_df(spark, "landing_files", files), "log"
    ).collect()

    assert sorted(row[:2] for row in records) == [
        (n, r) for n in range(-100, 200) for r in (1, 2)
    ]
    assert {row.time_classification for row in records if not row.reason} == {"night"}
    assert {row.refused_text for row in records} == {None, *malformed_lines[:4]}
    assert len(list(tmp_path.glob("staged/**/part-*"))) == 1


def test_long_quoted_value_is_not_truncated(spark):
    value = 'x",\n' * 50_000
    quoted = '"' + value.replace('"', '""') + '"'
    files = [make_upload(1, f"{LOG_HEADER}\n{RECORD.replace('Wiki', quoted)}")]
    assert (
        parse_uploads(make_input_df(spark, "landing_files", files), "log")
        .first()
        .resource
        == value
    )


def test_rejected_records_preserve_raw_text(spark):
    files_df = make_input_df(
        spark,
        "landing_files",
        [make_upload(1, CSV_WITH_MALFORMED_ROW), make_upload(2, "a,b\n1,2")],
    )
    rejected_df = get_rejected_records(
        parse_uploads(files_df, "log"), "csv_log", "file_id"
    )
    assert collect_by_key(rejected_df, "reason", "refused_text") == {
        "field_count": "cut,short",
        "missing_columns": "a,b\n1,2",
    }
