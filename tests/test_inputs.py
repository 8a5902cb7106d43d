from dataclasses import replace

import pytest

from logwarden.plans import baselining
from logwarden.sources.exports import read_csv, write_csv
from logwarden.sources.filesystem import Location
from logwarden.sources.inputs import Inputs, read_input
from logwarden.sources.store import Store, map_concurrently, materialise, scratch_scope
from tests.support import assert_same_rows, make_input_df
from tests.tables import (
    LOG_HEADER,
    MONDAY,
    make_event,
    make_profile,
    make_random_events,
)

RECORD_TEMPLATE = "2026-03-02 10:00:00,u1,ada,login,{},low,success,192.0.2.1,night"


def test_accepts_csv_inputs_and_raises_on_missing_input(spark, tmp_path):
    records = [
        RECORD_TEMPLATE.format(resource) for resource in ("HRIS", "Data_Lake", "HRIS")
    ]
    (tmp_path / "log.csv").write_text("\n".join([LOG_HEADER, *records]))
    write_csv(
        make_input_df(spark, "user_profiles", [make_profile("u1")]),
        f"{tmp_path}/people.csv",
    )
    source = Inputs(
        access_log=f"{tmp_path}/log.csv", user_profiles=f"{tmp_path}/people.csv"
    )
    with pytest.raises(FileNotFoundError, match="dept_resources"):
        baselining.event_features(spark, source)
    (tmp_path / "systems.csv").write_text("department,resource\nLegal,Data_Lake")
    source = replace(source, dept_resources=f"{tmp_path}/systems.csv")

    features = baselining.event_features(spark, source).orderBy("event_id").collect()

    assert [row.is_first_time_resource for row in features] == [1, 1, 0]
    assert [row.cross_dept_access for row in features] == [1, 0, 1]


def test_reads_log_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "access_log.csv").write_bytes(
        f"\ufeff{LOG_HEADER}\r\n{RECORD_TEMPLATE}\r\n".encode()
    )
    row = read_input(spark, str(tmp_path), "access_log").first()
    assert (row.timestamp, row.time_classification) == (MONDAY, "night")


def test_csv_exports_round_trip(spark, tmp_path):
    names = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        'say "hi", \\',
        " padded ",
        "",
        None,
        "#",
        '""',
    ]
    events = [
        make_event(event_id, username=name) for event_id, name in enumerate(names)
    ]
    original_df = make_input_df(
        spark, "access_log", events + make_random_events(50, seed=2, first_id=20)
    )

    write_csv(original_df, f"{tmp_path}/log.csv")

    assert_same_rows(
        read_csv(spark, f"{tmp_path}/log.csv", original_df.schema), original_df
    )


@pytest.mark.parametrize(
    ("record", "is_split"),
    [
        ('"a ""b"", c",""', True),
        (" a ,", True),
        ('"a\r\nb",c', False),
        ('a"b,"c\r\nd"', False),
    ],
)
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, record, is_split
):
    lines = [
        "\ufeffname,note",
        *(f"user{i},ok" for i in range(300)),
        record,
        "last,one",
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "1k")

    df = read_csv(small_partition_session, f"{tmp_path}/large.csv")

    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert df.count() == 302
    assert df.collect() == read_csv(spark, f"{tmp_path}/large.csv").collect()


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    (part_file,) = materialise(spark.range(1).coalesce(1)).inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in part_file


def test_write_by_month_writes_one_file_per_small_partition(spark, tmp_path):
    events = (
        spark.range(600)
        .repartition(6)
        .selectExpr("'2026-0' || id % 5 AS year_month", "id")
    )

    assert (
        len(Store(spark, str(tmp_path)).write_by_month("log", events).inputFiles()) == 5
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    df = spark.range(1).coalesce(1)
    (unscoped_file,) = materialise(df).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = map_concurrently(spark, materialise, [df])[0].inputFiles()
    assert (
        Location(spark, unscoped_file).exists()
        and not Location(spark, scoped_file).exists()
    )
