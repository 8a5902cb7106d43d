import random

from logwarden.sources import batch_tables
from logwarden.sources.batch_tables import AppendTable, KeyedTable
from tests.support import collect_by_key


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(0, spark.range(2))
    table.append(1, spark.range(2, 4))

    replayed_df = table.append(1, spark.range(90, 99))

    assert sorted(collect_by_key(replayed_df, "id")) == [2, 3]
    assert sorted(collect_by_key(table.read(), "id")) == [0, 1, 2, 3]


def test_partially_written_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(0, spark.range(1))
    table.append(1, spark.range(50, 52))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()

    assert sorted(collect_by_key(table.read(), "id")) == [0]
    table.append(1, spark.range(1, 2))
    assert sorted(collect_by_key(table.read(), "id")) == [0, 1]


def test_upserts_and_deletes_match_reference_dict_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "CHANGES_PER_SNAPSHOT", 2)
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), ["key"]),
        {},
        random.Random(4),
    )

    def make_df(keys, value):
        return spark.createDataFrame(
            [(key, value) for key in keys], "key string, value int"
        )

    for batch_id in (-5, 0, 9, 10, 11, 100, 101, 102):
        upsert_keys, delete_keys = (
            rng.sample(["a", "b", "c", "d", None], k=2) for _ in range(2)
        )
        table.apply(batch_id, make_df(upsert_keys, batch_id), make_df(delete_keys, 0))
        table.apply(batch_id, make_df(["replayed"], 0))

        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, batch_id)
        assert collect_by_key(table.read(), "key", "value") == expected
    assert len(list(tmp_path.glob("data/*/*_whole"))) == 1


def test_uncommitted_rows_stay_invisible_after_successful_retry(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], partition="id % 2")
    table.apply(0, spark.range(50, 52))
    for marker in tmp_path.glob("commits/0/*"):
        marker.unlink()

    table.apply(0, spark.range(1))

    assert list(collect_by_key(table.read(), "id")) == [0]


def test_compacting_an_emptied_partition_does_not_restore_deleted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "CHANGES_PER_SNAPSHOT", 0)
    table = KeyedTable(spark, str(tmp_path), ["id"], partition="id % 2")
    table.apply(0, spark.range(2))
    table.apply(1, spark.range(2))

    table.apply(2, spark.range(0), removals=spark.range(1))

    assert list(collect_by_key(table.read(), "id")) == [1]
    assert len(list(tmp_path.glob("data/*/*_whole"))) == 2


def test_superseded_folders_are_removed_unless_an_earlier_run_wrote_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "CHANGES_PER_SNAPSHOT", 1)
    KeyedTable(spark, str(tmp_path), ["id"]).apply(
        0, spark.range(0, 1, numPartitions=1)
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])

    for batch_id in range(1, 10):
        table.apply(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))

    retained_batch_ids = [
        batch_id
        for batch_id in range(10)
        if list(tmp_path.glob(f"data/*/_load={batch_id}_*"))
    ]
    assert retained_batch_ids == [0, 7, 8, 9]
    assert sorted(collect_by_key(table.read(), "id")) == list(range(10))


def test_small_changes_do_not_trigger_compaction_of_a_large_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "CHANGES_PER_SNAPSHOT", 0)
    table = KeyedTable(spark, str(tmp_path), ["id"])

    for batch_id, row_count in enumerate((100_000, 1, 1, 1)):
        table.apply(batch_id, spark.range(0, row_count, numPartitions=1))

    assert not list(tmp_path.glob("data/*/*_whole"))
