"""Tests that uploads with the same column layout are parsed in parallel."""

from logwarden.sources import uploads
from tests.support import make_input_df, collect_by_key
from tests.tables import LOG_HEADER, make_upload


def test_multi_megabyte_upload_batch_is_staged_for_parallel_parsing(
    spark, tmp_path, monkeypatch
):
    # Synthetic records, padded so that 40 small uploads total more than 4 MB.
    def make_csv(file_id):
        template = "2026-05-01 10:00:00,u{}-{},ada,login,{},low,success,192.0.2.1,night"
        return "\n".join(
            [
                LOG_HEADER,
                *(template.format(file_id, n, "x" * 11_000) for n in range(10)),
            ]
        )

    monkeypatch.setattr(uploads, "scratch_path", lambda _: f"{tmp_path}/staged")
    files_df = make_input_df(
        spark, "landing_files", [make_upload(n, make_csv(n)) for n in range(40)]
    )

    records_df = uploads.parse_uploads(files_df, "log").select(
        "user_id", "file_id", "record_no"
    )

    staged_files = list((tmp_path / "staged").rglob("part-*"))
    assert len(staged_files) == min(4, spark.sparkContext.defaultParallelism)
    actual = {
        user_id: (row["file_id"], row["record_no"])
        for user_id, row in collect_by_key(records_df, "user_id").items()
    }
    assert actual == {
        f"u{file_id}-{n}": (file_id, n + 1) for file_id in range(40) for n in range(10)
    }
