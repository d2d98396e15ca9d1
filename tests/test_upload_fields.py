"""Tests for field statistics of exported uploads. All records are synthetic."""

from rosterspark.uploads import export
from tests.support import assert_same_rows, make_df


def test_describe_fields_scans_written_records_once(spark, tmp_path, monkeypatch):
    records = [
        (1, "Family", i in (0, 3), text)
        for i, text in enumerate(["ID,Email", "1,a", "2,", "ID,Email", ",b"])
    ]
    records_df = make_df(
        spark,
        "upload_id bigint, entity string, is_header boolean, record string",
        records,
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        export,
        "written_records",
        lambda *_: records_df.mapInArrow(count_rows, records_df.schema),
    )
    stats_df = export.describe_fields(spark, str(tmp_path), [("Family", "Email")])
    assert_same_rows(stats_df, [(1, "Family", "Email", 3, 2, False, None, None)])
    assert rows_read.value == len(records)
