"""Tests for concurrent processing of range-partitioned uploads. Data is synthetic, with some deliberate bad values."""

from bisect import bisect_left

from rosterspark.streaming.uploads import UploadExportsJob
from rosterspark.uploads import export, ranges
from rosterspark.uploads.ranges import compute_range_boundaries, range_number
from tests.odd_tables import START
from tests.support import assert_same_rows, make_df, rows
from tests.test_trials import staff_profile
from tests.test_uploads import FILES_SCHEMA, UPLOADS_SCHEMA


def test_range_number_matches_bisect_for_any_boundary_count(spark):
    ids = [-(1 << 63), *range(-12, 30), (1 << 63) - 1]
    boundary_lists = [
        list(range(-9, 3 * count - 9, 3)) for count in (0, 1, 2, 3, 4, 7, 8, 9)
    ] + [[-(1 << 62), 1 << 62]]
    df = make_df(spark, "upload_id bigint", [(x,) for x in ids]).select(
        "upload_id", *map(range_number, boundary_lists)
    )
    expected = [
        (x, *(bisect_left(boundaries, x) for boundaries in boundary_lists)) for x in ids
    ]
    assert_same_rows(list(map(tuple, df.collect())), expected)


def test_ranges_are_balanced_for_skewed_ids(spark):
    uploads = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -id, id * id * 1000) AS upload_id"
    )
    sizes = dict(
        rows(
            uploads.groupBy(
                range_number(compute_range_boundaries(uploads, 200)).alias("range_no")
            ).count()
        )
    )
    assert (
        sorted(sizes) == list(range(200))
        and 980 <= min(sizes.values()) <= max(sizes.values()) <= 1020
    )
    assert (
        compute_range_boundaries(uploads, 1)
        == compute_range_boundaries(uploads.limit(0), 0)
        == []
    )


def test_keeps_latest_upload_per_district_and_reports_all_failures_across_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "UPLOADS_PER_RANGE", 2)
    monkeypatch.setattr(export, "RANGES_AT_ONCE", 2)
    upload_specs = {
        1: ("A", 3, "1"),
        2: ("B", 1, "n/a"),
        3: ("A", 1, "3"),
        4: ("B", 3, "4"),
        5: ("A", 2, "?"),
    }
    uploads = [
        (id_, district, "standard", START.replace(day=day))
        for id_, (district, day, _) in upload_specs.items()
    ]
    file_contents = {
        id_: f"Teacher Id,Last Name,Code\nT{id_},Lee,{code}"
        for id_, (*_, code) in upload_specs.items()
    }
    files = [
        (id_, id_, "StaffInformationEnhanced.txt", text.encode())
        for id_, text in file_contents.items()
    ]
    input_dir, files_path, job_dir = (
        str(tmp_path / name) for name in ("inbox", "files", "job")
    )
    make_df(spark, UPLOADS_SCHEMA, uploads).write.parquet(input_dir)
    make_df(spark, FILES_SCHEMA, files).write.parquet(files_path)

    profile = staff_profile({"number": lambda col: col.cast("int")}, "code")
    job = UploadExportsJob(spark, job_dir, files_path, [profile])
    job.start(
        spark.readStream.schema(UPLOADS_SCHEMA).parquet(input_dir), availableNow=True
    ).awaitTermination()

    assert_same_rows(job.read(), [("A", "Staff", 1, 1), ("B", "Staff", 4, 1)])
    exported_rows = {
        path.parts[-3]: path.read_text().splitlines()[1:]
        for path in tmp_path.glob("job/rosters/*/*/*.csv")
    }
    assert exported_rows == {
        "district=A": ["T1,,Lee,,,,1"],
        "district=B": ["T4,,Lee,,,,4"],
    }
    failures = export.transform_failures(spark, job_dir).drop("batch")
    assert_same_rows(
        failures, [(2, "Staff", "number", 1, "n/a"), (5, "Staff", "number", 1, "?")]
    )
    assert spark.read.parquet(f"{job_dir}/reports").count() == 5 * len(upload_specs)
