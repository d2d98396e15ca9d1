"""Check that per-enrollment streaming state is stored off-heap. All enrollments are synthetic."""

from rosterspark.streaming.classes import SubjectEnrollmentsJob
from tests.support import settings
from tests.test_hot_keys import make_roster

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def test_enrollment_state_uses_rocksdb_despite_session_default(spark, tmp_path):
    column_exprs = (
        "string(id % 5) AS student_id",
        "'9' AS grade",
        "'A' AS master_timetable_id",
    )
    schedule = spark.range(10).selectExpr("id AS row_no", *column_exprs)
    input_dir = str(tmp_path / "inbox")
    schedule.write.parquet(input_dir)
    job = SubjectEnrollmentsJob(
        make_roster(spark, student_schedule=(10, *column_exprs)), str(tmp_path / "job")
    )
    with settings(spark, {STATE_STORE: HDFS_STATE_STORE_PROVIDER}):
        job.start(
            spark.readStream.schema(schedule.schema).parquet(input_dir),
            2,
            availableNow=True,
        ).awaitTermination()
        assert spark.conf.get(STATE_STORE) == HDFS_STATE_STORE_PROVIDER
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert job.read().count() == 5
