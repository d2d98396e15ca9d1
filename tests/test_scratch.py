from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterspark.scratch import Scratch
from tests.support import settings


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark, tmp_path):
    (tmp_path / "of-another-job").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), Scratch(
            spark
        ) as scratch:
            materialized_df = scratch.table("numbers", spark.range(3))
            assert materialized_df.count() == 3
            assert all(
                tmp_path in Path(file.removeprefix("file://")).parents
                for file in materialized_df.inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["of-another-job"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_does_not_fall_back_to_local_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=spark_context)).path("table")
