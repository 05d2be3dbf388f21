from types import SimpleNamespace

import pytest

from scoreloom import workspace
from scoreloom.errors import InputError
from scoreloom.sources import paths


def make_fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert workspace.new_unique_path(
        make_fake_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/scoreloom/job-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_fake_session(master))


def test_local_session_reuses_default_shared_root():
    local_session = make_fake_session("local[4]")
    assert workspace.get_shared_root(local_session) == workspace.get_shared_root(
        local_session
    )


def test_materialize_reads_from_shared_storage(spark):
    df = workspace.materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        workspace.get_shared_root(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, spark.range(7).count
    ) == [3, 7]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_materialize_job_deletes_intermediates_and_release_deletes_result(spark):
    intermediate_files = []

    def run_job():
        intermediate_dfs = workspace.run_concurrently(
            spark, *[lambda: workspace.materialize(spark.range(5))] * 2
        )
        intermediate_files.extend(
            path for df in intermediate_dfs for path in df.inputFiles()
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    result_df = workspace.materialize_job(spark, run_job)
    assert intermediate_files and not any(
        paths.exists(spark, path) for path in intermediate_files
    )
    assert result_df.count() == result_df.count() == 10
    workspace.release(result_df)
    assert not any(paths.exists(spark, path) for path in result_df.inputFiles())


def test_release_does_not_delete_files_outside_workspace(spark, folder):
    spark.range(3).write.parquet(folder)
    workspace.release(spark.read.parquet(folder))
    assert spark.read.parquet(folder).count() == 3
