from pathlib import Path
from types import SimpleNamespace

import pytest

from wayside.sources import paths, scratch
from wayside.sources.releases import ReleaseTarget, publish


def test_publish_is_atomic_across_tables(spark, target):
    publish(spark, target, {"a": spark.range(1), "b": spark.range(1)})
    release_target = ReleaseTarget(spark, target)
    with pytest.raises(RuntimeError), release_target.publish() as release:
        release.write("a", spark.range(2))
        assert release_target.read("a").count() == 1
        raise RuntimeError("stopped before the second table")
    assert release_target.read("a").count() == 1

    publish(spark, target, {"a": spark.range(3)})
    assert (release_target.read("a").count(), release_target.read("b").count()) == (
        3,
        1,
    )


def test_publish_increments_release_number(spark, target):
    release_target = ReleaseTarget(spark, target)
    for expected in range(20):
        assert release_target.last_number() == expected
        with release_target.publish():
            pass


def test_publish_preserves_unrelated_files(spark, target):
    unrelated_file = Path(target, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    publish(spark, target, {"a": spark.range(1)})
    assert unrelated_file.read_text() == "keep me"


def test_reading_unpublished_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        ReleaseTarget(spark, target).read("a")


def test_cluster_requires_shared_folder_config():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_CONF_KEY):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_tables_are_deleted_when_their_job_ends(spark):
    scratch_files = []

    @scratch.self_cleaning
    def duplicate_rows(df):
        checkpointed_df = scratch.checkpoint_as_table(df)
        scratch_files.extend(checkpointed_df.inputFiles())
        return checkpointed_df.union(checkpointed_df)

    with scratch.scratch_scope(spark):
        result_df = duplicate_rows(spark.range(3))
        assert result_df.count() == 6
        assert scratch_files and not any(
            paths.exists(spark, file) for file in scratch_files
        )
    assert not any(paths.exists(spark, file) for file in result_df.inputFiles())
