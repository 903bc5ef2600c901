from types import SimpleNamespace

import pytest

from subtide.errors import UnusableInput
from subtide.session import new_run_folder, run_concurrently, shared_folder


class FakeContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def session(master, **conf):
    return SimpleNamespace(sparkContext=FakeContext(master), conf=conf)


def test_cluster_session_uses_configured_checkpoint_dir():
    cluster_session = session(
        "yarn", **{"spark.checkpoint.dir": "hdfs://cluster/scratch/"}
    )
    assert new_run_folder(cluster_session).startswith("hdfs://cluster/scratch/subtide-")
    assert new_run_folder(cluster_session) != new_run_folder(cluster_session)
    assert cluster_session.sparkContext.folder == "hdfs://cluster/scratch/"


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(UnusableInput, match="spark.checkpoint.dir"):
        shared_folder(session("spark://somewhere:7077"))


def test_local_session_reuses_temp_dir():
    local_session = session("local[2]")
    assert (
        shared_folder(local_session)
        == shared_folder(local_session)
        == local_session.sparkContext.folder
    )


def test_concurrent_jobs_inherit_job_description_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        descriptions = run_concurrently(
            spark,
            lambda *_: sc.getLocalProperty("spark.job.description"),
            {"a": 1, "b": 2},
        )
    finally:
        sc.setJobDescription(None)
    assert descriptions == {"a": "nightly", "b": "nightly"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda _, divisor: 1 / divisor, {"fine": 1, "broken": 0}
        )
