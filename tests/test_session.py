"""Where jobs write: the shared checkpoint folder of the session."""

from __future__ import annotations

import pytest

from padron.session import fresh_output_dir, shared_dir


class _Context:
    def __init__(self, master: str) -> None:
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path: str) -> None:
        self.dir = path


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master: str) -> None:
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_uses_the_session_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    out = fresh_output_dir(spark, "report")
    assert out.startswith(folder + "/report-") and out != fresh_output_dir(spark, "report")


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_local_session_without_folder_gets_a_fresh_one():
    session = _Session("local[2]")
    folder = shared_dir(session)
    assert folder and session.sparkContext.dir == folder
