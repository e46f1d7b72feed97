import pytest

from eventide.session import checkpoint_root, fresh_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """Stands in for a session on a cluster or in local mode."""

    def __init__(self, master, values=None):
        self.conf = _Conf(dict(values or {}))
        self.sparkContext = _Context(master)


def test_cluster_needs_a_shared_checkpoint_folder():
    with pytest.raises(ValueError):
        checkpoint_root(_Session("yarn"))


def test_setting_is_used_as_given():
    session = _Session("yarn", {"spark.checkpoint.dir": "s3://bucket/ck/"})
    assert checkpoint_root(session) == "s3://bucket/ck"
    assert fresh_folder(session, "job").startswith("s3://bucket/ck/job-")


def test_local_mode_gets_a_folder_once():
    session = _Session("local[4]")
    first = checkpoint_root(session)
    assert checkpoint_root(session) == first
    assert session.conf.get("spark.checkpoint.dir") == first
