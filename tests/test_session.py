"""Where jobs keep their files: the session's checkpoint folder and lake root."""

from __future__ import annotations

import os

import pytest

from lakemart import session


class _Conf:
    def __init__(self, values=None):
        self.values = dict(values or {})

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if key.startswith("spark."):
            raise RuntimeError("core settings cannot be changed on a running session")
        self.values[key] = value


class _Context:
    def __init__(self, master, conf=None):
        self.master = master
        self._conf = _Conf(conf)
        self._ckpt = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._ckpt

    def setCheckpointDir(self, path):
        self._ckpt = path


class _Session:
    def __init__(self, master, conf=None):
        self.conf = _Conf()
        self.sparkContext = _Context(master, conf)


def test_local_session_without_setting_gets_a_new_folder():
    s = _Session("local[2]")
    path = session.checkpoint_dir(s)
    assert os.path.isdir(path) and s.sparkContext.getCheckpointDir() == path
    assert session.checkpoint_dir(s) == path
    assert session.lake_dir(s) == os.path.join(path, "lakemart-lake")


def test_cluster_session_requires_a_shared_folder():
    with pytest.raises(RuntimeError):
        session.checkpoint_dir(_Session("yarn"))


def test_setting_of_the_session_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert session.checkpoint_dir(s) == "hdfs:///shared/ckpt"
    assert session.lake_dir(s) == "hdfs:///shared/ckpt/lakemart-lake"


def test_stored_steps_send_small_batches_to_python(spark):
    import pyarrow as pa

    from lakemart.session import BATCH_ROWS, BATCH_ROWS_CONF, stored

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], names=["n"])

    before = spark.conf.get(BATCH_ROWS_CONF)
    found = stored(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "batch-sizes")
    assert max(r["n"] for r in found.collect()) <= BATCH_ROWS
    assert spark.conf.get(BATCH_ROWS_CONF) == before
