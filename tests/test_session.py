from types import SimpleNamespace

import pytest

from adlens.session import (
    SHARED_DIR_CONF_KEY,
    materialize,
    run_concurrently,
    get_shared_dir,
)


def make_session_without_shared_dir(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(SHARED_DIR_CONF_KEY) in file for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(make_session_without_shared_dir(master))


def test_local_session_reuses_fallback_temp_dir():
    session = make_session_without_shared_dir("local[2]")
    assert get_shared_dir(session) == get_shared_dir(session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: None, lambda: 1 / 0])
