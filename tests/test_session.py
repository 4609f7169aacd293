from types import SimpleNamespace

import pytest

from fleetscope import session


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077", applicationId="a")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
