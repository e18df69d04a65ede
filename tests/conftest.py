import pytest

from panelspark.session import build_session
from tests.support import data_dir
from tests.toy_study import write_toy_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that, as on a cluster, its Python workers cannot import this package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["toy", "sf0.01"])
def study(request, tmp_path_factory) -> str:
    """Return a directory of raw tables: either a small edge-case dataset or the shared test data."""
    return (
        write_toy_study(tmp_path_factory.mktemp("toy"))
        if request.param == "toy"
        else data_dir(request.param)
    )
