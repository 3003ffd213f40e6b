import pytest

from aislerank.execution import configured
from aislerank.session import JVM_OPTIONS, local_session
from tests import shops
from tests.support import NO_BROADCAST_CONF, get_sample_folder


@pytest.fixture(scope="session")
def spark():
    # Tests run many tiny query plans, so the optimising JIT compiler costs more time than it saves.
    jvm_options = f"{JVM_OPTIONS} -XX:TieredStopAtLevel=1"
    session = local_session(settings={"spark.driver.extraJavaOptions": jvm_options})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["everything fits", "nothing fits"])
def any_size(request, spark):
    """Run a test with and without broadcasting, covering the small- and large-table code paths."""
    with configured(
        spark, NO_BROADCAST_CONF if request.param == "nothing fits" else {}
    ):
        yield


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def tidy(tmp_path_factory):
    return shops.write_parquet(tmp_path_factory.mktemp("tidy"), shops.make_clean_shop())


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return shops.write_parquet(
        tmp_path_factory.mktemp("messy"), shops.make_dirty_shop()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    tables = {"model_tiers": shops.make_dirty_shop()["model_tiers"]}
    return shops.write_parquet(tmp_path_factory.mktemp("empty"), tables)
