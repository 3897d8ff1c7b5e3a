import pytest

from tests.helpers import get_data_dir
from tests.odd_market import write_market_tables
from tickloom import build_session
from tickloom.session import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a non-UTC time zone, to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_market(spark, tmp_path_factory) -> str:
    """Directory of small market tables containing edge-case rows."""
    return write_market_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_market(spark, tmp_path_factory) -> str:
    """Directory of empty market tables with the same schemas as `odd_market`."""
    return write_market_tables(tmp_path_factory.mktemp("empty"), most_rows=0)


@pytest.fixture(scope="session", params=["sample", "odd"])
def market(request, odd_market) -> str:
    """Market data directory, parametrized over the sample and edge-case datasets."""
    return get_data_dir("sf0.01") if request.param == "sample" else odd_market


@pytest.fixture(params=["128m", "1000"], ids=["whole", "split"])
def split_size(request, spark):
    """Run once with unsplit files and once with files over 1,000 bytes split across partitions."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield
