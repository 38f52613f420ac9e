import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import build_session
from cardsieve.settings import HOT_KEY_ROWS, PARTITION_ROWS
from cardsieve.sources.tables import AppendOnlyTable, KeyedTable
from tests.rows import session_settings, write_data_folder

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC to expose any dependence on the session time zone."""
    session = build_session(
        "cardsieve-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(sample_data: str) -> str:
    return f"{sample_data}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(sample_data: str) -> str:
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="session")
def made_up_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("made_up")
    write_data_folder(spark, data_dir)
    return str(data_dir)


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to a few rows and stop AQE from coalescing small partitions."""
    with session_settings(
        spark,
        {HOT_KEY_ROWS: "3", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings and with most keys treated as hot keys."""
    if request.param == "hot":
        request.getfixturevalue("many_slices")


@pytest.fixture
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Set the target partition size of stored tables to about ten rows."""
    with session_settings(spark, {PARTITION_ROWS: "10"}):
        yield


@pytest.fixture
def scanned_files(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Record every file that contributes rows to a scan of a stored table."""
    files = set()

    def track_files(scan: Callable) -> Callable:
        def wrapper(
            table: KeyedTable | AppendOnlyTable, partitions: set[str] | None
        ) -> DataFrame:
            df = scan(table, partitions)
            files.update(
                file for (file,) in df.selectExpr("input_file_name()").collect()
            )
            return df

        return wrapper

    for table_cls in (KeyedTable, AppendOnlyTable):
        monkeypatch.setattr(table_cls, "_scan", track_files(table_cls._scan))
    return files
