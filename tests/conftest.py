import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import made_up
from tests.comparing import get_physical_plan
from tillroll.operators import ordering
from tillroll.operators.joins import BROADCAST_SETTING
from tillroll.session import local_session, temporary_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving. Results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_setting(spark, key, value)
        )


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-table code paths on small inputs: many partitions and no broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "0")
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 1)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each checkpointed DataFrame, since checkpointing truncates lineage."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each DataFrame written to Parquet, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture(scope="session")
def samples() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd tables"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
