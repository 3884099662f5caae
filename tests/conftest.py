import pytest

from starcast.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import start_spark, get_test_data_dir, write_table


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def barren_dir(spark, tmp_path_factory):
    """Write input tables with two candidate pairs and no valid training data."""
    data_dir = tmp_path_factory.mktemp("barren")
    rows_by_table = {
        "ratings": [(1, None, "b", 3.0), (2, "u", "b", None)],
        "candidate_pairs": [(1, "u", "b", None), (2, None, None, None)],
    }
    for name in SCHEMAS:
        write_table(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)
