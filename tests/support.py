"""Shared test helpers for building tables and comparing results with reference SQL."""

import math
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.operators import skew
from starcast.session import build_session
from starcast.sources.tables import SCHEMAS, read_table

_recorded_plans: ContextVar[list[str] | None] = ContextVar("recording", default=None)


def start_spark() -> SparkSession:
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    _record_write_plans()
    return spark


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is DDL or an input table name."""
    return spark.createDataFrame(
        _arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_table(data_dir: Path, name: str, rows) -> None:
    pq.write_table(_arrow_table(rows, name), data_dir / f"{name}.parquet")


def _arrow_table(rows, schema: str) -> pa.Table:
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def with_seq(rows) -> list[tuple]:
    """Prepend a 1-based ``seq`` value to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start=1)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and rounding."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected), actual.schema
    assert_same_rows(actual, expected)


def relative_rmse(df: DataFrame, data_dir: str, column: str = "prediction") -> float:
    """Return a column's RMSE on labelled pairs, relative to predicting the mean training rating."""
    spark = df.sparkSession
    mean = (
        read_table(spark, data_dir, "ratings")
        .dropna()
        .selectExpr("avg(stars)")
        .first()[0]
    )
    labels_df = read_table(spark, data_dir, "candidate_pairs").select("seq", "stars")
    ratio_expr = f"sqrt(avg(pow(stars - {column}, 2)) / avg(pow(stars - {mean}, 2)))"
    return df.join(labels_df, "seq").selectExpr(ratio_expr).first()[0]


def final_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table staged or published in the block or its threads."""
    token = _recorded_plans.set(plans := [])
    try:
        yield plans
    finally:
        _recorded_plans.reset(token)


@contextmanager
def leaving_no_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Assert that shuffle files written in the block are deleted within 10 seconds of its exit."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[str]:
        listings = (
            names
            for path in disk_manager.localDirsString()
            for *_, names in os.walk(path)
        )
        return {
            name for names in listings for name in names if name.startswith("shuffle_")
        }

    existing_files = list_shuffle_files()
    yield
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def _record_write_plans() -> None:
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        if (plans := _recorded_plans.get()) is not None:
            plans.append(final_plan(df))
        original_init(writer, df)

    DataFrameWriter.__init__ = patched_init


def assert_same_rows(actual, expected) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
