"""Helpers for building test inputs and comparing results."""

import io
import warnings
import zipfile
from collections import Counter
from datetime import UTC, datetime
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.sources.tables import TABLES, table_path


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a table name."""
    struct = StructType.fromDDL(TABLES.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_tuples(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_tuples(pq.read_table(table_path(data_dir, table_name)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""

    def to_multiset(rows) -> Counter:
        rows = collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
        return Counter(
            tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, f"surplus: {extra[:5]}\nmissing: {missing[:5]}"


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLES:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    return _connect_duckdb(data_dir).sql(statement).to_arrow_table()


def make_zip(*entries: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def get_final_plan(df: DataFrame, capsys) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
