"""Helpers for building small inputs and comparing tables."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallytree.sources.schemas import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(
    name: str, rows: Iterable[tuple], extra_cols: Iterable[str] = ()
) -> pa.Table:
    """Build an Arrow table with the named input table's schema, plus `extra_cols` as doubles."""
    column_types = SCHEMAS[name] | dict.fromkeys(extra_cols, "double")
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def write_inputs(folder: Path, **tables: Iterable[tuple] | pa.Table) -> str:
    """Write input tables to a folder as Parquet files and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a query in DuckDB, registering each Parquet table in `folder` as a view."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return pa.table(conn.sql(query))


def collect_as_dict(
    df: DataFrame, key_cols: str | list[str], value_cols: str | list[str]
) -> dict:
    """Collect a DataFrame into a dict. A list of columns produces tuple keys or values."""

    def get_values(row, columns):
        return (
            row[columns] if isinstance(columns, str) else tuple(row[c] for c in columns)
        )

    rows = df.collect()
    result = {get_values(row, key_cols): get_values(row, value_cols) for row in rows}
    assert len(result) == len(rows), f"{key_cols} is not unique"
    return result


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    if not actual.num_rows:
        return
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def _assert_same_values(name: str, actual, expected, tolerance: float) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_floating(actual.type):
        left = actual.to_numpy()
        right = expected.cast(actual.type).to_numpy()
        np.testing.assert_allclose(
            left, right, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        assert actual.equals(expected.cast(actual.type)), f"{name} differs"
