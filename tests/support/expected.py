"""Helpers for computing expected results from the SQL definitions and comparing them with Spark output."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelmill.queries import sql
from panelmill.sources.tables import SCHEMAS


class ReferenceDatabase:
    """A DuckDB database over a folder of raw tables. Each derived table is materialized once, on first use.

    Args:
        rewrite: Transforms the SQL text of each definition, for testing non-default settings.
    """

    def __init__(self, folder: str, rewrite: Callable[[str], str] = str) -> None:
        self.folder = folder
        self._rewrite = rewrite
        self.db = duckdb.connect()
        self._ready: set[str] = set()
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            self.db.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def define(self, name: str, rows: pa.Table) -> None:
        """Create table `name` from `rows`, overriding its SQL definition."""
        self.db.from_arrow(rows).create(name)
        self._ready.add(name)

    def table(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, statement: str, *tables: str) -> pa.Table:
        """Run a SQL statement after materializing the derived `tables` it reads."""
        for name in tables:
            self._create(name)
        return self.db.sql(statement).to_arrow_table()

    def _create(self, name: str) -> None:
        if name not in self._ready:
            for dependency in sql.get_dependencies(name):
                self._create(dependency)
            self.db.execute(
                f"CREATE TABLE {name} AS {self._rewrite(sql.definitions()[name])}"
            )
            self._ready.add(name)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    actual_values, expected_values = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        rtol = max(tolerance, 1e-6) if actual.type == pa.float32() else tolerance
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=rtol,
            atol=rtol / 100,
            equal_nan=False,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list<{_normalize_type(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
