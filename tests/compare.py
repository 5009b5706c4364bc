"""Helpers for comparing Spark results with expected rows and with reference SQL run on DuckDB."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa

from seismolake.queries import (
    dashboards,
    jobs,
    monitoring,
    plain_sql,
    seismicity,
    steps,
    streams,
)
from seismolake.sources.tables import TABLE_SCHEMAS

QUERIES = {
    name: query
    for module in (steps, jobs, streams, monitoring, dashboards, seismicity)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


@contextmanager
def running_ahead(request, spark, tables):
    """Submit the queries for a test class's selected cases and yield their futures by name.

    On small tables a query spends most of its time planning, so several run concurrently.
    """
    cases = (item for item in request.session.items if item.cls is request.cls)
    query_names = [case.callspec.params["name"] for case in cases]

    def run_query(name):
        return QUERIES[name](spark, tables).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


@cache
def _get_connection(tables):
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    return connection


def run_sql(tables, sql):
    """Run DuckDB SQL on a directory of tables. Shared views are created once per directory."""
    connection = _get_connection(tables)
    for view, definition in plain_sql.resolve_view_dependencies(sql).items():
        relation_type = "VIEW" if view in plain_sql.PAIR_VIEWS else "TABLE"
        connection.execute(
            f"CREATE {relation_type} IF NOT EXISTS {view} AS {definition}"
        )
    return connection.sql(sql).to_arrow_table()


def _nulls_last(values):
    return [(value is None, value) for value in values]


def rows(df, *columns):
    """Collect the given columns or SQL expressions (all columns by default) as sorted tuples."""
    return sorted(map(tuple, df.selectExpr(*columns or "*").collect()), key=_nulls_last)


def _to_sorted_rows(table):
    """Return sorted rows with float columns last, so that rounding cannot change the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    normalized = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    )
    return sorted(zip(*(column.to_pylist() for column in normalized)), key=_nulls_last)


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert equal columns, types and rows, ignoring row order; floats use ``tolerance``."""
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (actual_field.name, actual_field.type.id) == (
            expected_field.name,
            expected_field.type.id,
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_close = both_floats and math.isclose(
                a, b, rel_tol=tolerance, abs_tol=tolerance
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"


def haversine_km(points_a, points_b):
    """Return the pairwise distances in km between two arrays of (latitude, longitude)."""
    (lat1, lon1), (lat2, lon2) = (
        np.radians(points_a).T[:, :, None],
        np.radians(points_b).T,
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.sin((lat1 - lat2) / 2) ** 2 + lon_term).clip(0, 1))
    )
