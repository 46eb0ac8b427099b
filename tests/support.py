"""Test helpers for comparing Spark results with SQL, building tables and injecting failures."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fundlake.schema import SPECS_BY_NAME, Field, TableSpec
from fundlake.sources.files import Folder
from fundlake.sources.lake import LakeTable

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as db:
        for name in SPECS_BY_NAME:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            db.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return db.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in fields_floats_last])
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=False
    ):
        rows_match = actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    return actual.num_rows


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = df.select(*columns or "*").collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_each_publication() -> Iterator[None]:
    """Fail each write once, after its files are written but before they are committed."""
    original_publish = LakeTable._publish
    original_rename = Folder._rename
    failed_writes = set()

    def fail_publish_once(table, version):
        write_key = (table.path, version.number == 1, tuple(version.marks.items()))
        if write_key not in failed_writes:
            failed_writes.add(write_key)
            raise Stopped
        original_publish(table, version)

    def fail_rename_once(folder, src, dst):
        if src.startswith("_drafts/") and (folder.uri, dst) not in failed_writes:
            failed_writes.add((folder.uri, dst))
            raise Stopped
        original_rename(folder, src, dst)

    with (
        patch.object(LakeTable, "_publish", fail_publish_once),
        patch.object(Folder, "_rename", fail_rename_once),
    ):
        yield


def _to_arrow_array(field: Field, values: list) -> pa.Array:
    if field.type.startswith("decimal"):
        precision, scale = map(int, field.type[len("decimal(") : -1].split(","))
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        field.type
    )
    values = [
        parse(value) if parse and isinstance(value, str) else value for value in values
    ]
    return pa.array(values, _ARROW_TYPES[field.type])


def to_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema.

    Omitted IDs default to the 1-based row number; other omitted values default to null.
    """
    assert all(set(row) <= set(spec.columns) for row in rows)
    rows = [
        {spec.id_column: row_number} | row for row_number, row in enumerate(rows, 1)
    ]
    return pa.table(
        {
            f.name: _to_arrow_array(f, [row.get(f.name) for row in rows])
            for f in spec.fields
        }
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all declared tables as Parquet. Tables with no rows supplied are written empty."""
    assert set(tables) <= set(SPECS_BY_NAME)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, spec in SPECS_BY_NAME.items():
        pq.write_table(
            to_arrow_table(spec, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
