"""Atomic batch inserts with generated ids, column defaults and constraint validation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from fundlake.functions.times import timestamp
from fundlake.operators import constraints, union_all
from fundlake.operators.ids import assign_ids
from fundlake.schema import SPECS_BY_NAME, DynamicDefault, Field, TableSpec
from fundlake.session import checkpoint, written
from fundlake.sources.lake import CommitMarkers
from fundlake.sources.tables import DeclaredTable, Store, Tables


class LoadRejectedError(Exception):
    """Raised when a batch violates its table's constraints. No rows are written."""

    def __init__(self, spec: TableSpec, violations: DataFrame):
        rule_counts = sorted(violations.groupBy("rule").count().collect())
        summary = ", ".join(f"{rule} ({count})" for rule, count in rule_counts)
        super().__init__(f"Rows for {spec.name} were rejected: {summary}")
        self.violations = violations


def create_batch(
    spark: SparkSession, spec: TableSpec, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using the column types declared in ``spec``."""
    schema = ", ".join(f"`{name}` {spec.field(name).type}" for name in columns)
    return spark.createDataFrame(rows, schema)


def apply_defaults(
    batch: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Add missing columns with their default values. Explicit nulls are preserved."""

    def get_default(field: Field) -> Column:
        if field.default is not DynamicDefault.CLOCK:
            return lit(field.default).cast(field.type)
        if now is None:
            raise ValueError(
                f"{spec.name}.{field.name} defaults to the clock, so pass `now`"
            )
        return timestamp(now)

    batch_columns = {name.lower() for name in batch.columns}
    missing_fields = [
        field for field in spec.fields[1:] if field.name not in batch_columns
    ]
    return batch.withColumns(
        {field.name: get_default(field) for field in missing_fields}
    )


def prepare_inserts(
    batch: DataFrame,
    table: DeclaredTable,
    now: datetime | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Apply defaults to a batch and assign ids above the table's highest id.

    Ids are ordered by ``order_by``, falling back to the unique key and then to all batch columns.
    """
    spec = table.spec
    sort_columns = list(order_by or spec.unique or batch.columns)
    return assign_ids(
        apply_defaults(batch, spec, now),
        spec.id_column,
        sort_columns,
        table.highest_id(),
    )


def insert(
    batch: DataFrame,
    table: DeclaredTable,
    now: datetime | None = None,
    order_by: Sequence[str] | None = None,
    marks: CommitMarkers | None = None,
) -> DataFrame:
    """Append a known-valid batch without validation, and return it with ids and defaults."""
    rows = prepare_inserts(batch, table, now, order_by).select(*table.spec.columns)
    table.append(rows, marks)
    return rows


def with_actions(table: DeclaredTable, changes: DataFrame) -> DataFrame:
    """Left join ``action`` from ``changes`` to the stored rows by id, defaulting to KEPT."""
    join_key = table.spec.id_column
    actions = written(changes.select(join_key, "action"))
    return table.rows().join(actions, join_key, "left").fillna({"action": "KEPT"})


def _cast_to_stored_types(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.select(
        *(
            constraints.cast_to_declared_type(field).alias(field.name)
            for field in spec.fields
        )
    )


def _find_foreign_key_violations(
    rows: DataFrame, spec: TableSpec, parents: Tables
) -> list[DataFrame]:
    return [
        constraints.find_foreign_key_violations(
            rows, spec, field, parents.read(SPECS_BY_NAME[field.parent])
        ).withColumn("rule", lit(f"{field.name} has no parent"))
        for field in spec.fields
        if field.parent
    ]


def new_row_violations(
    rows: DataFrame, spec: TableSpec, parents: Tables, stored: DataFrame | None = None
) -> DataFrame:
    """Find violations in ``rows`` with generated ids, including key conflicts with ``stored``."""
    rules = {}
    for field in spec.fields:
        if field.required:
            rules[f"{field.name} is missing"] = constraints.is_missing(field)
        if field.max_bytes:
            rules[f"{field.name} is too long"] = constraints.is_too_long(field)
        else:
            rules[f"{field.name} does not fit"] = constraints.overflows_declared_type(
                field
            )
    # Compare keys after casting to their stored types, so "01" and "1" are the same id.
    typed_rows = _cast_to_stored_types(rows, spec)
    violations = [
        constraints.find_rule_violations(rows, spec, rules),
        *_find_foreign_key_violations(typed_rows, spec, parents),
    ]
    if spec.unique:
        violations.append(constraints.find_last_duplicate_per_key(typed_rows, spec))
        if stored is not None:
            violations.append(constraints.find_existing_keys(typed_rows, spec, stored))
    return union_all(violations)


def copied_row_violations(
    rows: DataFrame, spec: TableSpec, parents: Tables
) -> DataFrame:
    """Find violations introduced while extracting rows that the source database had validated.

    A row can be duplicated, with the same id or a new one. A column can be lost, and foreign keys
    can be orphaned because tables are extracted sequentially.
    """
    null_checks = {
        f"{f.name} is missing": isnull(f.name) for f in spec.fields if f.required
    }
    return union_all(
        [
            constraints.find_rule_violations(rows, spec, null_checks),
            constraints.find_primary_key_violations(rows, spec).drop("row_count"),
            *(
                [constraints.find_last_duplicate_per_key(rows, spec)]
                if spec.unique
                else []
            ),
            *_find_foreign_key_violations(rows, spec, parents),
        ]
    )


def build_rejection_error(
    spec: TableSpec, violations: DataFrame
) -> LoadRejectedError | None:
    """Return a :class:`LoadRejectedError` for ``violations``, or None if there are none."""
    checkpointed = checkpoint(violations.hint("rebalance"))
    return None if checkpointed.isEmpty() else LoadRejectedError(spec, checkpointed)


def validate_and_append(
    batch: DataFrame,
    store: Store,
    spec: TableSpec,
    now: datetime,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Validate and append a batch, and return it with its ids and defaults.

    On any violation, raise :class:`LoadRejectedError` and leave the table unchanged. The batch is
    materialised when its ids are generated, so the validated rows are exactly the rows written.
    Columns used only for ``order_by`` are dropped; other undeclared columns raise ``ValueError``.
    """
    unknown_columns = set(batch.columns) - {*spec.columns, *(order_by or ())}
    if unknown_columns:
        raise ValueError(
            f"{spec.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    table = store.table(spec)
    rows = prepare_inserts(batch, table, now, order_by)
    if error := build_rejection_error(
        spec, new_row_violations(rows, spec, store, table.rows())
    ):
        raise error
    table.append(typed_rows := _cast_to_stored_types(rows, spec))
    return typed_rows
