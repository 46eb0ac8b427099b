"""Promote raw tables to a curated layer that satisfies all declared constraints."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from fundlake.functions.text import first_matching_label
from fundlake.operators import constraints, union_all
from fundlake.operators.ranking import find_duplicate_row_ids
from fundlake.schema import SPECS_BY_NAME, STORED, TableSpec, split_by_dependency
from fundlake.session import map_in_parallel, written
from fundlake.sources.plain import replace_files, replace_table
from fundlake.sources.tables import Tables

QUARANTINE = "quarantine"


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def find_rejected_rows(df: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    """Return the rows that violate a constraint, labeled with the first matching ``reason``.

    REQUIRED: a required value is null or empty.
    SIZE: a string or flag exceeds its declared size.
    PARENT: a foreign key has no matching row in ``parents``.
    REPEATED: the unique key duplicates that of a valid row with a lower id.
    """
    joined_df, orphan_conditions = df, []
    for field in spec.fields:
        if field.parent:
            parent_keys_df = (
                parents.read(SPECS_BY_NAME[field.parent])
                .select(field.name)
                .toDF(field.parent)
            )
            joined_df = joined_df.join(
                parent_keys_df, col(field.name) == col(field.parent), "left"
            )
            orphan_conditions.append(isnull(field.parent))
    oversize_conditions = [
        constraints.is_too_long(field) for field in spec.fields if field.max_bytes
    ]
    oversize_conditions += [
        constraints.overflows_declared_type(field)
        for field in spec.fields
        if field.max_digits
    ]
    reason = first_matching_label(
        {
            "REQUIRED": _any_of(
                [constraints.is_missing(f) for f in spec.fields if f.required]
            ),
            "SIZE": _any_of(oversize_conditions),
            "PARENT": _any_of(orphan_conditions),
        }
    )
    invalid_df = written(
        joined_df.select(*spec.columns, reason.alias("reason")).dropna(subset="reason")
    )
    if not spec.unique:
        return invalid_df
    id_column = spec.id_column
    duplicate_ids_df = written(
        find_duplicate_row_ids(
            df.join(invalid_df, id_column, "anti"), list(spec.unique), id_column
        )
    )
    return invalid_df.union(
        df.join(duplicate_ids_df, id_column, "semi").withColumn(
            "reason", lit("REPEATED")
        )
    )


def curate(raw: Tables, root: str) -> DataFrame:
    """Overwrite the nine tables in ``root`` with valid rows and the quarantine with rejected rows.

    Child tables are validated against the curated parents, so rejections cascade to dependent rows.
    Returns each row's ``entity``, ``row_key`` and rejection ``reason`` (null for valid rows).
    """
    curated = Tables(raw.spark, root)

    def curate_table(spec: TableSpec) -> DataFrame:
        raw_df = raw.read(spec)
        rejected_df = replace_files(
            find_rejected_rows(raw_df, spec, curated), f"{root}/{QUARANTINE}", spec.name
        )
        valid_df = replace_table(
            raw_df.join(rejected_df, spec.id_column, "anti"), root, spec
        )
        outcomes_df = rejected_df.unionByName(valid_df, allowMissingColumns=True)
        return outcomes_df.select(lit(spec.name), spec.id_column, "reason")

    results_by_level = [
        map_in_parallel(raw.spark, curate_table, specs)
        for specs in split_by_dependency(STORED)
    ]
    return union_all(sum(results_by_level, [])).toDF("entity", "row_key", "reason")
