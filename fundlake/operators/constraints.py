"""Set-based checks of a table's declared constraints.

Each check returns violations as ``(table_name, rule, row_key)``, where ``row_key`` is the id
of the offending row. Violations are rare, so the checks avoid shuffling a large table: they
identify the invalid keys from an aggregate first, then fetch only the matching rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from fundlake.functions.text import all_matching_labels, is_blank
from fundlake.operators.ids import count_distinct_in_bucket, id_bitmap_bucket
from fundlake.operators.joins import is_broadcastable
from fundlake.operators.ranking import find_duplicate_row_ids
from fundlake.schema import Field, TableSpec
from fundlake.session import written


def violations(
    df: DataFrame, spec: TableSpec, rule: str | Column, *detail_columns: str
) -> DataFrame:
    """Report every row of ``df`` as a violation of ``rule``."""
    return df.select(
        lit(spec.name).alias("table_name"),
        lit(rule).alias("rule"),
        col(spec.id_column).alias("row_key"),
        *detail_columns,
    )


def find_rule_violations(
    df: DataFrame, spec: TableSpec, rules: dict[str, Column]
) -> DataFrame:
    """Return one violation for each row and each condition in ``rules`` that it matches."""
    invalid_df = df.where(reduce(or_, rules.values()))
    return violations(invalid_df, spec, explode(all_matching_labels(rules)))


def is_missing(field: Field) -> Column:
    """Test for null or blank text, since relational sources store empty strings as null."""
    return is_blank(field.name) if field.type == "string" else col(field.name).isNull()


def is_too_long(field: Field) -> Column:
    return octet_length(field.name) > field.max_bytes


def cast_to_declared_type(field: Field) -> Column:
    """Cast to the declared type, rounding half away from zero. Return null if the cast fails."""
    value = col(field.name)
    if field.max_digits:
        value = value.try_cast(f"decimal({field.max_digits},0)")
    return value.try_cast(field.type)


def overflows_declared_type(field: Field) -> Column:
    """Test for a value that does not fit the declared type, even after rounding."""
    return isnotnull(field.name) & cast_to_declared_type(field).isNull()


def find_missing_values(
    df: DataFrame, spec: TableSpec, fields: Iterable[Field]
) -> DataFrame:
    """Find missing values in ``fields``, using the column name as the rule."""
    return find_rule_violations(
        df, spec, {field.name: is_missing(field) for field in fields}
    )


def find_length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find strings over their declared length, reporting ``byte_count`` and ``byte_limit``."""
    bounded_fields = [field for field in spec.fields if field.max_bytes]
    length_structs = (
        struct(
            lit(field.name).alias("column"),
            octet_length(field.name).alias("byte_count"),
            lit(field.max_bytes).alias("byte_limit"),
        )
        for field in bounded_fields
    )
    too_long_df = (
        df.where(reduce(or_, map(is_too_long, bounded_fields)))
        .select(spec.id_column, inline(array(*length_structs)))
        .where("byte_count > byte_limit")
    )
    return violations(too_long_df, spec, col("column"), "byte_count", "byte_limit")


def find_primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one violation for all null ids and one per duplicate id, each with its ``row_count``."""
    key = spec.id_column
    ids, is_null = df.select(key), isnull(key)
    if not is_broadcastable(ids):
        excess_count = count("*") - count_distinct_in_bucket(key)
        buckets = ids.groupBy(id_bitmap_bucket(key).alias("word")).agg(
            excess_count.alias("surplus")
        )
        invalid_buckets = written(buckets.where("surplus > 0").select("word"))
        ids = ids.join(
            invalid_buckets, id_bitmap_bucket(key).eqNullSafe(col("word")), "semi"
        )
    id_counts = ids.groupBy(key).agg(count("*").alias("row_count"))
    rule = when(is_null, "NULL_ID").otherwise("REPEATED_ID")
    return violations(
        id_counts.where(is_null | (col("row_count") > 1)), spec, rule, "row_count"
    )


def filter_complete_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows with no missing value in any unique key column."""
    return df.where(
        reduce(and_, (~is_missing(spec.field(name)) for name in spec.unique))
    )


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find rows that duplicate the unique key of a row with a lower id."""
    duplicate_ids = find_duplicate_row_ids(
        filter_complete_keys(df, spec), list(spec.unique), spec.id_column
    )
    return violations(duplicate_ids, spec, "REPEATED")


def find_last_duplicate_per_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find the highest id per duplicate key. This takes one shuffle and is enough to reject a load."""
    key_counts = (
        filter_complete_keys(df, spec)
        .groupBy(*spec.unique)
        .agg(count("*").alias("row_count"), F.max(spec.id_column).alias(spec.id_column))
    )
    return violations(key_counts.where("row_count > 1"), spec, "REPEATED")


def find_existing_keys(
    df: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> DataFrame:
    """Find rows whose unique key is already in ``existing_df``."""
    conflicts = filter_complete_keys(df, spec).join(
        existing_df, list(spec.unique), "semi"
    )
    return violations(conflicts, spec, "STORED")


def find_foreign_key_violations(
    df: DataFrame, spec: TableSpec, field: Field, parent: DataFrame
) -> DataFrame:
    """Find rows whose foreign key ``field`` is populated but has no match in ``parent``."""
    populated_df = df.where(~is_missing(field))
    parent_keys = parent.select(field.name)
    if is_broadcastable(parent_keys):
        orphans = populated_df.join(parent_keys, field.name, "anti")
    else:
        orphan_keys = (
            populated_df.select(field.name)
            .distinct()
            .join(parent_keys, field.name, "anti")
        )
        orphans = populated_df.join(written(orphan_keys), field.name, "semi")
    return violations(orphans, spec, field.name)
