"""Row-level differences between two snapshots of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fundlake.functions.text import all_matching_labels, first_matching_label
from fundlake.session import written

# A block spans 2^10 consecutive ids.
_BLOCK_BITS = 10


def diff_rows(old_df: DataFrame, new_df: DataFrame, id_column: str) -> DataFrame:
    """Return the ids of INSERTED, DELETED and UPDATED rows, with ``changed_columns`` for updates.

    Most rows are unchanged, so the snapshots are first compared by a 128-bit checksum per block of
    ids, and only mismatched blocks are compared row by row. Ids must be unique integers.
    """
    value_columns = [name for name in old_df.columns if name != id_column]
    block = shiftright(id_column, _BLOCK_BITS).alias("_block")
    # Hashes skip nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = [id_column, *value_columns, *map(isnull, value_columns)]
    hash_halves = [
        xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low")
    ]
    # Rows that are identical in both snapshots cancel out under XOR.
    changed_blocks = written(
        old_df.unionByName(new_df)
        .select(block, *hash_halves)
        .groupBy("_block")
        .agg(expr("bit_xor(high) <> 0 OR bit_xor(low) <> 0").alias("differs"))
        .where("differs")
        .select("_block")
    )

    def get_candidate_rows(df: DataFrame, side: str) -> DataFrame:
        packed_df = df.select(block, id_column, struct(*value_columns).alias(side))
        return packed_df.join(changed_blocks, "_block", "semi").drop("_block")

    change_flags = {
        name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in value_columns
    }
    change_type = first_matching_label(
        {
            "INSERTED": isnull("old"),
            "DELETED": isnull("new"),
            "UPDATED": expr("old <> new"),
        }
    )
    changed_columns = when(
        col("change") == "UPDATED", array_join(all_matching_labels(change_flags), ",")
    )
    return (
        get_candidate_rows(old_df, "old")
        .join(get_candidate_rows(new_df, "new"), id_column, "full")
        .withColumn("change", change_type)
        .where(isnotnull("change"))
        .select(id_column, "change", changed_columns.alias("changed_columns"))
    )
