from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from fundlake.schema import POSITIONS
from fundlake.sources.lake import LakeTable
from fundlake.sources.loading import prepare_inserts
from fundlake.sources.ranges import DateRanges
from fundlake.sources.tables import Store, Tables
from tests.support import to_arrow_table, collect_sorted

RANGE_BY_DATE = {
    "1999-01-01": "p2023",
    "2023-12-31": "p2023",
    "2024-01-01": "p2024",
    "2025-12-31": "p2025",
    "2026-01-01": "p_future",
}


@pytest.fixture
def positions(spark):
    rows = [
        {"fund_id": 1, "instrument_id": 1, "position_date": d, "quantity": 1}
        for d in RANGE_BY_DATE
    ]
    return spark.createDataFrame(to_arrow_table(POSITIONS, rows))


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = LakeTable(spark, out_dir)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_replace_can_read_from_target_table(spark, out_dir):
    table = LakeTable(spark, out_dir)
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted(table.read()) == [(10,), (11,)]


def test_append_at_or_below_watermark_is_noop(spark, out_dir):
    table = LakeTable(spark, out_dir)
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), {"delivery": batch_id})
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_compaction_preserves_rows_partitions_and_watermarks(spark, out_dir):
    table = LakeTable(spark, out_dir, partition_by="part")
    for batch_id in range(5):
        batch_df = spark.range(3).selectExpr(
            f"{batch_id} AS delivery", "nullif(id, 0) AS part"
        )
        table.append(batch_df, {"delivery": batch_id})
    with pytest.raises(ValueError, match="split"):
        LakeTable(spark, out_dir).compact()
    table.compact()
    assert len(table.read().inputFiles()) == 3 and table.marks() == {"delivery": 4}
    assert collect_sorted(table.read([None])) == [
        (batch_id, None) for batch_id in range(5)
    ]


def test_replace_and_drop_do_not_delete_files(spark, out_dir):
    table = LakeTable(spark, out_dir)
    table.replace(spark.range(2), marks={"delivery": 3})
    Path(out_dir, "notes.txt").touch()
    original_files = set(Path(out_dir).rglob("*"))

    table.replace(spark.range(5))
    assert len(table.superseded_folders()) == 1
    table.drop()
    table.drop()
    assert (table.exists(), table.marks(), len(table.superseded_folders())) == (
        False,
        {},
        2,
    )
    assert original_files <= set(Path(out_dir).rglob("*"))


def test_append_rejects_schema_mismatch(spark, out_dir):
    table = LakeTable(spark, out_dir)
    table.replace(spark.range(2))
    with pytest.raises(ValueError, match="don't fit"):
        table.append(spark.range(2).selectExpr("string(id) AS id"))


def test_rows_are_partitioned_by_date_range(spark, out_dir, positions):
    table = Store(spark, out_dir).table(POSITIONS).start_from(positions)
    table.compact()
    stored_rows = collect_sorted(table.read(), "position_date", "range_name")
    assert {str(day): name for day, name in stored_rows} == RANGE_BY_DATE
    assert collect_sorted(Tables(spark, out_dir).positions) == collect_sorted(positions)


def folders_of(files):
    return {"/".join(Path(file).parts[-3:-1]) for file in files}


def test_date_range_read_prunes_partitions(spark, out_dir, positions):
    table = Store(spark, out_dir).table(POSITIONS).start_from(positions)
    filtered_df = table.between(date(2023, 12, 31), date(2024, 12, 31))
    assert folders_of(filtered_df.inputFiles()) == {
        "range_name=p2023/position_date=2023-12-31",
        "range_name=p2024/position_date=2024-01-01",
    }
    assert collect_sorted(filtered_df, "position_id") == [(2,), (3,)]
    assert table.between(date(2024, 1, 2), date(2024, 1, 1)).isEmpty()


def test_upsert_rewrites_only_affected_partition(spark, out_dir, positions):
    table = Store(spark, out_dir).table(POSITIONS).start_from(positions)
    original_files = set(table.read().inputFiles())
    table.upsert(
        positions.where("position_id = 2").withColumn(
            "quantity", positions.quantity * 7
        )
    )
    assert [row[-1] for row in collect_sorted(table.rows())] == [1, 7, 1, 1, 1]
    replaced_files = original_files - set(table.read().inputFiles())
    assert folders_of(replaced_files) == {"range_name=p2023/position_date=2023-12-31"}


def test_insert_assigns_ids_without_reading_existing_files(spark, out_dir, positions):
    table = Store(spark, out_dir).table(POSITIONS).start_from(positions)
    original_files = set(table.read().inputFiles())
    for file in original_files:
        Path(urlparse(file).path).write_text("Deliberately unreadable, for this test.")
    table.upsert(prepare_inserts(positions.drop("position_id"), table))
    assert table.highest_id() == 10 and original_files < set(table.read().inputFiles())


def test_reopened_table_keeps_original_partition_ranges(spark, out_dir, positions):
    Store(spark, out_dir, DateRanges.monthly(2024, 2025)).table(POSITIONS).replace(
        positions
    )
    reopened = Store(spark, out_dir).table(POSITIONS)
    reopened.upsert(positions.where("position_id = 4"))
    filtered_df = reopened.between(date(2025, 12, 1), date(2025, 12, 31))
    assert collect_sorted(filtered_df, "position_id", "range_name") == [(4, "p2025_12")]


def test_range_bounds_must_be_increasing():
    with pytest.raises(ValueError, match="rise"):
        DateRanges((("late", date(2025, 1, 1)), ("early", date(2024, 1, 1))))
