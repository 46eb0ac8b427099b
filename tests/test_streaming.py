"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundlake.schema import SPECS_BY_NAME, PRICE_FEED
from fundlake.sources.tables import Store
from fundlake.streaming import expected_sql, queries, run_replica
from fundlake.streaming.deliveries import read_file_stream, read_table_stream
from fundlake.streaming.feed import RAW_FEED, land_feed
from fundlake.streaming.positions import WAITING_POSITIONS
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    collect_sorted,
    stopping_before_each_publication,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    "stream_feed_landing": ["price_feed"],
    "stream_latest_price": ["price_feed"],
    "stream_feed_windows": ["price_feed"],
    "stream_price_alerts": ["price_feed"],
    "stream_fund_nav": ["positions"],
    "stream_position_price_match": ["positions", "prices"],
}


def write_input_batch(data_dir: Path, name: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(SPECS_BY_NAME[name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_shuffled_batches_match_sql_with_restart_before_each_write(
    spark, tmp_path, out_dir, name
):
    for table, rows in make_edge_case_tables(seed=2).items():
        Random(0).shuffle(rows)
        num_batches = 3 if table in STREAM_SOURCE_TABLES[name] else 1
        for batch_index in range(num_batches):
            write_input_batch(tmp_path, table, rows[batch_index::num_batches])

    result, restarts = None, 0
    with stopping_before_each_publication():
        while result is None:
            try:
                result = getattr(queries, name)(
                    spark, str(tmp_path), out_dir, files_per_delivery=1
                )
            except StreamingQueryException as error:
                assert "Stopped" in str(error)
                restarts += 1

    assert restarts >= 3
    assert assert_matches_sql(result, tmp_path, getattr(expected_sql, name.upper())) > 0


def test_position_is_pending_until_matching_price_arrives(spark, tmp_path, out_dir):
    def run_and_collect():
        status_df = queries.stream_position_price_match(spark, str(tmp_path), out_dir)
        pending_df = Store(spark, out_dir).output(WAITING_POSITIONS).read()
        return collect_sorted(status_df, "position_count", "ready"), collect_sorted(
            pending_df, "instrument_id"
        )

    base_position = {"fund_id": 1, "position_date": "2020-01-01", "quantity": 1}
    write_input_batch(
        tmp_path, "positions", [base_position | {"instrument_id": n} for n in (1, 2)]
    )
    write_input_batch(
        tmp_path, "prices", [{"instrument_id": 1, "price_date": "2020-01-01"}]
    )
    assert run_and_collect() == ([(2, False)], [(2,)])
    write_input_batch(
        tmp_path, "prices", [{"instrument_id": 2, "price_date": "2026-01-01"}]
    )
    assert run_and_collect() == ([(2, False)], [(2,)])
    write_input_batch(
        tmp_path, "prices", [{"instrument_id": 2, "price_date": "2020-01-01"}]
    )
    assert run_and_collect() == ([(2, True)], [])


def test_alert_can_use_reference_close_much_older_than_batch(spark, tmp_path):
    base_price = {"instrument_id": 1, "currency": "USD"}
    closes = {"2019-01-01": 500, "2020-01-01": 100, "2021-01-01": 0, "2027-01-01": 121}
    message = {"ticker": "T", "price_date": "2026-02-01", "currency": "USD"}
    data_dir = write_tables(
        tmp_path,
        instruments=[{"ticker": "T"}],
        prices=[
            base_price | {"price_date": day, "close_price": n}
            for day, n in closes.items()
        ],
        price_feed=[
            message | {"close_price": close} for close in ("120", "120.000001")
        ],
    )
    alerts_df = queries.stream_price_alerts(spark, data_dir)
    assert collect_sorted(alerts_df, "feed_id", "reference_date") == [
        (2, date(2020, 1, 1))
    ]


def test_running_query_ingests_file_with_old_modification_time(
    spark, tmp_path, out_dir
):
    store = Store(spark, out_dir)
    write_input_batch(tmp_path, "price_feed", [{"feed_id": 1}])
    query = land_feed(
        read_table_stream(spark, str(tmp_path), PRICE_FEED), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            to_arrow_table(PRICE_FEED, [{"feed_id": 1}, {"feed_id": 2}]), late_file
        )
        os.utime(late_file, (1, 1))
        late_file.rename(tmp_path / "price_feed.parquet" / late_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(store.output(RAW_FEED).read(), "feed_id") == [(1,), (2,)]


def test_resuming_existing_table_without_checkpoint_raises(spark, odd_dir, out_dir):
    Store(spark, out_dir).output(RAW_FEED).replace(spark.range(1))
    with pytest.raises(RuntimeError, match="record of its deliveries"):
        queries.stream_feed_landing(spark, odd_dir, out_dir)


def test_out_of_order_change_does_not_overwrite_newer_state(spark, tmp_path, out_dir):
    day = date(2026, 1, 1)
    early = datetime(2026, 1, 2, 1)
    late = datetime(2026, 1, 2, 9)
    changes_dir = str(tmp_path / "changes")
    store = Store(spark, out_dir)
    for changes in (
        [(1, day, 1, "PENDING", early), (2, day, 1, "PENDING", early)],
        [(1, day, 3, None, early)],
        [
            (1, day, 2, "RUNNING", late),
            (2, day, 2, "RUNNING", late),
            (2, day, 1, "PENDING", early),
        ],
    ):
        spark.createDataFrame(changes, run_replica.CHANGE_SCHEMA).write.parquet(
            changes_dir, "append"
        )
        stream_df = read_file_stream(spark, changes_dir, run_replica.CHANGE_SCHEMA)
        run_replica.replicate_runs(stream_df, store).awaitTermination()
    replica_df = run_replica.read_current_runs(store)
    assert collect_sorted(replica_df) == [(1, 3, None, early), (2, 2, "RUNNING", late)]
