"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, deque
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, floor

from fundlake.operators.asof import latest_on_or_before
from fundlake.operators.constraints import find_primary_key_violations
from fundlake.operators.diff import diff_rows
from fundlake.operators.fifo import match_fifo_lots
from fundlake.operators.graph import connected_components, compute_shortest_path_lengths
from fundlake.operators.ids import assign_ids, expand_daily
from fundlake.operators.ranking import find_duplicate_row_ids, running_total
from fundlake.schema import REPORT_RUNS
from tests.support import collect_sorted

EDGE_SCHEMA = "source bigint, target bigint"


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_ids_are_contiguous_and_ordered_for_any_partition_count(
    spark, configure, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    batch = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 5, id % 11) AS hot", "-id AS rest"
    )
    numbered = collect_sorted(
        assign_ids(batch.repartition(5), "key", ["hot", "rest"], after=2**40)
    )
    assert [row[0] for row in numbered] == list(range(2**40 + 1, 2**40 + 3001))
    assert [row[1:] for row in numbered] == collect_sorted(batch)


@pytest.mark.parametrize("small_up_to", ["10m", "-1"])
def test_detects_null_and_duplicate_ids_in_small_and_large_tables(
    spark, configure, small_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": small_up_to})
    invalid_ids = spark.sql("SELECT explode(array(NULL, -64L, 63L, 63L)) AS run_id")
    violations = find_primary_key_violations(
        invalid_ids.union(spark.range(-200, 200)), REPORT_RUNS
    )
    assert collect_sorted(violations, "row_key", "row_count") == [
        (None, 1),
        (-64, 2),
        (63, 3),
    ]


def test_assign_ids_rejects_existing_id_column(spark):
    with pytest.raises(ValueError, match="must not be supplied"):
        assign_ids(spark.range(1).toDF("ID"), "id", ["ID"])


def test_expand_daily_covers_every_day_with_contiguous_ids(spark):
    daily = expand_daily(spark.range(2), "key", ["id"], "day", date(2024, 3, 1), 3)
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    expected = [
        (3 * n + offset + 1, n, day)
        for n in range(2)
        for offset, day in enumerate(days)
    ]
    assert collect_sorted(daily, "key", "id", "day") == expected


def test_as_of_lookup_never_looks_ahead(spark):
    rng = Random(0)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(30)]
    history = [
        (key, day, rng.choice([1, 2, None])) for key in "ab" for day in days[3::4]
    ]
    lookup_keys = [(key, day) for key in "abc" for day in days] * 2
    actual = latest_on_or_before(
        spark.createDataFrame(lookup_keys, "key string, asked date"),
        spark.createDataFrame(history, "key string, known date, value int"),
        ["key"],
        "asked",
        "known",
    )
    no_match = (None, None)
    assert collect_sorted(actual) == [
        (
            key,
            day,
            *max(
                (h[1:] for h in history if h[0] == key and h[1] <= day),
                default=no_match,
            ),
        )
        for key, day in sorted(set(lookup_keys))
    ]


def test_running_totals_carry_across_blocks_and_keep_null_groups(spark):
    rng = Random(0)
    rows = [
        (key, seq, rng.randint(-5, 9))
        for key in ("a", None)
        for seq in range(-40, 40, 3)
    ]
    df = spark.createDataFrame(rows, "key string, at int, amount int")
    result = running_total(df, ["key"], "at", "amount", floor(col("at") / 10)).collect()
    assert len(result) == len(rows)
    for key, seq, _, cumulative_sum, group_total in result:
        assert cumulative_sum == sum(
            row[2] for row in rows if row[0] == key and row[1] <= seq
        )
        assert group_total == sum(row[2] for row in rows if row[0] == key)


def test_all_but_the_first_row_of_a_hot_key_are_duplicates(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 1, -1, id) AS key")
    assert collect_sorted(find_duplicate_row_ids(df, ["key"], "id")) == [
        (n,) for n in range(4, 6000, 3)
    ]


def test_fifo_lots_match_per_unit_queue_simulation(spark):
    rng, transactions, lots = Random(0), [], Counter()
    for account in range(40):
        queue = deque()
        for day in range(25):
            amount = rng.choice([0, 3, -len(queue), rng.randint(-len(queue), 6)])
            transactions.append((account, day, amount))
            queue.extend([day] * amount)
            lots.update((account, queue.popleft(), day) for _ in range(-amount))
        lots.update((account, open_day, None) for open_day in queue)
    df = spark.createDataFrame(transactions, "account int, day int, amount int")
    actual = match_fifo_lots(df, ["account"], "day", "amount")
    assert Counter(collect_sorted(actual)) == Counter(
        (*lot, units) for lot, units in lots.items()
    )


def test_diff_detects_swapped_values_and_null_changes(spark):
    unchanged = [(key, "a", None) for key in range(10, 5000)]
    old = [
        (-1, "a", None),
        (1, "a", "b"),
        (2, "c", "b"),
        (2**62, "", ""),
        (7000, None, None),
    ]
    new = [
        (-1, None, "a"),
        (1, "c", "b"),
        (2, "a", "b"),
        (2**62, "", None),
        (9000, None, None),
    ]
    schema = "key bigint, x string, y string"
    snapshots = (spark.createDataFrame(unchanged + rows, schema) for rows in (old, new))
    assert collect_sorted(diff_rows(*snapshots, "key")) == [
        (-1, "UPDATED", "x,y"),
        (1, "UPDATED", "x"),
        (2, "UPDATED", "x"),
        (7000, "DELETED", None),
        (9000, "INSERTED", None),
        (2**62, "UPDATED", "y"),
    ]


def compute_bfs_depths(edges):
    depths, frontier, depth = {}, set(edges), 1
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            (a, d) for a, b in frontier for c, d in edges if b == c
        } - depths.keys()
        depth += 1
    return depths


def build_edge_case_graph():
    rng = Random(0)
    chain = list(pairwise(rng.sample(range(-35, 35), 70)))
    cycle = list(pairwise([*range(100, 109), 100]))
    star = [(200, leaf) for leaf in range(170, 230)]
    random_edges = [
        (rng.randrange(300, 340), rng.randrange(300, 340)) for _ in range(45)
    ]
    return chain + cycle + star + random_edges + cycle[:2] + [(400, 400)]


def test_shortest_path_lengths_match_bfs(spark):
    edges = build_edge_case_graph()
    actual = collect_sorted(
        compute_shortest_path_lengths(spark.createDataFrame(edges, EDGE_SCHEMA))
    )
    assert actual == sorted(
        (*pair, depth) for pair, depth in compute_bfs_depths(edges).items()
    )


def test_connected_components(spark):
    edges = build_edge_case_graph()
    reachable = compute_bfs_depths(
        [pair for a, b in edges if a != b for pair in [(a, b), (b, a)]]
    )
    expected = {
        a: min(d for c, d in reachable if c == a) for a in {a for a, _ in reachable}
    }
    actual = collect_sorted(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    )
    assert actual == sorted(expected.items())


def build_edge_case_sets():
    """Build small sets sharing a frequent item, larger near-duplicates, and one very large set."""
    rng = Random(0)
    sets = {n: {0, *rng.sample(range(1, 90), rng.randint(0, 4))} for n in range(150)}
    sets |= {n: set(rng.sample(range(100, 112), 10)) for n in range(150, 190)}
    return sets | {-1: set(range(0, 400, 2))}
