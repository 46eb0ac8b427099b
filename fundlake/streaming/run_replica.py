"""Replicate the run log from change data capture (CDC) records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from fundlake.operators.ranking import get_first_per_group
from fundlake.sources.increments import fold_into
from fundlake.sources.lake import CommitMarkers
from fundlake.sources.tables import Store
from fundlake.streaming.deliveries import start_foreach_batch

RUN_REPLICA = "run_replica"

# step is an increasing sequence number within a run. All of a run's changes share one run_date.
CHANGE_SCHEMA = (
    "run_id bigint, run_date date, step int, status string, changed_at timestamp_ntz"
)


def replicate_runs(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each run's highest step, so late or duplicate changes never overwrite newer state."""
    table = store.output(RUN_REPLICA, "run_date")

    def get_latest_changes(df: DataFrame) -> DataFrame:
        return get_first_per_group(df, ["run_id"], [desc("step")])

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        fold_into(table, batch_df, get_latest_changes, markers)

    return start_foreach_batch(changes, store, RUN_REPLICA, process_batch, every)


def read_current_runs(store: Store) -> DataFrame:
    """Return the latest step of each replicated run, with its status and timestamp."""
    replica = store.output(RUN_REPLICA).read()
    return replica.select(
        "run_id", col("step").alias("last_step"), "status", "changed_at"
    )
