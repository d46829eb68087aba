"""Run streaming queries that write to warehouse tables with exactly-once semantics."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchmart.storage.reclaim import reclaim
from matchmart.storage.scratch import materialize, scratch_scope
from matchmart.storage.warehouse import MicroBatch, Warehouse

# Number of micro-batches between cleanups of superseded files that readers no longer need.
CLEANUP_INTERVAL = 100


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch's new or updated rows to `write_batch`.

    The query triggers every `interval`, such as "1 minute"; if omitted, it processes all available input and
    stops. Offsets and state are checkpointed in the warehouse under `name`, so a restart resumes from there.
    Spark may replay the last batch on restart; tables that have already committed it skip the write.
    """
    checkpoint_dir = warehouse.folder / "checkpoints" / name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        with scratch_scope():
            write_batch(materialize(batch_df), MicroBatch(stream_id, batch_id))
        if (batch_id + 1) % CLEANUP_INTERVAL == 0:
            reclaim(warehouse)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir.path)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
