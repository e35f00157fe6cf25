"""Exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierforge.session import rebind_to_session
from tierforge.sources import Lake
from tierforge.sources.lake import OPERATIONS, TableSpec

# Takes a micro-batch and the metadata that must be committed atomically with its output.
BatchWriter = Callable[[DataFrame, dict], object]


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings: run until caught up, or every ``interval`` (such as '5 minutes')."""

    files_per_batch: int | None = None
    interval: str | None = None


def start_stream(
    stream: DataFrame,
    lake: Lake,
    target: TableSpec,
    write_batch: BatchWriter,
    pace: Pace,
) -> StreamingQuery:
    """Start or resume the stream that maintains ``target``.

    Spark replays the last micro-batch if the query stopped before committing it. The last applied
    batch ID is therefore committed with the table's data, and replays are skipped. Batch IDs are
    specific to a checkpoint, so a stream that has lost its checkpoint or its table fails instead
    of skipping or duplicating input.
    """
    spark, table = lake.spark, lake.table(target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_commit = table.notes()
        is_new_stream = batch_id == 0 and "stream_id" not in last_commit
        if not is_new_stream and last_commit.get("stream_id") != stream_id:
            raise RuntimeError(
                f"{table.path} was not built from this stream's checkpoint"
            )
        if last_commit.get("batch_id", -1) < batch_id:
            # Adaptive query execution may be disabled in the stream's cloned session.
            write_batch(
                rebind_to_session(spark, batch),
                {"stream_id": stream_id, "batch_id": batch_id},
            )
        else:
            # A stateful stream saves its state only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option(
            "checkpointLocation", f"{lake.location(OPERATIONS)}/streams/{target.name}"
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
