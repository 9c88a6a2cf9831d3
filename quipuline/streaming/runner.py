"""Write a stream to an output folder with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quipuline.sources.outputs import OutputFolder, Publication


def run_stream(
    stream_df: DataFrame,
    folder: OutputFolder,
    name: str,
    write_batch: Callable[[Publication, DataFrame], None],
    every_seconds: int | None = None,
) -> None:
    """Run ``write_batch`` on each micro-batch and publish its writes. Aggregations emit only updated groups.

    The batch ID is committed atomically with the tables. On restart Spark replays the last batch, which
    is either written for the first time or skipped as already committed.
    """
    last_batch_key = f"last batch of {name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with folder.publish() as out:
            write_batch(out, batch_df)
            out.notes[last_batch_key] = batch_id

    def publish_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > folder.notes.get(last_batch_key, -1):
            publish_batch(batch_df, batch_id)
        else:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(publish_batch_if_new)
        .outputMode("update")
        .option("checkpointLocation", f"{folder.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_key not in folder.notes:
        # No data has arrived yet. Publish an empty batch so the tables exist and can be read.
        publish_batch(folder.spark.createDataFrame([], stream_df.schema), -1)
