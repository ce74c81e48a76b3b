"""Checkpoint, trigger and session configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory in shared storage. Must be unique to this query.
        every: Trigger interval, such as `5 minutes`. If unset, the query processes all available
            data and stops.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_delivery(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a batch key that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{self.checkpoint}#{batch_id}")

        return self.start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )


def create_stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Clone `spark` with the given number of state store partitions. The original is unchanged.

    By default a stream has one state store per shuffle partition and commits all of them in every
    micro-batch.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session
