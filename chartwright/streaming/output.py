"""Stream output using Spark's Parquet sink, which commits micro-batches atomically, exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class StreamOutput:
    """A stream's dedicated ``folder`` on shared storage; reusing it resumes from the checkpoint.

    By default the stream processes all available files and stops. With ``keep_running`` it
    polls for new files every ``interval_seconds``.
    """

    folder: str
    keep_running: bool = False
    interval_seconds: int = 15

    @property
    def rows_path(self) -> str:
        return f"{self.folder}/rows"

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer for ``df`` with its sink, checkpoint and trigger configured."""
        writer = df.writeStream.format("parquet").options(
            path=self.rows_path, checkpointLocation=f"{self.folder}/checkpoint"
        )
        if self.keep_running:
            return writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        return writer.trigger(availableNow=True)

    def run(self, df: DataFrame) -> DataFrame:
        """Run the stream until it terminates and return all its output, including earlier runs."""
        query = self.writer(df).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return df.sparkSession.read.schema(df.schema).parquet(self.rows_path)
