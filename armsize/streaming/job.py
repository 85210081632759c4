"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from armsize.settings import InvalidSettings
from armsize.sources import read_stream
from armsize.storage import StoredTable, scratch_scope
from armsize.storage.location import Location


class StreamJob(ABC):
    """Merges each micro-batch of new files into tables under ``output``.

    Rows arrive days late and none may be dropped, so there is no watermark, and Spark's state store
    would have to hold the full history. State is instead kept in plain tables partitioned by date,
    and a batch rewrites only the affected partitions.

    Spark's checkpoint determines the files in each batch, and each table records the last batch it
    committed. A batch replayed after a restart is therefore applied to every table exactly once.
    """

    inputs: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, output: str, *state_settings: object
    ) -> None:
        """The stored state depends on ``state_settings``, so they cannot change between runs."""
        self.spark = spark
        self.output = output
        self._identity = f"{type(self).__name__}{state_settings}"
        self.tables: list[StoredTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the ``inputs`` streams into one. This runs as part of the scan."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result."""

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        self.tables.append(
            StoredTable(self.spark, f"{self.output}/{name}", partition_by)
        )
        return self.tables[-1]

    def start(
        self, input_dir: str, every: str | None = None, **options: object
    ) -> StreamingQuery:
        """Stream ``<input_dir>/<table>.parquet`` with a trigger interval such as ``"5 minutes"``.

        Without an interval, the query stops after processing all currently available files.
        """
        self._check_output()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._prepared(input_dir, options)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, **options: object) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(input_dir, **options).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No file has ever arrived. Apply an empty batch before batch 0 to set the table schemas.
            self.apply(
                self.spark.createDataFrame(
                    [], self._prepared(input_dir, options).schema
                ),
                -1,
            )
            return self.result()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch and clean up its snapshots, which would accumulate as the stream runs."""
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)

    def _check_output(self) -> None:
        """Raise if the output belongs to another job or settings, or its checkpoint is missing."""
        identity_file = Location(self.spark, f"{self.output}/job.txt")
        if not identity_file.is_file():
            identity_file.publish_text(self._identity)
        if (owner := identity_file.read_text()) != self._identity:
            raise InvalidSettings(
                f"{self.output} belongs to {owner}; choose a new output"
            )
        has_checkpoint = Location(self.spark, f"{self.output}/checkpoint").holds_data()
        if not has_checkpoint and any(table.has_reached(0) for table in self.tables):
            raise InvalidSettings(
                f"{self.output} has lost its checkpoint; choose a new output"
            )

    def _prepared(self, input_dir: str, options: dict) -> DataFrame:
        paths = {name: f"{input_dir}/{name}.parquet" for name in self.inputs}
        return self.prepare(
            *[read_stream(self.spark, *source, **options) for source in paths.items()]
        )
