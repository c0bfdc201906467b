"""Shared streaming logic: monitor a folder and process each micro-batch exactly once.

On restart, Spark replays the unfinished micro-batch with the same batch ID. Every handler is
therefore idempotent: it either overwrites that batch's partition or commits under that batch ID.
The checkpoint is stored inside the output folder so that the two stay in sync.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.schema import CORRUPT_RECORD_COL
from riskloom.session import cached, setting
from riskloom.sources import arrivals
from riskloom.sources.state import VersionedState
from riskloom.sources.storage import join_path
from riskloom.sources.tables import write_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRunner:
    """Runs a file stream, either until it has caught up (``once``) or on a trigger interval."""

    once: bool = False
    every_seconds: int = 0
    files_per_batch: int | None = None
    file_format: str = "parquet"

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger, if set."""
        if self.files_per_batch is None:
            return spark.readStream
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        required_cols: Sequence[str],
    ) -> DataFrame:
        """Read a folder's incoming files as a stream; see ``riskloom.sources.arrivals``."""
        arrivals.validate_first_file(spark, folder, self.file_format, required_cols)
        return arrivals.read_incoming_files(
            self.reader(spark), folder, self.file_format, schema, required_cols
        )

    def check(self, batch_df: DataFrame, required_cols: Sequence[str]) -> None:
        """Raise if a Parquet file that arrived after startup is missing a required column."""
        if self.file_format == "parquet":
            arrivals.validate_parquet_batch(batch_df, required_cols)

    def start_on_readable(
        self,
        stream_df: DataFrame,
        required_cols: Sequence[str],
        batch_handler: Callable[[DataFrame, int], object],
        output: str,
    ) -> StreamingQuery:
        """Start a query that handles parsed rows and writes corrupt records to ``quarantine``."""
        corrupt_record = col(CORRUPT_RECORD_COL)

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.file_format == "parquet":
                self.check(batch_df, required_cols)
                batch_handler(batch_df, batch_id)
                return
            with cached(batch_df):
                corrupt_df = batch_df.filter(corrupt_record.isNotNull()).select(
                    arrivals.SOURCE_FILE_COL, corrupt_record
                )
                write_table(
                    corrupt_df,
                    join_path(output, "quarantine", get_batch_partition(batch_id)),
                )
                batch_handler(batch_df.filter(corrupt_record.isNull()), batch_id)

        return self.start(
            stream_df.select(*required_cols, corrupt_record, arrivals.SOURCE_FILE_COL),
            route_batch,
            output,
        )

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        output: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID."""
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(batch_handler)
        if self.once:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        return writer.start(checkpointLocation=join_path(output, "_checkpoint"))

    def publish(
        self, aggregate_df: DataFrame, output: str, table: str
    ) -> StreamingQuery:
        """Start a query that writes the complete streaming aggregate after each micro-batch.

        The aggregate must be small. Its state can be large, so it is kept off-heap in RocksDB.
        """
        state = VersionedState(aggregate_df.sparkSession, output)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not state.apply(
                str(batch_id), lambda update: update.write(table, batch_df)
            ):
                # A replayed batch must still be executed, or Spark's state store would miss it.
                batch_df.write.format("noop").mode("overwrite").save()

        with setting(
            aggregate_df.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ):
            return self.start(aggregate_df, write_batch, output, mode="complete")


def get_batch_partition(batch_id: int) -> str:
    """Return the partition folder name for one micro-batch of an append-only table."""
    return f"batch={batch_id}"


def read_append_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read all rows that a streaming job has appended to one of its output tables."""
    return spark.read.parquet(join_path(output, table)).drop("batch")
