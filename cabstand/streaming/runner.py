"""Helpers for reading file streams and writing streaming results to storage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cabstand.session import temporary_settings
from cabstand.sources.filesystem import Folder
from cabstand.sources.parquet_files import stream_parquet
from cabstand.sources.results import get_result_path
from cabstand.sources.stored_table import ChangeId, StoredTable

# High enough to saturate a large cluster, low enough to commit a long backlog incrementally.
FILES_PER_BATCH = 10_000

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet data from a directory tree or a single file, using an explicit schema.

    If a file is missing a column the job uses, its batch fails before anything is committed.
    """
    has_partition_dirs = any("=" in name for name in Folder(spark, path).names())
    parent, _, name = path.rstrip("/").rpartition("/")
    if Folder(spark, parent or ".").has_file(name):
        # The file source only accepts directories and glob patterns.
        path = f"{parent or '.'}/{{{name}}}"
    # By default Spark skips files over a week older than the newest, which can affect copied files.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    reader = reader.option("recursiveFileLookup", not has_partition_dirs)
    return stream_parquet(reader, path, schema)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``result`` callable that reads its current output.

    Progress is checkpointed in ``output_dir/checkpoint``. A job rebuilt with the same
    ``output_dir`` resumes from the checkpoint without losing or duplicating input.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output_dir: str
    result: Callable[[], DataFrame]
    state_partitions: int | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = get_result_path(self.output_dir, "checkpoint")
        writer = self.writer.trigger(**trigger).option(
            "checkpointLocation", checkpoint_dir
        )
        if self.state_partitions is None:
            return writer.start()
        # A query copies the session config at startup, so a temporary override is enough.
        with temporary_settings(
            self.spark, {_SHUFFLE_PARTITIONS_CONF_KEY: self.state_partitions}
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.result()


def build_append_job(stream_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends rows exactly once to the Parquet sink at ``output_dir/result``."""
    spark = stream_df.sparkSession
    path = get_result_path(output_dir, "result")
    writer = stream_df.writeStream.format("parquet").option("path", path)
    reader = spark.read.schema(stream_df.schema)
    return StreamJob(spark, writer, output_dir, lambda: reader.parquet(path))


def get_result_table(
    template_df: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (),
    partitioned: bool = False,
) -> StoredTable:
    """Return the table at ``output_dir/result``, using the schema of ``template_df``."""
    path = get_result_path(output_dir, "result")
    return StoredTable(
        template_df.sparkSession, path, template_df.schema, keys, partitioned
    )


def build_idempotent_writer(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, ChangeId], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each new micro-batch and its change ID.

    On restart Spark replays the last batch, which may already be committed to the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_id = ChangeId("batch", batch_id)
        if table.has_applied(change_id):
            # The batch must still be evaluated so that the query's state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, change_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
