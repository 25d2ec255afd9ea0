"""Stream incoming files into the store with exactly-once semantics.

Spark's checkpoint records which files belong to each micro-batch, and store writes are idempotent
per batch label. A batch replayed after a restart therefore completes its writes without duplicates.
"""

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tourledger.model.fields import Table
from tourledger.operators.frames import create_literal_df, union_all
from tourledger.sources.files import glob, make_folder, scratch_scope
from tourledger.sources.store import Location, StoreSource, open_store

Transformation = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, str], object]
# Maps a job's output table names to their key columns, unless the data model defines the key.
TableKeys = Mapping[str, Sequence[str]]

_POLL_INTERVAL_SECONDS = 5


class Feed:
    """A streaming source for one table, together with the store the job writes to.

    ``arrivals`` is a landing directory for Parquet files. If omitted, the stream reads the store's
    own table: its snapshot and every completed batch appended since. With a trigger interval in
    ``every``, such as ``"1 minute"``, the job runs until stopped; otherwise it processes the
    available data and returns. Reuse the same ``output`` to resume from the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StoreSource,
        table: Table,
        *,
        output: Location | None = None,
        arrivals: Location | None = None,
        files_per_batch: int = 1000,
        every: str | None = None,
    ):
        self.store = open_store(spark, source, output)
        self._table = table
        self._arrivals = arrivals
        self._every = every
        # By default, Spark ignores files more than a week older than the newest file.
        self._options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}

    def run(
        self,
        name: str,
        transform: Transformation,
        batch_handler: BatchHandler,
        output_tables: TableKeys,
        mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` with each transformed micro-batch and its batch label.

        Table maintenance runs on ``output_tables`` after each batch so reads do not slow over time.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID survives restarts; a new checkpoint starts at batch 0 with a new query ID.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                batch_handler(batch_df, f"{name}-{query_id}-{batch_id}")
            for table_name, key_columns in output_tables.items():
                self.store.tidy(table_name, key_columns)

        checkpoint_dir = f"{self.store.folder}/_checkpoints/{name}"
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        reader = self.store.spark.readStream.schema(self._table.schema).options(
            **self._options
        )
        while True:
            patterns = self._patterns(checkpoint_dir)
            query = (
                transform(union_all(map(reader.parquet, patterns)))
                .writeStream.outputMode(mode)
                .option("checkpointLocation", checkpoint_dir)
                .foreachBatch(process_batch)
                .trigger(**trigger)
                .start()
            )
            try:
                # A query's input paths are fixed, so restart it when the source table has a new batch.
                while not self._every or patterns == self._patterns(checkpoint_dir):
                    if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                        return
                query.processAllAvailable()
            finally:
                query.stop()

    def run_into(
        self,
        transform: Transformation,
        batch_handler: BatchHandler,
        output_tables: TableKeys,
        mode: str = "append",
    ) -> None:
        """Call ``run`` with the first output table's name, creating that table even with no input."""
        name = next(iter(output_tables))
        self.run(name, transform, batch_handler, output_tables, mode)
        if name not in self.store:
            empty_df = create_literal_df(self.store.spark, [], self._table.schema)
            batch_handler(transform(empty_df), f"{name}-empty")

    def _patterns(self, checkpoint_dir: str) -> list[str]:
        if self._arrivals:
            # Use a glob pattern so the path can be either a single file or a directory.
            parent, separator, name = (
                os.fspath(self._arrivals).rstrip("/").rpartition("/")
            )
            return [f"{parent}{separator}{{{name}}}"]
        spark = self.store.spark
        table_name = self._table.name
        if table_name not in self.store:
            raise FileNotFoundError(
                f"no table {table_name!r} in {' or '.join(self.store.folders)}"
            )
        # Pin the stream to its initial snapshot; a later snapshot would duplicate the same rows.
        if not glob(spark, f"{checkpoint_dir}/snapshot-*"):
            make_folder(
                spark,
                f"{checkpoint_dir}/snapshot-{self.store.snapshot_number(table_name)}",
            )
        (snapshot_marker,) = glob(spark, f"{checkpoint_dir}/snapshot-*")
        return self.store.log_patterns(
            table_name, int(snapshot_marker.rpartition("-")[2])
        )
