"""Helpers for using ledger tables as streaming sources and sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from pageledger.operators.keyed import union_by_name
from pageledger.scratch import stage
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import SCHEMAS, Ledger


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"30 seconds"``, for a job that runs
            until stopped. If unset, the job processes the available data and returns.
        max_batch_bytes: Maximum input size per batch. A batch always reads at least one file.
    """

    interval: str | None = None
    max_batch_bytes: int = 256 * 1024**3

    def clock(self, now: datetime) -> datetime:
        """Return a batch's processing time: the wall clock if ``interval`` is set, else ``now``."""
        return datetime.now(UTC) if self.interval else now


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class StreamingJob:
    """A named streaming job that reads and writes a ledger's tables."""

    ledger: Ledger
    name: str
    pace: TriggerConfig

    def read(self, table_name: str) -> DataFrame:
        """Stream rows from a table's export and from its append commits in the store.

        An append becomes visible only once it is committed, as it does for batch jobs.
        """

        def read_file_stream(pattern: str, **options) -> DataFrame:
            reader = self.ledger.spark.readStream.schema(SCHEMAS[table_name]).options(
                **options
            )
            return reader.option(
                "maxBytesPerTrigger", self.pace.max_batch_bytes
            ).parquet(pattern)

        table = self.ledger.table(table_name)
        # Listing the commits also recovers one interrupted just after its marker was written.
        table.commits()
        appended = read_file_stream(
            f"{table.path}/commit=*-append-*", recursiveFileLookup=True
        )
        if not self.ledger.uses_export(table_name):
            return appended
        # Use a glob so that the export can be either a single file or a directory.
        export_glob = (
            self.ledger.export_path(table_name).removesuffix(".parquet") + "[.]parquet"
        )
        return union_by_name(read_file_stream(export_glob), appended)

    def read_on_the_clock(self, table_name: str) -> DataFrame:
        """Like ``read``, but trigger a batch on every run and interval even without new data."""
        ticks = self.ledger.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        return union_by_name(self.read(table_name), ticks.filter("value < 0").select())

    def run(self, df: DataFrame, handler: Callable[[DataFrame, str], object]) -> None:
        """Call ``handler`` with each batch of new or changed rows and a tag for idempotent writes.

        An interrupted batch is replayed with the same rows and the same tag.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.ledger.forget_reads()
            handler(batch, f"{self.name}.{batch_id}")

        interval = self.pace.interval
        query = (
            df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option(
                "checkpointLocation", f"{self.ledger.store_dir}/checkpoints/{self.name}"
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def mirror(
        self, aggregated: DataFrame, key: Sequence[str], name: str
    ) -> KeyedTable:
        """Materialize a streaming aggregation as a table by upserting the groups that change."""
        table = self.ledger.output(
            name, aggregated.schema, key=key, skips_empty_writes=True
        )
        # No tag: Spark saves a batch's state only if the batch is read, and upserts are idempotent.
        self.run(aggregated, lambda updates, _: table.write(updates))
        return table

    def accumulate(
        self,
        deduplicated: DataFrame,
        table: KeyedTable,
        summarize: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge each batch of a deduplicated stream into ``table`` exactly once.

        ``merge`` takes the stored rows that match the batch's summary and the summary itself,
        and returns the rows to upsert.
        """

        def upsert_batch(batch: DataFrame, tag: str) -> None:
            summary = stage(summarize(batch))
            if not summary.isEmpty():
                table.write(merge(table.rows_for(summary), summary), tag)

        self.run(deduplicated, upsert_batch)
