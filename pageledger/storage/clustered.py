"""A copy of a landing table, clustered for key lookups and overwritten by day partition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from pageledger.files import list_directory
from pageledger.schemas import extend_schema
from pageledger.storage.table import Table

DAY = "ingested_day"


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by ``ingested_day``, where a commit overwrites only the days it contains.

    Within a partition, files cover disjoint ranges of ``cluster_by`` and are sorted by it, so
    min/max statistics let a key lookup skip nearly all of them.
    """

    table: Table
    cluster_by: Sequence[str]

    def rewrite(self, df: DataFrame, spread_by: Sequence[str] = ()) -> None:
        """Overwrite the day partitions present in ``df``.

        ``spread_by`` adds tiebreaker columns so that a skewed key is split across several files.
        """
        sort_columns = [DAY, *self.cluster_by, *spread_by]
        dated_df = self.table.with_folders(df)
        self.table.write(
            dated_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        )

    def day_folders(self) -> dict[str, str]:
        """Map each day partition's directory name to its most recently committed path."""
        return {
            name: f"{commit.path}/{name}"
            for commit in self.table.commits()
            for name in list_directory(self.table.spark, commit.path)
            if name.startswith(f"{DAY}=")
        }

    def read(self) -> DataFrame:
        """Read all rows with the ``ingested_day`` column, which supports partition pruning."""
        schema = extend_schema(self.table.schema, **{DAY: DateType()})
        partition_paths = self.day_folders().values()
        if not partition_paths:
            return self.table.read().to(schema)
        reader = self.table.spark.read.schema(schema).option(
            "basePath", self.table.path
        )
        return reader.parquet(*partition_paths).to(schema)
