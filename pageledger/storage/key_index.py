"""A persisted copy of a source that supports key lookups without a full scan.

The index consists of three bucketed tables: a mapping from keys to parent IDs, parents by ID, and
children by parent ID. A lookup reads the buckets for its keys, then the buckets for the matching
parents. Each record is stored once, regardless of how many keys reference it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, map_from_arrays, struct, xxhash64

from pageledger.functions.keys import explode_row_keys
from pageledger.operators.keyed import (
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from pageledger.operators.lookup import build_source_records
from pageledger.operators.planning import explode_payload_keys, payload_lists
from pageledger.schemas import TEXT, struct_of
from pageledger.scratch import stage
from pageledger.sources.spec import SourceSpec
from pageledger.storage.bucketed import BucketedTable
from pageledger.storage.ledger import Ledger

# Large enough that looking up a full page of keys still skips most buckets.
MIN_BUCKETS = 128

_KEY = ["key_field", "key_text"]


class KeyIndex:
    """The key index for a single source in a ledger.

    ``buckets`` applies only to a new index. It defaults to the session's shuffle partition count
    or ``MIN_BUCKETS``, whichever is larger.
    """

    def __init__(
        self, ledger: Ledger, spec: SourceSpec, buckets: int | None = None
    ) -> None:
        self._spark = ledger.spark
        self._spec = spec
        self._id = spec.parent.parent_id
        name = f"{spec.parent.table}_index"
        id_type = spec.parent.schema[self._id].dataType
        shuffle_partitions = int(ledger.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = buckets or max(shuffle_partitions, MIN_BUCKETS)

        entry_schema = struct_of(key_field=TEXT, key_text=TEXT, **{self._id: id_type})
        self.keys = ledger.bucketed(f"{name}/keys", entry_schema, _KEY, num_buckets)
        self.parents, self.children = (
            ledger.bucketed(
                f"{name}/{table_spec.table}",
                table_spec.schema,
                [table_spec.parent_id],
                num_buckets,
            )
            for table_spec in (spec.parent, spec.child)
        )
        change_schema = struct_of(**{self._id: id_type}, row=spec.parent.schema)
        self._changes = ledger.output(
            f"{name}/changes", change_schema, skips_empty_writes=True
        )

    def is_built(self) -> bool:
        """Return whether the initial build has completed."""
        return bool(self.parents.commits())

    def refresh(
        self,
        parents_df: DataFrame,
        children_df: DataFrame,
        only: DataFrame | None = None,
    ) -> None:
        """Sync the index with the source tables, or build it if it does not exist.

        Only buckets with inserted, updated or deleted rows are rewritten. To avoid a full
        comparison, set ``only`` to the IDs of the parents whose own row or children have changed.
        Moving a child changes both its old and its new parent.
        """
        if not self.is_built():
            self.keys.rewrite(self._entries_of(parents_df))
            self.children.rewrite(children_df)
            self.parents.rewrite(parents_df)
            return
        # Keys and parents must stay consistent, so changes go through a write-ahead log.
        self._apply(self.parents.next_tag("change"))
        tag = self.parents.next_tag("change")
        parent_structs_df = parents_df.select(
            self._id, struct(*self.parents.schema.names).alias("row")
        )
        changed_ids_df = _find_changed_ids(self.parents, parents_df, only)
        self._changes.write(
            changed_ids_df.join(parent_structs_df, self._id, "left"), tag
        )
        self._apply(tag)

        parent_ids_df = stage(_find_changed_ids(self.children, children_df, only))
        self.children.replace_keys(
            parent_ids_df,
            null_safe_semi_join(children_df, parent_ids_df, self.children.by),
        )

    def entries(self) -> DataFrame:
        """Return every ``key_field`` and ``key_text`` pair joined to its matching records."""
        records_df = build_source_records(
            self._spec, self.parents.read(), self.children.read()
        )
        keys_df = self.keys.read().withColumnRenamed(self._id, self._spec.entity_key[0])
        return keys_df.join(records_df, self._spec.entity_key[0])

    def find(self, **keys: Sequence[str | None]) -> DataFrame:
        """Return the records matching any key, once each, e.g. ``find(order_id=["O1", "O2"])``."""
        if unknown := sorted(set(keys) - set(self._spec.indexed_columns)):
            raise ValueError(
                f"{self._spec.name} is not indexed by {', '.join(unknown)}"
            )
        key_pairs = [
            (field, value) for field, values in keys.items() for value in values
        ]
        keys_df = self._spark.createDataFrame(
            key_pairs, "key_field string, key_text string"
        )
        return build_source_records(self._spec, *self._tables_for(keys_df))

    def source_tables(self, pages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the parent and child rows matching the payload keys in ``pages_df``."""
        list_names, column_names = (
            lit(list(names)) for names in zip(*self._spec.key_lists.items())
        )
        key_column = map_from_arrays(list_names, column_names)[col("key_field")]
        keys_df = explode_payload_keys(
            pages_df.select("page_payload"), payload_lists(self._spec)
        )
        return self._tables_for(keys_df.withColumn("key_field", key_column))

    def _tables_for(self, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        ids_df = stage(self.keys.rows_for(keys_df).select(self._id).distinct())
        return self.parents.rows_for(ids_df), self.children.rows_for(
            ids_df.toDF(*self.children.by)
        )

    def _entries_of(self, parents_df: DataFrame) -> DataFrame:
        keys = explode_row_keys(
            {column: column for column in self._spec.indexed_columns}
        )
        return parents_df.select(keys, self._id).filter("key_text IS NOT NULL")

    def _apply(self, tag: str) -> None:
        """Apply the changes logged under ``tag``, if any. Unchanged keys trigger no rewrite."""
        if not self._changes.has(tag):
            return
        changes_df = self._changes.written(tag)
        upserts_df = changes_df.filter("row IS NOT NULL").select("row.*")
        before_df, after_df = map(
            self._entries_of, (self.parents.rows_for(changes_df), upserts_df)
        )
        added_df = after_df.subtract(before_df)
        removed_df = before_df.subtract(after_df)
        key_changes_df = stage(
            union_by_name(added_df.withColumn("is_gained", lit(True)), removed_df)
        )

        buckets = self.keys.hashing.buckets_of(key_changes_df)
        unchanged_df = null_safe_anti_join(
            self.keys.read(buckets=buckets), key_changes_df, self.keys.schema.names
        )
        self.keys.rewrite(
            union_by_name(unchanged_df, key_changes_df.filter("is_gained")),
            buckets,
            tag,
        )
        self.parents.replace_keys(changes_df, upserts_df, tag)


def get_lookup_tables(
    ledger: Ledger, spec: SourceSpec, pages_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the parent and child tables used to look up the keys in ``pages_df``.

    Uses the index if it is enabled and built, and the full source tables otherwise.
    """
    if ledger.use_index and (index := KeyIndex(ledger, spec)).is_built():
        return index.source_tables(pages_df)
    return ledger.source_tables(spec)


def _find_changed_ids(
    table: BucketedTable, source_df: DataFrame, only: DataFrame | None
) -> DataFrame:
    """Return the IDs whose rows differ between ``source_df`` and ``table``.

    The comparison shuffles row hashes rather than full rows.
    """
    if only is None:
        stored_df = table.read()
    else:
        ids_df = only.toDF(*table.by)
        stored_df = table.rows_for(ids_df)
        source_df = null_safe_semi_join(source_df, ids_df, table.by)
    columns = table.schema.names
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
    hashed_df = union_by_name(
        source_df.withColumn("_digest", row_hash),
        stored_df.withColumn("_digest", -row_hash),
    )
    hash_diff_df = hashed_df.groupBy(*table.by).agg(F.sum("_digest").alias("_balance"))
    return hash_diff_df.filter("_balance != 0").select(*table.by)
