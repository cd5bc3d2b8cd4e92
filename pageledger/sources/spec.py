"""The source specification that drives planning, fetching, parsing and serving."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import DataType, StructType

from pageledger import policy
from pageledger.schemas import BIGINT, TIMESTAMP, INT, TEXT, extend_schema, struct_of

# Lineage columns that link a landing row to its raw response.
INGESTION_METADATA = {
    "_request_id": TEXT,
    "_page_no": BIGINT,
    "_raw_uri": TEXT,
    "_ingested_at": TIMESTAMP,
}


@dataclass(frozen=True)
class Field:
    """An exported field: its name in the response, its source column, and its type.

    ``landed_as`` is set when the landing column's type differs from the exported type.
    """

    export_name: str
    column: str
    type: DataType
    landed_as: DataType | None = None

    @property
    def landing_name(self) -> str:
        """The export name in lowercase, with dots replaced by underscores."""
        return self.export_name.replace(".", "_").lower()

    @property
    def landing_type(self) -> DataType:
        """The type of the field's landing column."""
        return self.landed_as or self.type


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table with its schema, parent ID column and exported fields."""

    table: str
    schema: StructType
    parent_id: str
    fields: tuple[Field, ...]


@dataclass(frozen=True, eq=False)
class SourceSpec:
    """A source that is queried by key list and returns one flat record per parent-child pair.

    Attributes:
        name: The source name used by callers.
        entity: The entity type; also the response body field that contains the records.
        parent, child: The two source tables. A parent without children still yields a record.
        key_lists: Maps each supported key list to the parent column it matches. A request with
            several lists is planned using the first non-empty one in this mapping's order.
        entity_key: The landing columns for the parent ID and child ID, which form a composite
            key. The parent ID alone would collapse all of a parent's children into one record.
        version: The landing column that determines which of two records is newer.
        child_order: The landing columns that sort a parent's records on export, nulls last.
        batch_cap: The maximum number of keys per call.
        lease: How long a worker may hold a page before a sweep reclaims it.
        also_indexed: Parent columns to index in addition to those in ``key_lists``.
        repeats_entities: Whether a response may contain several records for one entity. If so,
            each lands with its position, ``record_no``, to distinguish it from a duplicate load.
    """

    name: str
    entity: str
    parent: SourceTable
    child: SourceTable
    key_lists: Mapping[str, str]
    entity_key: tuple[str, str]
    version: str
    child_order: tuple[str, ...]
    batch_cap: int = policy.MAX_KEYS_PER_CALL
    lease: timedelta = policy.LEASE
    also_indexed: tuple[str, ...] = ()
    repeats_entities: bool = False

    def __post_init__(self) -> None:
        name_counts = Counter(
            [*(field.landing_name for field in self.fields), *INGESTION_METADATA]
        )
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ValueError(
                f"fields of {self.name!r} collide when flattened: {duplicates}"
            )
        if unknown := sorted(
            {*self.entity_key, self.version, *self.child_order} - set(name_counts)
        ):
            raise ValueError(f"{self.name!r} has no landing columns {unknown}")

    @property
    def fields(self) -> tuple[Field, ...]:
        """All fields, in export order."""
        return self.parent.fields + self.child.fields

    @property
    def id_field(self) -> Field:
        """The parent ID field, which is required in every record."""
        return next(
            field for field in self.fields if field.landing_name == self.entity_key[0]
        )

    @property
    def export_names(self) -> list[str]:
        """The field names used in responses."""
        return [field.export_name for field in self.fields]

    @property
    def landing_names(self) -> list[str]:
        """The field names used in the landing table."""
        return [field.landing_name for field in self.fields]

    @property
    def export_schema(self) -> StructType:
        """The schema for parsing a response record: export names with landing types."""
        return struct_of(
            **{field.export_name: field.landing_type for field in self.fields}
        )

    @property
    def record_schema(self) -> StructType:
        """The schema of a flattened record: landing names and types."""
        return struct_of(
            **{field.landing_name: field.landing_type for field in self.fields}
        )

    @property
    def landing_schema(self) -> StructType:
        """The flattened record schema plus ingestion metadata and, if needed, ``record_no``."""
        position_field = {"record_no": INT} if self.repeats_entities else {}
        return extend_schema(self.record_schema, **INGESTION_METADATA, **position_field)

    @property
    def record_identity(self) -> tuple[str, ...]:
        """The landing columns that uniquely identify a record within a page."""
        return (
            (*self.entity_key, "record_no")
            if self.repeats_entities
            else self.entity_key
        )

    @property
    def key_columns(self) -> dict[str, str]:
        """A mapping from each key list to its landing column."""
        landing_names = {
            field.column: field.landing_name for field in self.parent.fields
        }
        return {name: landing_names[column] for name, column in self.key_lists.items()}

    @property
    def indexed_columns(self) -> list[str]:
        """The parent columns covered by the key index."""
        return sorted(
            {self.parent.parent_id, *self.key_lists.values(), *self.also_indexed}
        )

    @property
    def rank(self) -> tuple[str, ...]:
        """The landing columns to sort by, descending, to select an entity's current row."""
        return self.version, "_ingested_at", "_raw_uri"

    @property
    def landing_table(self) -> str:
        """The name of the source's landing table."""
        return f"{self.name}_raw_{self.entity}"

    @property
    def current_view(self) -> str:
        """The name of the view with the latest record for each entity."""
        return f"{self.name}_core_{self.entity}_current"

    def check_key_lists(self, key_lists: Mapping[str, Sequence]) -> None:
        """Raise ``ValueError`` if any key list is unknown or a string, or if all are empty."""
        choices = " or ".join(self.key_lists)
        if unknown := sorted(set(key_lists) - set(self.key_lists)):
            raise ValueError(
                f"{self.name} is read by {choices}, not by {', '.join(unknown)}"
            )
        if any(isinstance(keys, str) for keys in key_lists.values()):
            raise ValueError("keys must be given as a list")
        if not any(key_lists.values()):
            raise ValueError(f"{self.name} can only be read by key: give {choices}")
