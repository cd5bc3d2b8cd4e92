"""Read a source on demand by name and key list, without persisting the raw responses."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pageledger.functions.identity import page_uri, record_key
from pageledger.operators.bodies import landing_records, parse_bodies
from pageledger.operators.lookup import build_page_responses
from pageledger.operators.planning import (
    build_pending_jobs,
    plan_pages,
    validate_requests,
)
from pageledger.policy import DEFAULT_NOW
from pageledger.sources.registry import get_source_spec
from pageledger.storage.key_index import get_lookup_tables
from pageledger.storage.ledger import Ledger


@dataclass(frozen=True)
class SourceReader:
    """Plans, fetches and parses a single request configured with options, like ``spark.read``::

        SourceReader(ledger).option("source", "helpdesk").option("order_ids", '["O1"]').load()

    Supported options are ``source``, the source's key lists (as lists or JSON arrays), and an
    optional ``page_no`` to fetch only that page.
    """

    ledger: Ledger
    chosen: Mapping[str, object] = field(default_factory=dict)

    def option(self, name: str, value: object) -> "SourceReader":
        """Return a new reader with the given option set."""
        return self.options(**{name: value})

    def options(self, **options: object) -> "SourceReader":
        """Return a new reader with the given options set."""
        return SourceReader(self.ledger, {**self.chosen, **options})

    def load(self) -> DataFrame:
        """Return the requested records' landing columns, plus ``page_no`` and ``record_key``."""
        options = dict(self.chosen)
        spec = get_source_spec(options.pop("source", None))
        page_no = options.pop("page_no", None)
        key_lists = {name: _parse_keys(value) for name, value in options.items()}
        spec.check_key_lists(key_lists)

        request_df = self.ledger.spark.range(1, numPartitions=1).withColumns(
            {
                "source": lit(spec.name),
                "request_id": lit("on-demand"),
                "query_spec": lit(json.dumps(key_lists)),
                "created_at": lit(DEFAULT_NOW),
            }
        )
        pages_df = plan_pages(validate_requests(request_df))
        if page_no is not None:
            pages_df = pages_df.filter(col("page_no") == int(page_no))

        jobs_df = build_pending_jobs(pages_df).withColumn("raw_uri", page_uri())
        responses_df = build_page_responses(
            spec, jobs_df, *get_lookup_tables(self.ledger, spec, jobs_df), DEFAULT_NOW
        )
        return landing_records(
            parse_bodies(spec, responses_df), col("written_at")
        ).select(
            *spec.landing_names,
            col("_page_no").cast("int").alias("page_no"),
            record_key(*spec.entity_key).alias("record_key"),
        )


def _parse_keys(value: Sequence) -> Sequence:
    is_json_array = isinstance(value, str) and value.lstrip().startswith("[")
    return json.loads(value) if is_json_array else value
