"""A Spark data source for inspecting a live source's responses to a key list::

    spark.dataSource.register(LivePagesDataSource)
    pages = (
        spark.read.format("live_pages")
        .options(source="helpdesk", url="https://...", incident_ids='["TK1", "TK2"]')
        .load()
    )
    parse_bodies(HELPDESK, pages)

Options: ``source``, ``url``, the source's key lists as JSON arrays, and optionally ``page_no`` to
read a single page, ``workers`` and ``min_interval_s``. Executors must be able to import this
package.
"""

import json
from collections.abc import Iterator
from itertools import batched

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from pageledger.policy import WORKERS_PER_SOURCE
from pageledger.schemas import BINARY, INT, TEXT, struct_of
from pageledger.sources.endpoint import RateLimitedClient, Endpoint
from pageledger.sources.registry import get_source_spec


class LivePagesDataSource(DataSource):
    """Data source that returns one row per page of a request, including the response body."""

    @classmethod
    def name(cls) -> str:
        return "live_pages"

    def schema(self) -> StructType:
        return struct_of(page_no=INT, page_payload=TEXT, content_type=TEXT, body=BINARY)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(dict(self.options))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        spec = get_source_spec(options.get("source"))
        key_lists = {
            name: json.loads(options.get(name, "[]")) for name in spec.key_lists
        }
        spec.check_key_lists(key_lists)
        name, keys = next((name, keys) for name, keys in key_lists.items() if keys)
        payloads = (
            json.dumps({name: batch}) for batch in batched(keys, spec.batch_cap)
        )

        self._pages = [
            page
            for page in enumerate(payloads)
            if _matches_page_filter(page[0], options)
        ]
        self._source = spec.name
        self._endpoint = Endpoint(options["url"])
        self._workers = int(options.get("workers", WORKERS_PER_SOURCE))
        self._min_interval_s = float(options.get("min_interval_s", 1.0))

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(self._pages[i :: self._workers])
            for i in range(self._workers)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        client = RateLimitedClient(self._endpoint)
        for page_no, payload in partition.value:
            result = client.fetch(self._source, payload, self._min_interval_s)
            if result["outcome"] != "answered":
                raise OSError(
                    f"page {page_no} of {self._source} failed: {result['error']}"
                )
            yield page_no, payload, result["content_type"], result["body"]


def _matches_page_filter(page_no: int, options: dict[str, str]) -> bool:
    return int(options.get("page_no", page_no)) == page_no
