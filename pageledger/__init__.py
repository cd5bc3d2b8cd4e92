"""Key-based data ingestion on Spark, with lineage for every row.

A caller submits a list of keys. The list is split into pages and each page is fetched from a
source. Response bytes go to a raw zone, parsed records go to an append-only landing table, and a
latest-wins view serves the result. The runnable jobs are in ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
