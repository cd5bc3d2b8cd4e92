"""Storage layer: tables backed by Spark-written files, and the ledger that catalogs them."""
