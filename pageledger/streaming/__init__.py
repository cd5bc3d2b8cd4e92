"""Structured Streaming jobs, with the same calling convention as the batch jobs in ``plans``.

Each job reads new files from a table's export and from its append commits, and checkpoints its
offsets and state in ``store_dir``. There is no watermark, because data may arrive days late and
must still be processed. State consists of minima, maxima, sets or deduplicated rows, so it is
unaffected by out-of-order or duplicate input. Every job publishes its result after each batch.
"""
