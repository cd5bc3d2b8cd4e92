"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "va",
    "dor",
    "pel",
    "sin",
    "ob",
    "gra",
    "nu",
)

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    *(
        "row",
        "score",
        "predicted",
        "spans",
        "words",
        "host",
        "kept",
        "n_words",
        "lang_pred",
    ),
    *(
        "path",
        "size",
        "epoch",
        "tokens",
        "shard",
        "slot",
        "unit",
        "node",
        "digest",
        "text_hash",
    ),
    *("count", "domain", "token_ids", "quality", "a.b", "with space"),
)


def prose(seed: int, words: int = 60) -> str:
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def edited(text: str, *positions: int, mark: str = "x") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "123 456 !!!",
    "no break em\x1fspace\x85next\x00nul",
    "Ünï ÇÖDÉ İstanbul K 😀😀 日本語のテキスト",
    "same\n\nsame\n \n \nsame\r\nsame",
    prose(-1, 40_000),
]


def table(
    texts: Sequence[str | None], clashing: bool = False, **columns: Sequence
) -> pa.Table:
    """Build a documents table, defaulting to ids from 0 and a single language and source."""
    num_rows = len(texts)
    base_columns = {
        "doc_id": pa.array(columns.pop("doc_id", range(num_rows)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.pop("lang", ["en"] * num_rows), pa.string()),
        "source": pa.array(columns.pop("source", ["site"] * num_rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    clashing_columns = {
        name: pa.array(["theirs"] * num_rows, pa.string())
        for name in CLASHING_NAMES
        if clashing
    }
    return pa.table({**base_columns, **clashing_columns, **columns})


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a table into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))
