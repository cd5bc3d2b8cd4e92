"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pageledger.llm.columns import apply_elementwise, sanitize_text

# Pre-tokenization pattern for the 50k vocabularies. Merges only happen within a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK_FILE_BYTES = 64 * 1024**2

# A pre-token never has whitespace after non-whitespace and never depends on the preceding text,
# so splitting here does not change the pre-tokenization.
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])")

# Unicode White_Space characters, matching tiktoken's definition of \s.
_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class BytePairCodec:
    """Column functions that encode text to token ids and decode token ids to bytes.

    The rank file is read once on the driver, and each Python worker builds its tokenizer once.
    The functions are row-wise and need no shuffle, so duplicate rows give identical results, empty
    input gives empty output, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, rank_file: str, part_chars: int = 32_768):
        ranks = read_ranks(rank_file)
        self._part_chars = part_chars
        # A whitespace run is one pre-token, minus its last character if more text follows. Match
        # very long runs here, because they would overflow the stack in tiktoken's regex engine.
        self._long_space = re.compile(
            rf"(?<!{_SPACE})({_SPACE}{{{part_chars},}})(?={_SPACE}|\Z)"
        )
        encodings = (
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        )
        self._splitting, self._unsplit = map(spark.sparkContext.broadcast, encodings)

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column without special tokens. Null or empty text gives an empty array.

        Long texts are encoded in chunks, with the same result as encoding them in a single call.
        """
        return apply_elementwise(self._encode, sanitize_text(text_col), "array<int>")

    def decode(self, ids_col: str = "token_ids") -> Column:
        """Decode a column of token ids to bytes, which may end mid-character.

        An empty array gives empty bytes. A null array, or a null or unknown id, gives null.
        """

        def decode_batch(batch: pa.Array) -> pa.Array:
            return pa.array([self._decode(row.values) for row in batch], pa.binary())

        decode_udf = arrow_udf(decode_batch, "binary").asNondeterministic()
        return decode_udf(col(ids_col).cast("array<int>"))

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode text, returning a struct of ``token_ids``, ``packed`` and ``decoded``.

        Packed ids are little-endian unsigned 32-bit integers, as trainers expect. This needs one
        Python worker per task, whereas chaining ``encode`` and ``decode`` needs two.
        """

        def encode_and_decode(text: str) -> tuple[np.ndarray, bytes, bytes]:
            ids = self._encode(text)
            return ids, ids.astype("<u4").tobytes(), self._decode(pa.array(ids))

        schema = "token_ids array<int>, packed binary, decoded binary"
        return apply_elementwise(encode_and_decode, sanitize_text(text_col), schema)

    def _encode(self, text: str) -> np.ndarray:
        ids = [np.empty(0, np.uint32)]
        for chunk in split_at_safe_boundaries(text, self._part_chars):
            for i, segment in enumerate(self._long_space.split(chunk)):
                encoding = self._unsplit if i % 2 else self._splitting
                ids.append(
                    encoding.value.encode_to_numpy(segment, disallowed_special=())
                )
        return np.concatenate(ids).astype(np.int32)

    def _decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._splitting.value.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    path = Path(rank_file)
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to be sent to every task")
    lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} lacks a token for some bytes")
    return ranks


def split_at_safe_boundaries(text: str, part_chars: int) -> Iterator[str]:
    """Split text into chunks ending at the first safe boundary after ``part_chars`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + part_chars)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end
