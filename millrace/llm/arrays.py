"""NumPy and Arrow helpers used by operators inside Spark tasks."""

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# No letters or digits are assigned at or above this code point.
_LAST_FOLDED = 0x33480


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``. Oversized strings get their own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        max_offset = end_offsets[start] - sizes[start] + max_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Yield the columns of ``batches`` as NumPy arrays in chunks of about ``target_rows`` rows.

    Consecutive rows with the same key (the first column) are never split across chunks.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch.column(0).to_numpy()
        group_boundaries = np.flatnonzero(keys[1:] != keys[:-1])
        if len(group_boundaries) and sum(map(len, buffer)) + len(batch) >= target_rows:
            split_index = int(group_boundaries[-1]) + 1
            yield _to_numpy_columns([*buffer, batch[:split_index]])
            buffer = [batch[split_index:]]
        else:
            buffer.append(batch)
    if buffer:
        yield _to_numpy_columns(buffer)


def _to_numpy_columns(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.Table.from_batches(batches).columns]


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a lookup table mapping code points in Unicode ``categories`` to lowercase, else 0."""
    return np.array(
        [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
            for char in map(chr, range(_LAST_FOLDED + 1))
        ],
        np.uint32,
    )


def fold(text: str, table: np.ndarray) -> np.ndarray:
    """Return the code points of ``text``, mapped through a :func:`folding_table`."""
    return table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to strings, with nulls as empty and invalid UTF-8 (which Spark allows) as U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]
