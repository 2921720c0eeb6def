"""Splitting and hashing the words of many texts at once, on the UTF-8 bytes of Arrow string columns.

Every function here works on a block: the concatenated bytes of some consecutive texts and the offsets at which
each begins. Hashes are 64-bit and depend on the bytes of a word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
_KEPT_POWERS = 1 << 20
BATCH_ROWS = 1000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: list[np.ndarray] = []

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII byte but digits and letters; other characters belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Block(NamedTuple):
    """Texts `first` to `first + len(offsets) - 1` of a batch, A-Z in lower case."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """All words of a block: byte range, hash, and for each text the index of its first word (one more at the end).

    `sums` are the block's prefix_hashes, for the hashes of other ranges.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets into them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, lower: bool = True, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in blocks of about `size` bytes; a longer text is a block of its own, never cut."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        yield Block(first, _LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


class Parts(NamedTuple):
    """Texts or parts of texts of a batch: bytes, offsets, and for each part its text and where it begins there."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    begin: np.ndarray


def overlapping_parts(column: pa.Array, overlap: int, size: int = BLOCK_BYTES) -> Iterator[Parts]:
    """The texts of a column in groups of about `size` bytes; longer ones in parts that share `overlap` bytes.

    Every range of up to `overlap` + 1 bytes of a text is whole in exactly one part, if it is taken where it begins at
    least `overlap` bytes before the part's end or the part is the text's last one.
    """
    data, offsets = text_bytes(column)
    step = size - overlap
    count = np.maximum(1, -(-(np.diff(offsets) - overlap) // step))
    row = np.repeat(np.arange(len(count)), count)
    begin = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * step
    start = offsets[row] + begin
    end = np.minimum(start + size, offsets[row + 1])
    upto = np.r_[0, np.cumsum(end - start)]
    first = 0
    while first < len(row):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + size, "right")) - 1)
        whole = upto[last] - upto[first] == end[last - 1] - start[first]
        part = data[start[first] : end[last - 1]] if whole else np.concatenate([data[a:b] for a, b in zip(start[first:last], end[first:last])])
        yield Parts(part, upto[first : last + 1] - upto[first], row[first:last], begin[first:last])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least n places."""
    if _POWERS and len(_POWERS[0]) >= n:
        return _POWERS
    n = max(n, BLOCK_BYTES + 1)
    made = [np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (_BASE, _INVERSE)]
    if n <= _KEPT_POWERS:  # those of a single long text are not kept
        _POWERS[:] = made
    return made


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which range_hashes takes the hash of any byte range in constant time."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def range_sums(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What `mix` makes the hashes of byte ranges from."""
    return (prefix[end] - prefix[start]) * _powers(len(prefix))[1][start]


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix(range_sums(prefix, start, end))


def longer_sums(sums: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """The range_sums of ranges of `length` bytes, from those without the last byte and that byte."""
    return sums + _BYTE_VALUES[last] * _powers(length)[0][length - 1]


def find_words(block: Block, separators: np.ndarray) -> Words:
    """The longest runs of bytes that are no separators; a text's end also ends a word."""
    inside = ~separators[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = block.offsets[:-1] < block.offsets[1:]
    edges = block.offsets[:-1][filled]
    begins[edges] = inside[edges]
    edges = block.offsets[1:][filled] - 1
    ends[edges] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = prefix_hashes(block.data)
    return Words(start, end, range_hashes(sums, start, end), np.searchsorted(start, block.offsets), sums)


def with_columns(df: DataFrame, fields: dict[str, str], compute: Callable[[pa.RecordBatch], dict[str, pa.Array]]) -> DataFrame:
    """`df` with columns that `compute` makes from Arrow batches; columns of the same names are replaced."""
    names = {name.lower() for name in fields}
    kept = [i for i, field in enumerate(df.schema) if field.name.lower() not in names]
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    schema = T.StructType([df.schema[i] for i in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, BATCH_ROWS) for whole in batches for k in range(0, whole.num_rows, BATCH_ROWS)):
            new = compute(batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *(new[name] for name in fields)], names=schema.names)

    return df.mapInArrow(run, schema)
