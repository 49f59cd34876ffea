"""Words, lines and hashes of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than `gaps`: by default space, tab, line feed, vertical
tab, form feed and carriage return.  Null texts count as empty.  Texts are taken in blocks
of about `BLOCK_BYTES`, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: A random 64-bit code for each byte; the second table reads A-Z as a-z.
EXACT, LOWER = _codes, _codes.copy()
LOWER[65:91] = _codes[97:123]

_BASE = 0x9E3779B97F4A7C13
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[sign]) < n:
        steps = np.full(n + BLOCK_BYTES // 4, _BASE if sign > 0 else pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def window_hash(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` neighbouring word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + words[i : i + n])
    return out


def distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different (text, hash) pairs of a block, in order; 48 bits of each hash remain."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1)


class Block:
    """Neighbouring texts of a column as one byte array; `offsets` bound the texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        filled = ~gaps[data]
        edge = offsets[:-1][offsets[:-1] < len(data)]
        before = np.concatenate(([False], filled[:-1])) if len(data) else filled
        before[edge] = False
        after = np.concatenate((filled[1:], [False])) if len(data) else filled
        after[edge[edge > 0] - 1] = False
        self.filled = filled
        self.starts = np.flatnonzero(filled & ~before)
        self.ends = np.flatnonzero(filled & ~after) + 1
        #: Words of text i are those from words[i] up to words[i + 1].
        self.words = np.searchsorted(self.starts, offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
        """64-bit hashes of the byte spans: equal spans have equal hashes."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.data] * _power(1, n), out=total[1:])
        return mix((total[ends] - total[starts]) * _power(-1, n + 1)[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self, codes: np.ndarray = EXACT) -> np.ndarray:
        return self.hashes(self.starts, self.ends, codes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, starts, side="right") - 1


def blocks(column: pa.Array, gaps: np.ndarray = SPACE) -> Iterator[Block]:
    """The texts of a string or binary column, in order."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(column), first + 20_000)
        yield Block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], gaps)
        first = last


def with_columns(
    docs: DataFrame, column: str, fields: list[T.StructField], compute: Callable[[Block], dict[str, np.ndarray]]
) -> DataFrame:
    """`docs` with columns that `compute` makes from the texts in `column`.

    A column of `docs` whose name is among the new ones (in any case of letters)
    is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in new or c == column]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    through = [i for i, c in enumerate(kept) if c.lower() not in new]
    at = kept.index(column)
    schema = T.StructType([source.schema.fields[i] for i in through] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [compute(b) for b in blocks(batch.column(at))]
            columns = [batch.column(i) for i in through]
            for f in fields:
                parts = [m[f.name] for m in made]
                kind = batch.schema.field(at).type if f.dataType == T.StringType() else None
                joined = np.concatenate(parts) if parts else np.zeros(0, object)
                columns.append(pa.array(joined, type=kind or _ARROW[type(f.dataType)]))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema.fields])

    return source.mapInArrow(run, schema)


_ARROW = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary(), T.ArrayType: pa.list_(pa.int64())}
