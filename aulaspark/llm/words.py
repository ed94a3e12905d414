"""Word splitting and hashing over Arrow text columns, a slice at a time.

Texts arrive as Arrow batches; their UTF-8 bytes lie in one buffer, so words
and their hashes are found with a few NumPy passes over the bytes instead of
a Python loop over texts.  Slices hold whole texts and about a megabyte, which
bounds memory however long a batch is (one longer text makes one longer slice).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
RESULT = "_result_"

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
LOWER = (_BYTES + 32 * _UPPER).astype(np.uint8)

# Two word classes: runs of letters and digits (any non-ASCII character is a
# letter here), and runs of anything but ASCII white space.
LETTERS_AND_DIGITS = (
    (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class Texts(NamedTuple):
    """Whole texts: their bytes, and where each begins (one more at the end)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some texts: byte ranges, hashes of their lower-cased letters,
    and the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    size = int(at[-1] - at[0])
    raw = np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)
    return Texts(raw, at - at[0])


def words_of(texts: Texts, word_bytes: np.ndarray) -> Words:
    """The maximal runs of ``word_bytes`` in each text."""
    data, offsets = texts
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return Words(starts, ends, mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets))


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), 1
    for k in range(size):
        total += words.hashes[k : k + n] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    last = np.repeat(words.offsets[1:], np.diff(words.offsets))
    first = np.flatnonzero(np.arange(size, n + size) <= last[:n])
    return first, mix(total[first])


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES of text."""
    ends = texts_of(column).offsets[1:]
    row = 0
    while row < len(ends):
        limit = (ends[row - 1] if row else 0) + SLICE_BYTES
        stop = max(row + 1, int(np.searchsorted(ends, limit, side="right")))
        yield row, stop
        row = stop


def map_texts(
    df: DataFrame, text: str, results: str, function: Callable[..., list], keep: list[str] | None = None, also: tuple[str, ...] = ()
) -> DataFrame:
    """Append what ``function`` returns for each slice of texts, given with
    the columns ``also``.

    Carries the columns ``keep`` (all by default).  Result columns are named
    with the prefix ``_result_``, so they meet no column of the input.
    """
    carried = df.columns if keep is None else list(keep)
    given = carried if text in carried else [*carried, text]
    at, n, first = given.index(text), len(carried), len(given)
    given = [*given, *also]
    schema = T.StructType(
        df.select(*[F.col(f"`{c}`") for c in carried]).schema.fields
        + [T.StructField(RESULT + f.name, f.dataType) for f in T.StructType.fromDDL(results).fields]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.names
        for batch in batches:
            for start, stop in slices(batch.column(at)):
                part = batch.slice(start, stop - start)
                found = function(part.column(at), *part.columns[first:])
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *found], names=names)

    return df.select(*[F.col(f"`{c}`") for c in given]).mapInArrow(run, schema)


def report(df: DataFrame, keep: list[str], extra: dict | None = None) -> DataFrame:
    """The columns ``keep`` and the results under their own names; a result
    takes the place of a kept column with the same name."""
    results = {c.removeprefix(RESULT): F.col(c) for c in df.columns if c.startswith(RESULT)} | (extra or {})
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in keep if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])
