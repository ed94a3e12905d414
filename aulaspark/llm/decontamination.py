"""Benchmark decontamination: find passages of test items in training texts.

Every run of ten words of an item (a shorter item as a whole) is a window.
The windows' hashes are broadcast as an index; each task slides over the words
of its documents, looks the window hashes up, and compares the words themselves
before it counts a hit.  Documents are read once and never shuffled.

A benchmark of more than PART_BYTES is indexed in parts, so that no worker holds
more than one.  The documents are then scanned once per part, and what the parts
hit in a document is put together.

Defined results: a null or empty text has no words and no hits; an item with
no words is ignored; repeated rows are scanned one by one; without items,
nothing is hit.  Items sharing an id count as one; those with a null id mark
words as hit but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm.words import (
    LETTERS_AND_DIGITS,
    LOWER,
    RESULT,
    Texts,
    Words,
    map_texts,
    report,
    slices,
    texts_of,
    windows_of,
    words_of,
)
from aulaspark.session import write_table

WINDOW_WORDS = 10
# Benchmark text in one index; a longer item has an index of its own.
PART_BYTES = 16 << 20


class Windows(NamedTuple):
    """Windows of one length: sorted hashes, where the entries of each begin
    (one more at the end), and by entry its first word and its item."""

    keys: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    item: np.ndarray


class Index(NamedTuple):
    """Some items: their ids, their texts, and their windows by length."""

    names: list
    texts: Texts
    words: Words
    windows: dict[int, Windows]


def _phrase(texts: Texts, words: Words, first: int, size: int) -> bytes:
    data = texts.data
    spans = zip(words.starts[first : first + size], words.ends[first : first + size], strict=True)
    return b" ".join(LOWER[data[s:e]].tobytes() for s, e in spans)


def index_items(names: list, items: list, size: int) -> Index:
    """The windows of ``items``, of ``size`` words or the whole item."""
    column = pa.array(items, pa.large_string())
    texts, parts, at, n = texts_of(column), [], 0, 0
    for start, stop in slices(column):
        own = texts_of(column.slice(start, stop - start))
        words = words_of(own, LETTERS_AND_DIGITS)
        parts.append((words.starts + at, words.ends + at, words.hashes, words.offsets[1:] + n))
        at, n = at + len(own.data), n + len(words.hashes)
    none = np.zeros(0, np.int64)
    starts, ends, hashes, offsets = (np.concatenate(x) for x in zip((none, none, none.astype(np.uint64), np.zeros(1, np.int64)), *parts, strict=True))
    words = Words(starts, ends, hashes, offsets)
    lengths, windows = np.minimum(np.diff(offsets), size), {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        first, found = windows_of(words, length)
        item = np.searchsorted(offsets, first, side="right") - 1
        own = np.flatnonzero(lengths[item] == length)
        own = own[np.argsort(found[own], kind="stable")]
        keys, begins = np.unique(found[own], return_index=True)
        windows[length] = Windows(keys, np.append(begins, len(own)), first[own].astype(np.int32), item[own].astype(np.int32))
    # Only the words' places are needed from here on.
    return Index(names, texts, Words(starts.astype(np.int32), ends.astype(np.int32), none, none), windows)


def benchmark_parts(benchmark: DataFrame, item_id: str, text: str, size: int) -> Iterator[Index]:
    """Indexes that together hold all items; at least one."""
    rows = benchmark.filter(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), text, F.octet_length(text))
    names, items, held, made = [], [], 0, False
    for name, item, length in rows.toLocalIterator():
        if items and held + length > PART_BYTES:
            yield index_items(names, items, size)
            names, items, held, made = [], [], 0, True
        names.append(name)
        items.append(item)
        held += length
    if items or not made:
        yield index_items(names, items, size)


def _hits(texts: Texts, words: Words, index: Index) -> tuple[np.ndarray, list[set]]:
    """Which words lie in a window's occurrence; the items met, by text."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    items: list[set] = [set() for _ in words.offsets[1:]]
    for size, (keys, offsets, firsts, item) in index.windows.items():
        first, hashes = windows_of(words, size)
        near = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        at = np.flatnonzero(keys[near] == hashes)
        rows = np.searchsorted(words.offsets, first[at], side="right") - 1
        for i, key, row in zip(first[at].tolist(), near[at].tolist(), rows.tolist(), strict=True):
            a, b = offsets[key], offsets[key + 1]
            if _phrase(index.texts, index.words, firsts[a], size) == _phrase(texts, words, i, size):
                change[i] += 1
                change[i + size] -= 1
                items[row].update(index.names[x] for x in item[a:b])
    for met in items:
        met.discard(None)
    return np.cumsum(change[:-1]) > 0, items


def _without(texts: Texts, words: Words, hit: np.ndarray) -> list[str]:
    """The texts without their hit passages, from first to last word."""
    edges = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    keep = np.ones(len(texts.data), bool)
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        keep[words.starts[a] : words.ends[b - 1]] = False
    return [
        texts.data[s:e][keep[s:e]].tobytes().decode() for s, e in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
    ]


def _scan(documents: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, window: int,
          keep: list[str] | None, cut: bool) -> DataFrame:
    context = documents.sparkSession.sparkContext
    parts = [context.broadcast(part) for part in benchmark_parts(benchmark, item_id, item_text, window)]
    schema = "n_words long, n_hit long, items array<string>" + ", clean_text string" * cut

    def results(texts: Texts, words: Words, hit: np.ndarray, items: pa.Array) -> list:
        up_to = np.concatenate(([0], np.cumsum(hit)))[words.offsets]
        out = [pa.array(np.diff(words.offsets), pa.int64()), pa.array(np.diff(up_to), pa.int64()), items]
        return [*out, pa.array(_without(texts, words, hit), pa.string())] if cut else out

    def scan(column: pa.Array) -> list:
        texts = texts_of(column)
        words = words_of(texts, LETTERS_AND_DIGITS)
        hit, items = _hits(texts, words, parts[0].value)
        return results(texts, words, hit, pa.array([sorted(x) for x in items], pa.list_(pa.string())))

    if len(parts) == 1:
        return map_texts(documents, text, schema, scan, keep)

    def scan_part(part):
        def hit_words(column: pa.Array) -> list:
            texts = texts_of(column)
            words = words_of(texts, LETTERS_AND_DIGITS)
            hit, items = _hits(texts, words, part.value)
            at = np.flatnonzero(hit)
            ends = np.searchsorted(at, words.offsets)
            places = at - np.repeat(words.offsets[:-1], np.diff(ends))
            return [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, pa.int32())),
                pa.array([list(x) for x in items], pa.list_(pa.string())),
            ]

        return hit_words

    def combine(column: pa.Array, places: pa.Array, items: pa.Array) -> list:
        texts = texts_of(column)
        words = words_of(texts, LETTERS_AND_DIGITS)
        hit = np.zeros(len(words.hashes), bool)
        sizes = places.value_lengths().fill_null(0).to_numpy()
        hit[places.flatten().to_numpy() + np.repeat(words.offsets[:-1], sizes)] = True
        return results(texts, words, hit, items)

    row, places, items = f"{RESULT}row", f"{RESULT}places", f"{RESULT}items"
    carried = documents.columns if keep is None else keep
    used = [F.col(f"`{c}`") for c in dict.fromkeys([*carried, text])]
    # Written, so that the row numbers stay as they are.
    numbered = write_table(documents.select(*used, F.monotonically_increasing_id().alias(row)), "numbered")
    scans = [map_texts(numbered, text, "places array<int>, items array<string>", scan_part(part), [row]) for part in parts]
    met = reduce(DataFrame.union, scans).filter(F.size(places) > 0).groupBy(row).agg(
        F.flatten(F.collect_list(places)).alias("_places"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(items)))).alias("_items")
    )
    met = met.select(F.col(row).alias(f"{row}_met"), F.col("_places").alias(places), F.col("_items").alias(f"{items}_met"))
    joined = numbered.join(met, F.col(row) == F.col(f"{row}_met"), "left")
    joined = joined.withColumn(f"{items}_met", F.coalesce(f"{items}_met", F.array().cast("array<string>")))
    return map_texts(joined, text, schema, combine, carried, (places, f"{items}_met"))


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    cut: bool = False,
) -> DataFrame:
    """Per document: ``keep``, n_words, n_hit (words inside a hit), items (ids
    of the items met, sorted as strings) and, with ``cut``, clean_text, the
    text without its hit passages."""
    return report(_scan(documents, benchmark, text, item_id, item_text, window, keep, cut), keep)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of any item, columns unchanged."""
    found = _scan(documents, benchmark, text, item_id, item_text, window, None, False)
    return found.filter(F.col(f"{RESULT}n_hit") == 0).select(*[F.col(f"`{c}`") for c in documents.columns])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = find_benchmark_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
        ["doc_id"],
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
