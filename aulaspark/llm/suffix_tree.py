"""Language-model scores from a probabilistic suffix tree.

The model predicts a text byte by byte.  Its states are the strings of up to
DEPTH bytes that can precede the next one.  A state is kept if it occurs
LEAST_COUNT times in the training corpus and its next-byte distribution diverges from
that of the state one byte shorter, or if a longer kept state ends in it.  Each
distribution is smoothed with that of the shorter state.  A text's score adds up
what the longest kept state says at each byte.

All training texts are counted, and the tree grows with them.  It is broadcast;
a tree of more than PART_EDGES edges in parts, by the last two bytes of its
states, so that no worker holds more than one.  The texts are then scanned once
per part, each adding up the bytes whose states it holds.

A plain word-frequency score stands beside it.  Frequent words, again few by
their share, are broadcast; the rest are joined to their counts by Spark.

Defined results: a null text counts as empty, which is the end alone; ASCII
capitals count as small letters, white space as one separator between words;
repeated rows are each scored, and each counted if they are learned from; with
nothing to learn from, all bytes are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm.words import LOWER, NOT_SPACE, RESULT, map_texts, mix, slices, texts_of, words_of
from aulaspark.session import write_table

DEPTH = 5
LEAST_COUNT = 10
# Edges in one part of the tree; states with the same last two bytes stay together.
PART_EDGES = 1 << 21
# Least divergence of a state from the next shorter one, in nats per byte.
LEAST_DIVERGENCE = 0.005
FREQUENT_WORD = 1e-6

END, PAD, SPACE = 0, 2, 32
# Small letters; white space as one byte; the two marks are no text.
_SYMBOLS = np.where(NOT_SPACE, LOWER, SPACE).astype(np.uint8)
_SYMBOLS[[END, PAD]] = 1


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte with the DEPTH before
    it, as one number.  Then where each text ends."""
    data, offsets = texts_of(column)
    gap = DEPTH + 1
    out = np.full(len(data) + gap * len(column) + DEPTH, PAD, np.uint8)
    symbols = _SYMBOLS[data]
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        at = DEPTH + gap * row
        out[at + a : at + b] = symbols[a:b]
        out[at + b] = END
    space = out == SPACE
    out = out[~(space & np.concatenate(([True], space[:-1] | (out[:-1] == PAD))))]
    out = out[~((out == SPACE) & np.concatenate((out[1:] == END, [False])))]
    wide = out.astype(np.uint64)
    windows = wide[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        windows |= wide[DEPTH - k : len(wide) - k] << np.uint64(8 * k)
    windows = windows[out[DEPTH:] != PAD]
    return windows, np.flatnonzero((windows & np.uint64(255)) == END)


class _Tally:
    """Counts of numbers, merged now and then to stay small."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = self.merged = 0

    def add(self, values: np.ndarray) -> None:
        self.parts.append(np.unique(values, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > 2 * self.merged + (1 << 20):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in self.parts])).astype(np.int64)
        self.parts, self.size, self.merged = [(keys, counts)], len(keys), len(keys)
        return keys, counts


def count_corpus(texts: DataFrame, text: str) -> DataFrame:
    """Rows (word, key, n): how often each word (by hash) and each window of
    DEPTH + 1 bytes occurs.  The ends of texts are windows too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = _Tally(), _Tally()
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                part = batch.column(0).slice(start, stop - start)
                words.add(words_of(texts_of(part), NOT_SPACE).hashes)
                windows.add(_windows(part)[0])
        for is_word, tally in ((True, words), (False, windows)):
            if tally.parts:
                keys, n = tally.merge()
                for i in range(0, len(keys), 1 << 16):
                    part = slice(i, i + (1 << 16))
                    flags = pa.array(np.full(len(keys[part]), is_word))
                    yield pa.RecordBatch.from_arrays([flags, pa.array(keys[part].view(np.int64)), pa.array(n[part])], names=["word", "key", "n"])

    found = texts.select(text).mapInArrow(count, "word boolean, key long, n long")
    return write_table(found.groupBy("word", "key").agg(F.sum("n").alias("n")), "corpus-counts")


class Table:
    """Values by 64-bit key, looked up for whole arrays.  Keys that meet in a
    slot move on to the next, smaller part."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.parts = []
        while len(keys):
            shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
            slots = np.zeros(1 << int(64 - shift), np.int64)
            at = mix(keys + np.uint64(len(self.parts))) >> shift
            slots[at] = np.arange(1, len(keys) + 1)
            here = slots[at] == np.arange(1, len(keys) + 1)
            held, found = np.full(len(slots), 2**64 - 1, np.uint64), np.zeros(len(slots))
            held[at[here]], found[at[here]] = keys[here], values[here]
            self.parts.append((shift, held, found))
            keys, values = keys[~here], values[~here]

    def get(self, keys: np.ndarray, missing: float) -> np.ndarray:
        out, left = np.full(len(keys), missing), None
        for number, (shift, held, found) in enumerate(self.parts):
            wanted = keys if left is None else keys[left]
            at = mix(wanted + np.uint64(number)) >> shift
            hit = held[at] == wanted
            if left is None:
                out[hit] = found[at[hit]]
                left = np.flatnonzero(~hit)
            else:
                out[left[hit]] = found[at[hit]]
                left = left[~hit]
            if not len(left):
                break
        return out


class SuffixTree(NamedTuple):
    """By length of state: log10 probabilities of the bytes seen after it, and
    what each state leaves for other bytes.  The tree covers the bytes that
    follow two bytes from ``low`` to ``high``, as numbers."""

    seen: list[Table]
    rest: list[Table]
    low: int
    high: int

    def score(self, windows: np.ndarray) -> np.ndarray:
        last = (windows >> np.uint64(8)) & np.uint64(0xFFFF)
        out, open_ = np.zeros(len(windows)), np.flatnonzero((last >= self.low) & (last <= self.high))
        for k in range(DEPTH, -1, -1):
            keys = windows[open_] & np.uint64((1 << 8 * (k + 1)) - 1)
            found = self.seen[k].get(keys, 1.0)
            hit = found <= 0
            out[open_[hit]] += found[hit]
            open_, keys = open_[~hit], keys[~hit]
            out[open_] += self.rest[k].get(keys & ~np.uint64(255), 0.0)
        out[open_] -= np.log10(256)
        return out


def grow_trees(counts: DataFrame) -> Iterator[SuffixTree]:
    """The parts of the tree of the windows in ``counts`` (see count_corpus)."""
    windows = counts.filter("not word")
    suffixes = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")) for k in range(DEPTH + 1)]))
    edges = windows.select(suffixes.alias("s"), "n").groupBy("s.k", "s.key").agg(F.sum("n").alias("n"))
    edges = write_table(edges.withColumn("state", F.col("key").bitwiseAND(~255)), "suffixes")
    states = edges.groupBy("k", "state").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    frequent = states.filter(F.col("total") >= LEAST_COUNT)
    last = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    given = write_table(edges.join(frequent, ["k", "state"]).select("k", "state", "key", "n", "total", "kinds", last.alias("last")), "tree")
    low, held = 0, 0
    for value, n in sorted(given.filter("k >= 2").groupBy("last").count().collect()):
        if held and held + n > PART_EDGES:
            yield _grow(given, low, value - 1)
            low, held = value, 0
        held += n
    yield _grow(given, low, 0xFFFF)


def _grow(edges: DataFrame, low: int, high: int) -> SuffixTree:
    # States of less than two bytes are shorter ones of all parts.
    given = edges.filter((F.col("k") < 2) | F.col("last").between(low, high)).drop("last").toArrow()
    k_of, state, key, n, size, kinds = (given[c].to_numpy() for c in given.column_names)

    levels, before = [], (np.zeros(0, np.int64), np.zeros(0))
    for k in range(DEPTH + 1):
        at = np.flatnonzero(k_of == k)
        at = at[np.argsort(key[at])]
        shorter = key[at] & ((1 << 8 * k) - 1) if k else key[at]
        # Whatever follows a state also follows its shorter one.
        prior = before[1][np.searchsorted(before[0], shorter)] if k else np.full(len(at), 1 / 256)
        chance = (n[at] + kinds[at] * prior) / (size[at] + kinds[at])
        states_k, first, group = np.unique(state[at], return_index=True, return_inverse=True)
        gain = np.bincount(group, chance * np.log(chance / prior), len(states_k))
        levels.append((key[at], chance, states_k, (kinds / (size + kinds))[at][first], group, gain))
        before = (key[at], chance)
    seen, rest, needed = [], [], np.zeros(0, np.int64)
    for k in range(DEPTH, -1, -1):
        keys, chance, states_k, left, group, gain = levels[k]
        kept = (gain >= LEAST_DIVERGENCE) | np.isin(states_k, needed) | (k == 0)
        needed = np.unique(states_k[kept] & ((1 << 8 * k) - 1)) if k else needed
        inside = kept[group] if len(group) else np.zeros(0, bool)
        seen.append(Table(keys[inside].view(np.uint64), np.log10(chance[inside])))
        rest.append(Table(states_k[kept].view(np.uint64), np.log10(left[kept])))
    return SuffixTree(seen[::-1], rest[::-1], low, high)


def score_texts(documents: DataFrame, training: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Per document: ``keep``, n_tokens (words and one end), n_known (those in
    the training texts), train_tokens, base_score (log10 probability by word
    frequency) and score (by the suffix tree)."""
    counts = count_corpus(training, text)
    context = documents.sparkSession.sparkContext
    trees = [context.broadcast(tree) for tree in grow_trees(counts)]
    words = counts.filter("word")
    n_texts = counts.filter("not word").agg(F.coalesce(F.sum(F.when(F.col("key").bitwiseAND(255) == END, F.col("n"))), F.lit(0))).first()[0]
    n_words, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_words + n_texts
    scale = float(np.log10(total + 0.5 * (kinds + (n_texts > 0) + 1)))
    frequent = words.filter(F.col("n") >= FREQUENT_WORD * total).select("key", "n").toArrow()
    known = Table(frequent["key"].to_numpy().view(np.uint64), np.log10(frequent["n"].to_numpy() + 0.5))
    shared = context.broadcast(known)

    def score(column: pa.Array) -> list:
        known = shared.value
        windows, ends = _windows(column)
        by_text = np.diff(np.concatenate(([0.0], np.cumsum(trees[0].value.score(windows))[ends])))
        hashes, offsets = words_of(texts_of(column), NOT_SPACE)[2:]
        logs = known.get(hashes, -1.0)
        rare = logs < 0
        sums = np.concatenate(([0.0], np.cumsum(np.where(rare, 0, logs))))[offsets]
        n_rare = np.concatenate(([0], np.cumsum(rare)))[offsets]
        rare_words = pa.ListArray.from_arrays(pa.array(n_rare, pa.int32()), pa.array(hashes[rare].view(np.int64)))
        return [pa.array(np.diff(offsets), pa.int64()), pa.array(np.diff(sums)), pa.array(by_text), rare_words]

    def score_part(tree):
        def add_up(column: pa.Array) -> list:
            windows, ends = _windows(column)
            return [pa.array(np.diff(np.concatenate(([0.0], np.cumsum(tree.value.score(windows))[ends]))))]

        return add_up

    schema, row = "words long, frequent double, score double, rare array<long>", f"{RESULT}row"
    # Written, so that the row numbers stay as they are.
    if len(trees) == 1:
        found = map_texts(documents, text, schema, score, keep)
        found = write_table(found.withColumn(row, F.monotonically_increasing_id()), "scored")
    else:
        used = [F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])]
        numbered = write_table(documents.select(*used, F.monotonically_increasing_id().alias(row)), "numbered")
        found = write_table(map_texts(numbered, text, schema, score, [*keep, row]), "scored")
        others = reduce(DataFrame.union, [map_texts(numbered, text, "part double", score_part(tree), [row]) for tree in trees[1:]])
        others = others.groupBy(F.col(row).alias("_row")).agg(F.sum(f"{RESULT}part").alias("_part"))
        found = found.join(others, F.col(row) == F.col("_row")).withColumn(f"{RESULT}score", F.col(f"{RESULT}score") + F.col("_part")).drop("_row", "_part")
    rare = found.select(F.col(f"{RESULT}row").alias("row"), F.explode(f"{RESULT}rare").alias("key"))
    # Frequent words are out, so no word here has a large share of the rows.
    less_known = words.filter(F.col("n") < FREQUENT_WORD * total).select("key", "n")
    sums = rare.join(less_known, "key").groupBy("row").agg(F.count("*").alias("met"), F.sum(F.log10(F.col("n") + 0.5)).alias("logs"))
    joined = found.join(sums, F.col(f"{RESULT}row") == F.col("row"), "left")
    r = lambda name: F.col(RESULT + name)
    met, n_rare = F.coalesce("met", F.lit(0)), F.size(r("rare"))
    end = float(np.log10(n_texts + 0.5))
    results = {
        "n_tokens": r("words") + 1,
        "n_known": r("words") - n_rare + met + int(n_texts > 0),
        "train_tokens": F.lit(total).cast("long"),
        "base_score": r("frequent") + F.coalesce("logs", F.lit(0.0)) + (n_rare - met) * float(np.log10(0.5)) + end - (r("words") + 1) * scale,
        "score": r("score"),
    }
    kept = [F.col(f"`{c}`") for c in keep if c.lower() not in results]
    return joined.select(*kept, *[value.alias(name) for name, value in results.items()])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, learned from four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = score_texts(documents, documents.filter(~held_out), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
