"""Draw the documents whose words are distributed most like a target's.

A tokenizers library splitter finds the words of each lower-cased text as pairs
of byte offsets.  Runs of one to three words are features; each counts in the
bucket that the CRC-32 of its bytes names.  A bucket's gain is the scaled log
ratio of its shares in the target and in the documents, and a document's weight
the sum over its features.  Adding Gumbel noise, fixed by seed and id, and
taking the highest scores draws without replacement in proportion to the
likelihood ratios.

Buckets are found once and written; their histograms have a fixed size.

Defined results: a null or empty text has no features and weight 0; repeated
rows count and compete one by one; without a target every bucket falls back on
its smoothing; documents of fewer than LEAST_WORDS words are never drawn.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from aulaspark.llm.words import map_texts, report, texts_of
from aulaspark.operators.ordering import with_position
from aulaspark.session import write_table

# Letters, digits and all characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
FEATURE_WORDS = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Longer words are hashed one by one.
LONG_WORD = 64


def _crc_table() -> np.ndarray:
    """The CRC-32 register after one more byte, by its low byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()
_ALL = np.uint32(0xFFFFFFFF)


def _extend(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC registers after the bytes of one more word each."""
    sizes = np.minimum(ends - starts, LONG_WORD + 1).astype(np.uint8)
    order = np.argsort(~sizes, kind="stable")
    crc, at = crc[order], starts[order]
    longer = len(sizes) - np.cumsum(np.bincount(sizes, minlength=LONG_WORD + 2))
    first = int(longer[LONG_WORD])
    for i, word in enumerate(order[:first].tolist()):
        crc[i] = zlib.crc32(data[starts[word] : ends[word]], int(crc[i] ^ _ALL)) ^ 0xFFFFFFFF
    for byte in range(LONG_WORD):
        last = int(longer[byte])
        if last <= first:
            break
        now = crc[first:last]
        crc[first:last] = _CRC[(now ^ data[at[first:last] + byte]) & 255] ^ (now >> 8)
    out = np.empty_like(crc)
    out[order] = crc
    return out


@lru_cache(maxsize=1)
def _splitter() -> PreTokenizer:
    return Split(Regex(WORD), "removed", invert=True)


def word_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word, and the number of words by text."""
    splitter, places, sizes = _splitter(), [], []
    for text in texts.to_pylist():
        split = PreTokenizedString(text or "")
        splitter.pre_tokenize(split)
        found = [place for _, place, _ in split.get_splits("original", "byte")] if text else []
        places.extend(found)
        sizes.append(len(found))
    return np.array(places, np.int64).reshape(-1, 2), np.array(sizes, np.int64)


def feature_buckets(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, text by text; features and words by text."""
    lowered = pc.ascii_lower(column)
    data, offsets = texts_of(lowered)
    places, words = word_offsets(lowered)
    text = np.repeat(np.arange(len(words)), words)
    starts, ends = (places + offsets[text][:, None]).T
    found, owner = [], []
    crc = np.full(len(text), _ALL)
    for size in range(FEATURE_WORDS):
        # The first words of runs that end within their text.
        run = np.flatnonzero(text[size:] == text[: len(text) - size])
        if size:
            crc = _CRC[(crc[run] ^ ord(" ")) & 255] ^ (crc[run] >> 8)
        registers = np.zeros(len(text), np.uint32)
        registers[run] = crc = _extend(crc, data, starts[run + size], ends[run + size])
        found.append((crc ^ _ALL) % np.uint32(buckets))
        owner.append(text[run])
        crc = registers
    owner = np.concatenate(owner)
    return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words)), words


def _features(df: DataFrame, text: str, keep: list[str], buckets: int) -> DataFrame:
    """``keep``, the numbers of words and features, and the features' buckets."""

    def find(column: pa.Array) -> list:
        found, sizes, words = feature_buckets(column, buckets)
        width = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")
        ends = np.concatenate(([0], np.cumsum(sizes))) * width.itemsize
        packed = pa.py_buffer(found.astype(width).tobytes())
        return [pa.array(words), pa.array(sizes), pa.Array.from_buffers(pa.binary(), len(words), [None, pa.array(ends, pa.int32()).buffers()[1], packed])]

    return map_texts(df, text, "n_words long, n_features long, buckets binary", find, keep)


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                counts += np.bincount(np.frombuffer(found.as_buffer(), "<u2" if buckets <= 1 << 16 else "<u4"), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    rows = features.select("_result_buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares."""
    n, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_documents + n) / ((s + 1.0) * (all_target + n))))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)
    ], np.int64)


def score_likeness(documents: DataFrame, target: DataFrame, document_id: str = "doc_id", text: str = "text",
                   target_text: str = "text", seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Per document: its id, n_words, n_features, weight and score."""
    spark = documents.sparkSession
    found = _features(documents, text, [document_id], buckets)
    features = write_table(found, "features")
    gains = bucket_gains(_histogram(features, buckets), _histogram(_features(target, target_text, [], buckets), buckets))
    shared = spark.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_buffer(), "<u2" if buckets <= 1 << 16 else "<u4") for b in batch.column(3)]
            weights = pa.array([int(shared.value[b].sum()) for b in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], weights], names=[*batch.schema.names[:3], "_result_weight"])

    weighed = report(features.mapInArrow(weigh, features.drop("_result_buckets").withColumn("_result_weight", F.lit(0).cast("long")).schema), [document_id])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(document_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(uniform))).cast("long"))


def draw_like_target(documents: DataFrame, target: DataFrame, document_id: str = "doc_id", text: str = "text", target_text: str = "text",
                     percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """``score_likeness`` with rank: 1, 2, 3... for the drawn documents, by
    falling score and then by id, and null for the others."""
    scored = write_table(score_likeness(documents, target, document_id, text, target_text, seed, buckets), "scored")
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    placed = with_position(able, [F.col("score").desc(), F.col(document_id).asc_nulls_last()], "rank")
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw documents that are worded like the benchmark."""
    found = draw_like_target(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
