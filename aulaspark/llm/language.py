"""Language identification from character n-grams.

A text's features are its runs of one to three characters, hashed to BUCKETS
and weighted by TF-IDF.  Document frequencies count every training text.  A
sparse multinomial logistic regression is trained on a bounded sample with
follow-the-regularised-leader and elastic-net penalties (L1 sets most weights
to zero), and a temperature fitted on texts set aside makes its probabilities
honest.  The model is a small matrix that each task applies to whole texts.

Defined results: a null text or one without a letter is ``und`` with score 0;
so is every text when there is nothing to learn from; rows without a label are
not learned from; ties go to the first label in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm.words import LOWER, RESULT, map_texts, report, slices, texts_of

UNDETERMINED = "und"
BUCKETS = 1 << 15
SIZES = (1, 2, 3)
# Texts that the weights and the temperature are fitted on, for all languages.
SAMPLE_TEXTS = 3000
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class LanguageModel(NamedTuple):
    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the buckets its n-grams fall in, and how many fall in each."""
    texts = texts_of(column)
    first_bytes = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    ends = first_bytes[texts.offsets]
    codes = np.frombuffer(LOWER[texts.data].tobytes().decode().encode("utf-32-le"), np.uint32)
    hashes, running = [], np.zeros(len(codes), np.uint32)
    for k in range(max(SIZES)):
        running = (running[: len(codes) - k] ^ codes[k:]) * _FACTORS[k] if len(codes) > k else np.zeros(0, np.uint32)
        hashes.append((running ^ (running >> np.uint32(15))) * _FACTORS[0] >> np.uint32(17))
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        grams = np.concatenate([hashes[k - 1][start : max(start, end - k + 1)] for k in SIZES])
        counts = np.bincount(grams, minlength=BUCKETS)
        buckets = np.flatnonzero(counts)
        yield buckets, counts[buckets]


def _weighted(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[buckets]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def document_frequencies(texts: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                for buckets, _ in ngram_counts(batch.column(0).slice(start, stop - start)):
                    seen[buckets] += 1
                    n += 1
        seen[BUCKETS] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], names=["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS + 1)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out[:BUCKETS], int(out[BUCKETS])


def _train(rows: list, n_labels: int, l1: float, l2: float, rate: float, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader: weights come from summed gradients ``z``
    and squared gradients ``n``, per label and feature.  The last feature is
    the bias."""
    z, n = np.zeros((n_labels, BUCKETS + 1)), np.zeros((n_labels, BUCKETS + 1))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for label, buckets, values in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            z_at, n_at = z[:, at], n[:, at]
            w = weights(z_at, n_at)
            error = _softmax(w @ x)
            error[label] -= 1
            g = np.outer(error, x)
            z[:, at] = z_at + g - (np.sqrt(n_at + g * g) - np.sqrt(n_at)) / rate * w
            n[:, at] = n_at + g * g
    fitted = weights(z, n)
    return np.ascontiguousarray(fitted[:, :BUCKETS].T), fitted[:, BUCKETS]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the true labels likeliest."""
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 200))
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(
    labelled: DataFrame, text: str = "text", label: str = "lang", sample: int = SAMPLE_TEXTS,
    l1: float = 0.05, l2: float = 0.01, rate: float = 0.5, passes: int = 4,
) -> LanguageModel:
    """Fit the model to rows with a label and a text."""
    rows = labelled.select(F.col(label).alias("label"), F.col(text).alias("text")).dropna()
    totals = sorted((name, n) for name, n in rows.groupBy("label").count().collect())
    labels = [name for name, _ in totals]
    if not labels:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    seen, n = document_frequencies(rows, "text")
    idf = np.log((1 + n) / (1 + seen)) + 1
    share = F.lit(0.0)
    for name, count in totals:
        share = F.when(F.col("label") == name, sample / len(labels) / count).otherwise(share)

    def count(column: pa.Array) -> list:
        found = list(ngram_counts(column))
        return [pa.array([x[k] for x in found], pa.list_(pa.int32())) for k in (0, 1)]

    picked = rows.filter(F.rand(17) < share).limit(2 * sample)
    given = map_texts(picked, "text", "buckets array<int>, counts array<int>", count, ["label"]).toArrow()
    examples = [
        (labels.index(name.as_py()), b := np.asarray(buckets.values), _weighted(b, np.asarray(counts.values), idf))
        for name, buckets, counts in zip(*given.columns, strict=True)
    ]
    examples = [examples[i] for i in np.random.default_rng(17).permutation(len(examples))]
    aside = examples[::5] if len(examples) >= 50 else examples
    kept = [x for i, x in enumerate(examples) if i % 5] if len(examples) >= 50 else examples
    weights, bias = _train(kept, len(labels), l1, l2, rate, passes)
    scores = np.array([values @ weights[buckets] + bias for _, buckets, values in aside]).reshape(-1, len(labels))
    temperature = fit_temperature(scores, np.array([x[0] for x in aside])) if len(aside) else 1.0
    return LanguageModel(labels, idf, weights, bias, temperature)


def _predicted(documents: DataFrame, model: LanguageModel, text: str, keep: list[str] | None) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> list:
        labels, idf, weights, bias, temperature = shared.value
        names, scores = [], []
        for value, (buckets, counts) in zip(column.to_pylist(), ngram_counts(column), strict=True):
            if not labels or not any(map(str.isalpha, value or "")):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            chances = _softmax((_weighted(buckets, counts, idf) @ weights[buckets] + bias) / temperature)
            best = int(np.argmax(chances))
            names.append(labels[best])
            scores.append(float(chances[best]))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(documents, text, "lang_pred string, score double", predict, keep)


def identify_language(documents: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Per document: ``keep``, lang_pred and score, its calibrated probability."""
    return report(_predicted(documents, model, text, keep), keep)


def drop_unidentified(documents: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.0) -> DataFrame:
    """The documents in a known language, with a score of ``least`` or more;
    columns are unchanged.  A model that learnt no language rejects none."""
    if not model.labels:
        return documents
    found = _predicted(documents, model, text, None)
    known = (F.col(f"{RESULT}lang_pred") != UNDETERMINED) & (F.col(f"{RESULT}score") >= least)
    return found.filter(known).select(*[F.col(f"`{c}`") for c in documents.columns])


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(documents.filter(~held_out))
    return identify_language(documents, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
