"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text like the good ones compresses better with the good dictionary.
The difference of the two sizes over their sum, and how small the text gets at
all (endless repetition compresses to nothing), are turned into a probability
by a logistic curve fitted on labelled texts set aside.  Texts are compressed
in pieces, so that a long text cannot serve as its own dictionary.

Defined results: a null or empty text scores as the labelled texts do on
average; so does every text when only one label, or none, was seen; rows with a
null label or text are not learned from.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm.words import map_texts, report

PIECE_BYTES = 2048
DICTIONARY_BYTES = 1 << 17
LEVEL = 3
# Multiples of it, less their whole part, spread evenly between 0 and 1.
GOLDEN = (5**0.5 - 1) / 2
# Labelled texts learned from, half of each label.
SAMPLE_TEXTS = 4000
# Of each text in the sample, this much goes into a dictionary at most.
SAMPLE_BYTES = 1 << 14


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slopes: tuple[float, float]
    base: float
    prior: float


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def compressed_sizes(text: str, good: bytes, bad: bytes) -> tuple[float, float]:
    """The normalised size difference, above 0 when the good dictionary makes
    the text smaller, and the logarithm of the share of bytes that is left."""
    pieces = _pieces(text)
    if not pieces:
        return 0.0, 0.0
    a, b = (sum(len(_compressor(x).compress(piece)) for piece in pieces) for x in (good, bad))
    return (b - a) / (a + b), float(np.log((a + b) / 2 / sum(map(len, pieces))))


def _dictionary(texts: list[str]) -> bytes:
    """Dictionary content: an equal share of every text, each from another place."""
    share, pieces = max(1, DICTIONARY_BYTES // max(1, len(texts))), []
    for i, data in enumerate(text.encode() for text in texts):
        start = int(i * GOLDEN % 1 * max(0, len(data) - share))
        pieces.append(data[start : start + share])
    return b"\n".join(pieces)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression of y on x, lightly penalised, by Newton steps of
    bounded length (labels that x separates would send full steps astray)."""
    mean, spread = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design, w = np.column_stack([(x - mean) / spread, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ w))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(hessian, design.T @ (p - y) + 1e-2 * w)
        w -= step * min(1.0, 1.0 / max(float(np.linalg.norm(step)), 1e-12))
    return w[:-1] / spread, float(w[-1] - w[:-1] @ (mean / spread))


def train_quality_model(
    labelled: DataFrame, text: str = "text", label: str = "quality", sample: int = SAMPLE_TEXTS,
    documents: DataFrame | None = None, document_id: str = "doc_id",
) -> QualityModel:
    """Fit dictionaries and curve to a bounded sample of rows labelled 0 or 1.

    With ``documents``, ``labelled`` holds ids instead of texts.  Only the ids
    in the sample are then sent to the documents, and no text is shuffled.
    """
    value = F.col(text).alias("text") if documents is None else F.col(document_id).alias("id")
    rows = labelled.select(F.col(label).alias("label"), value).dropna().filter(F.col("label").isin(0, 1))
    totals = dict(rows.groupBy("label").count().collect())
    n_good, n_bad = totals.get(1, 0), totals.get(0, 0)
    prior = float(np.log((n_good + 1) / (n_bad + 1)))
    if not n_good or not n_bad:
        return QualityModel(b"", b"", (0.0, 0.0), prior, prior)
    share = F.when(F.col("label") == 1, sample / 2 / n_good).otherwise(sample / 2 / n_bad)
    part = F.expr(f"substring(text, 1 + cast(rand(5) * greatest(0, length(text) - {SAMPLE_BYTES}) as int), {SAMPLE_BYTES})")
    chosen = rows.filter(F.rand(23) < share).limit(2 * sample)
    if documents is not None:
        texts = documents.select(F.col(document_id).alias("id"), F.col(text).alias("text"))
        chosen = texts.join(F.broadcast(chosen), "id").filter("text is not null").limit(2 * sample)
    given = chosen.select("label", part.alias("text")).collect()
    given = [given[i] for i in np.random.default_rng(23).permutation(len(given))]
    texts = {k: [r["text"] for r in given if r["label"] == k] for k in (0, 1)}
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"", (0.0, 0.0), prior, prior)
    good, bad = (_dictionary(texts[k][::2]) for k in (1, 0))
    aside = [(*compressed_sizes(t, good, bad), k) for k in (0, 1) for t in texts[k][1::2] or texts[k] if t]
    if len({k for *_, k in aside}) < 2:
        return QualityModel(b"", b"", (0.0, 0.0), prior, prior)
    *x, y = np.array(aside, float).T
    slopes, base = _fit_curve(np.column_stack(x), y)
    # The sample holds both labels alike; the base follows their true shares.
    base += prior - float(np.log(y.mean() / (1 - y.mean())))
    return QualityModel(good, bad, (float(slopes[0]), float(slopes[1])), base, prior)


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Per document: ``keep`` and score, the probability of label 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list:
        good, bad, slopes, base, prior = shared.value
        # Without letters to compress, or a model, the labels' shares decide.
        known = [t is not None and t != "" and any(slopes) for t in column.to_pylist()]
        sizes = [compressed_sizes(t, good, bad) if k else (0.0, 0.0) for t, k in zip(column.to_pylist(), known, strict=True)]
        x = np.where(known, np.array(sizes, float).reshape(-1, 2) @ slopes + base, prior)
        return [pa.array(1 / (1 + np.exp(-np.clip(x, -50, 50))))]

    return report(map_texts(documents, text, "score double", score, keep), keep)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three
    quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out).groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("_most")
    )
    # Ids labelled both ways teach nothing.
    labels = labels.filter(F.col("quality") == F.col("_most")).select("doc_id", "quality")
    model = train_quality_model(labels, documents=documents)
    found = score_quality(documents, model, ["doc_id"])
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
