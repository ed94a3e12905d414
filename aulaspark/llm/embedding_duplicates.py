"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the unit vectors by random directions at the median.  Vectors
near a split go to both sides, so close pairs seldom part, and a pair parted in
one tree meets in another.  A split leaves 0.6 of the comparisons, so the trees'
share of all pairs falls as they grow with the table.  The trees are fitted on a bounded sample; every
vector is then sent down all trees and compared, exactly, with those of its own
label in its leaves.  Large leaves are compared in tiles.

Links are counted where they are found, and never listed: a tile returns each
vector's number of links and just enough of them to hold its groups together.
A pair that meets in several leaves counts in the first of them.

Defined results: vectors that are null, zero, or hold null or non-finite parts
link with nothing, nor do those without a label; vectors of each length have
trees of their own, and link only with each other;
repeated rows are linked with each other; a tie at the threshold is a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.operators.components import connected_components
from aulaspark.session import write_table

LEAST_COSINE = 0.93
TREES = 8
# Vectors that the trees' directions and medians are fitted on.
SAMPLE_VECTORS = 50_000
# Share of a node's vectors, on each side of a split, that go both ways.
SPILL = 0.05
LEAF_VECTORS = 2000
LEAST_SAMPLE = 16
TILE_VECTORS = 2048
# Leaves looked up, and rows whose links are joined, at a time.
STEP = 256


class Split(NamedTuple):
    direction: np.ndarray
    low: float
    high: float
    left: Split | int
    right: Split | int


def plant(sample: np.ndarray, depth: int, random: np.random.Generator, leaf: int = 1) -> Split | int:
    """A tree over the sample; leaves are numbered by the path to them."""
    if depth == 0 or len(sample) < 2 * LEAST_SAMPLE:
        return leaf
    direction = random.standard_normal(sample.shape[1])
    at = sample @ direction
    low, middle, high = np.quantile(at, [0.5 - SPILL, 0.5, 0.5 + SPILL])
    if low == high:
        return leaf
    left, right = sample[at <= middle], sample[at > middle]
    return Split(direction, low, high, plant(left, depth - 1, random, 2 * leaf), plant(right, depth - 1, random, 2 * leaf + 1))


def leaves(tree: Split | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that the vectors reach, with the rows in each."""
    if isinstance(tree, int):
        yield tree, rows
        return
    at = vectors[rows] @ tree.direction
    yield from leaves(tree.left, vectors, rows[at <= tree.high])
    yield from leaves(tree.right, vectors, rows[at >= tree.low])


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors from a list column."""
    out = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    # Squares of very large or small parts would leave the range of a double.
    out = out / np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The rows with vectors of each length."""
    sizes = column.value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        yield size, np.flatnonzero(sizes == size)


def place_rows(batch: pa.RecordBatch, trees: list[Split | int]) -> Iterator[pa.RecordBatch]:
    """The rows, of one length, once for each leaf that they reach."""
    unit, every = _matrix(batch["vector"]), np.arange(batch.num_rows)
    found = [((number << 48) + leaf, at) for number, tree in enumerate(trees) for leaf, at in leaves(tree, unit, every)]
    owner = np.concatenate([at for _, at in found])
    codes = np.repeat([place for place, _ in found], [len(at) for _, at in found])
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(every)))))
    places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[np.argsort(owner, kind="stable")]))
    for place, at in found:
        part, taken = batch.take(pa.array(at)), places.take(pa.array(at))
        yield pa.RecordBatch.from_arrays(
            [*part.columns, taken, pa.array(np.full(len(at), place, np.int64))], names=[*batch.schema.names, "places", "place"]
        )


def _join(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Put the ends of each link (x, y) in one group; ``root`` maps every row to
    the smallest row of its group."""
    while True:
        apart = root[x] != root[y]
        if not apart.any():
            return
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root[:] = root[root]


def _met_before(places: pa.Array, here: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For rows ``first`` by ``second``: whether both reach a leaf before ``here``."""
    owner = np.repeat(np.arange(len(places)), places.value_lengths())
    codes = places.flatten().to_numpy()
    owner, codes = owner[codes < here], codes[codes < here]
    _, leaf = np.unique(codes, return_inverse=True)
    met = np.zeros((len(first), len(second)), bool)
    for i in range(0, leaf.max(initial=-1) + 1, STEP):
        now = (leaf >= i) & (leaf < i + STEP)
        reached = np.zeros((len(places), STEP), np.float32)
        reached[owner[now], leaf[now] - i] = 1
        met |= reached[first] @ reached[second].T > 0
    return met


def _links(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one pair of tiles, rows (a, b, n): a link that holds a group together
    (n is 0), or, where a is b, the number of vectors that a is linked with."""
    table = pa.Table.from_batches(list(tiles)).combine_chunks()
    ids, side, copies = (table[c].to_numpy() for c in ("row", "side", "n"))
    vectors = _matrix(table["vector"].combine_chunks())
    first, second = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
    close = vectors[first] @ vectors[second].T >= LEAST_COSINE
    close &= first[:, None] != second
    root = np.arange(len(ids))
    for i in range(0, len(first), STEP):
        x, y = np.nonzero(close[i : i + STEP])
        _join(root, first[i + x], second[y])
    if close.any():
        close &= ~_met_before(table["places"].combine_chunks(), table["place"][0].as_py(), first, second)
    others = np.zeros(len(ids), np.int64)
    others[first] += close @ copies[second]
    if side.any():
        others[second] += copies[first] @ close
    tied, counted = np.flatnonzero(root != np.arange(len(ids))), np.flatnonzero(others)
    columns = (
        np.concatenate([ids[tied], ids[counted]]), np.concatenate([ids[root[tied]], ids[counted]]),
        np.concatenate([np.zeros(len(tied), np.int64), others[counted]]),
    )
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n"])


def link_vectors(vectors: DataFrame, vector_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept, whether it stands
    for its component."""
    spark = vectors.sparkSession
    given = vectors.select(
        F.col(vector_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"), F.col(label).alias("label")
    )
    # Vectors of different lengths are kept apart as if their labels differed.
    labelled = F.when(F.col("label").isNotNull(), F.struct("label", F.size("vector").alias("size")))
    given = given.withColumn("label", labelled)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    usable = F.col("label").isNotNull() & finite & nonzero
    # Equal vectors with equal labels are compared once, as one class.
    kind = F.when(usable, F.struct(F.xxhash64("label", "vector").alias("a"), F.hash("label", "vector").alias("b")))
    rows = write_table(given.withColumn("kind", kind), "vectors")
    classes = rows.filter("kind is not null").groupBy("kind").agg(
        F.count("*").alias("n"), F.first("vector").alias("vector"), F.first("label").alias("label")
    )
    classes = write_table(classes.withColumn("row", F.col("kind.a")), "classes")
    total = classes.count()
    share = min(1.0, SAMPLE_VECTORS / max(total, 1))
    sample = classes.filter(F.rand(31) < share).limit(2 * SAMPLE_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF_VECTORS))))
    random = np.random.default_rng(31)
    forest = spark.sparkContext.broadcast({
        size: [plant(_matrix(sample.take(pa.array(at))), depth, random) for _ in range(TREES)] for size, at in _by_length(sample)
    })
    # Lengths that the sample lacks are too rare to need a split.
    unsplit = [1] * TREES

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in _by_length(batch["vector"]):
                yield from place_rows(batch.take(pa.array(rows)), forest.value.get(size, unsplit))

    kind_of_label = classes.schema["label"].dataType.simpleString()
    placed = classes.select("row", "n", "label", "vector").mapInArrow(
        descend, f"row long, n long, label {kind_of_label}, vector array<double>, places array<long>, place long"
    )
    where = ["place", "label"]
    tiles = placed.groupBy(*where).agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("tiles"))
    tile, other = F.pmod(F.xxhash64("row"), F.col("tiles")).cast("int"), F.col("other")
    own = ["row", "n", "vector", "places"]
    dealt = placed.join(tiles, where).withColumn("tile", tile).select(
        *where, *own, "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    )
    found = dealt.select(
        *where, *own, F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"),
        F.when(F.col("tile") == other, 0).when(F.col("tile") < other, 1).otherwise(2).alias("side"),
    ).groupBy(*where, "i", "j").applyInArrow(_links, "a long, b long, n long")
    found = write_table(found, "links")

    sizes = classes.select("row", "n")
    links = found.filter("a != b").select("a", "b")
    counts = found.filter("a = b").groupBy("a").agg(F.sum("n").alias("others"))
    groups = connected_components(links)
    found = (
        sizes.join(counts, F.col("row") == F.col("a"), "left").join(groups, F.col("row") == F.col("node"), "left")
        .select("row", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "row").alias("group"))
    )
    named = rows.select("vec_id", F.col("kind.a").alias("row")).join(found, "row", "left")
    lowest = named.filter("group is not null").groupBy("group").agg(F.min("vec_id").alias("lowest"))
    return named.join(lowest, "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("lowest", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings of one label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
