"""Mixing sources to target weights by Pfair scheduling.

Each source's documents form blocks.  A source with weight w should have had
w * t of the first t blocks, so its block j is released at floor(j / w) and due
by ceil((j + 1) / w); picking the released block that is due first keeps every
source less than one block from its target at any point of the mixture.

When a source runs out, the others go on with their weights scaled up; nothing
is dropped or repeated.  The targets then still follow from the weights: all
sources advance with one clock, and a source of n blocks has had min(w * c, n)
of them when the clock shows c.  The sum over all sources is the place that
belongs to c, so every release and due time is known from the start.

Each pick depends on those before, so the driver deals the blocks out, a few
microseconds each, from the sizes of the sources alone.  It writes their places
in tables of bounded size, which the documents join.

Defined results: documents without a source form one of their own; sources with
no weight, or weight 0, follow after all others; ids order the documents within
a source, pseudo-randomly; repeated rows each get a place.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aulaspark.session import write_table

BLOCK_DOCUMENTS = 16
# Sources are weighted by their size to this power unless weights are given:
# large sources lead, and small ones get more than their share.
SIZE_POWER = 0.5
# Rows that are numbered together in one window.
BUCKET_ROWS = 4096
# Blocks of one source whose places share a row.
ROW_BLOCKS = 256
# Such rows that the driver holds before it writes them.
TABLE_ROWS = 4096
# Times this close to a whole number are taken for it.
ROUNDING = 1e-6


def deal_blocks(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[str]:
    """The source of every block of the mixture, in order."""
    left = {s: n for s, n in blocks.items() if n}
    weighted = {s: weights[s] for s in left if weights.get(s, 0) > 0}
    yield from _deal(left, weighted)
    yield from _deal(left, dict.fromkeys(sorted(left.keys() - weighted.keys()), 1.0))


def _deal(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[str]:
    """Among released blocks, the one due first goes first."""
    sources = sorted(weights, key=lambda s: (blocks[s] / weights[s], s))
    size, weight = [blocks[s] for s in sources], [weights[s] for s in sources]
    # By number of sources that have run out: when the last one did, their
    # blocks, and the weight of the others.
    ends = [n / w for n, w in zip(size, weight, strict=True)]
    gone = [0, *accumulate(size)]
    going = [*accumulate(reversed(weight), initial=0.0)][::-1]

    def place(clock: float) -> float:
        out = bisect_left(ends, clock)
        return gone[out] + going[out] * clock

    waiting = [(0, i, 0) for i in range(len(sources))]
    due: list[tuple[int, int, int]] = []
    for t in range(gone[-1]):
        while waiting and (waiting[0][0] <= t or not due):
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(due, (math.ceil(place((j + 1) / weight[i]) - ROUNDING), i, j))
        _, i, j = heapq.heappop(due)
        yield sources[i]
        if j + 1 < size[i]:
            heapq.heappush(waiting, (math.floor(place((j + 1) / weight[i]) + ROUNDING), i, j + 1))


def block_places(spark: SparkSession, blocks: Mapping[str, int], weights: Mapping[str, float]) -> DataFrame:
    """Rows (source, part, places): where ROW_BLOCKS blocks of a source go."""

    def rows() -> Iterator[tuple[str, int, list[int]]]:
        parts: dict[str, tuple[int, list[int]]] = {}
        for t, s in enumerate(deal_blocks(blocks, weights)):
            part, places = parts.setdefault(s, (0, []))
            places.append(t)
            if len(places) == ROW_BLOCKS:
                yield s, part, places
                parts[s] = part + 1, []
        yield from ((s, part, places) for s, (part, places) in parts.items() if places)

    schema = pa.schema({"source": pa.string(), "part": pa.int64(), "places": pa.list_(pa.int64())})
    found, tables = rows(), []
    while (some := list(islice(found, TABLE_ROWS))) or not tables:
        columns = zip(*some, strict=True) if some else [[]] * 3
        table = pa.table([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
        tables.append(write_table(spark.createDataFrame(table), "block-places"))
    return reduce(DataFrame.union, tables)


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    source: str = "source",
    document_id: str = "doc_id",
    position: str = "mix_position",
    block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """The documents with ``position``, their place in the mixture: reading in
    its order gives the mixture.  Places are unique, with gaps.  A column of
    that name in the input is replaced."""
    spark = documents.sparkSession
    own = [c for c in documents.columns if c.lower() != position.lower()]
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    sizes = dict(documents.groupBy(name.alias("source")).count().collect())
    targets = {f"={s}": w for s, w in weights.items()} if weights is not None else {s: n**SIZE_POWER for s, n in sizes.items()}
    places = block_places(spark, {s: -(-n // block) for s, n in sizes.items()}, targets)

    buckets = 1 + max(sizes.values(), default=0) // BUCKET_ROWS
    order = F.xxhash64(F.col(document_id))
    # The documents travel as one column, so that theirs may have any names.
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col(document_id).alias("id"), name.alias("source"),
        order.alias("order"), F.pmod(order, F.lit(buckets)).alias("bucket"),
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "bucket").count()
        .select("source", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("source", "bucket").orderBy("order", "id")
    numbered = (
        rows.withColumn("number", F.row_number().over(within) - 1)
        .join(starts, ["source", "bucket"])
        .withColumn("number", F.col("number") + F.col("start"))
        .withColumn("block", F.floor(F.col("number") / block))
    )
    part = F.floor(F.col("block") / ROW_BLOCKS)
    placed = numbered.alias("n").join(places.alias("p"), (F.col("n.source") == F.col("p.source")) & (part == F.col("p.part")))
    slot = F.get("p.places", (F.col("block") % ROW_BLOCKS).cast("int"))
    return placed.select("row.*", (slot * block + F.col("number") % block).cast("long").alias(position))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source"))
