"""Groups of documents whose sets of five-word shingles are alike.

1. One pass hashes each text's shingles and reduces them to BANDS keys of ROWS
   minima each.  Two sets of similarity s share a key with probability
   1 - (1 - s ** ROWS) ** BANDS: at 0.75 all but 3 in a million do.
2. Equal sets count once.  Sets that share a key, directly or through others,
   form a block; only these are looked at further.
3. A signature tree finds the links inside each block, exactly.  A large block
   is dealt out in chunks, each together with the same few hub sets, which tie
   the copies of one text together.  Sets that are then still apart from their
   block's largest group are compared with every chunk, so no link is lost.

Defined results: a null text, or one without words, has no shingles and is
alone; a text of fewer than five words is one shingle; repeated rows are linked.
A row without an id takes the smallest id of its group, if any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm.signature_tree import Groups, build
from aulaspark.llm.words import NOT_SPACE, map_texts, mix, report, texts_of, windows_of, words_of
from aulaspark.operators.components import connected_components
from aulaspark.session import write_table

SHINGLE_WORDS = 5
BANDS, ROWS = 48, 5
# Shingles that one task compares at a time.
CHUNK_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[: BANDS * ROWS] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFTS = (_SEEDS[BANDS * ROWS :] >> np.uint64(32)).astype(np.uint32)[:, None]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    words = words_of(texts_of(column), NOT_SPACE)
    first, hashes = windows_of(words, SHINGLE_WORDS)
    ends = np.searchsorted(first, words.offsets)
    for row in range(len(column)):
        a, b = words.offsets[row], words.offsets[row + 1]
        if 0 < b - a < SHINGLE_WORDS:
            short = words._replace(hashes=words.hashes[a:b], offsets=np.array([0, b - a]))
            yield windows_of(short, int(b - a))[1]
        else:
            yield np.unique(hashes[ends[row] : ends[row + 1]])


def set_id(tokens: np.ndarray) -> int:
    """One number for a set: equal for equal sets."""
    return int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).astype(np.int64)[0])


def band_keys(tokens: np.ndarray) -> np.ndarray:
    low = tokens.astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[i : i + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys.astype(np.int64)


def _sketches(documents: DataFrame, document_id: str, text: str) -> DataFrame:
    """Per row: its id, a hash of its text, its set's size and id, its keys."""

    def sketch(column: pa.Array) -> list:
        sets = list(shingle_sets(column))
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ]

    given = documents.select(F.col(document_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    keep = ["id", "text_hash"]
    return write_table(report(map_texts(given, "text", "size long, set long, keys array<long>", sketch, keep), keep), "sketches")


def _compare(groups: Iterator[pa.RecordBatch], outsiders_only: bool) -> Iterator[pa.RecordBatch]:
    """Links of one chunk, as rows (a, b): each set and one of its group."""
    sets: dict[int, tuple[np.ndarray, bool]] = {}
    for batch in groups:
        text, wanted, outside = (batch.column(batch.schema.get_field_index(c)) for c in ("text", "set", "outside"))
        for tokens, name, out in zip(shingle_sets(text), wanted.to_pylist(), outside.to_pylist(), strict=True):
            # Rows may share an id and text hash with the one that is meant.
            if len(tokens) and set_id(tokens) == name:
                sets[name] = (tokens, out or (name in sets and sets[name][1]))
    names = sorted(sets)
    linked = Groups([sets[n][0] for n in names])
    if outsiders_only:
        a, b = (build(linked.sets, [i for i, n in enumerate(names) if sets[n][1] == out]) for out in (True, False))
        if a and b:
            linked.link(a, b)
    elif names:
        linked.link_within(build(linked.sets, list(range(len(names)))))
    rows = [(n, names[linked.find(i)]) for i, n in enumerate(names) if linked.find(i) != i]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _links(texts: DataFrame, outsiders_only: bool) -> DataFrame:
    def run(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare(groups, outsiders_only)

    return texts.groupBy("block", "chunk", "other").applyInArrow(run, "a long, b long")


def _linked_sets(documents: DataFrame, sketches: DataFrame, document_id: str, text: str) -> DataFrame:
    """Rows (node, component) for the sets that are linked with another."""
    sets = sketches.filter("size > 0").groupBy("set").agg(F.min_by(F.struct("id", "text_hash", "size", "keys"), "text_hash").alias("s"))
    sets = sets.select("set", "s.*")
    keys = sets.select("set", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low < high")
    near = keys.join(shared, "key").filter("set != low").select(F.col("set").alias("a"), F.col("low").alias("b")).distinct()
    blocks = connected_components(near).select(F.col("node").alias("set"), F.col("component").alias("block"))

    placed = sets.drop("keys").join(blocks, "set")
    chunks = placed.groupBy("block").agg(F.ceil(F.sum("size") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    spread = F.xxhash64("set")
    members = placed.join(chunks, "block").select(
        "block", "set", "id", "text_hash", "chunks", F.pmod(spread, "chunks").cast("int").alias("chunk"),
        # About a quarter of a chunk's worth of sets is the hub of a large block.
        ((F.col("chunks") > 1) & (F.pmod(F.shiftright(spread, 20), F.col("chunks") * 4) == 0)).alias("hub"),
    )
    source = documents.select(F.col(document_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    same = source["id"].eqNullSafe(members["id"]) & (source["text_hash"] == members["text_hash"])
    texts = write_table(source.join(members, same).select(members["*"], "text"), "candidates")
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    first = texts.withColumn("at", F.when(F.col("hub"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("chunk")))
    first = first.select("block", F.explode("at").alias("chunk"), F.lit(0).alias("other"), "set", "text", F.lit(False).alias("outside"))
    links = write_table(_links(first, False), "links")
    groups = connected_components(links)

    large = members.filter("chunks > 1").select("block", "set")
    if not large.isEmpty():
        grouped = large.join(groups, F.col("set") == F.col("node"), "left").select("block", "set", F.coalesce("component", "set").alias("component"))
        main = grouped.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", "count").alias("main"))
        outside = grouped.join(main, "block").filter("component != main").select("set")
        apart = texts.filter("chunks > 1").join(outside, "set").withColumn("other", F.col("chunk"))
        asked = apart.select("block", every.alias("chunk"), "other", "set", "text", F.lit(True).alias("outside"))
        others = apart.select("block", "other").distinct()
        given = texts.filter("chunks > 1").join(others, "block").select("block", "chunk", "other", "set", "text", F.lit(False).alias("outside"))
        groups = connected_components(links.union(_links(asked.union(given), True)))
    return groups


def near_duplicate_groups(documents: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, text_hash, n_shingles and component_id, the smallest id in
    its group."""
    sketches = _sketches(documents, document_id, text)
    groups = _linked_sets(documents, sketches, document_id, text)
    rows = sketches.select("id", "text_hash", "size", "set").join(groups, F.col("set") == F.col("node"), "left")
    rows = rows.withColumn("group", F.coalesce("component", "set")).select("id", "text_hash", "size", "group")
    lowest = rows.filter("group is not null").groupBy("group").agg(F.min("id").alias("lowest"))
    return rows.join(lowest, "group", "left").select(
        "id", "text_hash", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the row with the
    smallest id stays.  Columns are unchanged; rows without an id all stay."""
    groups = near_duplicate_groups(documents, document_id, text).filter("id is not null")
    # A row that repeats the one that stays, id and all, goes with the others.
    rows = groups.groupBy("id", "text_hash", "component_id").agg(F.count("*").alias("copies"))
    best = rows.filter("id = component_id").groupBy("id").agg(F.min("text_hash").alias("best"))
    stays = (F.col("id") == F.col("component_id")) & (F.col("text_hash") == F.col("best"))
    marked = write_table(rows.join(best, "id", "left").select("id", "text_hash", stays.alias("stays"), "copies"), "kept").alias("kept")
    # The documents travel as one column, so that theirs may have any names.
    whole = documents.select(
        F.struct("*").alias("row"), F.col(f"`{document_id}`").alias("own_id"), F.xxhash64(F.col(f"`{text}`")).alias("own_hash")
    )
    same = (F.col("own_id") == F.col("kept.id")) & (F.col("own_hash") == F.col("kept.text_hash"))
    once = whole.join(marked.filter("not stays or copies > 1"), same, "left_anti")
    repeated = whole.join(marked.filter("stays and copies > 1"), same, "left_semi").dropDuplicates(["own_id", "own_hash"])
    return once.union(repeated).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
