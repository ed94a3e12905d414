"""Token ids of a corpus as compressed binary blocks, in the order of document ids.

Texts are tokenised, each followed by an end id, and their ids are coded with
a static range asymmetric numeral system.  All ids are counted first; the table
of their frequencies is shared by all blocks, so that each can be written and
read by itself.  A folder of token files holds

* ``frequencies``: how often each id occurs;
* ``blocks``: rows of whole documents, about BLOCK_TOKENS ids each: the range of
  document ids they belong to (part), how many ids come before them in it, the
  documents with their numbers of ids, and the coded ids.

Blocks are Parquet rows: Spark commits them whole or not at all, any store can
hold them, and readers share them out.

Defined results: a null or empty text is its end id alone; documents without an
id come first; repeated rows are all kept, side by side; no documents give an
empty table.  A damaged block stops the reader with an error.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from aulaspark.llm.ranged_coding import Decoder, Table, encode, frequency_table
from aulaspark.llm.words import slices, texts_of
from aulaspark.session import new_table_path

BLOCK_TOKENS = 1 << 20
END_ID = 2
# Memory for the pieces of text whose ids a worker remembers, and what each
# takes besides its own bytes.
CACHE_BYTES, PIECE_BYTES = 64 << 20, 120

_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_LETTER = _VISIBLE & np.isin(_BYTES | 0x20, np.arange(ord("a"), ord("z") + 1))
_MARK = _VISIBLE & ~_LETTER & ~np.isin(_BYTES, np.arange(ord("0"), ord("9") + 1))
# First bytes of characters that are never white space, and those of them that
# have two bytes.
_WIDE = (_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])
_PAIR = _WIDE & (_BYTES < 0xE0)
# Bytes that UTF-8 never uses: one before each piece, in place of its space, and
# one more before a piece that has none.
_PIECE, _PLAIN = 0xFF, 0xFE
# Words of plain and accented Latin letters.
_WORD = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")


def _byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others numbered from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def splits_at_spaces(tokenizer: str) -> bool:
    """Whether a single space between words always starts a new piece, as does a
    mark after a letter, so that pieces have the same ids alone as in their text."""
    config = json.loads(tokenizer)
    steps = config["pre_tokenizer"] or {}
    return config["normalizer"] is None and steps.get("type") == "ByteLevel" and steps["use_regex"] and not steps["add_prefix_space"]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Numbers(dict):
    """Numbers keys from 0, as they come, and lists the new ones."""

    def __init__(self, known: Iterable = ()) -> None:
        super().__init__(known)
        self.new: list[bytes] = []

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Ids of whole texts.  Words repeat, so each piece of text between spaces
    is given to the tokenizer once and remembered."""

    def __init__(self, tokenizer: str):
        # One task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # The names of special tokens are ordinary text here.
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = splits_at_spaces(tokenizer)
        self.letters = _byte_letters()
        self.space = self.letters[0x20]
        self.numbers, self.held, self.uses = _Numbers(), 0, np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _forget(self, keep: np.ndarray) -> None:
        """Remember only the pieces with these numbers."""
        pieces = list(self.numbers) if len(keep) else []
        sizes = self.ends[keep + 1] - self.ends[keep]
        self.ids = self.ids[_ranges(self.ends[keep], sizes)]
        self.ends = np.concatenate(([0], np.cumsum(sizes)))
        self.numbers = _Numbers((pieces[i], n) for n, i in enumerate(keep.tolist()))
        self.held = sum(map(len, self.numbers)) + PIECE_BYTES * len(keep)
        self.uses = np.zeros(len(keep), np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        self.held += sum(map(len, new)) + PIECE_BYTES * len(new)
        found: list = [None] * len(new)
        if self.split:
            # A word after a space is a single piece, which the model takes as it is.
            model = self.tokenizer.model
            for i, piece in enumerate(new):
                if _WORD.fullmatch(piece):
                    letters = self.space + piece.decode("latin-1").translate(self.letters)
                    found[i] = [token.id for token in model.tokenize(letters)]
        rest = [i for i, ids in enumerate(found) if ids is None]
        texts = [(new[i][1:] if new[i][0] == _PLAIN else b" " + new[i]).decode() for i in rest]
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            found[i] = encoding.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        data, offsets = texts_of(column)
        space, mark = np.zeros((2, len(data)), bool)
        if self.split and len(data) > 2:
            before, after = _VISIBLE[data], _VISIBLE[data] | _WIDE[data]
            before[1:] |= (data[1:] >= 0x80) & _PAIR[data[:-1]]
            space[1:-1] = (data[1:-1] == 0x20) & before[:-2] & after[2:]
            mark[1:] = _MARK[data[1:]] & _LETTER[data[:-1]]
            # Neighbours in another text do not count.
            first = offsets[:-1][offsets[:-1] < len(data)]
            space[first] = mark[first] = False
            space[offsets[1:][offsets[1:] > 0] - 1] = False
        plain = np.sort(np.concatenate([offsets[:-1], np.flatnonzero(mark)]))
        marked = np.where(space, np.uint8(_PIECE), data)
        marked = np.insert(marked, np.repeat(plain, 2), np.tile(np.array([_PIECE, _PLAIN], np.uint8), len(plain)))
        pieces = marked.tobytes().split(bytes([_PIECE]))[1:]
        number = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        self._learn()
        sizes = self.ends[number + 1] - self.ends[number]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[_ranges(self.ends[number], sizes)]
        first = np.concatenate(([0], np.cumsum(space | mark)))[offsets] + np.arange(len(offsets))
        uses = np.bincount(number, minlength=len(self.numbers))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        if self.held > CACHE_BYTES:
            often = np.flatnonzero(uses > 2)
            self._forget(often if 2 * len(often) < len(uses) else often[:0])
        return ids, np.diff(upto[first])


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The worker's own encoder, with what it learnt from earlier tasks."""
    return TextEncoder(tokenizer)


def _frequencies(table: DataFrame) -> Table:
    """The coder's table from rows (token, n); a vocabulary bounds them."""
    rows = table.toArrow()
    token, n = rows["token"].to_numpy(), rows["n"].to_numpy()
    counts = np.zeros(int(token.max(initial=-1)) + 1, np.int64)
    counts[token] = n
    return frequency_table(counts)


def _plain_blocks(ordered: DataFrame, tokenizer: str, end_id: int, width: str, block_tokens: int) -> DataFrame:
    """Blocks of sorted rows (id, text), their ids not coded yet."""
    kind = ordered.schema["id"].dataType.simpleString()
    empty = ordered.sparkSession.createDataFrame([], f"part int, before long, tokens long, ids array<{kind}>, sizes array<long>, plain binary")
    schema = empty.toArrow().schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, sizes, ids, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            name, size = pa.concat_arrays(names), pa.array(np.concatenate(sizes))
            one = pa.array([0, len(name)], pa.int32())
            columns = [
                pa.array([part]), pa.array([before]), pa.array([held]), pa.ListArray.from_arrays(one, name),
                pa.ListArray.from_arrays(one, size), pa.array([b"".join(ids)]),
            ]
            return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for start, stop in slices(batch.column(1)):
                found, size = encoder.encode(batch.column(1).slice(start, stop - start))
                names.append(batch.column(0).slice(start, stop - start))
                sizes.append(size + 1)
                ids.append(np.insert(found, np.cumsum(size), end_id).astype(width).tobytes())
                held += len(found) + len(size)
                if held >= block_tokens:
                    yield row()
                    names, sizes, ids, held, before = [], [], [], 0, before + held
        if names:
            yield row()

    return ordered.mapInArrow(pack, empty.schema)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, document_id: str = "doc_id", text: str = "text",
                      end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ids of all texts as token files in the new folder ``path``.
    ``tokenizer`` is the JSON text of a tokenizer."""
    spark = documents.sparkSession
    width = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    given = documents.select(F.col(document_id).alias("id"), F.col(text).alias("text"))
    # Texts and a fixed random number part rows that share an id.
    ordered = given.repartitionByRange("id", F.xxhash64("text"), F.rand(11)).sortWithinPartitions("id", F.xxhash64("text"))
    unfinished = new_table_path(spark, "token-ids")
    _plain_blocks(ordered, tokenizer, end_id, width, block_tokens).write.option("compression", "zstd").parquet(unfinished)
    plain = spark.read.parquet(unfinished)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token", "n"])

    counted = plain.select("plain").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counted.coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                coded = encode(np.frombuffer(batch["plain"][i].as_buffer(), width), table.value)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:-1], pa.array([coded])], names=[*batch.schema.names[:-1], "coded"])

    schema = plain.withColumnRenamed("plain", "coded").schema
    plain.mapInArrow(code, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: id, start (number of ids before it), n_tokens, and
    token_ids, as little-endian unsigned numbers of 32 bits."""
    decoder = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Decoder(decoder.value)
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, names, sizes, coded = (batch[c][i] for c in ("part", "before", "ids", "sizes", "coded"))
                ids, size = reader.decode(coded.as_py()), sizes.values.to_numpy()
                n, ends = len(size), np.cumsum(size)
                bytes_at = pa.array(np.concatenate(([0], 4 * ends)), pa.int64()).buffers()[1]
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, bytes_at, pa.py_buffer(ids.astype("<u4").tobytes())])
                columns = [pa.array(np.full(n, part.as_py(), np.int32)), names.values, pa.array(before.as_py() + ends - size), pa.array(size), texts.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "id", "before", "n_tokens", "token_ids"])

    found = blocks.select("part", "before", "ids", "sizes", "coded").mapInArrow(
        unpack, f"part int, id {kind}, before long, n_tokens long, token_ids binary"
    )
    # There are as many parts as there were write tasks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    return found.join(F.broadcast(parts), "part").select(
        "id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "token_ids"
    )


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON text, from ``folder`` or else TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and check their ids as read back."""
    path = new_table_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_text())
    found = read_token_files(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
