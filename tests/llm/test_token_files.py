"""Token files give back the ids that the tokenizer gives for whole texts.

All texts are made up for the test."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from aulaspark.llm import ranged_coding, token_files
from aulaspark.llm.ranged_coding import Decoder, encode, frequency_table

SPACES = [" ", "  ", "   ", " \n", "\n ", "\t", "  ", "  ", "\x1c ", "\r\n", ""]
WORDS = ["it's", "I'll", "don't", "año", "ß", "中文", "12", "3.14", "...", "<|endoftext|>", "x_y", "é", "\x00", "👍🏽", "#", "The", "'", "'s"]


def odd_texts():
    random.seed(8)
    mixed = ["".join(random.choice(WORDS) + random.choice(SPACES) for _ in range(random.randint(0, 60))) for _ in range(200)]
    return [None, "", " ", "  ", " a", "a ", "a b", *mixed, *(f"{w} " * (500_000 // len(w)) for w in WORDS[:9]), "y" * 20_000, mixed[0], mixed[0]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_come_back_in_order(spark, tmp_path, name):
    text = token_files.tokenizer_text(name=name)
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    rows = [(i * 7 % 1009, t) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame([*rows, (None, "no id"), rows[9]], "part long, coded string").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "out"), text, "part", "coded", block_tokens=5000)
    assert spark.read.parquet(str(tmp_path / "out" / "blocks")).count() > 3
    found = token_files.read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    known = dict(rows)
    assert [r.id for r in found] == [None, *sorted([*known, rows[9][0]])]
    start = 0
    for r in found:
        expected = plain.encode(known.get(r.id, "no id") or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == expected
        assert (r.start, r.n_tokens) == (start, len(expected))
        start += len(expected)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "out"), token_files.tokenizer_text())
    assert token_files.read_token_files(spark, str(tmp_path / "out")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 5, 1023, 1024, 1025, 300_000])
def test_blocks_round_trip_and_notice_damage(size, monkeypatch):
    monkeypatch.setattr(ranged_coding, "CHECKPOINT_STEPS", 16)
    rng = np.random.default_rng(size)
    symbols = np.minimum(rng.zipf(1.3, size), 40_000).astype(np.uint32)
    decoder = Decoder(frequency_table(np.bincount(symbols, minlength=1)))
    block = encode(symbols, decoder.table)
    assert (decoder.decode(block) == symbols).all()
    if size > 100_000:
        counts = np.bincount(symbols)
        share = counts[counts > 0] / size
        assert len(block) < 1.1 * size * -(share * np.log2(share)).sum() / 8 + 16 * size / 16 * 0.1 + 8192 * (size // 16384 + 2)
        with pytest.raises(ValueError):
            decoder.decode(block[:-40] + bytes(40))


def test_one_symbol_and_flat_counts():
    for counts in (np.array([0, 0, 5]), np.ones(70_000, np.int64), np.array([10**12, *[1] * 60_000])):
        table = frequency_table(counts)
        assert int(table.frequency.sum()) == 1 << table.bits and (table.frequency[counts > 0] > 0).all()
        symbols = np.repeat(np.flatnonzero(counts), 3).astype(np.uint32)
        assert (Decoder(table).decode(encode(symbols, table)) == symbols).all()
