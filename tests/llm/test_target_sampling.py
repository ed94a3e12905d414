"""Draws against a plain version of the same rule.  All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from aulaspark.llm.target_sampling import BUCKETS, draw_like_target


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return words, [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def plain_draw(rows, target):
    found = [(i, *features(t)) for i, t in rows]
    s, t = (Counter(b for bs in lists for b in bs) for lists in ([b for *_, b in found], [features(x)[1] for x in target]))
    n, m = sum(s.values()) + BUCKETS, sum(t.values()) + BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m)))
    out, able = {}, []
    for i, words, buckets in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        out[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None)
        able += [i] * (len(words) >= 20)
    order = sorted(able, key=lambda i: (-out[i][2], i))[: 5 * len(able) // 100]
    return out | {i: (*out[i][:3], rank) for rank, i in enumerate(order, 1)}


def test_draws_match_a_plain_version(spark):
    random.seed(2)
    word = lambda: random.choice(["The", "school", "año", "ÉCOLE", "x1", "中文", "é́", "q" * 70, "7", "of", "İ"])
    text = lambda n: "".join(word() + random.choice([" ", ", ", "\n", "  ", "\x00", "’"]) for _ in range(n))
    texts = [None, "", " .", "one", "a b", "Z" * 5000, *(text(random.randint(1, 80)) for _ in range(400)), text(50_000)]
    rows = [*enumerate(texts), (900, texts[9]), (901, texts[9])]
    target = [None, "", "school of the año", text(40), "7 of x1"]
    docs = spark.createDataFrame([(i, t, "kept out", 1) for i, t in rows], "doc_id long, text string, score string, RANK int").repartition(3)
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert got == plain_draw(rows, target)
    assert sum(r[3] is not None for r in got.values()) > 10


@pytest.mark.parametrize("rows, target", [([], ["a b"]), ([(1, "word " * 30)] * 40, [])])
def test_empty_and_repeated_rows(spark, rows, target):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, len(rows) // 20 + 1)) and len(found) == len(rows)
