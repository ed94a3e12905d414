"""Each text job against a plain version on small, odd rows.

All texts, keys and passwords here are made up for the test.
"""

import math
import random
import re
from collections import Counter

import pytest

from aulaspark.llm import decontamination, near_duplicates, suffix_tree
from aulaspark.llm.credentials import credential_spans, find_credentials, redact_credentials
from aulaspark.llm.decontamination import drop_contaminated, find_benchmark_passages
from aulaspark.llm.language import drop_unidentified, identify_language, train_language_model
from aulaspark.llm.licenses import scan_licenses
from aulaspark.llm.quality import score_quality, train_quality_model
from aulaspark.llm.suffix_tree import score_texts

SCHEMA = "doc_id long, text string, score string, N_WORDS int"
ITEM = "one two three four five six seven eight nine ten eleven"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    random.seed(5)
    word = lambda: "".join(random.choices("abcdeé", k=random.randint(1, 4)))
    long = " ".join(word() for _ in range(30_000))
    texts = [None, "", " \t\n", "...", "Word", long, long, long + " end", "A b", "a B", "x" * 5000, "naïve K \x00 end "]
    return docs(spark, [*enumerate(texts), (3, "..."), (None, "a b")])


def test_benchmark_passages_are_found_and_cut(spark, odd):
    bench = spark.createDataFrame([(7, ITEM.upper()), (10, "short, item"), (11, None), (12, ""), (None, "nameless thing")], "item_id long, text string")
    given = docs(spark, [(1, f"Say: {ITEM.replace(' ', ', ')}! Bye"), (2, ITEM[4:-12]), (3, "a short  ITEM short"), (4, "nameless thing")]).union(odd)
    found = {r.doc_id: r for r in find_benchmark_passages(given, bench, ["doc_id", "N_WORDS"], cut=True).filter("n_hit > 0").collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in found.items()} == {1: (13, 11, ["7"]), 3: (4, 2, ["10"]), 4: (2, 2, [])}
    assert found[1].clean_text == "Say: ! Bye" and found[3].clean_text == "a  short"
    kept = drop_contaminated(given, bench)
    assert kept.columns == given.columns and kept.count() == given.count() - 3
    assert drop_contaminated(given, bench.limit(0)).count() == given.count()


def test_large_benchmarks_are_scanned_in_parts(spark, odd, monkeypatch):
    random.seed(3)
    word = lambda: f"w{random.randint(0, 99)}"
    items = [(i % 35, " ".join(word() for _ in range(random.choice((3, 12, 30))))) for i in range(40)] + [(None, "nameless thing"), (90, None)]
    bench = spark.createDataFrame([*items, (99, items[0][1])], "item_id long, text string")
    passages = [" ".join(["Start", *(f"{items[random.randrange(40)][1]}, x" for _ in range(3)), "nameless thing é"]) for _ in range(30)]
    given = docs(spark, enumerate(passages, 200)).union(odd)

    def results():
        found = find_benchmark_passages(given, bench, ["doc_id", "N_WORDS"], cut=True).collect()
        return Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.clean_text) for r in found), drop_contaminated(given, bench)

    whole, kept = results()
    assert sum(n_hit > 0 for _, _, n_hit, *_ in whole) == 30
    monkeypatch.setattr(decontamination, "PART_BYTES", 500)
    assert len(list(decontamination.benchmark_parts(bench, "item_id", "text", 10))) > 3
    in_parts, kept_in_parts = results()
    assert in_parts == whole
    assert kept_in_parts.columns == kept.columns == given.columns and Counter(kept_in_parts.collect()) == Counter(kept.collect())


def test_credentials_need_complements_when_weak(spark, odd):
    key = "aB3dE5gH7jK9mN1pQ3sT5"
    assert credential_spans(f"a note {key} alone") == []
    assert [k for k, *_ in credential_spans(f"username: ana1 then {key}")] == ["user", "key"]
    assert credential_spans("username: ana1 host: db.example.com") == []
    assert credential_spans("token = abcde") == [] and credential_spans("é PASSWORD='abcdef'") == [("assign", 2, 18)]
    given = docs(spark, [(1, "id AKIA" + "Q" * 16 + " x"), (2, None)]).union(odd)
    clean = redact_credentials(given)
    assert clean.columns == given.columns and clean.filter("doc_id = 1").first().text == "id [removed] x"
    assert find_credentials(clean, ["doc_id", "score"]).filter("size(spans) > 0").count() == 0


def test_licenses_by_diagonals(spark, odd):
    notice = "Permission is hereby granted, free of charge, to any (lucky) person obtaining a copy of this software"
    given = docs(spark, [(1, "Under the MIT License. x under the mit license"), (2, notice), (3, "gnu general public license version 3"), (4, "cc by")]).union(odd)
    found = {r.doc_id: r for r in scan_licenses(given, ["doc_id", "score"]).filter("size(labels) > 0").collect()}
    assert {i: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in found.items()} == {
        1: (2, 0, 5, ["mit"], ["mit"]), 2: (0, None, None, [], ["mit"]), 3: (0, None, None, [], ["gpl-3"])
    }
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = Counter((r.doc_id, len(words.findall((r.text or "").lower()))) for r in given.collect())
    assert Counter((r.doc_id, r.n_words) for r in scan_licenses(given, ["doc_id"]).collect()) == expected


def test_near_duplicates_match_all_pairs(spark, odd, monkeypatch):
    random.seed(1)
    base = [" ".join(f"w{random.randint(0, 999)}" for _ in range(60)) for _ in range(6)]
    edit = lambda t: " ".join(w if random.random() > 0.02 else "new" for w in t.split())
    given = docs(spark, [(100 + i, edit(base[i % 6])) for i in range(60)]).union(odd)
    rows = [(r.doc_id, r.text) for r in given.collect()]
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    ids = lambda i: [rows[j][0] for j, x in enumerate(label) if x == label[i] and rows[j][0] is not None]
    expected = Counter((rows[i][0], len(s), min(ids(i), default=None)) for i, s in enumerate(sets))
    for chunk in (2_000_000, 300):
        monkeypatch.setattr(near_duplicates, "CHUNK_SHINGLES", chunk)
        found = near_duplicates.near_duplicate_groups(given).select("id", "n_shingles", "component_id").collect()
        assert Counter(tuple(r) for r in found) == expected
    kept = near_duplicates.keep_one_of_each_group(given)
    assert kept.columns == given.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*{c for i, _, c in expected if i is not None}, None])


def test_models_learn_and_take_odd_texts(spark, odd):
    random.seed(2)
    known = {letters: ["".join(random.choices(letters, k=6)) for _ in range(30)] for letters in ("abcde", "vwxyzé")}
    text = lambda letters: " ".join(random.choices(known[letters], k=40))
    rows = [(text("abcde"), "x", 1) for _ in range(80)] + [(text("vwxyzé").upper(), "y", 0) for _ in range(80)] + [(None, "x", 1), ("abc", None, None)]
    labelled = spark.createDataFrame(rows, "text string, lang string, quality int")
    model = train_language_model(labelled)
    found = identify_language(labelled, model, ["lang"]).dropna().collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 160
    got = identify_language(odd, model, ["doc_id"]).collect()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {0, 1, 2, 3} and all(0 <= r.score <= 1 for r in got)
    assert drop_unidentified(odd, model).columns == odd.columns
    assert {r.lang_pred for r in identify_language(odd, train_language_model(labelled.limit(0)), ["doc_id"]).collect()} == {"und"}
    judge = train_quality_model(labelled)
    scores = score_quality(labelled, judge, ["quality", "text"]).dropna().collect()
    assert sum((r.score > 0.5) == r.quality for r in scores) >= 155
    numbered = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, quality int")
    by_id = train_quality_model(numbered.select("doc_id", "quality"), documents=numbered.drop("quality"))
    scores = score_quality(labelled, by_id, ["quality", "text"]).dropna().collect()
    assert sum((r.score > 0.5) == r.quality for r in scores) >= 155
    for model in (judge, by_id, train_quality_model(labelled.limit(0))):
        assert all(0 <= r.score <= 1 for r in score_quality(odd, model, ["doc_id"]).collect())


def test_likelihoods_match_counts_and_prefer_what_was_seen(spark, odd):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    given = odd.union(docs(spark, [(50, "abcab bcdab"), (51, "zqzq qzqz!")]))
    counts = Counter(w for r in odd.collect() for w in words(r.text))
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in given.collect()}
    found = score_texts(given, odd, ["doc_id"]).collect()
    assert len(found) == given.count()
    for r in found:
        w = words(rows[r.doc_id].text) if r.doc_id is not None else words("a b")
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    scores = {r.doc_id: r.score for r in found}
    assert scores[50] > scores[51]
    assert score_texts(odd, odd.limit(0), ["doc_id"]).filter("train_tokens = 0 and n_known = 0").count() == odd.count()


def test_contexts_stay_known_however_large_the_corpus(spark):
    window = lambda text: int.from_bytes(text.encode(), "big")
    rows = [(False, window("qwerty"), 1000), (False, window("asdfty"), 10), (False, window("asdftz"), 1000)]
    for others in (10**3, 10**10):
        counts = spark.createDataFrame([*rows, (False, window("aaaaaa"), others)], "word boolean, key long, n long")
        (tree,) = suffix_tree.grow_trees(counts)
        likely, unlikely = tree.score(suffix_tree.np.array([window("qwerty"), window("asdfty")], "uint64"))
        assert likely > -0.01 and unlikely < -1.5


def test_parts_of_a_tree_score_as_the_whole(spark, odd, monkeypatch):
    scores = lambda: sorted((str(r.doc_id), r.n_tokens, r.score, r.base_score) for r in score_texts(odd, odd, ["doc_id"]).collect())
    whole = scores()
    monkeypatch.setattr(suffix_tree, "PART_EDGES", 3000)
    assert len(list(suffix_tree.grow_trees(suffix_tree.count_corpus(odd, "text")))) > 2
    for a, b in zip(whole, scores(), strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:])
