"""What each stage of the corpus pipeline keeps.  All texts and keys here are
made up for the test."""

import random

import pytest

import corpus_pipeline
from aulaspark.llm.language import LanguageModel, drop_unidentified, train_language_model
from aulaspark.llm.mixing import mix_sources
from aulaspark.llm.near_duplicates import keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the school and a teacher with other children of this town go where they should".split(),
         "es": "la escuela y una maestra con otros niños de este pueblo van donde deben ir".split()}


def prose(lang, n=60):
    return " ".join(random.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    random.seed(12)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = "what colour does litmus paper take when it is dipped into lemon juice"
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, prose(lang := random.choice(["en", "es"])), lang if i % 3 else None, f"s{i % 4}" if i % 7 else None) for i in range(120)]
    key = "AKIA" + "Q7Z2X4W9P1M8N5B3"
    rows += [(200, rows[5][1], None, "s1"), (201, rows[5][1] + " end", None, "s2"), (202, None, None, "s1"), (203, "?! ...", None, "s1"),
             (204, f"{prose('en')} {item} {prose('en')}", "en", "s1"), (205, f"{prose('en')} password = {key}x {prose('en')}", "en", "s3")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA), folder


def test_each_stage_drops_only_its_own(spark, corpus):
    docs, folder = corpus
    kept, expected = docs, set(range(120)) | set(range(200, 206))
    for (name, stage), gone in zip(corpus_pipeline.STAGES, ({202, 203}, {200, 201}, {204}, set(), set()), strict=True):
        kept, expected = stage(spark, kept, folder), expected - gone
        assert kept.columns[:5] == docs.columns, name
        assert {r.doc_id for r in kept.select("doc_id").collect()} == expected, name
    rows = kept.collect()
    assert len({r.mix_position for r in rows}) == len(rows)
    clean = next(r for r in rows if r.doc_id == 205)
    assert "AKIA" not in clean.text and clean.n_chars == len(clean.text)


def test_a_corpus_without_labels_is_kept(spark, corpus):
    docs = corpus[0].drop("lang").selectExpr("*", "cast(null as string) as lang")
    model = train_language_model(docs)
    assert isinstance(model, LanguageModel) and not model.labels
    assert drop_unidentified(docs, model, least=0.5).count() == docs.count()


def test_columns_may_have_any_names(spark):
    names = ["_id", "_hash", "_stays", "count", "_source", "_order", "_bucket", "row", "id", "own_id", "start", "block", "n", "p", "part"]
    rows = [(i, prose("en") if i else None, "s", *[i + k for k in range(len(names))]) for i in range(30)]
    rows += [rows[3], rows[3], (40, rows[4][1], "s", *range(len(names)))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    once = keep_one_of_each_group(docs)
    assert once.columns == docs.columns and sorted(map(tuple, once.collect())) == sorted(rows[:30])
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "mix_position"]
    assert sorted(map(tuple, mixed.drop("mix_position").collect()), key=repr) == sorted(rows, key=repr)
