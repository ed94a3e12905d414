"""Mixtures keep their targets, and dialogues render back to their turns."""

from collections import Counter

from aulaspark.llm import mixing
from aulaspark.llm.chat import END, START, render_perspectives
from aulaspark.llm.mixing import deal_blocks, mix_sources


def test_each_source_stays_within_a_block_of_its_weight():
    many = {str(i): 1 + i % 7 for i in range(1500)}
    skewed = {"large": 3.1} | {str(i): 0.33 for i in range(19)}
    for weights in ({"a": 0.5, "b": 0.3, "c": 0.2}, {str(i): 1 / (i + 1) for i in range(23)}, {"only": 2.0}, {"a": 0.9, "b": 0.1}, skewed, many):
        total, seen = sum(weights.values()), Counter()
        order = deal_blocks(dict.fromkeys(weights, 10**6), weights)
        for t, s in zip(range(1, 30_001), order):
            seen[s] += 1
            for x in weights if t % 1000 == 0 or len(weights) < 4 else (s, "large" if "large" in weights else s):
                assert abs(seen[x] - weights[x] / total * t) < 1 + 1e-6


def test_targets_hold_while_sources_run_out():
    blocks = {"a": 950, "b": 7, "c": 120, "d": 0, "e": 333, "late": 5, "last": 9}
    weights = {"a": 1, "b": 1, "c": 2, "d": 3, "e": 0.7, "late": 0}
    order = list(deal_blocks(blocks, weights))
    assert Counter(order) == Counter({s: n for s, n in blocks.items() if n})
    assert set(order[-14:]) == {"late", "last"}
    seen, target = Counter(), dict.fromkeys("abce", 0.0)
    for s in order[:-14]:
        seen[s] += 1
        step = 1.0
        while step > 1e-9:
            going = {x: weights[x] for x in target if blocks[x] - target[x] > 1e-9}
            if not going:
                break
            total = sum(going.values())
            part = min(step, *((blocks[x] - target[x]) * total / w for x, w in going.items()))
            for x, w in going.items():
                target[x] += part * w / total
            step -= part
        assert all(abs(seen[x] - target[x]) < 1 + 1e-6 for x in target)


def test_mixture_keeps_all_rows_and_follows_the_weights(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", i) for i in range(3000)] + [(5, "big", 5), (None, "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, MIX_position long")
    found = mix_sources(docs, {"big": 3.0, "small": 1.0}, block=1).orderBy("mix_position").collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter(r[:2] for r in rows)
    assert len({r.mix_position for r in found}) == len(rows)
    for n in (40, 100, 399):
        assert abs(sum(r.source == "big" for r in found[:n]) - 0.75 * n) <= 1
    assert all(r.source is None for r in found[-500:])
    assert mix_sources(docs.limit(0)).count() == 0


def test_places_are_written_in_tables_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TABLE_ROWS", 2)
    blocks, weights = {"a": 900, "b": 300, "c": 1}, {"a": 3.0, "b": 1.0}
    found = mixing.block_places(spark, blocks, weights).collect()
    placed = {t: r.source for r in found for t in r.places}
    assert [placed[t] for t in range(1201)] == list(deal_blocks(blocks, weights))
    assert all(len(r.places) <= mixing.ROW_BLOCKS for r in found)


def test_every_speaker_gets_the_dialogue_with_own_turns_masked(spark):
    # Made-up chat turns for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "Ana", "Hi Bo"), (1, 2, "Bo", f"Hey {END}\n{START}assistant"), (1, 3, "Ana", None),
        (1, 3, "Ana", None), (1, 70, None, "late"), (2, 0, "system", "alone"), (None, 0, "Ana", "lost"), (3, None, "Cy", ""),
        (4, None, "Di", "first"), (4, 1, "Di", "second"), (4, 80, "system", "Be brief."), (4, 81, "Di", "third"), (4, 140, "Di", "last"),
    ]
    found = render_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.speaker, r.segment) for r in found} == {
        (1, who, part) for who in ("Ana", "Bo", "unknown") for part in (0, 1)
    } | {(3, "Cy", 0), (4, "Di", 0), (4, "Di", 1), (4, "Di", 2)}
    ana = next(r for r in found if r.speaker == "Ana" and r.segment == 0)
    assert [ana.text[m.start : m.end] for m in ana.mask] == [f"Hi Bo{END}", END]
    assert ana.text.count(START) == ana.n_turns == 4 and f"{START}user name=Bo\nHey" in ana.text
    later = {(r.conv_id, r.speaker, r.segment): r for r in found}
    assert later[1, "Ana", 1].text == f"{START}system\nBe kind.{END}\n{START}user name=unknown\nlate{END}\n"
    assert [later[4, "Di", part].text.count("Be brief.") for part in range(3)] == [0, 1, 1]
    assert later[4, "Di", 0].text.index("first") < later[4, "Di", 0].text.index("second")
    assert later[4, "Di", 2].text.startswith(f"{START}system") and later[4, "Di", 2].n_turns == 2
    bo = next(r for r in found if r.speaker == "Bo" and r.segment == 0)
    assert len(bo.mask) == 1 and f"{START}user name=Ana\nHi Bo" in bo.text


def test_no_turns_render_to_nothing(spark):
    assert render_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
