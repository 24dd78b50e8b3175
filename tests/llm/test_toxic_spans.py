"""Toxic passages against hand-marked ones."""

import pytest

from moodtick.llm.toxic_spans import marked, plain_word, span_agreement, toxic_span_offsets

COMMENTS = "comment_id long, text string, spans array<struct<start: int, stop: int>>, fold string"


def test_marked_characters_of_odd_spans():
    spans = [{"start": 4, "stop": 2}, {"start": 1, "stop": None}, None, {"start": -3, "stop": 1}, {"start": 5, "stop": 99}]
    assert marked(7, spans).nonzero()[0].tolist() == [0, 5, 6]


def test_disguised_words():
    # invented insults
    assert {plain_word(w) for w in ("GR0BWIT", "g.r.o.b.w.i.t!", "gróbwitttt")} == {"grobwit"}


def test_agreement_on_unseen_texts(spark, data_dir):
    rows = toxic_span_offsets(spark, f"{data_dir}/sf0.01").collect()
    tagged, hand, common = (sum(getattr(r, c) for r in rows) for c in ("tagged_chars", "marked_chars", "common_chars"))
    assert 2 * common / (tagged + hand) > 0.8
    for r in rows:
        places = [p for s in r.tagged for p in (s.start, s.stop)]
        assert places == sorted(set(places))  # ascending, not empty, apart
        assert sum(s.stop - s.start for s in r.tagged) == r.tagged_chars


def test_own_spans_never_matter_and_odd_rows(spark):
    # made-up comments; the column ``fold`` clashes with a working name
    base = [(i, f"listen zorfwit {i}" if i % 2 else f"a fine day {i}", [(7, 14)] if i % 2 else [], "x") for i in range(60)]
    odd = [(100, None, [], "x"), (101, "text", None, "x"), (102, "", [], "x"), (103, "zorfwit " * 3000, [(0, 7)], "x")]
    found = {r.comment_id: r for r in span_agreement(spark.createDataFrame(base + odd + base[:1], COMMENTS)).collect()}
    assert found.keys() == {*range(60), 102, 103}
    assert found[102].f1 == 1.0 and found[102].tagged == []
    changed = [(i, t, [(0, 3)] if i == 7 else s, x) for i, t, s, x in base]
    again = {r.comment_id: r for r in span_agreement(spark.createDataFrame(changed + odd + base[:1], COMMENTS)).collect()}
    assert again[7].tagged == found[7].tagged
    assert found[7].f1 == pytest.approx(1.0)
    assert span_agreement(spark.createDataFrame([], COMMENTS)).count() == 0
