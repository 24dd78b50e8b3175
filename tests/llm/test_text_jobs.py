"""Mixing, licences, leaks, site boilerplate, WARC records and the two classifiers on small rows."""

import gzip
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from moodtick.llm import decontamination, license_scan, line_dedup, mixing, quality, toxicity, warc
from moodtick.llm.html import html_text
from moodtick.session import run_folder

DOCS = "doc_id long, text string, source string"
PROSE = "the river runs past seven old mills and a stone bridge before it meets the sea near our town"


def test_mix_repeats_rows_by_their_rate(spark):
    rows = [(i, f"text {i}", "a" if i % 4 else None) for i in range(4000)] + [(None, None, "a"), (1, "text 1", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    rates = spark.createDataFrame([("a", 0.5), (None, 3.0)], "source_key string, rate double")
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(got["a"] - 1500) < 150 and abs(got[None] - 3000) < 250
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(5), rates).collect()))
    empty = docs.limit(0)
    assert mixing.mix(empty, mixing.mean_rates(empty)).count() == 0


def test_licenses_by_place(spark):
    notice = license_scan.NOTICES[0][1].replace("of this software", "of this fine software")
    rows = [(1, "The MIT License, or (mit-license)", ""), (2, f"{PROSE}. {notice.upper()}.", ""), (3, None, ""),
            (4, "", ""), (5, "MIT", ""), (5, "GNU general public license", ""), (1, "The MIT License, or (mit-license)", "")]
    got = {(r.doc_id, r.n_words): r for r in license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    r = got[1, 6]
    assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == (2, 1, 4, "mit", "mit", 1.0)
    r = next(x for (doc_id, _), x in got.items() if doc_id == 2)
    assert (r.n_base, r.first_word, r.base_labels, r.labels) == (0, None, "", "mit") and r.score > 0.7
    assert [tuple(got[k])[2:] for k in ((3, 0), (4, 0), (5, 1))] == [(0, None, None, "", "", 0.0)] * 3
    assert got[5, 4].base_labels == "gpl"


def test_leaks_also_with_other_numbers_and_names(spark):
    item = "Anna has 12 apples and gives 5 km away from home some of them to Ben so that 12 remain for her own lunch"
    other = item.replace("Anna", "Carla").replace("12", "31").replace("Ben", "Dirk")
    mixed_up = item.replace("12", "31", 1).replace("Anna", "7").replace("5 km", "Xu km")
    rows = [(1, f"{PROSE}. {item}. {PROSE}", ""), (2, other, ""), (3, PROSE, ""), (4, None, ""), (5, "", ""),
            (6, mixed_up.replace("apples", "pears").replace("gives", "takes").replace("lunch", "x"), ""), (1, item, "")]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items, run_folder(spark, "test")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(1, 7), (2, 7)}
    assert not {r.doc_id for r in found} & {3, 4, 5}
    kept = decontamination.drop_leaks(docs, items, run_folder(spark, "test"))
    assert {3, 4, 5} <= {r.doc_id for r in kept.select(*docs.columns).collect()} <= {3, 4, 5, 6}


def leaks(spark, texts, item):
    """Numbers of the texts that hold the item."""
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    return sorted(r.doc_id for r in decontamination.find_leaks(docs, items, run_folder(spark, "test")).collect())


def test_leaks_in_capitals_and_in_lower_case(spark):
    item = "Anna has 12 apples. She takes the Long Road to Ulm, 5 km away. There Ben and Eva eat 12 große apples with Tom"
    copies = [item.upper(), item.lower(), item.title(), item.upper().replace("12", "31")]
    assert leaks(spark, [*copies, PROSE.upper()], item) == [0, 1, 2, 3]


def test_leaks_of_a_part_with_other_names(spark):
    item = ("when Anna came to the market she bought 12 red apples and then gave some of them to her "
            "brother who ate all but two of these on the way back to their house where Anna put "
            "12 pears for Anna into 12 bags before Anna left 12 of them with Anna")
    part = " ".join(item.split()[:31]).replace("Anna", "Carla").replace("12", "31")
    other = "Now Xu has 4 cats while Yan feeds 5 dogs and Zoe keeps 6 birds near 7 trees in Rome"
    assert leaks(spark, [f"{part} {other}", other], item) == [0]


def test_leaks_with_words_added_or_missing(spark):
    item = ("every morning the baker Anna takes 12 loaves from the oven and puts them on a long table while "
            "her friend Ben counts 12 of them again and writes the sum into a small red book")
    words = item.split()
    added, missing = " ".join([*words[:17], "very", *words[17:]]), " ".join(words[:17] + words[18:])
    named = item.replace("Ben", "Carla von Stein").replace("Anna", "Eva Maria Lopez")
    halves = " ".join([*words[:14], *PROSE.split(), *words[21:27]])
    assert leaks(spark, [added, missing, named, f"Yes {named}", halves], item) == [0, 1, 2, 3]
    short = words[:16]
    assert leaks(spark, [" ".join([*short[:8], "often", *short[8:]]), " ".join(short[:8])], " ".join(short)) == [0]


def test_first_word_counts_each_word_of_a_name(spark):
    item = "Anna Lopez takes 12 loaves from the oven and puts them on a long table"
    docs = spark.createDataFrame([(1, f"so said Eva Maria Stein and then {item.replace('12', '31')}", "")], DOCS)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.first_word for r in decontamination.find_leaks(docs, items, run_folder(spark, "test")).collect()] == [7]


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "a" if i < 20 else "b", ["menu", f"line {i}", "menu"]) for i in range(22)]
    rows += [(98, None, None), (99, "a", [])]
    lines = spark.createDataFrame(rows, "page_id long, site string, lines array<string>")
    # made-up columns whose names clash with those that the job makes or uses
    lines = lines.selectExpr("*", "'own' common", "'own' kept", "'own' text", "1 n_lines", "'own' `row`")
    found = line_dedup.drop_boilerplate(lines, run_folder(spark, "test"), 0.5)
    assert found.columns == ["page_id", "common", "kept", "row", "site", "text", "n_lines", "n_dropped"]
    got = {r.page_id: r for r in found.collect()}
    assert {(r.common, r.kept, r.row) for r in got.values()} == {("own", "own", "own")}
    assert len(got) == len(rows)
    assert (got[3].text, got[3].n_lines, got[3].n_dropped) == ("line 3", 3, 2)
    assert (got[21].text, got[21].n_dropped) == ("line 21", 2)  # both pages of this small site have the line
    assert (got[98].text, got[98].site, got[99].text) == ("", "", "")


def test_boilerplate_equals_a_plain_count(spark):
    rng = random.Random(3)
    rows = [(i, f"s{rng.randint(0, 3) * rng.randint(0, 9)}", [f"l{int(rng.random() ** 3 * 40)}" for _ in range(6)]) for i in range(400)]
    pages, held = {}, {}
    for _, site, lines in rows:
        pages[site] = pages.get(site, 0) + 1
        for line in set(lines):
            held[site, line] = held.get((site, line), 0) + 1
    common = {(s, x) for (s, x), n in held.items() if n > max(1, 0.2 * pages[s]) and (n >= 4 or 2 * n > pages[s])}
    table = spark.createDataFrame(rows, "page_id long, site string, lines array<string>")
    got = {r.page_id: r.text for r in line_dedup.drop_boilerplate(table, run_folder(spark, "test"), 0.2).collect()}
    assert got == {i: "\n".join(x for x in lines if (site, x) not in common) for i, site, lines in rows}
    assert line_dedup.drop_boilerplate(table.limit(0), run_folder(spark, "test")).count() == 0


def test_many_tags_in_a_row(spark):
    page = spark.createDataFrame([(f"<p>one</p>{'<td> </td>' * 200_000}<p>two</p>",)], "html string")
    assert page.select(html_text("html").alias("t")).first().t == "one\ntwo"


def test_the_longest_creative_commons_name_counts(spark):
    names = {"CC BY 4.0": "cc-by", "CC BY-NC 4.0": "cc-by-nc", "CC BY-SA": "cc-by-sa", "CC BY-NC-ND.": "cc-by-nc-nd",
             "a Creative Commons Attribution-ShareAlike license": "cc-by-sa", "a Creative Commons Attribution license": "cc-by"}
    rows = [(i, f"{PROSE}. Licensed under {name}", "") for i, name in enumerate(names)]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == dict(enumerate(names.values()))


def test_warc_files_round_trip(spark, scratch):
    html = "<html><title>A  b</title><script>no()</script><p>One <b>two</b></p><div>x &amp;lt; é</div></html>"
    pages = spark.createDataFrame([(1, "http://a.example/x", html), (2, None, None)], "page_id long, url string, html string")
    records = warc.derive_records(warc.page_responses(pages))
    got = {(r.page_id, r.record_type): r for r in records.collect()}
    assert got[1, "conversion"].content == "A  b\nOne two\nx &lt; é" and got[2, "conversion"].content == ""
    assert got[1, "metadata"].refers_to == got[1, "conversion"].refers_to
    assert "title: A b\r\n" in got[1, "metadata"].content
    warc.write_warc(records.coalesce(1), f"{scratch}/warc")
    files = spark.read.format("binaryFile").load(f"{scratch}/warc/*.gz").collect()
    data = b"".join(gzip.decompress(f.content) for f in files)
    seen = []
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        seen.append((fields["WARC-Record-ID"], data[:size].decode()))
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]
    assert sorted(seen) == sorted((r.record_id, r.content) for r in got.values())


def made_up_labelled(n=600):
    """Invented documents: some with made-up insults, some of repeated words."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(800)]
    texts, toxic, good = [], [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(20, 120))
        if i % 5 == 0:
            for _ in range(3):
                text[rng.randrange(len(text))] = "zorf" + rng.choice(words)[:3]
        if i % 7 == 0:
            text = [w for w in text[:15] for _ in range(9)]
        texts.append(" ".join(text))
        toxic.append(int(i % 5 == 0 and "zorf" in texts[-1]))
        good.append(int(i % 7 != 0))
    return texts, np.array(toxic), np.array(good)


def test_toxic_spans_and_scores(spark):
    texts, toxic, _ = made_up_labelled()
    model = toxicity.fit(texts[:400], toxic[:400])
    rows = [(i, t, "") for i, t in enumerate(texts[400:])] + [(900, None, ""), (901, "", ""), (None, "fine zorfabc", "")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), model).collect()}
    hits = [int(got[i].score >= 0.5) == t for i, t in enumerate(toxic[400:].tolist())]
    assert np.mean(hits) >= 0.95
    assert got[900].score < 0.5 and got[901].score < 0.5
    assert [tuple(s) for s in got[None].spans] == [(5, 12)]


def test_toxic_rows_with_missing_and_shared_ids(spark, scratch):
    texts, toxic, _ = made_up_labelled()
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    bad, fine = "fine zorfabc zorfabd zorfabe", "a fine text"
    odd = [(None, bad, ""), (None, fine, ""), (900, bad, ""), (900, fine, "")]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)] + odd, DOCS)
    kept = {tuple(r) for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()}
    assert kept & set(odd) == {odd[1], odd[3]}


def test_toxicity_is_fitted_outside_the_driver(spark, monkeypatch):
    texts, toxic, _ = made_up_labelled()
    learned = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5]
    whole = toxicity.fit([texts[i] for i in learned], toxic[learned])

    def refused(*_):
        raise AssertionError("the sample reached the driver")
    monkeypatch.setattr(toxicity, "tokenised", refused)
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert np.array_equal(model.spelling, whole.spelling) and np.array_equal(model.moves, whole.moves)
    assert (model.scale, model.centre) == (whole.scale, whole.centre)
    monkeypatch.undo()
    unlabelled = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0)))
    assert unlabelled.where("score < 0.5").count() == len(texts)


def test_marginals_equal_enumeration():
    weight, moves = np.array([0.3, 2.0, 0.7, 5.0]), np.array([[1.0, 0.4], [0.6, 1.7]])
    total, on = 0.0, np.zeros(4)
    for code in range(16):
        state = [code >> k & 1 for k in range(4)]
        p = np.prod([w if s else 1.0 for w, s in zip(weight, state, strict=True)])
        p *= np.prod([moves[a, b] for a, b in zip([0, *state], state, strict=False)])
        total += p
        on += p * np.array(state)
    twice = toxicity.marginals(np.tile(weight, 2), np.array([4, 0, 4]), moves)
    # a chain starts as if a clean token stood before it
    assert twice == pytest.approx(np.tile(on / total, 2))


def test_quality_ranks_held_out_documents(spark):
    texts, _, good = made_up_labelled()
    rows = quality.measures(pa.array(texts, pa.string()))
    model = quality.fit(rows[:400], good[:400])
    assert np.mean((model.score(rows[400:]) >= quality.CUT) == good[400:]) >= 0.95
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (2, "", "")], DOCS)
    scores = [r.score for r in quality.score_quality(odd, model).collect()]
    assert len(scores) == 3 and len(set(scores)) == 1 and 0 <= scores[0] <= 1


def test_quality_learns_from_every_labelled_document(spark, scratch):
    """More documents than one block holds, and a rare class, give the steps of all of them."""
    rng = np.random.default_rng(3)
    texts = [" ".join(["word"] * n + ["?!"] * (i % 50 == 0)) for i, n in enumerate(rng.integers(1, 40, 30_000).tolist())]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 50 > 0)) for i in range(len(texts))], "doc_id long, quality int")
    learned = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5]
    whole = quality.fit(quality.measures(pa.array([texts[i] for i in learned])), np.array([i % 50 > 0 for i in learned]) * 1)
    model = quality.fit_quality(docs, labels, scratch)
    assert np.array_equal(model.steps, whole.steps)
    good = model.score(quality.measures(pa.array(texts))) >= quality.CUT
    assert np.array_equal(good, np.arange(len(texts)) % 50 > 0)
