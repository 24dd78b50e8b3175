"""The Jaccard join against a brute-force comparison of all pairs."""

import random

from moodtick.llm import ngram_join
from moodtick.llm.ngram_join import jaccard_components, keep_one_per_component
from moodtick.session import run_folder

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    ids = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in group}
    return sorted((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group, strict=True))


def made_up_texts(seed=3):
    """Invented texts: chains of edits, copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE two ", "a b c d e", "A b c d e", "a b c d e f"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice((8, 20, 60, 150, 600)))
        for _ in range(rng.randint(1, 7)):
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                base = list(base)
                base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(" ".join(rng.choices(words, k=5)) + " " + passage)
        texts.append(passage + " " + " ".join(rng.choices(words, k=rng.randint(1, 25))))
    texts += texts[20:24] * 3
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_components_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = jaccard_components(docs, run_folder(spark, "test"))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_large_family_with_borderline_members_equals_brute_force(spark):
    """Invented copies of one text, edited so much that many lie just around the similarity."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    edited = [list(base)]
    for _ in range(250):
        text = list(rng.choice(edited) if rng.random() < 0.3 else base)
        for _ in range(rng.randint(1, 6)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(40)}"
        edited.append(text[:rng.choice((150, 150, 125))])
    rows = [(i + 1, " ".join(t)) for i, t in enumerate(edited)]
    got = jaccard_components(spark.createDataFrame(rows, SCHEMA).repartition(3), run_folder(spark, "test"))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_one_of_each_component_stays(spark):
    rows = made_up_texts(5) + [(1, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", n_shingles string")
    kept = keep_one_per_component(docs, run_folder(spark, "test"))
    assert kept.columns == docs.columns
    parts = expected(rows)
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(kept) == len(set(kept))
    assert {doc_id for doc_id, _ in kept} == {c for _, _, c in parts}


def test_copies_with_missing_and_shared_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "u v w x y z"), (5, "a b c d e f"), (5, "g h i j k l"),
            (None, "m n o p q r"), (None, "m n o p q r"), (None, None), (None, None)]
    kept = keep_one_per_component(spark.createDataFrame(rows, SCHEMA), run_folder(spark, "test")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[2], rows[4], rows[5], rows[7], rows[8]]))


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_components(empty, run_folder(spark, "test")).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, None)]
    got = jaccard_components(spark.createDataFrame(rows, SCHEMA), run_folder(spark, "test")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 2, 4), (4, 2, 4), (None, 0, None)]))


def test_many_blocks_answer_in_one_row_for_each_part(spark, monkeypatch):
    """More blocks of hashes change no result, and don't make rows for each text in each block."""
    rows = made_up_texts(5)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    posted = docs.select("text").mapInArrow(
        ngram_join._post(40), "batch long, block int, classes binary, tokens binary, owners binary, counts binary")
    answers = posted.groupBy("block").applyInArrow(ngram_join._match, "batch long, classes binary, hits binary")
    assert answers.count() == posted.count() <= 3 * 41
    monkeypatch.setattr(ngram_join, "BLOCK_TOKENS", 200)
    got = jaccard_components(docs, run_folder(spark, "test"))
    assert sorted(map(tuple, got.collect())) == expected(rows)
