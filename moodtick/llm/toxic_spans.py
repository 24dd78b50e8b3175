"""Toxic passages learned from hand-marked ones, and how well they agree.

The chain of ``toxicity`` learns here from marked characters in place of document labels, so it also sees
a word's neighbours: "shut up rat" is an insult, "a rat on the way home" is not.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.toxicity import FEATURE_BITS, ToxicityModel, marginals, train_chain
from moodtick.llm.work import start
from moodtick.tables import load

# Equal texts share a fold; each fold is tagged by a model trained on the others.
FOLDS = 2
# Each model learns from at most so many comments, none longer than MOST_CHARS. All comments are tagged.
FIT_ROWS = 10_000
MOST_CHARS = 2_000
_WORD = re.compile(r"\S+")
_EDGE = ".,;:!?\"'()[]{}<>"
_DISGUISE = str.maketrans("013457@$", "oieastas")
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
RESULT = ("comment_id long, tagged array<struct<start: int, stop: int>>, marked_chars long, tagged_chars long, "
          "common_chars long")


def plain_word(word: str) -> str:
    """A word without accents, dots between letters, digits for letters, and drawn-out letters."""
    letters = (c for c in unicodedata.normalize("NFD", word.lower().translate(_DISGUISE)) if c.isalpha())
    return re.sub(r"(.)\1{2,}", r"\1", "".join(letters))


def _codes(words: list[str]) -> np.ndarray:
    """Places of each token's features: its spelling, its end, and its neighbours."""
    plain = ["", "", *map(plain_word, words), "", ""]
    rows = [[f"w:{w}", f"e:{w[-3:]}", f"p:{b}", f"n:{c}", f"pw:{b} {w}", f"wn:{w} {c}", f"pp:{a} {b}", f"nn:{c} {d}"]
            for a, b, w, c, d in zip(plain, plain[1:], plain[2:], plain[3:], plain[4:], strict=False)]
    hashes = np.array([[zlib.crc32(f.encode("utf-8", "replace")) for f in row] for row in rows], np.int64)
    return (hashes.reshape(-1, 8) % ((1 << FEATURE_BITS) - 1) + 1).astype(np.int32)


def marked(length: int, spans: list[dict | None]) -> np.ndarray:
    """True for each character inside a span. Spans without an end, or that end before they start, hold none."""
    inside = np.zeros(length, bool)
    for span in spans:
        if span and span["start"] is not None and span["stop"] is not None and span["stop"] > span["start"]:
            inside[max(0, span["start"]):max(0, span["stop"])] = True
    return inside


def fit_spans(texts: list[str], spans: list[list[dict | None]]) -> ToxicityModel:
    """Fit the chain to marked texts; a token counts as toxic when most of its characters are marked."""
    codes, states, sizes = [np.zeros((0, 8), np.int32)], [], []
    for text, found in zip(texts, spans, strict=True):
        words, inside = list(_WORD.finditer(text)), marked(len(text), found)
        codes.append(_codes([w.group() for w in words]))
        states += [float(inside[w.start():w.end()].mean() > 0.5) for w in words]
        sizes.append(len(words))
    y = np.array(states, float)
    return train_chain(np.concatenate(codes), np.arange(len(y)), y, np.array(sizes, np.int64))


def tag(model: ToxicityModel, text: str) -> list[dict[str, int]]:
    """Passages of toxic words, ascending and apart; punctuation around them is left out."""
    words = list(_WORD.finditer(text))
    p = marginals(model.odds(_codes([w.group() for w in words])), np.array([len(words)]), model.moves)
    spans: list[dict[str, int]] = []
    joins = False
    for word, toxic in zip(words, (p >= 0.5).tolist(), strict=True):
        bare = word.group().strip(_EDGE)
        if toxic and bare:
            first = word.start() + word.group().index(bare)
            if joins:
                spans[-1]["stop"] = first + len(bare)
            else:
                spans.append({"start": first, "stop": first + len(bare)})
        joins = bool(toxic and bare) and word.group().endswith(bare)
    return spans


def span_agreement(comments: DataFrame) -> DataFrame:
    """Tagged passages of each comment (comment_id, text, spans) against the marked ones, in characters.

    Comments without text or spans have no row; an empty text has one with nothing tagged. Repeated
    rows give a row each. A text is tagged by a model that saw no equal text. Other columns are not read.
    """
    spark = comments.sparkSession
    rows = (comments.where("text is not null and spans is not null")
            .select("comment_id", "text", "spans", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")))
    models = []
    for fold in range(FOLDS):
        sample = (rows.where((F.col("fold") != fold) & (F.length("text") <= MOST_CHARS))
                  .orderBy(F.xxhash64("text", F.lit(1)), "comment_id").limit(FIT_ROWS).select("text", "spans").toArrow())
        models.append(fit_spans(sample["text"].to_pylist(), sample["spans"].to_pylist()))
    shared = spark.sparkContext.broadcast(models)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                tagged, counts = [], []
                for text, spans, fold in zip(*(piece.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                    tagged.append(tag(shared.value[fold], text))
                    a, b = marked(len(text), spans), marked(len(text), tagged[-1])
                    counts.append([int(a.sum()), int(b.sum()), int((a & b).sum())])
                yield pa.record_batch([piece.column(0), pa.array(tagged, _SPAN),
                                       *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3))],
                                      ["comment_id", "tagged", "marked_chars", "tagged_chars", "common_chars"])
    both = F.col("marked_chars") + F.col("tagged_chars")
    return rows.mapInArrow(run, RESULT).withColumn(
        "f1", F.when(both == 0, 1.0).otherwise(F.try_divide(2 * F.col("common_chars"), both).cast("double")))


def toxic_span_offsets(spark: SparkSession, root: str) -> DataFrame:
    """How well tagged passages agree with the hand-marked ones, on texts that the tagger hasn't seen."""
    start(spark, "toxic-spans")
    return span_agreement(load(spark, root, "toxic_spans"))
