"""Toxic spans and document scores from a linear-chain conditional random field.

Words that nearly only toxic documents use label the tokens of a bounded training sample. The
chain learns from them how toxic a word's spelling looks and how toxic words follow each other.
Forward-backward marginals then tag every token of a text and add up to its score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.labelled import held_out, training_rows
from moodtick.llm.shingles import shingle_sets
from moodtick.llm.work import start
from moodtick.tables import load

# Most labelled documents of each class that the model is fitted on. Of their clean windows of
# ``WINDOW`` tokens without any word that begins like a toxic one, at most CLEAN_WINDOWS take part.
FIT_ROWS = 3_000
WINDOW = 32
CLEAN_WINDOWS = 12_000
CELLS = 250_000
FEATURE_BITS = 18
STEPS = 40
CACHED_WORDS = 300_000
_EDGE = ".,;:!?\"'()[]{}<>*#%&$|-_"


def features(word: str) -> list[str]:
    """Spelling features of a token: the bare word and its beginnings."""
    word = word.strip(_EDGE)
    return [f"w:{word}", *[f"{k}:{word[:k]}" for k in (3, 4, 5, 6) if len(word) > k]]


def _hashes(word: str) -> list[int]:
    """Hashes of a token's features, each at least 1, and 0 for missing ones."""
    found = [zlib.crc32(x.encode("utf-8", "replace")) or 1 for x in features(word)]
    return found + [0] * (5 - len(found))


def _codes(hashes: np.ndarray) -> np.ndarray:
    """The places of features in the list of weights; place 0 stays empty."""
    return np.where(hashes, hashes % ((1 << FEATURE_BITS) - 1) + 1, 0).astype(np.int32)


def tokens_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def marginals(weight: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability that each token is toxic, for many chains laid one after another.

    ``weight`` holds each token's odds by its spelling, ``sizes`` the length of each chain and
    ``moves[a, b]`` the weight of state b after state a. Chains run side by side, longest first.
    """
    out = np.zeros(len(weight))
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    at = 0
    while at < len(order):
        rows = order[at:at + max(64, CELLS // int(sizes[order[at]]))]
        at += len(rows)
        long, first = sizes[rows], begins[rows]
        active = np.searchsorted(-long, -np.arange(long[0]), "left")
        odds = np.ones(len(rows))
        for t, n in enumerate(active.tolist()):
            where = first[:n] + t
            before = odds[:n]
            step = (moves[0, 1] + moves[1, 1] * before) / (moves[0, 0] + moves[1, 0] * before) if t else moves[0, 1]
            odds[:n] = out[where] = weight[where] * step
        after = np.ones(len(rows))
        for t in range(int(long[0]) - 2, -1, -1):
            n = int(active[t + 1])
            where = first[:n] + t
            ahead = after[:n] * weight[where + 1]
            after[:n] = (moves[1, 0] + moves[1, 1] * ahead) / (moves[0, 0] + moves[0, 1] * ahead)
            out[where] *= after[:n]
    return out / (1 + out)


@dataclass
class ToxicityModel:
    """Weights of spelling features, of state changes, and of the document score."""

    spelling: np.ndarray
    moves: np.ndarray
    scale: float
    centre: float

    def odds(self, codes: np.ndarray) -> np.ndarray:
        """Odds that tokens with these features are toxic, their neighbours apart."""
        return np.exp(np.clip(self.spelling[codes].sum(1) + self.spelling[-1], -25, 25))


@dataclass
class Sample:
    """Tokenised documents, in which each distinct token is a number.

    ``tokens`` holds all documents one after another, ``sizes`` their lengths, ``hashes`` the features
    of each distinct token and ``begins`` its first three letters. No token is kept as text.
    """

    tokens: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray

    def documents(self) -> list[np.ndarray]:
        return np.split(self.tokens, np.cumsum(self.sizes)[:-1]) if len(self.sizes) else []


def tokenised(texts: Iterable[str | None]) -> Sample:
    """Number the tokens of texts, one text at a time."""
    numbers: dict[str, int] = {}
    tokens = [np.array([numbers.setdefault(w, len(numbers)) for w in tokens_of(t)], np.int32) for t in texts]
    hashes = np.array([_hashes(w) for w in numbers], np.uint32).reshape(-1, 5)
    begins = np.fromiter((zlib.crc32(w.strip(_EDGE)[:3].encode("utf-8", "replace")) for w in numbers), np.uint32, len(numbers))
    return Sample(np.concatenate([*tokens, np.zeros(0, np.int32)]), np.array([len(t) for t in tokens], np.int64), hashes, begins)


def _markers(docs: list[np.ndarray], labels: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each distinct token with a feature that many toxic documents have and hardly any clean one."""
    known, numbers = np.unique(hashes, return_inverse=True)
    numbers = numbers.reshape(hashes.shape)
    seen = np.zeros((2, len(known)), np.int64)
    for doc, label in zip(docs, labels.tolist(), strict=True):
        seen[label, np.unique(numbers[np.unique(doc)])] += 1
    toxic, clean = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    mark = (seen[1] >= max(3, toxic // 100)) & (seen[0] / clean <= 0.03 * seen[1] / toxic) & (known > 0)
    return mark[numbers].any(1)


def _chosen(texts: pa.Array) -> np.ndarray:
    """One text of each group of near copies, which share their smallest shingle hash: else the words
    of a text that is often copied would look like marks of toxicity."""
    first = {int(s[0]): k for k, s in enumerate(shingle_sets(texts, 3)) if len(s)}
    return np.array(sorted(first.values()), np.int64)


def train_chain(codes: np.ndarray, x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> ToxicityModel:
    """Weights that make the tokens marked in ``y`` likely, by gradient ascent on the chain's likelihood.

    ``x`` holds each token's row in ``codes``, its features; ``sizes`` the lengths of the chains.
    """
    model = ToxicityModel(np.zeros((1 << FEATURE_BITS) + 1), np.ones((2, 2)), 1.0, 3.0)
    spelling, change = model.spelling, np.zeros((2, 2))
    spelling[-1] = -4.0
    slope, slope_change = np.full(len(spelling), 1e-3), np.full((2, 2), 1e-3)
    inner = np.ones(len(y), bool)
    inner[np.cumsum(sizes)[:-1]] = False
    inner[:1] = False
    follows = np.flatnonzero(inner)
    for _ in range(STEPS if len(y) and y.any() else 0):
        p = marginals(model.odds(codes)[x], sizes, np.exp(change))
        error = np.bincount(x, y - p, len(codes))
        grad = np.bincount(codes.ravel(), np.repeat(error, codes.shape[1]), len(spelling))
        grad[0], grad[-1] = 0, error.sum()
        grad -= 1e-2 * spelling
        slope += grad ** 2
        spelling += 0.5 * grad / np.sqrt(slope)
        a, b = follows - 1, follows
        both = np.array([[((1 - y[a]) * (1 - y[b]) - (1 - p[a]) * (1 - p[b])).sum(),
                          ((1 - y[a]) * y[b] - (1 - p[a]) * p[b]).sum()],
                         [(y[a] * (1 - y[b]) - p[a] * (1 - p[b])).sum(), (y[a] * y[b] - p[a] * p[b]).sum()]])
        slope_change += both ** 2
        change += 0.1 * both / np.sqrt(slope_change)
    model.moves = np.exp(change)
    return model


def fit(texts: list[str | None] | pa.Array | pa.ChunkedArray, labels: np.ndarray) -> ToxicityModel:
    """Fit the chain to documents labelled toxic (1) or clean (0).

    Without toxic documents, or without clean ones, every text scores below 0.5.
    """
    if isinstance(texts, list):
        texts = pa.array(texts, pa.string())
    chosen = _chosen(texts)
    labels = np.asarray(labels, np.int64)[chosen]
    sample = tokenised(texts[int(k)].as_py() for k in chosen)
    del texts
    docs, codes = sample.documents(), _codes(sample.hashes)
    marks, toxic_words = _markers(docs, labels, sample.hashes), np.zeros(len(codes), bool)
    for doc, label in zip(docs, labels.tolist(), strict=True):
        if label:
            toxic_words[doc] = marks[doc]
    # clean windows whose words begin like toxic ones teach the most, so all of those take part
    alike = np.isin(sample.begins, sample.begins[toxic_words])
    chains, states, clean = [], [], 0
    for k, (doc, label) in enumerate(zip(docs, labels.tolist(), strict=True)):
        if k % 3 == 0 and len(docs) > 1000:
            continue  # kept for placing the threshold
        for at in range(0, len(doc), WINDOW):
            window = doc[at:at + WINDOW]
            close = alike[window].any()
            clean += not close
            if close or clean <= CLEAN_WINDOWS:
                chains.append(window)
                states.append(marks[window] if label else np.zeros(len(window), bool))
    x, sizes = np.concatenate([*chains, np.zeros(0, np.int32)]), np.array([len(c) for c in chains], np.int64)
    y = np.concatenate([*states, np.zeros(0, bool)]).astype(float)
    model = train_chain(codes, x, y, sizes)
    if y.any():
        if len(docs) > 1000:
            docs, labels = docs[::3], labels[::3]
        sizes = np.array([len(d) for d in docs], np.int64)
        level = _levels(marginals(model.odds(codes)[np.concatenate(docs)], sizes, model.moves), sizes)
        cuts = np.quantile(level, np.linspace(0, 1, 400))
        cuts = (cuts[1:] + cuts[:-1]) / 2
        wrong = [np.mean((level >= c) != (labels == 1)) for c in cuts]
        best = cuts[np.flatnonzero(wrong == np.min(wrong))]
        model.centre = float(np.median(best))
    return model


def _document_marginals(model: ToxicityModel, words: list[list[str]],
                        known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    flat = [w for doc in words for w in doc]
    found = list(map(known.get, flat))
    if None in found:
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list({w for w in flat if w not in known})
        odds = model.odds(_codes(np.array([_hashes(w) for w in new], np.uint32)))
        known.update(zip(new, odds.tolist(), strict=True))
        found = list(map(known.__getitem__, flat))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return marginals(np.array(found, float), sizes, model.moves), sizes


def _levels(p: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log of the expected number of toxic tokens that stand out, for each document."""
    total = np.append(0, np.cumsum(np.where(p > 0.05, p, 0)))
    ends = np.cumsum(sizes)
    return np.log(total[ends] - total[ends - sizes] + 1e-3)


def _spans(text: str, p: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of toxic tokens."""
    spans: list[dict[str, int]] = []
    before = False
    for word, toxic in zip(re.finditer(r"\S+", text), (p >= 0.5).tolist(), strict=False):
        if toxic and before:
            spans[-1]["end"] = word.end()
        elif toxic:
            spans.append({"start": word.start(), "end": word.end()})
        before = toxic
    return spans


_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _score(model: ToxicityModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                texts = piece.column(1).to_pylist()
                p, sizes = _document_marginals(model, [tokens_of(t) for t in texts], known)
                score = 1 / (1 + np.exp(-model.scale * (_levels(p, sizes) - model.centre)))
                ends = np.cumsum(sizes)
                toxic = np.append(0, np.cumsum(p >= 0.5))
                spans = [_spans(t, p[e - n:e]) if toxic[e] > toxic[e - n] else []
                         for t, e, n in zip(texts, ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.record_batch([piece.column(0), pa.array(score), pa.array(spans, _SPAN)],
                                      ["doc_id", "score", "spans"])
    return run


def _fit_task(sample: pa.Table) -> pa.Table:
    """The weights fitted to a whole sample (place, text, label), as one row."""
    sample = sample.sort_by("place")
    model = fit(sample["text"], sample["label"].to_numpy())
    return pa.table({"spelling": [model.spelling], "moves": [model.moves.ravel()],
                     "scale": [model.scale], "centre": [model.centre]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit the model on at most ``fit_rows`` toxic and ``fit_rows`` clean labelled documents.

    One task fits this bounded sample; only the weights come to the driver.
    """
    chosen = F.broadcast(training_rows(labels, "toxic", fit_rows))
    # the fit depends on the order of its documents, which a shuffle would change from run to run
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        F.monotonically_increasing_id().alias("place"), "text", F.col("label").cast("long"))
    fitted = sample.groupBy().applyInArrow(
        _fit_task, "spelling array<double>, moves array<double>, scale double, centre double").toArrow()
    if not fitted.num_rows:
        return fit([], np.zeros(0, np.int64))
    spelling, moves = (fitted[name].combine_chunks().flatten().to_numpy() for name in ("spelling", "moves"))
    return ToxicityModel(spelling, moves.reshape(2, 2), fitted["scale"][0].as_py(), fitted["centre"][0].as_py())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): score from 0 to 1 and the offsets of toxic spans.

    Null and empty texts have no toxic token and score low. Every row gives one row, repeated ones
    and those without a doc_id too; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score(shared.value)(batches)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: int, end: int>>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every landed document, learned from the labels outside the hold-out."""
    start(spark, "toxicity")
    docs = load(spark, root, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, load(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
