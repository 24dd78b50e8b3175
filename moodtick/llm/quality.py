"""Document quality learned from preference pairs (Bradley-Terry).

Each preference says that one document is better than another. The chance of that is the logistic
function of the difference of their scores, and a score is a sum over steps of simple text
measures. A quantile of the scores then parts good documents from bad ones. Every labelled document
outside the hold-out takes part in the steps, the preferences and the quantile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.labelled import held_out, labelled_rows
from moodtick.llm.shingles import text_slices, word_hashes
from moodtick.llm.work import start, written
from moodtick.tables import load

# Documents are compared within blocks of about this many, each with PARTNERS of the other class.
BLOCK_ROWS = 20_000
PARTNERS = 8
BINS = 16
# Most looks at all preferences while fitting; it ends earlier once they gain nothing.
LOOKS = 20
#: Score at which a document counts as good.
CUT = 0.3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"|", b"\n", b"#$%&*+<=>@\\^_`{}~/",
            b"'\"()-:;[]", bytes(range(128, 256))]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _k, _chars in enumerate(_CLASSES):
    _CLASS[list(_chars)] = _k
MEASURES = len(_CLASSES) + 5


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text: shares of kinds of characters, and use of words."""
    out = []
    for data, offsets in text_slices(texts):
        kinds, rows = _CLASS[data], np.zeros((len(offsets) - 1, MEASURES))
        size = np.maximum(np.diff(offsets), 1)
        for k in range(len(_CLASSES)):
            total = np.append(0, np.cumsum(kinds == k))
            rows[:, k] = np.diff(total[offsets]) / size
        words, first = word_hashes(data, offsets)
        again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            if b > a:
                seen = np.sort(words[a:b])
                heads = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
                most = np.diff(np.append(heads, b - a)).max()
                rows[i, -5:] = (len(heads) / (b - a), most / (b - a), (again[b] - again[a]) / (b - a),
                                size[i] / (b - a), np.log1p(b - a))
        out.append(rows)
    return np.concatenate(out) if out else np.zeros((0, MEASURES))


@dataclass
class QualityModel:
    """Steps of each measure, the worth of each step, and the raw score that parts the classes."""

    steps: np.ndarray
    worth: np.ndarray
    cut: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return sum(np.append(0, np.cumsum(w))[np.searchsorted(s, rows[:, k])]
                   for k, (s, w) in enumerate(zip(self.steps, self.worth, strict=True))) + np.zeros(len(rows))

    def score(self, rows: np.ndarray) -> np.ndarray:
        shift = np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) - self.cut + shift, -30, 30)))


def _rounded(values: np.ndarray) -> np.ndarray:
    """Values cut to about three digits, so that few different ones are left to count."""
    return (values.astype(np.float32).view(np.uint32) & np.uint32(0xFFFFE000)).view(np.float32).astype(float)


def _steps(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Quantiles of a measure from its different values and how many documents have each."""
    order = np.argsort(values)
    total = np.cumsum(counts[order])
    at = np.searchsorted(total, np.linspace(0, 1, BINS + 1)[:-1] * total[-1], "right")
    return values[order][np.minimum(at, len(order) - 1)]


def _levels(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many steps of each measure lie below a document's value."""
    return np.stack([np.searchsorted(s, rows[:, k]) for k, s in enumerate(steps)], 1).astype(np.uint8)


def _slopes(good: np.ndarray, bad: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """Number, log chance, gradient and curvature of the preferences of a block, as one array.

    Every document of the larger class meets PARTNERS of the other, whose documents take turns.
    """
    size = MEASURES * BINS
    total, rng = np.zeros(2 + size + size * size), np.random.default_rng(7)
    above = [(levels[:, :, None] > np.arange(BINS)).reshape(-1, size).astype(np.float32) for levels in (good, bad)]
    pairs = max(len(good), len(bad))
    for _ in range(PARTNERS if len(good) and len(bad) else 0):
        better, worse = (np.resize(rng.permutation(len(a)), pairs) for a in above)
        apart = above[0][better] - above[1][worse]
        lead = apart @ flat.astype(np.float32)
        doubt = 1 / (1 + np.exp(np.clip(lead, -30, 30)))
        total[0] += pairs
        total[1] -= np.logaddexp(0, -lead.astype(float)).sum()
        total[2:2 + size] += doubt @ apart
        total[2 + size:] += (apart.T @ (apart * (doubt * (1 - doubt))[:, None])).ravel()
    return total


def _worth(slopes: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The worth of each step that makes the preferences likeliest, by Newton's method."""
    size = MEASURES * BINS
    flat, move, best = np.zeros(size), np.zeros(size), -np.inf
    for _ in range(LOOKS):
        total = slopes(flat + move)
        value = total[1] / total[0] - 5e-5 * np.sum((flat + move) ** 2)
        if value < best:
            move = move / 2
            continue
        flat, gain, best = flat + move, value - best, value
        if gain < 1e-5:
            break
        curve = total[2 + size:].reshape(size, size) / total[0] + 1e-4 * np.eye(size)
        move = np.linalg.solve(curve, total[2:2 + size] / total[0] - 1e-4 * flat)
    return flat.reshape(MEASURES, BINS)


def _cut(raw: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The raw score that leaves as many documents below it as are bad, moved to where it errs least.

    ``good`` and ``bad`` count the documents with each of the different scores ``raw``.
    """
    order = np.argsort(raw)
    raw, good, bad = raw[order], good[order], bad[order]
    below, all_bad = np.cumsum(good + bad), bad.sum()
    error = np.cumsum(good - bad)
    near = np.flatnonzero((below >= 0.5 * all_bad) & (below <= 1.5 * all_bad) & (below < below[-1]))
    if not len(near):
        return 0.0
    best = near[error[near] == error[near].min()]
    at = int(best[len(best) // 2])
    return float(raw[at] + raw[at + 1]) / 2


def _one_class(steps: np.ndarray, good: bool) -> QualityModel:
    return QualityModel(steps, np.zeros((MEASURES, BINS)), -1.0 if good else 1.0)


def fit(rows: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the worth of each step to pairs of a good (1) and a bad (0) document, given their measures.

    With one class only, every document counts as that.
    """
    if not len(rows):
        return _one_class(np.zeros((MEASURES, BINS)), True)
    steps = np.stack([_steps(*np.unique(_rounded(column), return_counts=True)) for column in rows.T])
    if labels.min() == labels.max():
        return _one_class(steps, labels[0] == 1)
    levels = _levels(rows, steps)
    model = QualityModel(steps, _worth(lambda flat: _slopes(levels[labels == 1], levels[labels == 0], flat)), 0.0)
    raw, code = np.unique(np.round(model.raw(rows), 3), return_inverse=True)
    model.cut = _cut(raw, *(np.bincount(code[labels == k], minlength=len(raw)) for k in (1, 0)))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, folder: str) -> QualityModel:
    """Fit the model on all labelled documents outside the hold-out, as ``fit`` does.

    Their measures stay on the cluster, in tables below ``folder``. What is counted or added up over
    them reaches the driver: the different values of each measure, rounded, and sums over preferences.
    """
    rows = docs.select("doc_id", "text").mapInArrow(_measured, "doc_id long, measures array<double>")
    rows = written(rows.join(labelled_rows(labels, "quality"), "doc_id"), folder, "measures")
    seen = rows.mapInArrow(_values, "measure int, value double, n long").groupBy("measure", "value").agg(F.sum("n"))
    values = np.array(seen.toPandas(), float).reshape(-1, 3)
    if not len(values):
        return _one_class(np.zeros((MEASURES, BINS)), True)
    steps = np.stack([_steps(*values[values[:, 0] == k, 1:].T) for k in range(MEASURES)])
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) == 1:
        return _one_class(steps, 1 in sizes)

    # each block needs documents of both classes: where one is rare, its documents join several blocks
    blocks = 1 + sum(sizes.values()) // BLOCK_ROWS
    rare = min(sizes, key=sizes.get)
    copies = min(blocks, -(-100 * blocks // sizes[rare]))
    turns = F.sequence(F.lit(0), F.when(F.col("label") == rare, copies - 1).otherwise(0))
    dealt = rows.withColumn("turn", F.explode(turns)).withColumn(
        "block", F.pmod(F.xxhash64("doc_id") + F.col("turn"), F.lit(blocks)))
    packed = written(dealt.groupBy("block").applyInArrow(_packed(steps), "good binary, bad binary"), folder, "blocks")

    def slopes(flat: np.ndarray) -> np.ndarray:
        sums = packed.mapInArrow(_summed(flat), "total binary").toArrow()["total"].to_pylist()
        return np.sum([np.frombuffer(s) for s in sums], axis=0)
    model = QualityModel(steps, _worth(slopes), 0.0)
    raw = rows.mapInArrow(_raw(model), "raw double, good long, bad long").groupBy("raw").agg(F.sum("good"), F.sum("bad"))
    model.cut = _cut(*np.array(raw.toPandas(), float).T)
    return model


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), _lists(measures(batch.column(1)))], ["doc_id", "measures"])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * MEASURES, rows.ravel())


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(-1, MEASURES)


def _values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch have each value of each measure."""
    for batch in batches:
        for k, column in enumerate(_matrix(batch["measures"]).T):
            values, counts = np.unique(_rounded(column), return_counts=True)
            yield pa.record_batch([np.full(len(values), k, np.int32), values, counts], ["measure", "value", "n"])


def _packed(steps: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        levels, labels = _levels(_matrix(table["measures"]), steps), table["label"].to_numpy()
        levels, labels = levels[order := np.lexsort(levels.T)], labels[order]
        return pa.table({"good": [levels[labels == 1].tobytes()], "bad": [levels[labels == 0].tobytes()]})
    return run


def _summed(flat: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for row in batch.to_pylist():
                good, bad = (np.frombuffer(row[k], np.uint8).reshape(-1, MEASURES) for k in ("good", "bad"))
                total = total + _slopes(good, bad, flat)
        if np.ndim(total):
            yield pa.record_batch([pa.array([total.tobytes()])], ["total"])
    return run


def _raw(model: QualityModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch["label"].to_numpy() == 1
            raw, code = np.unique(np.round(model.raw(_matrix(batch["measures"])), 3), return_inverse=True)
            counts = [np.bincount(code[part], minlength=len(raw)) for part in (good, ~good)]
            yield pa.record_batch([raw, *counts], ["raw", "good", "bad"])
    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): a score from 0 to 1, at least 0.3 for good documents.

    Null and empty texts get the score of a text without characters or words. Every row gives one
    row, repeated ones and those without a doc_id too; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.score(measures(batch.column(1))))],
                                  ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every landed document, learned from the labels outside the hold-out."""
    folder = start(spark, "quality")
    docs = load(spark, root, "documents")
    scores = score_quality(docs, fit_quality(docs, load(spark, root, "labels"), folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))
