"""Token-id files compressed with a pair grammar, readable from any document.

The ids of all documents, in ascending doc_id order, are cut into shards. In each shard, frequent
pairs of neighbouring symbols are replaced by new symbols, again and again. A shard stores its
rules, the number of ids that each rule stands for, and where each document starts, so that a reader can
decode one document alone. Shards are rows of Parquet files, which any store can hold.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.llm.work import start, written
from moodtick.tables import load

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_ID = 0
SHARD_IDS = 1_000_000
# Rounds of replacing pairs, and rules of a round. They keep symbols within 16 bits for vocabularies up
# to 50,536 ids; going on until no pair is frequent would leave 7% fewer symbols, but wider ones. A pair of
# two equal symbols is never replaced.
ROUNDS = 6
RULES_PER_ROUND = 2_500
LEAST_COUNT = 16
# Bytes of text whose distinct pieces are encoded together, texts that are cut or put together at once, and
# pieces in one call of the library.
BLOCK_BYTES = 20_000_000
TEXTS = 100
CALL_PIECES = 1_000
SHARDS = ("part int, shard int, vocabulary int, doc_ids binary, doc_symbols binary, doc_tokens binary, "
          "rules binary, lengths binary, symbols binary, n_tokens long")
# Kinds of characters, as a byte-level tokenizer's pattern tells them apart. EDGE stands for the end of a text.
UNKNOWN, LETTER, NUMBER, SIGN, QUOTE, BREAK, SPACE, EDGE = range(8)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character; unknown where Unicode versions differ, and for rare white space."""
    groups = {"L": LETTER, "N": NUMBER, "P": SIGN, "S": SIGN, "M": SIGN}
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x10000):
        group = unicodedata.category(chr(code))[0]
        if group == unicodedata.ucd_3_2_0.category(chr(code))[0]:
            kinds[code] = groups.get(group, UNKNOWN)
    kinds[[ord(c) for c in "' \t\n\r"]] = QUOTE, SPACE, BREAK, BREAK, BREAK
    return kinds


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kind of each character of UTF-8 text, and the place of its first byte."""
    return (_kinds()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)],
            np.flatnonzero((data & 0xC0) != 0x80))


def _cut_here(before: int, kind: int, after: int, spaces_only: bool) -> bool:
    """Whether a tokenizer always splits before a character of this kind, between these neighbours.

    White space splits off what stands before it, and its last character goes to the next word if it is a
    space. A quote may begin a contraction, so it stays with the letters that follow.
    """
    words = (LETTER, NUMBER, SIGN, QUOTE)
    if before == EDGE:
        return True
    if spaces_only:
        return kind == SPACE and before in words and after in words
    if kind in (BREAK, SPACE):
        return before in words or after in words
    if kind not in words or before not in (*words, BREAK):
        return False
    signs = (SIGN, QUOTE)
    return not (kind == before or kind in signs and before in signs or before == QUOTE and kind == LETTER)


def _byte_letters() -> np.ndarray:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = np.zeros(256, bool)
    shown[33:127] = shown[161:173] = shown[174:] = True
    letters = np.arange(256, dtype="<u2")
    letters[~shown] = 256 + np.arange(256 - shown.sum())
    return letters


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file, asking the library once for each distinct piece of a block.

    Texts are cut only where the tokenizer splits them too, so that the ids of the pieces can be joined.
    With the usual byte-level pattern that is nearly everywhere, and most pieces go to the library's model
    as they are. Any other tokenizer must at least split before a single space between two words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.size = self.library.get_vocab_size()
        self.added = "|".join(re.escape(t.content) for t in self.library.get_added_tokens_decoder().values())
        self.letters = _byte_letters()
        vocabulary, model, split = self.library.get_vocab(), self.library.model, self.library.pre_tokenizer
        self.usual = (
            isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
            and self.library.normalizer is None and isinstance(model, models.BPE)
            and not model.continuing_subword_prefix and not model.end_of_word_suffix
            and all(chr(c) in vocabulary for c in self.letters))
        self.cuts = np.array([_cut_here(k >> 6, k >> 3 & 7, k & 7, not self.usual) for k in range(512)])
        # the model alone, for pieces with line ends between them, and the number of bytes of each id
        self.model = Tokenizer(model)
        self.model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))

    def _pieces(self, data: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Where the pieces of some texts begin in ``data``; ``whole`` texts stay uncut."""
        full = bounds[1:] > bounds[:-1]
        if not full.any():
            return bounds[:0]
        kinds, firsts = _characters(data[bounds[0]:bounds[-1]])
        edges = np.searchsorted(firsts, bounds - bounds[0])
        for k in np.flatnonzero(whole):
            kinds[edges[k]:edges[k + 1]] = UNKNOWN
        before, after, edges = np.roll(kinds, 1), np.roll(kinds, -1), edges[:-1][full]
        before[edges] = after[edges - 1] = EDGE
        return bounds[0] + firsts[self.cuts[before.astype(np.uint16) << 6 | kinds << 3 | after]]

    def _hold_added(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold an added token, which the library looks for before it splits a text."""
        if not self.added:
            return np.zeros(len(texts), bool)
        return pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False)

    def _encode_pieces(self, pieces: pa.LargeBinaryArray, added: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of some distinct pieces, where those of each piece start, and their number.

        ``added`` tells whether any piece may hold an added token.
        """
        bounds, data = _buffers(pieces)
        plain = np.zeros(len(pieces), bool)
        if self.usual:
            # a piece without these is one word of the tokenizer's pattern
            kinds, firsts = _characters(data)
            other = (kinds == UNKNOWN) | (kinds == QUOTE) | (kinds == BREAK)
            plain = ~np.logical_or.reduceat(other, np.searchsorted(firsts, bounds[:-1]))
            if added:
                plain &= ~self._hold_added(pieces)
        bounds, data = _buffers(pieces.filter(pa.array(plain)))
        letters = np.insert(self.letters[data], bounds[1:-1], ord("\n")).tobytes().decode("utf-16-le")
        rest = [p.decode() for p in pieces.filter(pa.array(~plain)).to_pylist()]
        ids = [*_ask(self.model, [letters]), *_ask(self.library, rest)]
        lengths = np.zeros(len(pieces), np.int64)
        lengths[plain] = np.diff(np.searchsorted(np.cumsum(self.widths[ids[0]]), bounds[1:]) + 1, prepend=0)
        lengths[~plain] = [len(i) for i in ids[1:]]
        order = np.argsort(~plain, kind="stable")
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate(ids), starts, lengths

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the texts, each followed by the end id, and the number of ids of each, for some texts at a time."""
        texts = texts.fill_null("")
        whole = self._hold_added(texts)
        bounds, data = _buffers(texts.cast(pa.large_binary()))
        parts = [(bounds[k:k + TEXTS + 1], whole[k:k + TEXTS]) for k in range(0, len(texts), TEXTS)]
        begins = [self._pieces(data, *part) for part in parts]
        counts, begins = [len(b) for b in begins], np.concatenate([*begins, bounds[-1:]])
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins) - 1, [
            None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        # the end id is one more piece, after each text's last one
        found, known = [(np.array([END_ID], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64))], 1
        for at in range(0, len(pieces.dictionary), CALL_PIECES):
            ids, starts, lengths = self._encode_pieces(pieces.dictionary.slice(at, CALL_PIECES), whole.any())
            found.append((ids, starts + known, lengths))
            known += len(ids)
        ids, starts, lengths = map(np.concatenate, zip(*found, strict=True))
        codes, at = pieces.indices.to_numpy(), 0
        for (some, _), count in zip(parts, counts, strict=True):
            last = np.searchsorted(begins[at:at + count], some[1:])
            part = np.insert(codes[at:at + count] + 1, last, 0)
            sizes = lengths[part]
            yield gather(ids, starts[part], sizes), np.diff(np.cumsum(sizes)[last + np.arange(len(last))], prepend=0)
            at += count


@cache
def _encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a process; it keeps no texts."""
    return PieceEncoder(path)


def _ask(library: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(e.ids, np.uint32) for e in library.encode_batch_fast(texts, add_special_tokens=False)]


def _buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value begins and ends in the bytes of all, and these bytes."""
    bounds = np.frombuffer(values.buffers()[1] or bytes(8), np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return bounds - bounds[0], data[bounds[0]:bounds[-1]]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def compress(ids: np.ndarray, last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols; no pair crosses the end of a document.

    ``last`` holds the position of each document's last id, ``size`` the number of ids of the
    vocabulary. A round replaces many pairs at once; no symbol is the first of one of them and the
    second of another, so that occurrences never overlap. Returns symbols, rules (two symbols for
    each new one) and the position after each document's last symbol.
    """
    wide = size + ROUNDS * RULES_PER_ROUND > 1 << 16
    symbols, code = ids.astype(np.uint32), np.uint64 if wide else np.uint32
    shift = code(32 if wide else 16)
    rules, ends = np.zeros((0, 2), np.uint32), last + 1
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1].astype(code) << shift) | symbols[1:].astype(code)
        pairs[ends[:-1] - 1] = np.iinfo(code).max  # two equal symbols: never replaced
        ordered = np.sort(pairs)
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(heads, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")[:4 * RULES_PER_ROUND]]
        role = bytearray(size + len(rules))
        chosen = []
        for pair in ordered[heads[often]].tolist():
            a, b = pair >> int(shift), pair & ((1 << int(shift)) - 1)
            if a != b and role[a] != 2 and role[b] != 1:
                role[a], role[b] = 1, 2
                chosen.append(pair)
                if len(chosen) == RULES_PER_ROUND:
                    break
        if not chosen:
            break
        chosen = np.sort(np.array(chosen, code))
        roles = np.frombuffer(role, np.uint8)[symbols]
        at = np.flatnonzero((roles[:-1] == 1) & (roles[1:] == 2))
        found = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        real = chosen[found] == pairs[at]
        at, found = at[real], found[real]
        symbols[at] = size + len(rules) + found
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        ends = ends - np.searchsorted(at + 1, ends)
        symbols = symbols[keep]
        rules = np.concatenate([rules, np.stack(
            [chosen >> shift, chosen & code((1 << int(shift)) - 1)], 1).astype(np.uint32)])
    return symbols, rules, ends


def rule_lengths(rules: np.ndarray, size: int) -> np.ndarray:
    """Number of ids that each rule stands for."""
    lengths = [1] * size
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths[size:], np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, size: int) -> np.ndarray:
    """The ids that symbols stand for; rules are undone level by level, for these symbols alone."""
    symbols = symbols.astype(np.uint32)
    while (new := symbols >= size).any():
        at = np.arange(len(symbols)) + np.cumsum(new) - new
        pairs = rules[symbols[new] - size]
        symbols = np.repeat(symbols, 1 + new)
        symbols[at[new]], symbols[at[new] + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def _pack(symbols: np.ndarray, top: int) -> bytes:
    return symbols.astype(np.uint16 if top <= 1 << 16 else np.uint32).tobytes()


def _unpack(data: bytes, top: int) -> np.ndarray:
    return np.frombuffer(data, np.uint16 if top <= 1 << 16 else np.uint32)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BLOCK_BYTES of text."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            held.append(batch.slice(at, TEXTS))
            size += pc.sum(pc.binary_length(held[-1].column(1))).as_py() or 0
            if size >= BLOCK_BYTES:
                block, held, size = pa.concat_batches(held), [], 0
                yield block
    if held:
        yield pa.concat_batches(held)


def _write_shards(name: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shard(part: int, number: int, doc_ids: list, ids: np.ndarray, sizes: np.ndarray, vocabulary: int):
        symbols, rules, ends = compress(ids, np.cumsum(sizes) - 1, vocabulary)
        top = vocabulary + len(rules)
        known = np.array([i is not None for i in doc_ids])
        keys = np.array([i or 0 for i in doc_ids], np.int64)
        return pa.record_batch([pa.array([v], t) for v, t in (
            (part, pa.int32()), (number, pa.int32()), (vocabulary, pa.int32()),
            (keys.tobytes() + known.tobytes(), pa.binary()), (ends.astype(np.int64).tobytes(), pa.binary()),
            (sizes.astype(np.int64).tobytes(), pa.binary()), (rules.tobytes(), pa.binary()),
            (rule_lengths(rules, vocabulary).tobytes(), pa.binary()),
            (_pack(symbols, top), pa.binary()), (len(ids), pa.int64()))],
            [c.split()[0] for c in SHARDS.split(", ")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        docs, ids, sizes, held = [], [], [], 0
        for block in _blocks(batches):
            at = 0
            for found, lengths in encoder.encode(block.column(1)):
                docs += block.column(0).slice(at, len(lengths)).to_pylist()
                ids.append(found)
                sizes.append(lengths)
                held, at = held + len(found), at + len(lengths)
                if held >= SHARD_IDS:
                    yield shard(part, number, docs, np.concatenate(ids), np.concatenate(sizes), encoder.size)
                    docs, ids, sizes, held, number = [], [], [], 0, number + 1
        if docs:
            yield shard(part, number, docs, np.concatenate(ids), np.concatenate(sizes), encoder.size)
    return run


def _read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            sizes = np.frombuffer(row["doc_tokens"], np.int64)
            keys = np.frombuffer(row["doc_ids"][:8 * len(sizes)], np.int64)
            known = np.frombuffer(row["doc_ids"][8 * len(sizes):], bool)
            starts = np.cumsum(sizes) - sizes + row["base"]
            for first in range(0, len(sizes), 200):  # a few documents at a time, not the whole shard
                some = slice(first, first + 200)
                ids = decode(row, first, min(first + 200, len(sizes))).astype("<u4", copy=False)
                ends = np.cumsum(sizes[some])
                checks = [zlib.crc32(ids[e - n:e].data) for e, n in zip(ends.tolist(), sizes[some].tolist(), strict=True)]
                yield pa.record_batch([
                    pa.array(keys[some], mask=~known[some]), pa.array(starts[some]), pa.array(sizes[some]),
                    pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def decode(shard: dict, first: int, last: int) -> np.ndarray:
    """Ids of the documents at places ``first`` to ``last`` (without it) of one shard row."""
    rules = np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2)
    ends = np.append(0, np.frombuffer(shard["doc_symbols"], np.int64))
    symbols = _unpack(shard["symbols"], shard["vocabulary"] + len(rules))[ends[first]:ends[last]]
    return expand(symbols, rules, shard["vocabulary"])


def decode_ids(shard: dict, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` (without it) of one shard row.

    The stored lengths tell which symbols hold them; only those are expanded.
    """
    rules, size = np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), shard["vocabulary"]
    symbols = _unpack(shard["symbols"], size + len(rules))
    lengths = np.append(np.ones(size, np.uint32), np.frombuffer(shard["lengths"], np.uint32))
    begins = np.append(0, np.cumsum(lengths[symbols], dtype=np.int64))
    first, last = np.searchsorted(begins, start, "right") - 1, np.searchsorted(begins, stop, "left")
    return expand(symbols[first:last], rules, size)[start - begins[first]:stop - begins[first]]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, name: str = "tokens") -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write the shards.

    ``tokenizer`` is the path of a ``tokenizers`` file on the driver, which Spark copies to the
    executors. Null and empty texts have only the end id. Rows without a doc_id come first; rows
    that share one are ordered by text. Returns the shards as read back from ``folder``/``name``.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(_write_shards(os.path.basename(tokenizer)), SHARDS), folder, name)


def read_token_files(shards: DataFrame) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Everything comes from the decoded shards. The running total orders shards only, of which there
    is one for about a million ids.
    """
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("base"))
    return (shards.join(bases, ["part", "shard"])
            .mapInArrow(_read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all landed documents as token files and describe them from those files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = start(spark, "token-output")
    return read_token_files(write_token_files(load(spark, root, "documents"), tokenizer, folder))
