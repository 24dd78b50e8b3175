"""Token files: exact round trip, against the tokenizer library on whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, pre_tokenizers

from moodtick.llm import token_output
from moodtick.session import run_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    """Invented texts with white space of every kind, signs and several scripts."""
    rng = random.Random(4)
    parts = ["the", "The", "it's", " ", "  ", "\n", "\n\n", "\t", " ", " ", "été", "漢字", "42", "!!", "'ll", "x_y", "🙂", "\x1c", "\0"]
    texts = [None, "", " ", "  ", "   ", "a   b", " a", "a ", "\n a", "!", "word " * 9000]
    return texts + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)] + [
        " ".join(rng.choices(parts[:2] + parts[10:], k=60)) for _ in range(200)]


def whole_text_ids(texts):
    library = Tokenizer.from_file(PATH)
    return [library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_files_give_back_every_id(spark, monkeypatch):
    monkeypatch.setattr(token_output, "SHARD_IDS", 5000)
    texts = made_up_texts()
    rows = [(i * 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string")
    shards = token_output.write_token_files(docs.repartition(3), PATH, run_folder(spark, "test"))
    got = sorted(map(tuple, token_output.read_token_files(shards).collect()))
    start, expected = 0, []
    for (doc_id, _), ids in zip(rows, whole_text_ids(texts), strict=True):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_one_document_decodes_alone(spark):
    texts = ["one two three " * 50, "two three four " * 60, "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    shards = token_output.write_token_files(docs, PATH, run_folder(spark, "test"))
    ids = {}
    for row in shards.collect():
        keys = np.frombuffer(row["doc_ids"][:8 * (len(row["doc_ids"]) // 9)], np.int64)
        for k, key in enumerate(keys.tolist()):
            ids[key] = token_output.decode(row.asDict(), k, k + 1).tolist()
    assert ids == dict(enumerate(whole_text_ids(texts)))
    (row,), flat = shards.collect(), sum(whole_text_ids(texts), [])
    for start, stop in ((0, len(flat)), (3, 4), (77, 200), (len(flat) - 1, len(flat)), (5, 5)):
        assert token_output.decode_ids(row.asDict(), start, stop).tolist() == flat[start:stop]
    assert sum(len(r["symbols"]) for r in shards.collect()) < sum(map(len, ids.values()))


def test_empty_table_null_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = run_folder(spark, "test")
    assert token_output.read_token_files(token_output.write_token_files(empty, PATH, folder)).count() == 0
    rows = [(None, "a"), (3, "b b"), (3, None), (3, "b b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = token_output.read_token_files(token_output.write_token_files(docs, PATH, folder, "more"))
    assert [(r.doc_id, r.start) for r in sorted(out.collect(), key=lambda r: r.start)] == [
        (None, 0), (3, 2), (3, 3), (3, 6)]


def encoded(encoder, texts):
    """Ids of each text, its end id included."""
    out = []
    for ids, sizes in encoder.encode(pa.array(texts, pa.string())):
        out += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    return out


def test_pieces_give_the_ids_of_whole_texts():
    # invented texts: contractions, rare white space, combining and new characters, and the tokenizer's own mark
    rng = random.Random(7)
    parts = ["a", "It", "'s", "'", "'ve", "l'été", "e\u0301", "\u00a0", "\u3000", "\u0085", " ", " ", "\n", "\r\n", "\t", "7", "½", "٣",
             ".", "!?", "€", "漢", "\u1c80", "\u0378", "𝒳", "\x0b", "\x1f", "\x7f", "Ġ", "Ċ", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(parts[:-2] if k % 9 else parts, k=rng.randint(1, 12))) for k in range(20000)] + [None, ""]
    encoder = token_output.PieceEncoder(PATH)
    assert encoded(encoder, texts) == whole_text_ids(texts)
    assert encoded(encoder, [None, ""]) == [[0], [0]] and encoded(encoder, []) == []


def test_a_word_is_encoded_once_whatever_signs_surround_it(monkeypatch):
    asked, ask = [], token_output._ask
    monkeypatch.setattr(token_output, "_ask", lambda library, texts: asked.extend(texts) or ask(library, texts))
    texts = [f"see word{a} word{b}\nword{c}(word)" for a in ".,;:!?" for b in "-/%&*+" for c in "=@#$~^"]
    assert encoded(token_output.PieceEncoder(PATH), texts) == whole_text_ids(texts)
    assert "".join(asked).count("word") == 2  # with a space before it, and without


def test_other_patterns_are_cut_only_between_words(tmp_path):
    library = Tokenizer.from_file(PATH)
    library.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s+(?!\S)|\s+"), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    library.save(str(tmp_path / "other.json"))
    texts = [t or "" for t in made_up_texts()]
    expected = [library.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    assert encoded(token_output.PieceEncoder(str(tmp_path / "other.json")), texts) == expected
