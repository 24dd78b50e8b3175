"""Exact Jaccard join of texts on word shingles, pruned by a token-group matrix.

Similar texts are put into groups, and the matrix records which groups hold a shingle. A text can
only be linked with a member of another group if that group's shingles cover enough of its own, so
only groups that pass this bound are opened and compared text by text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.components import connected_components
from moodtick.llm.shingles import mix, shingle_sets
from moodtick.llm.work import start, written
from moodtick.tables import load

# Links need 100 * shared >= 75 * union; the bounds below are derived from this ratio.
SIMILARITY = 75
SHINGLE_WORDS = 5
GROUP_KEYS = 10
# Half the tokens of one block: a task holds a block in memory, at about 50 bytes a token.
BLOCK_TOKENS = 2_000_000
_SEEDS = mix(np.arange(101, 101 + GROUP_KEYS, dtype=np.uint64))


def _signature(tokens: np.ndarray) -> int:
    """A 64-bit key of a whole shingle set: texts with equal sets form one class."""
    parts = np.array([len(tokens), np.sum(mix(tokens)), np.bitwise_xor.reduce(tokens)], np.uint64)
    return int(np.bitwise_xor.reduce(mix(parts + _SEEDS[:3])).astype(np.int64))


def _head(n: int) -> int:
    """How many of a set's smallest tokens to look at.

    A linked text misses at most n // 4 of them, so at least ceil(n / 4) of the head are shared.
    """
    return n // 4 + -(-n // 4)


def _needed(n: Column | str) -> Column:
    """Shared head tokens that any link of a set of size n implies, for partners of any size."""
    return F.greatest(F.lit(1), F.ceil(F.ceil(F.col(n) * 0.75) / 4))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _signature(s) if len(s) else None) for s in shingle_sets(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array([s[0] for s in sets], pa.int64()),
                               pa.array([s[1] for s in sets], pa.int64())],
                              ["doc_id", "n_shingles", "class_id"])


def _post(blocks: int):
    """Pack the head tokens of each batch into one row for each block of the token space.

    A token that several classes of the batch hold is a hit for each of them at once, and only
    two of its classes go on, so that a token in a third of all texts stays small in its block.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches, task):
            heads = {}
            for s in shingle_sets(batch.column(0)):
                if len(s) and (key := _signature(s)) not in heads:
                    heads[key] = s[:_head(len(s))]
            if not heads:
                continue
            tokens = np.concatenate(list(heads.values()))
            classes = np.fromiter(heads, np.int64, len(heads))
            owner = np.repeat(np.arange(len(classes), dtype=np.int32), [len(s) for s in heads.values()])
            order = np.argsort(tokens)
            tokens, owner = tokens[order], owner[order]
            first = np.append(True, tokens[1:] != tokens[:-1])
            alone = first & np.append(first[1:], True)
            hits = np.bincount(owner[~alone], minlength=len(classes))
            second = np.append(False, first[:-1]) & ~first
            keep = np.flatnonzero(first | second)
            block = (tokens[keep] % np.uint64(blocks)).astype(np.int32)
            keep = keep[np.argsort(block, kind="stable")]
            cuts = np.append(0, np.cumsum(np.bincount(block, minlength=blocks)))
            short = (tokens[keep] >> np.uint64(24)).astype(np.uint32)
            counted = alone[keep]
            rows = [(int(tokens[0] % np.uint64(blocks)), classes.tobytes(), None, None, hits.astype(np.int32).tobytes())]
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[k], cuts[k + 1])
                used, code = np.unique(owner[keep[part]], return_inverse=True)
                rows.append((k, classes[used].tobytes(), short[part].tobytes(),
                             code.astype(np.int32).tobytes(), counted[part].tobytes()))
            columns = zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 4), strict=True)
            yield pa.record_batch([np.full(len(rows), number), *[pa.array(c, t) for c, t in columns]],
                                  ["batch", "block", "classes", "tokens", "owners", "counts"])
    return run


def _match(table: pa.Table) -> pa.Table:
    """Answer each batch with the hits that its classes have in one block: one row for each row."""
    rows = table.to_pylist()
    answers = [(row["batch"], row["classes"], row["counts"]) for row in rows if row["tokens"] is None]
    rows = [row for row in rows if row["tokens"] is not None]
    if rows:
        classes = [np.frombuffer(row["classes"], np.int64) for row in rows]
        owners = [np.frombuffer(row["owners"], np.int32) for row in rows]
        token = np.concatenate([np.frombuffer(row["tokens"], np.uint32) for row in rows])
        key = np.concatenate([c[o] for c, o in zip(classes, owners, strict=True)])
        order = np.argsort(token, kind="stable")
        token, key = token[order], key[order]
        heads = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        shared = np.minimum.reduceat(key, heads) != np.maximum.reduceat(key, heads)
        hit = np.empty(len(token), bool)
        hit[order] = np.repeat(shared, np.diff(np.append(heads, len(token))))
        ends = np.cumsum([len(o) for o in owners])
        for row, held, owner, part in zip(rows, classes, owners, np.split(hit, ends[:-1]), strict=True):
            hits = np.bincount(owner[part & np.frombuffer(row["counts"], bool)], minlength=len(held)).astype(np.int32)
            answers.append((row["batch"], held[hits > 0].tobytes(), hits[hits > 0].tobytes()))
    columns = zip(zip(*answers, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)
    return pa.table([pa.array(c, t) for c, t in columns], ["batch", "classes", "hits"])


def _total(table: pa.Table) -> pa.Table:
    """Add up the hits of each class of a batch over all blocks."""
    found, counts = (np.frombuffer(b"".join(table[name].to_pylist()), kind)
                     for name, kind in (("classes", np.int64), ("hits", np.int32)))
    classes, code = np.unique(found, return_inverse=True)
    hits = np.bincount(code, counts, len(classes)).astype(np.int64)
    return pa.table({"class_id": classes[hits > 0], "hits": hits[hits > 0]})


def _open_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole shingle sets of the texts that may have links, with the keys that group them."""
    for batch in batches:
        wanted, rows = batch.column(1).to_pylist(), []
        for s, key in zip(shingle_sets(batch.column(0)), wanted, strict=True):
            if len(s) and _signature(s) == key:
                # two minima at a time: one alone is often that of a passage which many texts share
                lows = np.array([mix(s ^ seed).min() for seed in _SEEDS])
                rows.append((key, len(s), s.view(np.int64), mix(lows ^ mix(np.roll(lows, 1))).view(np.int64)))
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True),
                (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True)],
                ["class_id", "n", "tokens", "keys"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose whole shingle sets reach the similarity."""
    left = sets.select(F.col("class_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("t_a"))
    right = sets.select(F.col("class_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("t_b"))
    shared = F.size(F.array_intersect("t_a", "t_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(f"100 * least(n_a, n_b) >= {SIMILARITY} * greatest(n_a, n_b)")
            .where(100 * shared >= SIMILARITY * (F.col("n_a") + F.col("n_b") - shared))
            .select("a", "b"))


def _group_links(sets: DataFrame, folder: str) -> DataFrame:
    """Links between each text and one class, the centre, that shares one of its grouping keys.

    A centre is the text whose keys most others share: in a family of near copies, that is one close
    to what all were made from, so that most of the family links with it. Texts that this leaves
    alone then meet another centre for each key.
    """
    keys = sets.select("class_id", F.posexplode("keys").alias("slot", "key"))
    sizes = keys.groupBy("slot", "key").agg(F.count("*").alias("size")).where("size > 1")
    keys = written(keys.join(sizes, ["slot", "key"]), folder, "keys")
    typical = keys.groupBy("class_id").agg((-F.sum("size")).alias("rank"))
    keys = written(keys.join(typical, "class_id"), folder, "ranked-keys")

    def linked(order: Column, asked: DataFrame) -> DataFrame:
        centres = keys.groupBy("slot", "key").agg(F.min_by("class_id", order).alias("b"))
        pairs = asked.join(centres, ["slot", "key"]).selectExpr("class_id a", "b")
        return _verified(pairs.where("a <> b").distinct(), sets)
    first = written(linked(F.struct("rank", "class_id"), keys), folder, "first-links")
    met = first.select(F.col("a").alias("class_id")).union(first.select("b")).distinct()
    return first.union(linked(F.xxhash64("slot", "class_id"), keys.join(met, "class_id", "left_anti")))


def _outer_links(sets: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """Links between texts of different groups, found through the token-group matrix."""
    sets = (sets.join(groups, sets.class_id == groups.node, "left")
            .withColumn("group", F.coalesce("root", "class_id")).drop("node", "root", "keys"))
    heads = sets.select("class_id", "n", "group", F.explode(
        F.expr("slice(tokens, 1, cast(n div 4 + ceil(n / 4) as int))")).alias("token"))
    bridges = (heads.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low <> high").select("token"))
    cover = heads.join(bridges, "token").groupBy("class_id", "n").agg(F.count("*").alias("hits"))
    near = cover.where(F.col("hits") >= _needed("n")).select("class_id")
    near = written(sets.join(near, "class_id"), folder, "near")

    cells = near.select("class_id", "n", "group", F.explode("tokens").alias("token"))
    matrix = cells.select("token", F.col("group").alias("other")).distinct()
    spread = matrix.groupBy("token").agg(F.count("*").alias("spread")).where("spread > 1")
    cells = written(cells.join(spread, "token"), folder, "cells")
    # A link shares 3/7 of both sizes' sum or more: at least 6/7 of the smaller set and 3/4 of the
    # larger one. Of the tokens that other groups hold, leaving out all but one of that number
    # keeps a shared one; with the rarest first, few texts meet by chance.
    shared = cells.groupBy("class_id", "n", "group").agg(
        F.array_sort(F.collect_list(F.struct("spread", "token"))).alias("rare")).where("size(rare) >= ceil(3 * n / 4)")
    members = near.groupBy("group").agg(F.count("*").alias("members"))
    asking = written(shared.join(members, "group").select(
        "class_id", "n", "group", "members", F.size("rare").alias("held"),
        F.posexplode(F.expr("slice(rare, 1, cast(size(rare) - ceil(3 * n / 4) + 1 as int)).token")).alias("at", "token"))
        .withColumn("smaller", F.expr("at <= held - ceil(6 * n / 7)")).drop("at", "held"), folder, "asking")
    held = asking.groupBy("token", F.col("group").alias("other"), F.col("members").alias("others")).agg(
        F.max("n").alias("top"), F.min(F.when(F.col("smaller"), F.col("n"))).alias("low"))
    # texts of the smaller group ask the larger one, whose texts are one row for each token
    opened = (asking.join(held, "token")
              .where("members < others OR (members = others AND `group` < other)")
              .where("(smaller AND n <= top) OR n >= low").select("class_id", "n", "other", "others").distinct())
    opened = written(opened, folder, "opened")
    alone = opened.where("others = 1").join(
        near.select(F.col("class_id").alias("b"), F.col("group").alias("other")), "other").selectExpr("class_id a", "b")
    large = opened.where("others > 1")
    return _verified(alone, near).union(_large_group_links(large, cells, near, folder))


def _large_group_links(opened: DataFrame, cells: DataFrame, near: DataFrame, folder: str) -> DataFrame:
    """Links between texts and the groups of several texts opened for them (class_id, n, other, others).

    A text linked with the group's centre, whose tokens most members share, needs no other member.
    For the rest, the tokens that the group's union holds bound what any member can share, so a
    linked member holds one of the rarest of them.
    """
    union = cells.groupBy("token", F.col("group").alias("other")).agg(F.count("*").alias("holders"))
    covered = (opened.join(cells.select("class_id", "token"), "class_id").join(union, ["token", "other"])
               .groupBy("class_id", "n", "other").agg(F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("met")))
    covered = written(covered.where("size(met) >= ceil(3 * n / 4)"), folder, "covered")

    sizes = opened.select("other", "others").distinct()
    inside = cells.select(F.col("class_id").alias("b"), F.col("n").alias("m"), F.col("group").alias("other"), "token")
    centres = (inside.join(union, ["token", "other"]).groupBy("other", "b")
               .agg(F.sum("holders").alias("holders"), F.count("*").alias("tokens")).join(sizes, "other")
               .groupBy("other").agg(F.max_by("b", F.expr("struct(2 * holders - others * tokens, b)")).alias("b")))
    central = covered.join(centres, "other").select("class_id", "b", "other")
    first = written(_verified(central.selectExpr("class_id a", "b"), near), folder, "central-links")
    done = central.join(first, (central.class_id == first.a) & (central.b == first.b)).select("class_id", "other")

    rare = covered.join(done, ["class_id", "other"], "left_anti").select(
        "class_id", "n", "other", F.size("met").alias("most"),
        F.posexplode(F.expr("slice(met, 1, cast(size(met) - ceil(3 * n / 4) + 1 as int)).token")).alias("at", "token"))
    pairs = (rare.join(inside, ["other", "token"]).where("7 * (most - at) >= 3 * (n + m)")
             .where(f"100 * least(n, m) >= {SIMILARITY} * greatest(n, m)").selectExpr("class_id a", "b").distinct())
    return first.union(_verified(pairs, near))


def jaccard_components(docs: DataFrame, folder: str) -> DataFrame:
    """Number of shingles and near-duplicate component of every row of ``docs`` (doc_id, text).

    Two texts are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or
    more; ``component_id`` is the smallest doc_id that links reach. The result is exact:

    1. Texts with equal sets form a class, which takes part once.
    2. A class stays in only if enough of its smallest shingle hashes occur in other classes, which
       any link implies. This runs on packed arrays, one block of the hash space at a time, and each
       batch of texts adds up the answers of all blocks.
    3. What is left is grouped around common minima of the hashes, with every link checked.
    4. The token-group matrix finds links across groups.

    Null and empty texts, and texts of white space, have no shingles and link with nothing. Shorter
    texts than five words have one shingle, the whole text. Repeated rows each get their row back.
    Rows whose doc_id is null take part but never name a component, unless it has no other id.
    Intermediate tables go to ``folder``.
    """
    docs = docs.select("doc_id", "text")
    rows = written(docs.mapInArrow(_describe, "doc_id long, n_shingles long, class_id long"), folder, "rows")
    classes = (rows.where("class_id is not null").groupBy("class_id")
               .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")))
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = 1 + total // (2 * BLOCK_TOKENS)
    hits = (docs.select("text").mapInArrow(
                _post(blocks), "batch long, block int, classes binary, tokens binary, owners binary, counts binary")
            .groupBy("block").applyInArrow(_match, "batch long, classes binary, hits binary")
            .groupBy("batch").applyInArrow(_total, "class_id long, hits long")
            .groupBy("class_id").agg(F.max("hits").alias("hits")))
    wanted = (classes.join(hits, "class_id").where(F.col("hits") >= _needed("n"))
              .select(F.col("doc_id").alias("id"), "class_id"))
    sets = (docs.join(wanted, docs.doc_id.eqNullSafe(wanted.id)).select("text", "class_id")
            .mapInArrow(_open_sets, "class_id long, n long, tokens array<long>, keys array<long>")
            .dropDuplicates(["class_id"]))
    sets = written(sets, folder, "sets")
    links = written(_group_links(sets, folder), folder, "group-links")
    groups = connected_components(links, folder, "groups")
    outer = written(_outer_links(sets, groups, folder), folder, "outer-links")
    if not outer.isEmpty():
        groups = connected_components(outer.union(groups.select("node", "root")), folder, "components")
    named = classes.join(groups, classes.class_id == groups.node, "left").withColumn(
        "root", F.coalesce("root", "class_id")).select("class_id", "root", "doc_id")
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "root").select("class_id", "component_id")
    return (rows.join(named, "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_component(docs: DataFrame, folder: str) -> DataFrame:
    """Drop near copies: of each component, the row with the smallest doc_id stays, once.

    Rows are told apart by doc_id and text together. One without a doc_id stays only where its
    component has no other, and rows that share a doc_id are judged by their own texts. Rows without
    words stay.
    """
    key = F.xxhash64("doc_id", "text")
    parts = written(jaccard_components(docs.select(key.alias("doc_id"), "text"), folder), folder, "parts")
    parts = parts.groupBy(F.col("doc_id").alias("row_key"), "n_shingles", "component_id").count()
    rows = written(docs.select(key.alias("row_key"), "doc_id").distinct().join(parts, "row_key"), folder, "row-parts")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    stay = rows.groupBy("component_id").agg(first).select("first.row_key")
    gone = written(rows.select("row_key").join(stay, "row_key", "left_anti"), folder, "gone")
    again = rows.where("count > 1 and (doc_id is not null or n_shingles > 0)").select("row_key")
    keyed = docs.withColumn("row_key", key)
    single = keyed.join(gone.union(again), "row_key", "left_anti").select(*docs.columns)
    repeated = keyed.join(again.join(gone, "row_key", "left_anti"), "row_key", "left_semi")
    return single.unionByName(repeated.select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every landed document."""
    return jaccard_components(load(spark, root, "documents"), start(spark, "ngram-join"))
