"""Benchmark questions in documents, also with other numbers, names and units.

Numbers, runs of capitalised words and units of measurement become typed placeholders in documents
and benchmark items alike. Windows of such words are joined by hash. Those of one passage count
together, also where the copy has a few words more or less. A match then counts if the values behind
the placeholders are used consistently: where the item repeats a value, so does the document. Only
the windows found are compared, as a document may hold a part of an item and go on differently.
Every text is read twice, as written and with all letters alike. The second reading knows no names,
and finds copies in capitals or in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.llm.work import start, written
from moodtick.tables import load

WINDOW = 8
# Words of a window that must be ordinary ones, not placeholders.
PLAIN_WORDS = 4
# A match holds half of an item's windows, or this many.
ENOUGH_WINDOWS = 20
# Words that a copy may add or miss between two of its matching windows.
DRIFT = WINDOW
# Share of slots that must be consistent.
CONSISTENT = 0.8
# Benchmark windows up to this number (some 50 MB) are broadcast; beyond it, both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000
UNITS = ("mm cm m km in ft mi kg g mg lb oz l ml s min h hours minutes seconds days weeks years dollars euros "
         "cents usd eur percent meters metres miles kilometers kilometres grams kilograms liters litres degrees")


def bare(text: str) -> Column:
    """The text without punctuation, its words apart by one space."""
    clean = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\p{L}\p{N}\s]+", "")
    return F.trim(F.regexp_replace(clean, r"\s+", " "))


def joined(clean: Column) -> Column:
    """The text with neighbouring capitalised words as one word, so that names of any length are alike."""
    return F.regexp_replace(clean, r"(?<![^ ])(\p{Lu}[^ ]*) (?=\p{Lu})", "$1_")


def canonical(clean: Column) -> Column:
    """Numbers become N, capitalised words C, and a unit after a number U, word by word."""
    names = F.regexp_replace(clean, r"(?<![^ ])\p{Lu}[^ ]*", "C")
    numbers = F.regexp_replace(names, r"(?<![^ ])\p{N}[^ ]*", "N")
    return F.regexp_replace(numbers, rf"(?<=N )(?:{UNITS.replace(' ', '|')})(?![^ ])", "U")


def readings(text: str) -> Column:
    """The bare text as written, names joined, and in lower case, with ss for ß as capitals have it."""
    return F.transform(F.array(bare(text)), lambda clean: F.array(
        joined(clean), F.replace(F.lower(clean), F.lit("ß"), F.lit("ss"))))[0]


def windows(column: str) -> Column:
    """Hashes of all windows of an array of words or their hashes; none where it has fewer words."""
    last = F.size(column) - WINDOW
    return F.when(last >= 0, F.transform(F.sequence(F.lit(1), last + 1),
                                         lambda i: F.xxhash64(F.slice(column, i, WINDOW))))


def _item_windows(items: DataFrame) -> DataFrame:
    listed = items.select("item_id", F.posexplode(readings("text")).alias("reading", "clean"))
    listed = listed.select("item_id", "reading", F.split(canonical(F.col("clean")), " ").alias("words"))
    listed = listed.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    listed = listed.withColumn("total", F.size("words") - (WINDOW - 1)).where("total > 0")
    plain = F.expr(f"size(filter(slice(words, at + 1, {WINDOW}), w -> w not in ('N', 'C', 'U')))")
    return (listed.select("item_id", "reading", "total", "words", F.posexplode(windows("hashes")).alias("at", "window"))
            .where(plain >= PLAIN_WORDS).drop("words"))


def _passages(matches: DataFrame) -> DataFrame:
    """Matching windows by passage: each window of the item once, with its place in the document.

    The distance between the two places changes with every word that the copy adds or misses.
    Distances next to each other make one passage. A window that matches at several of them counts
    at the one that most windows share.
    """
    passage = ["row_key", "item_id", "reading", "total"]
    matches = matches.withColumn("shift", F.col("place") - F.col("at"))
    order = Window.partitionBy(*passage).orderBy("shift")
    fresh = F.coalesce(F.col("shift") - F.lag("shift").over(order) > DRIFT, F.lit(True)).cast("int")
    matches = (matches.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(order))
               .withColumn("votes", F.count("*").over(Window.partitionBy(*passage, "shift"))))
    best = F.max(F.struct("votes", (-F.col("place")).alias("before"))).alias("best")
    return (matches.groupBy(*passage, "run", "at").agg(best).groupBy(*passage, "run")
            .agg(F.collect_list(F.struct("at", (-F.col("best.before")).alias("place"))).alias("matched")))


def find_leaks(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Benchmark items (item_id, text) that rows of ``docs`` (doc_id, text) hold.

    Returns doc_id, row_key (a hash of doc_id and text), item_id, first_word (where the first matching
    window starts), coverage (share of the item's windows) and consistency (share of the slots inside
    the windows found). Items of fewer than eight words, and windows of nearly only placeholders,
    match nothing. Null and empty texts hold no item; repeated rows and items give one result, that
    of the place with the largest coverage.
    """
    items = items.where("item_id is not null and text is not null").dropDuplicates(["item_id", "text"])
    places = written(_item_windows(items), folder, "item-windows")
    if places.count() <= BROADCAST_WINDOWS:
        places = F.broadcast(places)
    key = F.xxhash64("doc_id", "text").alias("row_key")
    held = docs.select(key, F.posexplode(readings("text")).alias("reading", "clean"))
    hashes = F.transform(F.split(canonical(F.col("clean")), " "), lambda word: F.xxhash64(word))
    held = held.select("row_key", "reading", hashes.alias("hashes"))
    held = held.select("row_key", "reading", F.posexplode(windows("hashes")).alias("place", "window"))
    found = _passages(held.join(places, ["window", "reading"]))
    # Between matching windows that touch or overlap, all words of the item are there: the windows
    # that an added word breaks count too.
    hits = F.expr(f"""aggregate(array_sort(matched.at), struct(0 as hits, cast(null as int) as last), (a, at) -> struct(
        a.hits + if(at - a.last <= {WINDOW}, at - a.last, 1) as hits, at as last), a -> a.hits)""")
    found = found.withColumn("hits", hits).where(f"hits >= least(0.5 * total, {ENOUGH_WINDOWS})")
    found = written(found, folder, "found")

    texts = docs.select("doc_id", "text", key).join(found.select("row_key").distinct(), "row_key")
    texts = texts.dropDuplicates(["row_key"]).select(
        "row_key", "doc_id", F.posexplode(readings("text")).alias("reading", "clean"))
    texts = texts.select("row_key", "doc_id", "reading", F.split("clean", " ").alias("said"))
    asked = items.select("item_id", F.posexplode(readings("text")).alias("reading", "clean"))
    asked = asked.select("item_id", "reading", F.split("clean", " ").alias("asked"),
                         F.split(canonical(F.col("clean")), " ").alias("kinds"))
    both = found.join(texts, ["row_key", "reading"]).join(asked, ["item_id", "reading"])
    # values of the item's slots beside the document's, inside the matched windows only; a name at
    # either end of the item may run on in the document
    aligned = F.expr(f"""array_distinct(flatten(transform(matched, m -> filter(
        transform(sequence(0, {WINDOW - 1}), i -> struct(
            if(kinds[m.at + i] = 'C' and m.at + i in (0, size(kinds) - 1), '', kinds[m.at + i]) as kind,
            asked[m.at + i] as item, said[m.place + i] as doc)),
        s -> s.kind in ('N', 'C', 'U')))))""")
    both = both.withColumn("slots", aligned)
    values, pairs = F.size(F.expr("array_distinct(slots.item)")), F.size("slots")
    both = both.withColumn("consistency", F.when(pairs == 0, 1.0).otherwise(values / pairs))
    both = both.where(F.col("consistency") >= CONSISTENT).withColumn("coverage", F.col("hits") / F.col("total"))
    first = F.expr("""aggregate(slice(said, 1, array_min(matched.place)), 0,
        (n, word) -> n + 1 + length(word) - length(replace(word, '_')))""")
    best = F.max(F.struct("coverage", "consistency", (-first).alias("before"))).alias("best")
    return both.groupBy("doc_id", "row_key", "item_id").agg(best).select(
        "doc_id", "row_key", "item_id", (-F.col("best.before")).alias("first_word"), "best.coverage", "best.consistency")


def drop_leaks(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    keys = written(find_leaks(docs, items, folder).select("row_key").distinct(), folder, "leaks")
    return docs.join(keys, F.xxhash64(docs.doc_id, docs.text) == keys.row_key, "left_anti")


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row for each landed document that holds benchmark items, with the items found."""
    leaks = find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"), start(spark, "leaks"))
    return leaks.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"),
        F.max("consistency").alias("consistency"))
