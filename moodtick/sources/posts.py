"""Raw posts: JSON lines against the declared schema, and the flat view the jobs use."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick.functions.dates import post_instant, utc_day
from moodtick.functions.measures import reach_weight, url_count
from moodtick.schema import POST_FIELDS, POST_SCHEMA

_CORRUPT = "_corrupt_record"
_OUTER_SCHEMA = T.StructType([T.StructField("post", T.StructType(POST_SCHEMA.fields)),
                              T.StructField(_CORRUPT, T.StringType())])


def _untyped(declared: T.DataType) -> T.DataType | None:
    """The text fields of a declared type, open to any JSON value; None where it has none."""
    if isinstance(declared, T.StringType):
        return T.VariantType()
    if isinstance(declared, T.ArrayType):
        items = _untyped(declared.elementType)
        return items and T.ArrayType(items)
    if isinstance(declared, T.StructType):
        fields = [(f.name, _untyped(f.dataType)) for f in declared.fields]
        return T.StructType([T.StructField(name, kind) for name, kind in fields if kind])
    return None


_TEXTS = _untyped(POST_SCHEMA)


def _not_text(value: Column, kind: T.DataType) -> Column:
    """True when a text field within ``value`` holds a number, a boolean, an object or a list."""
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.exists(value, lambda item: _not_text(item, kind.elementType)), F.lit(False))
    if isinstance(kind, T.StructType):
        return reduce(or_, [_not_text(value[f.name], f.dataType) for f in kind.fields])
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def feed_of(file_name: Column) -> Column:
    """Company of a landing file: the folder after ``feed=``, upper-cased."""
    return F.upper(F.regexp_extract(file_name, r"(?:^|/)feed=([^/]*)/", 1))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse one JSON post per row of ``value_col`` against the declared schema.

    Adds ``corrupt`` and the declared post columns. A line is corrupt when it is
    empty, not one complete JSON object, opens with a byte-order mark, or has a
    declared field of an incompatible type; every post column is then NULL.
    Undeclared fields are ignored and absent ones are NULL.
    """
    value = F.col(value_col)
    # A parser stops after the first value. Put inside an object and inside an array, a line only
    # passes both if nothing but white space follows its object.
    outer = F.from_json(F.concat(F.lit('{"post":'), value, F.lit("}")), _OUTER_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false"})
    parsed = outer["post"]
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    corrupt = (value.isNull()
               | ~value.rlike(r"^[ \t\r\n]*\{")
               | ~F.coalesce(alone, F.lit(False))
               | parsed.isNull()
               | outer[_CORRUPT].isNotNull()
               | _not_text(F.from_json(value, _TEXTS), _TEXTS))
    staged = lines.withColumn("_parsed", parsed).withColumn("corrupt", corrupt)
    post_cols = [F.when(~F.col("corrupt"), F.col("_parsed")[name]).alias(name)
                 for name in POST_FIELDS]
    others = [c for c in lines.columns]
    return staged.select(*others, "corrupt", *post_cols)


def parse_post_lines(post_lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Landed JSON lines as posts, with corrupt lines quarantined in place.

    Files still being written (``*.tmp``) are skipped. One row per line read;
    repeated lines stay repeated. ``keep_value`` keeps the raw line as ``value``.
    """
    ready = post_lines.where(~F.col("file_name").endswith(".tmp"))
    with_feed = ready.select("file_name", "line_no", "landed_at",
                             feed_of(F.col("file_name")).alias("feed"), "value")
    parsed = parse_lines(with_feed)
    return parsed.select("file_name", "line_no", "landed_at", "feed", "corrupt",
                         *POST_FIELDS, *(["value"] if keep_value else []))


def read_posts(spark, path: str) -> DataFrame:
    """Read raw JSON post files against the declared schema (bad lines -> corrupt)."""
    lines = spark.read.text(path)
    return parse_lines(lines).drop("value")


def flatten_posts(posts: DataFrame, missing_urls: int = 0, keep: tuple = ()) -> DataFrame:
    """English posts with a parseable creation time, flattened for the sentiment jobs.

    ``lang`` must be exactly ``en``. ``company_id`` is the landing feed upper-cased;
    ``ts`` the creation instant and ``day`` its UTC date. ``n_urls`` counts links,
    ``missing_urls`` when the link list is absent. ``weight`` is the reach weight.
    Rows are kept as delivered, repeats included. ``keep`` names extra input columns
    to carry along.
    """
    ts = post_instant(F.col("created_at"))
    staged = (posts
              .where(F.col("lang") == "en")
              .withColumn("ts", ts)
              .where(F.col("ts").isNotNull()))
    followers = F.col("user.followers_count")
    friends = F.col("user.friends_count")
    return staged.select(
        "id",
        F.upper(F.col("feed")).alias("company_id"),
        "ts",
        utc_day(F.col("ts")).alias("day"),
        followers.alias("followers"),
        friends.alias("friends"),
        url_count(F.col("entities.urls"), missing_urls).alias("n_urls"),
        reach_weight(friends, followers).alias("weight"),
        "text",
        *keep,
    )
