"""Per-row measures: reach weight, link counts, labels, and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def reach_weight(friends: Column, followers: Column) -> Column:
    """``log2(friends + 1) + followers``; followers are not logged.

    NULL when either count is NULL or ``friends + 1 <= 0``.
    """
    f1 = friends.cast("double") + F.lit(1.0)
    return F.when(f1 > 0, F.log2(f1) + followers.cast("double"))


def url_count(urls: Column, missing: int = 0) -> Column:
    """Number of links; ``missing`` when the list (or its parent) is NULL."""
    return F.when(urls.isNull(), F.lit(missing)).otherwise(F.size(urls)).cast("int")


def standin_sentiment(post_id: Column) -> Column:
    """A planted sentiment code from the post id, used where the classifier is not wanted:
    1 when ``id mod 7`` is 0-2, 0 when 3-4, else -1."""
    r = post_id % 7
    return (F.when(r.isin(0, 1, 2), F.lit(1))
            .when(r.isin(3, 4), F.lit(0))
            .otherwise(F.lit(-1)))


def sentiment_code(category: Column) -> Column:
    """``pos`` is 1, ``neg`` is -1, anything else (NULL included) 0."""
    return (F.when(category == "pos", F.lit(1))
            .when(category == "neg", F.lit(-1))
            .otherwise(F.lit(0)))


def up_label(change: Column) -> Column:
    """1 when the change is zero or positive (a flat day is up), else 0."""
    return F.when(change >= 0, F.lit(1)).when(change < 0, F.lit(0))


def margin_direction(margin: Column) -> Column:
    """1 when a margin is zero or positive, else 0."""
    return F.when(margin >= 0, F.lit(1)).when(margin < 0, F.lit(0))


def number_text(x: Column) -> Column:
    """A double as its shortest round-tripping decimal text (``-0.9``, ``1.77``, ``0.0``)."""
    text = x.cast("string")
    # large and small numbers come with an exponent: their point is moved, digit by digit
    digits = F.regexp_replace(F.regexp_extract(text, r"([0-9.]+)E", 1), r"\.0$|\.", "")
    places = F.when(text.contains("E"), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
    missing = places + 1 - F.length(digits)
    large = F.when(missing >= 0, F.concat(digits, F.repeat(F.lit("0"), missing), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), places + 1), F.lit("."), F.substring(digits, places + 2, F.length(digits))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(text.contains("E"), F.concat(sign, F.when(places < 0, small).otherwise(large))).otherwise(text)


def direction_word(prediction: Column, up: str = "Sube", down: str = "Baja") -> Column:
    """1 becomes ``up``, 0 becomes ``down``, anything else NULL."""
    return F.when(prediction == 1, F.lit(up)).when(prediction == 0, F.lit(down))
