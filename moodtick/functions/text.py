"""Text expressions: tokens for keyword routing and keyword normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters, decimal digits and underscores.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}_]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, empty tokens dropped; NULL text gives an empty array."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SEPARATOR)
    return F.filter(parts, lambda t: t != F.lit(""))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def normalise_keywords(keywords: Column) -> Column:
    """Trimmed, lower-cased, distinct, sorted keywords; NULL lists become empty."""
    cleaned = F.transform(F.coalesce(keywords, F.array().cast("array<string>")),
                          lambda k: F.lower(strip_space(k)))
    kept = F.filter(cleaned, lambda k: k.isNotNull() & (k != F.lit("")))
    return F.array_sort(F.array_distinct(kept))
