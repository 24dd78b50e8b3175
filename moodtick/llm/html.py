"""Plain text of HTML pages, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSEEN = (r"(?is)<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>"
           r"|</?(?:a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|u)\b[^>]*>")
# The group gives nothing back: else a page with thousands of tags in a row would need as deep a stack.
_BREAK = r"\s*(?:<[^>]*>\s*)++|\s*\n\s*"
# The character references that mark-up itself needs; the ampersand comes last.
_REFERENCES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


def html_lines(html: str) -> Column:
    """Visible lines of a page: one for each block of text, without tags. Null has no line."""
    seen = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), _UNSEEN, "")
    return F.filter(F.split(seen, _BREAK), lambda line: line != "")


def html_text(html: str) -> Column:
    """The visible lines of a page, one below another, with character references resolved."""
    text = F.array_join(html_lines(html), "\n")
    for reference, character in _REFERENCES:
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def host(url: str) -> Column:
    """Lower-case host of a URL, without user and port; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
