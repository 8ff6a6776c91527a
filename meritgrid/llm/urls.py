"""URL filter: host and path rules first, then a weighted vocabulary of terms.

Every url is matched once against all terms with an Aho-Corasick automaton.
A term counts only between boundaries (no letter or digit on either side). One
strict term blocks a url, and so do several different soft terms.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that block a url by themselves.
STRICT = ("porn", "xxx", "hentai", "spam-farm", "warez", "camgirls")
#: Terms that block a url when several different ones occur.
SOFT = ("adult", "sex", "nude", "casino", "poker", "betting", "viagra", "escort", "free", "cheap", "pills", "crack", "torrent")


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), True))
    found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> tuple[int, int]:
    """How many different strict and soft terms stand in a url between boundaries."""
    text = (url or "").lower()
    hits = set()
    if strict or soft:
        for last, (term, is_strict) in _automaton(strict, soft).iter(text):
            first = last - len(term) + 1
            if not text[max(first - 1, 0) : first].isalnum() and not text[last + 1 : last + 2].isalnum():
                hits.add((term, is_strict))
    return sum(s for _, s in hits), sum(not s for _, s in hits)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for a null or a text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]] = (),
    strict: tuple[str, ...] = STRICT,
    soft: tuple[str, ...] = SOFT,
    max_soft: int = 1,
) -> DataFrame:
    """Judge the ``url`` of every page.

    ``rules`` holds (host, path prefix, verdict); a rule fits its host and all
    subdomains, and the longest fitting rule decides. Without one, a url is
    blocked by a strict term or by more than ``max_soft`` different soft terms.
    Returns page_id, host, path, rule, verdict, n_strict and n_soft, one row
    per page, repeated rows included. A null url has an empty host and path, no
    terms, and is allowed.
    """

    @F.pandas_udf("struct<n_strict: int, n_soft: int>")
    def terms(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(u, strict, soft) for u in urls], columns=["n_strict", "n_soft"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), terms("url").alias("terms"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(prefix)
        rule, verdict = F.when(fits, name + prefix).otherwise(rule), F.when(fits, says).otherwise(verdict)
    by_terms = F.when((F.col("terms.n_strict") > 0) | (F.col("terms.n_soft") > max_soft), "block").otherwise("allow")
    return parts.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_terms).alias("verdict"), "terms.n_strict", "terms.n_soft"
    )
