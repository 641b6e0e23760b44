"""URL filter: explicit rules by host and path, and a weighted vocabulary for the rest.

One strict term rejects a URL, soft terms only when several different ones occur.
A term counts where it stands between characters that are no letters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.stored import table

STRICT_TERMS = ("adult", "casino", "cialis", "escort", "escorts", "hentai", "porn", "porno", "pornstar", "spam", "viagra",
                "xxx")
SOFT_TERMS = ("bet", "bets", "bonus", "cams", "cheap", "dating", "discount", "farm", "free", "gambling", "girls", "hot",
              "jackpot", "loan", "loans", "nude", "payday", "pharmacy", "pill", "pills", "poker", "replica", "sex", "sexy",
              "slots", "win", "winner")
#: Different soft terms that reject a URL.
SOFT_LIMIT = 2


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> tuple[int, int]:
    """Different strict and soft terms of a URL; NULL has none."""
    url = (url or "").lower()
    hits = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(url):
        start = end - len(term) + 1
        if not (url[start - 1:start].isalpha() or url[end + 1:end + 2].isalpha()):
            hits.add((term, is_strict))
    strict_hits = sum(is_strict for _, is_strict in hits)
    return strict_hits, len(hits) - strict_hits


def _rule_applies(rule: Rule, host: Column, path: Column) -> Column:
    own = (host == rule.host) | host.endswith("." + rule.host)
    return own & path.startswith(rule.path)


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = (), strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``n_strict``, ``n_soft`` and ``verdict`` to ``page_id``.

    The host is what stands after ``://``, with A-Z lower-cased; both parts are empty for a NULL
    URL or one without ``://``.  A rule applies to its host and all subdomains where the path
    starts with the rule's, and the longest rule wins.  Without a rule, the vocabulary decides;
    a NULL URL is allowed.  ``rules`` is a short list that becomes part of the query plan.
    """
    @F.pandas_udf("n_strict long, n_soft long")
    def terms(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(url, strict, soft) for url in urls], columns=["n_strict", "n_soft"])

    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = (pages.select("page_id", "url", rest.alias("rest"))
             .withColumn("raw_host", F.regexp_extract("rest", r"^[^/?#]*", 0))
             .withColumn("path", F.regexp_extract(F.expr("substring(rest, length(raw_host) + 1)"), r"^[^?#]*", 0))
             .withColumn("host", F.translate("raw_host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [F.when(_rule_applies(r, F.col("host"), F.col("path")),
                   F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    none = F.lit(None).cast("struct<name: string, verdict: string>")
    by_terms = F.when((F.col("terms.n_strict") > 0) | (F.col("terms.n_soft") >= soft_limit), "block").otherwise("allow")
    return (parts.withColumn("terms", terms("url")).withColumn("applied", F.coalesce(*fits, none))
            .select("page_id", "host", "path", F.col("applied.name").alias("rule"), "terms.n_strict", "terms.n_soft",
                    F.coalesce("applied.verdict", by_terms).alias("verdict")))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of ``pages``."""
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]
    return (judge_urls(table(spark, tables_dir, "pages"), rules)
            .select("page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"))
