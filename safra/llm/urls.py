"""Which URLs a crawl may use: rules for hosts and paths, then a list of blocked URLs.

The list can be as long as the crawl. A blocked Bloom filter of its canonical
URLs, one 64-bit word for each block, tells most other URLs apart without
moving them; only possible hits are joined with the list, which removes the false
ones. The filter grows with the list up to a size that can still be broadcast; a
list beyond that means more possible hits to join, never a wrong verdict.

Results for odd rows: a null URL, or one without ``://``, has an empty host and
path, fits no rule and no list entry, and is allowed; repeated rows stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: A word of the filter for so many listed URLs, which leaves about one false hit in 500.
URLS_PER_WORD = 4
#: Limit of the broadcast filter: 32 MB, enough for 8 million listed URLs.
MOST_WORDS = 1 << 21
BITS_PER_URL = 5


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z in lower case) and path of `url`, both empty where there is no ``://``."""
    host = F.regexp_extract("url", r"(?s)\A.*?://([^/?#]*)", 1)
    return pages.withColumn("host", F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                           "abcdefghijklmnopqrstuvwxyz"), F.lit(""))) \
        .withColumn("path", F.coalesce(F.regexp_extract("url", r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit("")))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: no www. or m., no file ending, no last slash."""
    return F.concat(F.regexp_replace(host, r"\A(www|m)\.", ""),
                    F.regexp_replace(path, r"(/|/index\.html?|\.html?)\z", ""))


def _fits(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (host/path) that fits host and path, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(_fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def _word(url: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(words))


def _bits(url: Column) -> Column:
    h = F.xxhash64(url, F.lit(1))
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(63).cast("int"))
        for k in range(BITS_PER_URL)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def judged(pages: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add host, path, rule and verdict to `pages` (url, more).

    `rules` maps rules like ``example.com/de/`` to a verdict; the longest one that
    fits a URL's host or a parent domain and the start of its path decides. Where
    none fits, the URLs of `listed` (url) are blocked. Rules become one expression,
    so they should number hundreds at most; the list may have any length.
    """
    parts = with_host_and_path(pages).withColumn("rule", matching_rule(rules)) \
        .withColumn("_url", F.when(F.col("rule").isNull() & (F.col("host") != ""), canonical(F.col("host"), F.col("path"))))
    blocked = with_host_and_path(listed.select("url")).where("host <> ''") \
        .select(canonical(F.col("host"), F.col("path")).alias("_listed")).distinct()
    size = min(listed.count() // URLS_PER_WORD + 1, MOST_WORDS)
    words = F.broadcast(blocked.groupBy(_word(F.col("_listed"), size).alias("_word"))
                        .agg(F.bit_or(_bits(F.col("_listed"))).alias("_held")))
    probed = parts.join(words, _word(F.col("_url"), size) == F.col("_word"), "left")
    # A null has a hash too, so URLs that a rule decides are left out by name.
    possible = F.col("_url").isNotNull() & F.coalesce(
        F.col("_held").bitwiseAND(_bits(F.col("_url"))) == _bits(F.col("_url")), F.lit(False))
    rule_verdict = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")] \
        if rules else F.lit(None).cast("string")
    clear = probed.where(~possible).withColumn("verdict", F.coalesce(rule_verdict, F.lit(ALLOW)))
    checked = probed.where(possible).join(blocked, F.col("_url") == F.col("_listed"), "left") \
        .withColumn("verdict", F.when(F.col("_listed").isNull(), ALLOW).otherwise(BLOCK)).drop("_listed")
    return clear.unionByName(checked).drop("_url", "_word", "_held")
