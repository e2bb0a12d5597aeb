"""URL filter: host and path rules, then a list of unwanted pages behind a blocked Bloom filter.

Each listed URL sets four bits inside one 256-bit block, so a page needs a single
lookup. The filter has a bounded size and goes to every task; pages that miss it are
allowed at once. The few that hit are joined with the exact list, which removes the
false hits, so the filter's size affects speed only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import stored

#: Bits for each listed URL, and the most blocks that are broadcast (32 bytes each).
BITS_PER_URL = 16
MOST_BLOCKS = 1 << 18
WORDS = 4
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for a page's addresses: no scheme, ``www.``, closing slash, tracking parameters or fragment."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""), query)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host, with its subdomains, and the head of a path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        same_host = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(same_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def _bit(url: Column, word: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(url, F.lit(1)), 6 * word).bitwiseAND(F.lit(63)).cast("int")


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, w0 to w3): the filter's words for the blocks that have any bit set."""
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, _bit(F.col("url"), k)).alias(f"w{k}") for k in range(WORDS)]
    rows = listed.select(_block(F.col("url"), blocks).alias("block"), *bits)
    return rows.groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every page by its ``url``.

    ``listed`` has a column ``url`` with the unwanted pages in any form; ``rules`` maps at
    most some hundred rules like ``example.org/es/`` to ``allow`` or ``block``. The longest
    rule that fits decides; without one, a page is blocked if it is listed. Returns the
    columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``. A null url, or
    one without ``://``, has an empty host and path and is allowed. Repeated rows stay.
    """
    listed = stored(listed.select(canonical(F.col("url")).alias("url")).where("url <> ''").distinct())
    blocks = min(max(listed.count() * BITS_PER_URL // (64 * WORDS), 1), MOST_BLOCKS)
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col("url")
    ruled = pages.select(*own, host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    key = ruled.withColumn("_page", canonical(url)).withColumn("_block", _block(F.col("_page"), blocks))
    bloom = F.broadcast(bloom_filter(listed, blocks).select(*(F.col(c).alias(f"_{c}") for c in ("block", "w0", "w1", "w2", "w3"))))
    tested = key.join(bloom, "_block", "left")
    hit = reduce(
        lambda a, b: a & b,
        (F.call_function("getbit", F.col(f"_w{k}"), _bit(F.col("_page"), k)) == 1 for k in range(WORDS)),
    )
    maybe = F.col("rule").isNull() & F.coalesce(hit, F.lit(False))
    columns = [*own, "host", "path", "rule"]
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit("allow"))
    clear = tested.where(~maybe).select(*columns, by_rule.alias("verdict"))
    exact = listed.select(F.col("url").alias("_page"), F.lit("block").alias("_listed"))
    suspects = tested.where(maybe).join(exact, "_page", "left")
    return clear.unionByName(suspects.select(*columns, F.coalesce("_listed", F.lit("allow")).alias("verdict")))
