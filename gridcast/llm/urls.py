"""Judge page addresses by listed hosts and paths: a blocked Bloom filter, then an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS = 4  # set in one 64-bit block for each listed key


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER), F.coalesce(path, F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The bits that a key sets in its block, six bits of its hash for each."""
    hashed = F.xxhash64(F.lit(1), key)
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftrightunsigned(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, blocks: int) -> Column:
    """A blocked Bloom filter of the column `key`: an array of `blocks` 64-bit blocks, as one value."""
    words = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    words = words.agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("bits"))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    return words.select(F.transform(every, lambda i: F.coalesce(F.try_element_at("bits", i), F.lit(0).cast("long")))).scalar()


def may_hold(bloom: Column, key: Column, blocks: int) -> Column:
    """Whether the filter may hold a key: always true for one that it holds."""
    mask = _mask(key)
    return F.get(bloom, _block(key, blocks)).bitwiseAND(mask) == mask


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url", blocks: int = 1 << 14) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every page.

    `rules` has rows (host, path, verdict). A rule fits its host and all subdomains if the page's path
    starts with the rule's path; the longest fitting rule wins, and a page that none fits gets `otherwise`
    and a null rule. Of rules with the same host and path the smallest verdict holds; rules with a null
    are not used.

    An address is looked up under each parent domain of its host and each start of its path that is as
    long as some rule's path. A Bloom filter of `blocks` 64-bit blocks (its size does not depend on the
    list) drops nearly all of these keys; a hash join with the list removes the false positives that
    remain. Each distinct address is judged once. Input columns named like the results give way to them.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    listed = listed.select("host", "path", "verdict", F.concat_ws(" ", "host", "path").alias("key"))
    bloom = bloom_filter(listed, blocks)
    labels = listed.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1))).scalar()
    sizes = listed.agg(F.collect_set(F.length("path"))).scalar()

    host, path = host_and_path(F.col("url"))
    found = pages.select(F.col(url).alias("url")).where("url is not null").distinct()
    found = found.select("url", host.alias("host"), path.alias("path"))
    deep = F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), labels))
    found = found.select("url", "host", "path", F.explode(deep).alias("depth"))
    parent = F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("depth"))
    found = found.select("url", "path", parent.alias("parent"), F.explode(sizes).alias("size")).where(F.col("size") <= F.length("path"))
    found = found.select("url", F.concat_ws(" ", "parent", F.call_function("left", F.col("path"), F.col("size"))).alias("key"))
    found = found.where(may_hold(bloom, F.col("key"), blocks)).join(listed, "key")
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule), F.length("host"), rule.alias("rule"), F.col("verdict").alias("verdict")))
    judged = found.groupBy("url").agg(best.alias("best")).select(F.col("url").alias("judged"), "best")

    host, path = host_and_path(pages[url])
    own = [pages[f"`{c}`"] for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    joined = pages.join(judged, pages[url] == judged["judged"], "left")
    verdict = F.coalesce(F.col("best.verdict"), F.lit(otherwise))
    return joined.select(*own, host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"), verdict.alias("verdict"))
