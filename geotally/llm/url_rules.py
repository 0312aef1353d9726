"""Judge urls by a list of canonical sites and folders.

A url can fit only list entries that join an ending of its host with an
opening of its path. A blocked Bloom filter of the list, with all bits of an
entry in one 64-bit block, lets few other combinations through; an exact join
with the list removes those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Blocks of the filter at most, which bounds what is broadcast to 16 MB of
#: numbers; longer lists let more combinations through to the exact join.
MOST_BLOCKS = 1 << 20
ENTRIES_PER_BLOCK = 4


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to a slash, question mark or
    number sign, in lower case; else empty."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3))
    return F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and a question mark or number sign."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3))
    return F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(entry: Column) -> tuple[Column, Column]:
    """Hash that selects an entry's block, and the four bits it sets there."""
    bits = F.xxhash64(entry, F.lit("bits"))
    one = [F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return F.xxhash64(entry), one[0].bitwiseOR(one[1]).bitwiseOR(one[2]).bitwiseOR(one[3])


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (url).

    ``rules`` has entry and verdict. An entry is a host and a path that ends
    with a slash, like ``example.org/en/``; it fits the host, all its
    subdomains and all paths that begin with its path. The longest entry wins;
    of equal entries, the smallest verdict. Without one, rule is null and the
    verdict is ``unlisted``. A null url, or one without ``://``, has an empty
    host and path and fits nothing. Columns of ``pages`` with these four names
    are replaced.
    """
    rules = (rules.where("entry is not null").groupBy("entry").agg(F.min("verdict").alias("verdict"))
             .withColumn("labels", F.size(F.split(F.split_part("entry", F.lit("/"), F.lit(1)), r"\.")))
             .withColumn("folders", F.size(F.split("entry", "/")) - 1))
    n, labels, folders = rules.agg(F.count("entry"), F.max("labels"), F.max("folders")).first()
    blocks = min(MOST_BLOCKS, n // ENTRIES_PER_BLOCK + 1)
    block, bits = _bits(F.col("entry"))

    # Each distinct url is judged once.
    urls = (pages.select("url").where("url is not null").distinct()
            .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}))
    labels_of, folders_of = F.split("host", r"\."), F.split("path", "/")
    endings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels_of), F.lit(labels or 1))),
        lambda k: F.array_join(F.slice(labels_of, F.size(labels_of) - k + 1, k), "."))
    openings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(folders_of) - 1, F.lit(folders or 1))),
        lambda k: F.concat(F.array_join(F.slice(folders_of, 1, k), "/"), F.lit("/")))
    entries = (urls.where("host <> '' and startswith(path, '/')")
               .select("url", F.explode(endings).alias("ending"), openings.alias("openings"))
               .select("url", "ending", F.explode("openings").alias("opening"))
               .select("url", F.concat("ending", "opening").alias("entry"))
               .withColumns({"block": F.pmod(block, F.lit(blocks)), "bits": bits}))
    listed = (rules.select(F.pmod(block, F.lit(blocks)).alias("block"), bits.alias("bits"))
              .groupBy("block").agg(F.bit_or("bits").alias("filter")))
    possible = (entries.join(F.broadcast(listed), "block")
                .where(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits")))
    found = (possible.join(rules, "entry").groupBy("url")
             .agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "verdict")).alias("best"))
             .select(F.col("url").alias("judged_url"), "best"))
    url = pages["url"]
    others = [pages[x] for x in pages.columns if x not in ("host", "path", "rule", "verdict")]
    return pages.join(found, url == found.judged_url, "left").select(
        *others, host_of(url).alias("host"), path_of(url).alias("path"),
        found.best.entry.alias("rule"),
        F.coalesce(found.best.verdict, F.lit(unlisted)).alias("verdict"))
