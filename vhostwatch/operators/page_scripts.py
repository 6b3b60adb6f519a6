"""Inventory of the scripts on a page: origin, integrity protection and fingerprint.

Page and script texts are reduced to addresses and digests at their scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions.skew import join_summary

PAYMENT_PAGE = "/checkout/"
# Start tag up to the next '>' outside quotes, then the text up to the end tag.
_TAG = r"""(?:[^'">]++|"[^"]*+(?:"|\z)|'[^']*+(?:'|\z))*+"""
_SCRIPT = rf"(?is)<script(?=[\s/>])({_TAG})(?:>|\z)(.*?)(?=</script|\z)"
_ATTRIBUTE = r"""(?s)[^\s=/"'>]+(?:\s*=\s*(?:"[^"]*+(?:"|\z)|'[^']*+(?:'|\z)|[^\s"'>][^\s>]*))?"""


def _attribute(tag: Column, name: str) -> Column:
    """Value, as written, of the first attribute with this name; null without one."""
    found = F.try_element_at(F.filter(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 0),
                                      lambda a: a.rlike(rf"(?i)^{name}\s*(=|\z)")), F.lit(1))
    value = F.regexp_extract(found, r"(?s)^[^=]*=\s*(.*)\z", 1)
    quoted = value.rlike(r"""^["']""")
    return F.when(quoted, F.regexp_extract(value, r"""(?s)^(["'])(.*?)(?:\1)?\z""", 2)).otherwise(value)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"(?i)^https?://([^/:?#]*)", 1))


def page_scripts(sites: DataFrame, captures: DataFrame, scripts: DataFrame,
                 path: str = PAYMENT_PAGE) -> tuple[DataFrame, DataFrame]:
    """Scripts on ``path`` of every reachable site, and the sites without a captured page.

    ``sha256`` is the digest of an inline script's text or of the captured
    content behind ``url``, null if that was not captured.
    """
    audited = sites.filter("reachable").select("target")
    body = F.col("body")
    parts = F.arrays_zip(F.regexp_extract_all(body, F.lit(_SCRIPT), 1).alias("tag"),
                         F.regexp_extract_all(body, F.lit(_SCRIPT), 2).alias("text"))
    pages = captures.filter((F.col("method") == "GET") & (F.col("path") == path) & body.isNotNull())
    src = _attribute(F.col("part.tag"), "src")
    url = (F.when(src.startswith("//"), F.concat(F.lit("https:"), src))
           .when(src.startswith("/"), F.concat("target", src)).otherwise(src))
    found = (pages.select("target", F.posexplode(parts).alias("ordinal", "part"))
             .select("target", "ordinal", url.alias("url"),
                     F.coalesce(_attribute(F.col("part.tag"), "integrity") != "", F.lit(False)).alias("has_integrity"),
                     F.sha2("part.text", 256).alias("inline")).distinct().join(audited, "target"))
    # One library may be used by most sites: its address and digest form one row.
    digests = scripts.select("url", F.sha2("content", 256).alias("captured"))
    linked = found.filter("url IS NOT NULL")
    known = linked.groupBy("url").agg(F.count("*").alias("n")).join(digests, "url", "left")
    other = F.col("url").rlike("(?i)^https?://") & (_host(F.col("url")) != _host(F.col("target")))
    rows = (join_summary(linked, known, "url", "n").withColumn("sha256", F.col("captured"))
            .drop("n", "captured").unionByName(found.filter("url IS NULL").withColumn("sha256", F.col("inline"))))
    return (rows.select("target", "ordinal", "url", F.coalesce(other, F.lit(False)).alias("other_host"),
                        "has_integrity", "sha256"),
            audited.join(pages.select("target").distinct(), "target", "left_anti"))
