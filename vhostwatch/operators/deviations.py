"""Files that stand out against the rest of the fleet, without any known signature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.functions.skew import join_summary
from vhostwatch.operators.compromise import assign_to_sites
from vhostwatch.sinks.tables import write_table

COPY = ["server", "site_dir", "slug"]
_PLUGINS = "/wp-content/plugins/"
_GENERATED = r"(^|/)\.?cache/"


def plugin_files(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Entries in the plugin folders of ``sites``: the copy, ``rel_path`` and a digest of the text.

    A plugin's own folder and the folders in it have null ``rel_path``; they
    only tell that the copy exists. Texts are reduced to digests at the scan.
    """
    path = F.col("path")
    digest = F.when(F.col("kind") == "file", F.unhex(F.sha2("content", 256)))
    inside = files.filter(path.contains(_PLUGINS)).select("server", "path", "kind", digest.alias("digest"))
    # Of the folders above a file only those followed by the plugin folder can be its site.
    above = F.filter(C.ancestors("path"), lambda a: path.startswith(F.concat(a, F.lit(_PLUGINS))))
    rest = F.expr(f"substring(path, length(site_dir) + {len(_PLUGINS) + 1})")
    parts = (inside.withColumn("site_dir", F.explode(above)).join(sites, ["server", "site_dir"])
             .withColumn("slug", F.substring_index(rest, "/", 1)).withColumn("rest", rest))
    below = F.expr("substring(rest, length(slug) + 2)")
    is_folder = F.contains("rest", F.lit("/")) | (F.col("kind") == "dir")
    return (parts.filter((F.col("slug") != "") & is_folder)
            .select(*COPY, F.when((F.col("kind") == "file") & (below != ""), below).alias("rel_path"),
                    "digest").distinct())


def tampered_plugin_files(entries: DataFrame, folder: str) -> DataFrame:
    """Where a plugin's copy leaves the majority of all copies with the same name.

    ``deviation`` is 'added' (most copies lack the file), 'missing' (most have
    it) or 'changed' (most have the same other text). ``entries`` comes from
    ``plugin_files``. Majorities are counts per file and text, so nothing is
    compared pairwise, and missing files are looked up only for copies that
    hold fewer of the common files than there are. Steps go below ``folder``.
    """
    entries = write_table(entries, f"{folder}/entries")
    sizes = entries.select(*COPY).distinct().groupBy("slug").agg(F.count("*").alias("copies"))
    texts = entries.filter("rel_path IS NOT NULL").groupBy("slug", "rel_path", "digest").count()
    most = F.max_by(F.struct("digest", "count"), F.when(F.col("digest").isNotNull(), F.col("count")))
    usual = (texts.groupBy("slug", "rel_path").agg(F.sum("count").alias("holders"), most.alias("most"))
             .join(sizes, "slug").select(
                 F.struct("slug", "rel_path").alias("file"), "holders", "copies",
                 F.when(2 * F.col("most.count") > F.col("copies"), F.col("most.digest")).alias("usual")))
    usual = write_table(usual, f"{folder}/usual")
    held = join_summary(entries.filter("rel_path IS NOT NULL").select(
        *COPY, F.struct("slug", "rel_path").alias("file"), "digest"), usual, "file", "holders")
    held = write_table(held, f"{folder}/held")
    deviation = (F.when(2 * (F.col("copies") - F.col("holders")) > F.col("copies"), "added")
                 .when(F.col("digest") != F.col("usual"), "changed"))
    odd = held.withColumn("deviation", deviation).filter("deviation IS NOT NULL").select(
        *COPY, "file.rel_path", "deviation", "copies")

    common = usual.filter("2 * holders > copies").select("file.slug", "file.rel_path", "copies")
    expected = common.groupBy("slug").agg(F.count("*").alias("expected"), F.first("copies").alias("copies"))
    own = entries.groupBy(*COPY).agg(F.lit(0).alias("none")).join(
        held.filter("2 * holders > copies").groupBy(*COPY).agg(F.count("*").alias("own")), COPY, "left")
    lacking = join_summary(own, expected, "slug", "copies").filter("coalesce(own, 0) < expected")
    missing = (lacking.select(*COPY).join(common, "slug")
               .join(held.select(*COPY, "file.rel_path"), [*COPY, "rel_path"], "left_anti")
               .select(*COPY, "rel_path", F.lit("missing").alias("deviation"), "copies"))
    return odd.unionByName(missing)


def rare_site_files(facts: DataFrame, sites: DataFrame, folder: str, share: float = 0.01) -> DataFrame:
    """PHP files that few of the sites have whose folder holds them.

    ``holders`` counts the sites with the file at the same place, ``folder_sites``
    those with its folder; a file is rare up to ``share`` of them. Files in
    cache folders have generated names and are left out. ``facts`` needs
    ``server, path, kind``. Steps are written below ``folder``.
    """
    entries = write_table(assign_to_sites(facts.select("server", "path", "kind").distinct(), sites)
                          .select("server", "site_dir", "path", "rel_path", "kind"), f"{folder}/entries")
    is_php = (F.col("kind") == "file") & F.col("rel_path").rlike(r"\.php\z")
    inside = F.regexp_replace("rel_path", r"/?[^/]*\z", "")
    # A folder exists through its own row or through anything below it.
    own = F.when(F.col("kind") == "dir", F.array("rel_path")).otherwise(F.array().cast("array<string>"))
    above = F.transform(C.ancestors(F.concat(F.lit("/"), F.col("rel_path"))), lambda a: F.substr(a, F.lit(2)))
    folders = (entries.select("server", "site_dir", F.explode(F.concat(above, own)).alias("dir")).distinct()
               .groupBy("dir").agg(F.count("*").alias("folder_sites"))
               .unionByName(sites.agg(F.lit("").alias("dir"), F.count("*").alias("folder_sites"))))
    php = entries.filter(is_php & ~F.col("rel_path").rlike(_GENERATED))
    rare = (php.groupBy("rel_path").agg(F.count("*").alias("holders")).withColumn("dir", inside)
            .join(folders, "dir").filter(F.col("holders") <= F.lit(share) * F.col("folder_sites")))
    return php.join(rare, "rel_path").select("server", "site_dir", "path", "holders", "folder_sites")
