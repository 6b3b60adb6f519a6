"""Compromise scan: WordPress sites carrying the hijacked analytics plugins.

Plan shape, for any fleet size:

1. ``file_facts`` projects the inventory to narrow rows. File content is
   reduced to a handful of flags right at the scan, so text never crosses a
   shuffle; then repeated listings are dropped on ``(server, path)``.
2. ``discover_sites`` keeps ``wp-config.php`` entries outside excluded folders.
3. Containment ("every site above this file") is an equi-join: each entry is
   exploded into its ancestor directories and joined to the sites on
   ``(server, site_dir)``. Hash partitioning spreads that join over the whole
   cluster; adaptive execution splits a site that holds a huge share of the
   files, and broadcasts the site list only when its measured size is small.
4. All indicator rules are evaluated in one pass over the joined rows, which
   emits an array of indicator structs per row; one exploded ``distinct``
   removes the repeats (with a map-side partial aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.functions import rules as R
from vhostwatch.sources.tables import unique_by_key

INDICATOR_COLUMNS = ["server", "site_dir", "indicator", "slug", "path", "detail"]

_PLUGINS = "wp-content/plugins/"
_SLUG_ALTERNATION = "|".join(s.replace("-", r"\-") for s in R.SLUGS)
_LISTED_PLUGIN_PATH = rf"{R.PLUGINS_SEGMENT}({_SLUG_ALTERNATION})(/|$)"
_CONFIG_SUFFIX = "/wp-config.php"


def file_facts(files: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One narrow row per distinct inventory entry, content reduced to flags.

    ``c2`` (command host named), ``chain`` and ``loader`` are evaluated on PHP
    files and configs; ``sigs`` lists the backdoor signatures found in PHP
    files that sit inside a backdoor-module folder. A null content matches
    nothing.
    """
    path, content = F.col("path"), F.col("content")
    php = path.endswith(".php")
    config = path.endswith(_CONFIG_SUFFIX)
    in_module = F.contains(path, F.lit(f"/{R.MODULE_DIR}/"))
    sig_hits = F.array(*[F.when(C.rlike(content, "(?d)" + s), F.lit(s)) for s in R.SIGNATURES])
    facts = files.select(
        "server", "path", "kind", "size_bytes", "mtime",
        (php & C.contains(content, R.C2_DOMAIN)).alias("c2"),
        (config & C.rlike(content, R.CHAIN_C2)).alias("chain"),
        (config & (C.contains(content, R.LOADER_MARKERS[0])
                   | C.contains(content, R.LOADER_MARKERS[1]))).alias("loader"),
        F.when(php & in_module & (F.col("kind") == "file"),
               F.filter(sig_hits, lambda s: s.isNotNull())).alias("sigs"),
    )
    return unique_by_key(facts, "server", "path") if deduplicate else facts


def discover_sites(facts: DataFrame) -> DataFrame:
    """Every directory holding a ``wp-config.php`` outside excluded folders.

    Any entry kind marks a site; the exclusion applies to the full path.
    """
    path = F.col("path")
    return (facts
            .filter(path.startswith(R.VHOSTS_ROOT + "/") & path.endswith(_CONFIG_SUFFIX)
                    & ~path.rlike(R.SITE_EXCLUDE))
            .select("server",
                    F.expr(f"substring(path, 1, length(path) - {len(_CONFIG_SUFFIX)})")
                    .alias("site_dir"))
            .distinct())


def assign_to_sites(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each entry with every site directory above it (nested sites share).

    Adds ``site_dir`` and ``rel_path`` (path relative to the site). The site's
    own directory row is not paired. Only ancestors inside the vhost root can
    be sites, so the others are dropped before the join.

    The vhost root itself is an ancestor of every entry of a server, so as a
    join key it would send a server's whole inventory to one task. It is kept
    only for servers that really have a site there, found with a broadcast
    of at most one row per server.
    """
    root_sites = (sites.filter(F.col("site_dir") == R.VHOSTS_ROOT)
                  .select("server", F.lit(True).alias("_root_site")).distinct())
    exploded = (facts
                .withColumn("site_dir", F.explode(C.ancestors("path")))
                .filter(F.col("site_dir").startswith(R.VHOSTS_ROOT))
                .join(root_sites, "server", "left")
                .filter((F.col("site_dir") != R.VHOSTS_ROOT) | F.col("_root_site").isNotNull())
                .drop("_root_site"))
    return (exploded.join(sites, ["server", "site_dir"])
            .withColumn("rel_path", C.relative_to("path", "site_dir")))


PLUGIN_INDICATORS = ("affected_plugin", "backdoor_module", "backdoor_class", "signature")
CONFIG_INDICATORS = ("config_size", "config_c2", "config_chain", "config_loader")
ALL_INDICATORS = PLUGIN_INDICATORS + ("dropper",) + CONFIG_INDICATORS + ("c2_reference",)


def scan_relevant(facts: DataFrame, indicators=ALL_INDICATORS) -> DataFrame:
    """Semi-join reduction: only entries that can yield one of ``indicators``.

    Listed plugins' trees, droppers, configs and PHP files naming the command
    host. Everything else (uploads, themes, other plugins) is dropped before
    the ancestor explosion multiplies rows by path depth.
    """
    path = F.col("path")
    wanted = set(indicators)
    keep = F.lit(False)
    if wanted & set(PLUGIN_INDICATORS):
        keep = keep | path.rlike(_LISTED_PLUGIN_PATH)
    if "dropper" in wanted:
        keep = keep | path.endswith("/" + R.DROPPER_NAME)
    if wanted & set(CONFIG_INDICATORS):
        keep = keep | path.endswith(_CONFIG_SUFFIX)
    if "c2_reference" in wanted:
        keep = keep | F.col("c2")
    return facts.filter(keep)


def _null_str():
    return F.lit(None).cast("string")


def _indicator(name: str, slug, path, detail=None):
    return F.struct(F.lit(name).alias("indicator"),
                    (slug if slug is not None else _null_str()).alias("slug"),
                    path.alias("path"),
                    (detail if detail is not None else _null_str()).alias("detail"))


def indicators_from_site_files(site_files: DataFrame, indicators=ALL_INDICATORS) -> DataFrame:
    """Evaluate the rules of ``indicators`` in one pass over site-paired entries.

    Rules that are not asked for are left out of the plan, so a report that
    needs only paths or sizes never reads file contents.
    """
    rel, kind, site = F.col("rel_path"), F.col("kind"), F.col("site_dir")
    slug = F.regexp_extract(rel, r"^wp-content/plugins/([^/]+)", 1)
    listed = slug.isin(*R.SLUGS)
    plugin_dir = F.concat(site, F.lit("/" + _PLUGINS), slug)
    module_dir = F.concat(plugin_dir, F.lit("/" + R.MODULE_DIR))
    is_dir = kind == "dir"
    is_file = kind == "file"

    plugin_seen = rel.rlike(r"^wp-content/plugins/[^/]+/") | (
        rel.rlike(r"^wp-content/plugins/[^/]+$") & is_dir)
    module_prefix = rf"^wp-content/plugins/[^/]+/{R.MODULE_DIR}"
    module_seen = rel.rlike(module_prefix + "/") | (rel.rlike(module_prefix + "$") & is_dir)
    class_file = rel.rlike(module_prefix + "/" + R.MODULE_CLASS.replace(".", r"\.") + "$") & is_file
    config = rel == "wp-config.php"

    rules = {
        "affected_plugin": F.when(listed & plugin_seen,
                                  _indicator("affected_plugin", slug, plugin_dir)),
        "backdoor_module": F.when(listed & module_seen,
                                  _indicator("backdoor_module", slug, module_dir)),
        "backdoor_class": F.when(listed & class_file,
                                 _indicator("backdoor_class", slug, F.col("path"))),
        "dropper": F.when((rel == R.DROPPER_NAME) & is_file,
                          _indicator("dropper", None, F.col("path"))),
        "config_size": F.when(config & (F.col("size_bytes") > R.CONFIG_SIZE_LIMIT),
                              _indicator("config_size", None, F.col("path"))),
        "config_c2": F.when(config & F.col("c2"), _indicator("config_c2", None, F.col("path"))),
        "config_chain": F.when(config & F.col("chain"),
                               _indicator("config_chain", None, F.col("path"))),
        "config_loader": F.when(config & F.col("loader"),
                                _indicator("config_loader", None, F.col("path"))),
        "c2_reference": F.when(
            is_file & F.col("c2") & ~F.contains(F.col("path"), F.lit(R.PLUGINS_SEGMENT)),
            _indicator("c2_reference", None, F.col("path"))),
    }
    wanted = [rule for name, rule in rules.items() if name in indicators]
    parts = [F.array(*wanted)] if wanted else []
    if "signature" in indicators:
        no_sigs = F.array().cast("array<string>")
        sig_list = F.when(
            listed & rel.rlike(module_prefix + "/") & is_file & F.col("path").endswith(".php"),
            F.coalesce(F.col("sigs"), no_sigs)).otherwise(no_sigs)
        parts.append(F.transform(sig_list,
                                 lambda s: _indicator("signature", slug, F.col("path"), s)))
    found = F.filter(F.concat(*parts), lambda x: x.isNotNull())
    return (site_files
            .select("server", "site_dir", F.explode(found).alias("i"))
            .select("server", "site_dir", "i.indicator", "i.slug", "i.path", "i.detail")
            .distinct())


def compromise_indicators(facts: DataFrame, sites: DataFrame | None = None,
                          indicators=ALL_INDICATORS) -> DataFrame:
    """Indicator rows of the scan (all kinds by default): plugins, modules,
    signatures, droppers, config infections and command-host references,
    without repeats, whether or not ``facts`` has any. Limiting ``indicators``
    limits the rows and columns scanned for them.
    """
    if sites is None:
        sites = discover_sites(facts)
    return indicators_from_site_files(
        assign_to_sites(scan_relevant(facts, indicators), sites), indicators)


def site_verdicts(sites: DataFrame, indicators: DataFrame) -> DataFrame:
    """One verdict per site, worst status first. Signatures never change it."""
    ind = F.col("indicator")
    flags = (indicators.groupBy("server", "site_dir").agg(
        F.bool_or(ind == "affected_plugin").alias("has_plugin"),
        F.bool_or(ind == "backdoor_module").alias("has_backdoor"),
        F.bool_or(ind.isin("dropper", "config_size", "config_c2", "config_chain",
                           "config_loader", "c2_reference")).alias("is_compromised")))
    out = sites.join(flags, ["server", "site_dir"], "left")
    for c in ("has_plugin", "has_backdoor", "is_compromised"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    status = (F.when(F.col("is_compromised"), "ACTIVELY COMPROMISED")
              .when(F.col("has_backdoor"), "BACKDOOR PRESENT")
              .when(F.col("has_plugin"), "AFFECTED PLUGIN DETECTED")
              .otherwise("CLEAN"))
    return out.select("server", "site_dir", "has_plugin", "has_backdoor", "is_compromised",
                      status.alias("status"))


def compromise_summary(verdicts: DataFrame, by: tuple[str, ...] = ("server",)) -> DataFrame:
    """Per group: sites scanned, with a plugin, a backdoor, compromised; one headline.

    The counts overlap. The headline takes the worst: CRITICAL, WARNING, INFO,
    else CLEAN.
    """
    out = verdicts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sites_scanned"),
        F.count_if("has_plugin").alias("with_plugin"),
        F.count_if("has_backdoor").alias("with_backdoor"),
        F.count_if("is_compromised").alias("compromised"))
    headline = (F.when(F.col("compromised") > 0, "CRITICAL")
                .when(F.col("with_backdoor") > 0, "WARNING")
                .when(F.col("with_plugin") > 0, "INFO")
                .otherwise("CLEAN"))
    return out.withColumn("headline", headline)


def slug_prevalence(indicators: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per listed slug: sites carrying it, with its module, and compromised."""
    spark = indicators.sparkSession
    slugs = spark.createDataFrame([(s,) for s in R.SLUGS], "slug string")
    per_site = (indicators
                .filter(F.col("indicator").isin("affected_plugin", "backdoor_module"))
                .groupBy("server", "site_dir", "slug")
                .agg(F.bool_or(F.col("indicator") == "affected_plugin").alias("plugin"),
                     F.bool_or(F.col("indicator") == "backdoor_module").alias("module"))
                .join(verdicts.select("server", "site_dir", "is_compromised"),
                      ["server", "site_dir"], "left"))
    counts = per_site.groupBy("slug").agg(
        F.count_if("plugin").alias("sites"),
        F.count_if(F.col("plugin") & F.col("module")).alias("with_module"),
        F.count_if(F.col("plugin") & F.coalesce(F.col("is_compromised"), F.lit(False)))
        .alias("compromised"))
    # counts has at most one row per listed slug, so broadcasting it is bounded.
    out = slugs.join(F.broadcast(counts), "slug", "left")
    return out.select("slug", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("sites", "with_module", "compromised")])


def signature_prevalence(indicators: DataFrame) -> DataFrame:
    """Per signature: distinct files and distinct sites with a hit."""
    spark = indicators.sparkSession
    sigs = spark.createDataFrame([(s,) for s in R.SIGNATURES], "signature string")
    hits = indicators.filter(F.col("indicator") == "signature")
    counts = hits.groupBy(F.col("detail").alias("signature")).agg(
        F.count_distinct("server", "path").alias("files"),
        F.count_distinct("server", "site_dir").alias("sites"))
    out = sigs.join(F.broadcast(counts), "signature", "left")
    return out.select("signature", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("files", "sites")])


def config_rows(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's own ``wp-config.php`` entry with its size."""
    cfg = facts.filter(F.col("path").endswith(_CONFIG_SUFFIX)).select(
        "server", "path", "size_bytes").distinct()
    return sites.withColumn("path", F.concat("site_dir", F.lit(_CONFIG_SUFFIX))) \
        .join(cfg, ["server", "path"])


def config_size_quantiles(configs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per server: config count and approximate p50/p90/p99 of config sizes.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches map-side, so a huge server never gathers its sizes in one task.
    An ``accuracy`` of 10000 bounds the rank error at 1/10000 of the count.
    """
    return configs.groupBy("server").agg(
        F.count(F.lit(1)).alias("sites"),
        F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy).alias("q")) \
        .select("server", "sites", *[F.col("q")[i].cast("bigint").alias(n)
                                     for i, n in enumerate(("p50", "p90", "p99"))])


def config_size_outliers(configs: DataFrame, z: float = 5.0) -> DataFrame:
    """Robust per-server size baseline (median, median absolute deviation).

    ``median`` is exact; it is an aggregate, so each server's sizes are
    reduced by the aggregation framework rather than collected by hand.
    """
    med = configs.groupBy("server").agg(F.median("size_bytes").alias("baseline"))
    with_dev = configs.join(med, "server").withColumn(
        "dev", F.abs(F.col("size_bytes") - F.col("baseline")))
    mad = with_dev.groupBy("server").agg(F.median("dev").alias("mad"))
    scored = with_dev.join(mad, "server").withColumn(
        "score", (F.col("size_bytes") - F.col("baseline")) / F.greatest(F.col("mad"), F.lit(1.0)))
    return scored.select(
        "server", "site_dir", "size_bytes", F.col("baseline").cast("double").alias("baseline"),
        F.col("score").cast("double").alias("score"),
        ((F.col("score") > z) & (F.col("size_bytes") > R.CONFIG_SIZE_LIMIT)).alias("outlier"))
