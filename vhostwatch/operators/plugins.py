"""Listed plugins in detail: released versions, and installs behind symbolic links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.functions import rules as R
from vhostwatch.sinks.tables import write_table

SITE = ["server", "site_dir"]
_HEADER = r"(?idm)^(?:<\?php)?[ \t/*#@]*"


def _parent(path: str) -> Column:
    return F.regexp_replace(path, r"/[^/]*\z", "")


def _version_key(version: Column) -> Column:
    """Dotted whole numbers as an array that sorts by value, of any length."""
    parts = F.split(F.regexp_replace(version, r"(\.0+)+\z", ""), r"\.")

    def number(part):
        digits = F.regexp_replace(part, r"^0+(?=.)", "")
        return F.struct(F.length(digits).alias("size"), digits.alias("digits"))
    return F.transform(parts, number)


def release(version: Column) -> Column:
    """Whether a version is older than, among or newer than the hijacked releases."""
    key = _version_key(version)
    return (F.when(~C.rlike(version, r"^[0-9]+(\.[0-9]+)*\z"), "unknown")
            .when(key < _version_key(F.lit(R.FIRST_HIJACKED)), "before")
            .when(key < _version_key(F.lit(R.FIRST_PATCHED)), "hijacked")
            .otherwise("patched"))


def plugin_versions(plugins: DataFrame, details: DataFrame) -> DataFrame:
    """Each installed plugin with its main files and the version they state.

    ``plugins`` holds a row per site and listed plugin with the plugin's
    folder as ``path``. A main file lies directly in it and has a
    'Plugin Name:' header; a plugin without one keeps a row with nulls.
    """
    content = F.col("content")
    text = F.regexp_extract(content, _HEADER + r"Version:([^\n]*)", 1)
    text = F.regexp_replace(text, r"(?s)(\*/|\?>).*", "")
    main = (details.filter(F.col("path").endswith(".php")
                           & content.rlike(_HEADER + "Plugin Name:"))
            .select("server", _parent("path").alias("folder"), "path",
                    F.nullif(F.regexp_replace(text, r"^\s+|\s+\z", ""), F.lit(""))
                    .alias("version")).distinct())
    return (plugins.select(*SITE, "slug", F.col("path").alias("folder"))
            .join(main, ["server", "folder"], "left")
            .select(*SITE, "slug", "path", "version", release(F.col("version")).alias("release")))


# --- symbolic links --------------------------------------------------------

def _components(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda c: ~c.isin("", "."))


def _join(parts: Column) -> Column:
    return F.concat(F.lit("/"), F.array_join(parts, "/"))


def _first(parts: Column, test) -> Column:
    """Number of leading components before the first that passes ``test``."""
    at = F.array_position(F.transform(parts, test), True)
    return F.when(at == 0, F.size(parts)).otherwise(at - 1).cast("int")


def _rest(parts: Column, n: Column) -> Column:
    return F.slice(parts, n + 1, F.size(parts))


def resolve(paths: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Real paths of ``links`` and of ``paths`` as a file system would find them.

    Returns ``server, path, is_link, real``. Every entry keeps the part
    resolved so far (``at``) and the rest. A round moves each of them to its
    next link, and past it once that link itself is resolved, so chains may
    have any length. When a round moves nothing, what is left runs in circles
    and has no real path. Rounds are written below ``folder``.
    """
    root = F.array().cast("array<string>")
    relative = ~F.col("link_target").startswith("/")
    state = (links.filter("link_target IS NOT NULL").select(
        "server", "path", F.lit(True).alias("is_link"),
        F.when(relative, _components(_parent("path"))).otherwise(root).alias("at"),
        _components(F.col("link_target")).alias("rest"))
        .unionByName(paths.select("server", "path", F.lit(False).alias("is_link"),
                                  root.alias("at"), _components(F.col("path")).alias("rest")))
        .distinct().withColumn("real", F.lit(None).cast("string"))
        .withColumn("moved", F.lit(True)))
    state, round_no = write_table(state, f"{folder}/round-0"), 0
    while not state.filter("moved").isEmpty():
        round_no += 1
        state = write_table(_advance(state), f"{folder}/round-{round_no}")
    return state.filter("real IS NOT NULL").select("server", "path", "is_link", "real")


def _advance(state: DataFrame) -> DataFrame:
    """One round of ``resolve``."""
    key = ["server", "path", "is_link"]
    at, rest = F.col("at"), F.col("rest")
    # '..' applies to what is resolved so far; then look for links up to the next '..'.
    ups = _first(rest, lambda c: c != "..")
    open_paths = (state.filter("real IS NULL")
                  .withColumn("at", F.slice(at, 1, F.greatest(F.size(at) - ups, F.lit(0))))
                  .withColumn("rest", _rest(rest, ups))
                  .withColumn("run", _first(rest, lambda c: c == "..")))
    steps = open_paths.select(*key, "at", "rest", "run", F.explode_outer(
        F.when(F.col("run") > 0, F.sequence(F.lit(1), F.col("run")))).alias("n"))
    steps = steps.withColumn("step", _join(F.concat(at, F.slice(rest, 1, F.col("n")))))
    known = state.filter("is_link").select("server", F.col("path").alias("step"),
                                           F.lit(True).alias("hit"), F.col("real").alias("to"))
    nearest = F.min(F.when(F.col("hit"), F.struct("n", "to"))).alias("link")
    found = steps.join(known, ["server", "step"], "left").groupBy(*key, "at", "rest", "run") \
        .agg(nearest)
    link = F.col("link")
    waits = link.isNotNull() & link["to"].isNull()
    after = (F.when(waits, rest).when(link.isNotNull(), _rest(rest, link["n"]))
             .otherwise(_rest(rest, F.col("run"))))
    reached = (F.when(waits, at).when(link.isNotNull(), _components(link["to"]))
               .otherwise(F.concat(at, F.slice(rest, 1, F.col("run")))))
    moved = found.select(*key, reached.alias("at"), after.alias("rest"), (~waits).alias("moved"))
    done = (F.size("rest") == 0) & F.col("moved")
    return (moved.withColumn("real", F.when(done, _join(at)))
            .unionByName(state.filter("real IS NOT NULL").withColumn("moved", F.lit(False))))


def linked_plugins(sites: DataFrame, files: DataFrame, details: DataFrame,
                   folder: str) -> DataFrame:
    """Listed plugins that a site reaches only through symbolic links.

    ``real_path`` is the folder that holds the plugin; ``has_module`` tells
    whether the backdoor module lies in it.
    """
    plugins = sites.select(*SITE, F.concat("site_dir", F.lit("/wp-content/plugins")).alias("base"))
    real = resolve(plugins.select("server", F.col("base").alias("path")), details, folder)
    links = real.filter("is_link").select("server", "path", "real")
    bases = real.filter(~F.col("is_link")).select("server", F.col("path").alias("base"),
                                                  F.col("real").alias("real_base"))
    # Links that run in circles lead nowhere, so a path that is one must not count as itself.
    linked = (details.filter("link_target IS NOT NULL").select("server", "path").distinct()
              .join(links, ["server", "path"], "left")
              .select("server", "path", F.struct("real").alias("link")))

    def through_links(df, column):
        known = linked.withColumnRenamed("path", column).withColumnRenamed("link", "_link")
        return df.join(known, ["server", column], "left").withColumn(
            column + "_real", F.when(F.col("_link").isNull(), F.col(column))
            .otherwise(F.col("_link.real"))).drop("_link")

    slugs = F.array(*[F.lit(s) for s in R.SLUGS])
    found = (plugins.join(bases, ["server", "base"])
             .select(*SITE, "base", "real_base", F.explode(slugs).alias("slug"))
             .select(*SITE, "slug", F.concat_ws("/", "base", "slug").alias("path"),
                     F.concat_ws("/", "real_base", "slug").alias("at")))
    found = through_links(found, "at").filter("at_real <> path").select(
        *SITE, "slug", "path", F.col("at_real").alias("real_path"),
        F.concat("at_real", F.lit("/" + R.MODULE_DIR)).alias("module"))
    found = through_links(found, "module")
    wanted = found.select(*SITE, "slug", "path", "real_path", F.explode(F.array(
        F.struct(F.col("real_path").alias("dir"), F.lit(False).alias("is_module")),
        F.struct(F.col("module_real").alias("dir"), F.lit(True).alias("is_module"))))
        .alias("w")).select(*SITE, "slug", "path", "real_path", "w.*")
    own = F.when(F.col("kind") == "dir", F.array("path")).otherwise(
        F.array().cast("array<string>"))
    folders = files.select("server", F.explode(F.concat(C.ancestors("path"), own)).alias("dir")) \
        .distinct()
    return (wanted.join(folders, ["server", "dir"])
            .groupBy(*SITE, "slug", "path", "real_path")
            .agg(F.bool_or("is_module").alias("has_module"),
                 F.bool_or(~F.col("is_module")).alias("exists"))
            .filter("exists").drop("exists"))
