"""Keep the compromise indicators current while inventory listings stream in.

An indicator can need rows from different micro-batches (a site's
wp-config.php in one, its plugin files in another), and every indicator only
depends on rows existing, so the set of indicators only grows. Each batch:

1. reduces its rows to narrow facts and keeps only the rows that can ever
   matter (the semi-join reduction of the batch scan), appending them to a
   facts table under ``facts/batch=<id>``;
2. recomputes the indicators of the sites the batch touched (every site
   above one of its rows, which includes sites it discovers) from all kept
   facts, and appends those not produced by earlier batches under
   ``indicators/batch=<id>``.

Each batch is written once into its own attempt folder and published; a
batch replayed after a failure finds its published attempt and writes
nothing, and step 2 compares only with earlier batches, so a restart neither
loses nor repeats rows. The kept facts are a small fraction of the inventory (listed
plugin trees, configs, droppers and files naming the command host).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.operators import compromise as M
from vhostwatch.sinks.tables import read_batches, write_batch

FACT_SCHEMA = ("server string, path string, kind string, size_bytes bigint, mtime timestamp, "
               "c2 boolean, chain boolean, loader boolean, sigs array<string>")
INDICATOR_SCHEMA = ("server string, site_dir string, indicator string, slug string, "
                    "path string, detail string")


def narrow_facts(files: DataFrame) -> DataFrame:
    """The per-row part of ``file_facts`` (no de-duplication), for a stream."""
    return M.file_facts(files, deduplicate=False)


def indicator_batch_writer(folder: str):
    """A ``foreachBatch`` function maintaining ``folder``/facts and /indicators."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts_dir, ind_dir = f"{folder}/facts", f"{folder}/indicators"
        write_batch(M.scan_relevant(batch), facts_dir, batch_id)
        facts = read_batches(spark, facts_dir, FACT_SCHEMA, below=batch_id + 1) \
            .dropDuplicates(["server", "path"])
        new = read_batches(spark, facts_dir, FACT_SCHEMA, below=batch_id + 1) \
            .filter(F.input_file_name().contains(f"/batch={batch_id}/"))
        sites = M.discover_sites(facts)
        # Only sites above a row of this batch can gain an indicator (a new
        # site's own wp-config.php is such a row), so only they are rescanned.
        touched = M.assign_to_sites(new, sites).select("server", "site_dir").distinct()
        current = M.indicators_from_site_files(M.assign_to_sites(facts, touched))
        earlier = read_batches(spark, ind_dir, INDICATOR_SCHEMA, below=batch_id) \
            .join(touched, ["server", "site_dir"], "left_semi")
        cur, old = current.alias("cur"), earlier.alias("old")
        same = [F.col(f"cur.{c}").eqNullSafe(F.col(f"old.{c}")) for c in M.INDICATOR_COLUMNS]
        write_batch(cur.join(old, same, "left_anti"), ind_dir, batch_id)

    return write


def read_indicators(spark, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/indicators", INDICATOR_SCHEMA).select(
        *M.INDICATOR_COLUMNS)
