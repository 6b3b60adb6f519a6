"""Fixed input and output schemas.

Inputs are always read with these schemas, never inferred, so a malformed
file fails loudly instead of changing types downstream.
"""

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TARGETS = _struct(("target", S), ("extra_paths", T.ArrayType(S)), ("reachable", B))
HTTP_CAPTURES = _struct(("target", S), ("method", S), ("path", S), ("raw_headers", S), ("body", S))
CRAWL_CAPTURES = _struct(("target", S), ("captured_at", TS), ("method", S), ("path", S),
                         ("raw_headers", S))
SCRIPT_BODIES = _struct(("url", S), ("content", S))
FILE_INVENTORY = _struct(("server", S), ("path", S), ("kind", S), ("size_bytes", L),
                         ("mtime", TS), ("content", S))
FILE_DETAILS = _struct(("server", S), ("path", S), ("link_target", S), ("content", S))
DB_CATALOG = _struct(("server", S), ("db_name", S))
DB_BACKUPS = _struct(("server", S), ("file_name", S))
DB_TABLES = _struct(("server", S), ("db_name", S), ("table_name", S), ("row_count", L))
DB_ROWS = _struct(("server", S), ("db_name", S), ("table_name", S), ("row_id", L),
                  ("cells", T.ArrayType(S)))
SNAPSHOT_LOG = _struct(("server", S), ("db_name", S), ("run_at", TS), ("status", S),
                       ("size_bytes", L))
DOMAINS = _struct(("server", S), ("id", L), ("name", S))
HOSTING = _struct(("server", S), ("dom_id", L), ("asp_dot_net", S))
WATCHLIST = _struct(("server", S), ("domain", S), ("recipient", S), ("sender", S))
OBSERVATIONS = _struct(("server", S), ("domain", S), ("observed_at", TS), ("seq", L),
                       ("raw_value", S))
SETTING_STATE = _struct(("server", S), ("domain", S), ("status", S), ("observed_at", TS),
                        ("seq", L))

INPUTS = {
    "targets": TARGETS,
    "http_captures": HTTP_CAPTURES,
    "crawl_captures": CRAWL_CAPTURES,
    "script_bodies": SCRIPT_BODIES,
    "file_inventory": FILE_INVENTORY,
    "file_details": FILE_DETAILS,
    "db_catalog": DB_CATALOG,
    "db_backups": DB_BACKUPS,
    "db_tables": DB_TABLES,
    "db_rows": DB_ROWS,
    "snapshot_log": SNAPSHOT_LOG,
    "domains": DOMAINS,
    "hosting": HOSTING,
    "watchlist": WATCHLIST,
    "observations": OBSERVATIONS,
    "setting_state": SETTING_STATE,
}

# Outputs shared by several operators.
FINDINGS = _struct(("target", S), ("rule", S), ("method", S), ("path", S), ("ordinal", I),
                   ("severity", S), ("detail", S))
INDICATORS = _struct(("server", S), ("site_dir", S), ("indicator", S), ("slug", S),
                     ("path", S), ("detail", S))
TRANSITIONS = _struct(("server", S), ("domain", S), ("observed_at", TS), ("seq", L),
                      ("previous", S), ("status", S), ("alert_type", S))
OUTBOX = _struct(("server", S), ("domain", S), ("observed_at", TS), ("seq", L),
                 ("alert_type", S), ("recipient", S), ("sender", S), ("subject", S),
                 ("body", S))
