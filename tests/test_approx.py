"""Approximate queries stay within their stated error bounds of the exact answers."""

import math
import os

import pytest

from tests.compare import duck_connect
from tests.conftest import data_dir
from vhostwatch.plans import compromise_jobs as CJ
from vhostwatch.plans import http_jobs as HJ
from vhostwatch.plans import monitor_jobs as MJ


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_config_size_quantiles_rank_error(spark, scale):
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    con = duck_connect(d)
    sizes = {}
    for server, size in con.sql(f"""
        WITH s AS ({CJ.DISCOVER_SITES_SQL})
        SELECT s.server, f.size_bytes FROM s JOIN (SELECT DISTINCT server, path, size_bytes
            FROM file_inventory) f ON f.server = s.server AND f.path = s.site_dir || '/wp-config.php'
    """).fetchall():
        sizes.setdefault(server, []).append(size)
    got = {r.server: r for r in CJ.approx_config_size_quantiles(spark, d).collect()}
    assert set(got) == set(sizes)
    for server, vals in sizes.items():
        vals.sort()
        n = len(vals)
        assert got[server].sites == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            v = getattr(got[server], col)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - slack <= exact_rank <= hi + slack, (server, col, v, exact_rank, lo, hi)


def test_polled_domains_hourly_bounds(spark):
    d = data_dir("sf0.01")
    exact = dict(duck_connect(d).sql("""
        SELECT date_trunc('hour', observed_at) AS h, count(DISTINCT (server, domain))
        FROM observations GROUP BY 1""").fetchall())
    got = {r.window_start: r.domains for r in MJ.approx_polled_domains_hourly(spark, d).collect()}
    assert len(got) == len(exact)
    norm = {k.replace(tzinfo=None): v for k, v in exact.items()}
    for h, n in got.items():
        want = norm[h.replace(tzinfo=None)]
        if want < 100:
            assert n == want
        else:
            assert abs(n - want) <= 0.05 * want


def test_server_banner_top_bounds(spark):
    d = data_dir("sf0.01")
    inv = {r.server_value: r.site_count for r in HJ.server_banner_inventory(spark, d).collect()
           if r.server_value is not None}
    total = sum(inv.values())
    top = {r.server_value: r.site_count for r in HJ.approx_server_banner_top(spark, d).collect()}
    assert len(top) <= 10
    margin = 0.01 * total + 1
    for v, c in top.items():
        assert abs(c - inv[v]) <= margin
    ranked = sorted(inv.values(), reverse=True)
    tenth = ranked[9] if len(ranked) >= 10 else 0
    for v, c in inv.items():
        if c > tenth + margin:
            assert v in top
