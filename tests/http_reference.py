"""A plain-Python, site-by-site model of the HTTP audit rules, used as an
independent check of the Spark plan on small tables. Java's ``(?i)`` folds
ASCII only, so the patterns are compiled with ``re.ASCII``.
"""

from __future__ import annotations

import re

import pandas as pd

from vhostwatch.functions import rules as R


def _rx(p):
    return re.compile(p, re.ASCII)


SERVER_LEAK = _rx(R.SERVER_LEAK)
HTTPONLY, SECURE, SAMESITE = _rx(R.COOKIE_HTTPONLY), _rx(R.COOKIE_SECURE), _rx(R.COOKIE_SAMESITE)
JS_WRITE, SCRIPT_SRC, SBJS = _rx(R.JS_WRITE), _rx(R.SCRIPT_SRC), _rx(R.SBJS)
SBJS_SECURE, WPF_IGNORE = _rx(R.SBJS_SECURE), _rx(R.WPF_IGNORE)


def lines_of(raw):
    if raw is None:
        return []
    out = []
    for line in raw.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line:
            out.append(line)
    return out


def name_of(line):
    return line.split(":", 1)[0].strip(" \t").lower() if ":" in line else None


def status_of(lines):
    st = [x for x in lines if x.startswith("HTTP/")]
    if not st:
        return None
    m = re.match(r"^[^ \t]*[ \t]+([^ \t]+)", st[-1])
    return m.group(1) if m else None


def starts(line, name):
    return line.lower().startswith(name + ":")


def audit(data_dir: str) -> list[tuple]:
    """Findings as (target, rule, method, path, ordinal, severity, detail-or-None)."""
    targets = pd.read_parquet(f"{data_dir}/targets.parquet")
    caps = pd.read_parquet(f"{data_dir}/http_captures.parquet")
    scripts = pd.read_parquet(f"{data_dir}/script_bodies.parquet")
    script_of = dict(zip(scripts["url"], scripts["content"]))
    cap = {}
    for r in caps.itertuples(index=False):
        cap.setdefault((r.target, r.method, r.path), (r.raw_headers, r.body))

    sites = {}
    for r in targets.itertuples(index=False):
        t = r.target[:-1] if r.target.endswith("/") else r.target
        s = sites.setdefault(t, {"reach": [], "extra": []})
        s["reach"].append(None if pd.isna(r.reachable) else bool(r.reachable))
        if r.extra_paths is not None:
            s["extra"].append(list(r.extra_paths))

    out = []
    for t, s in sites.items():
        if True not in s["reach"]:
            continue
        extra = min(s["extra"]) if s["extra"] else []
        paths = list(R.DEFAULT_PATHS) + extra
        get_paths = list(dict.fromkeys(paths))

        def lines(method, path):
            raw = cap.get((t, method, path), (None, None))[0]
            return lines_of(raw)

        def body(path):
            return cap.get((t, "GET", path), (None, None))[1]

        out.append((t, "reachable", None, None, 0, "PASS", None))
        home = lines("HEAD", "/")

        def has(n, home=home):
            return any(starts(x, n) for x in home)

        out.append((t, "x_powered_by", "HEAD", "/", 0, "FAIL" if has("x-powered-by") else "PASS", None))
        server = [x for x in home if starts(x, "server")]
        sev = "FAIL" if any(SERVER_LEAK.search(x) for x in server) else ("WARN" if server else "PASS")
        out.append((t, "server_banner", "HEAD", "/", 0, sev, None))
        asp = has("x-aspnet-version") or has("x-aspnetmvc-version")
        out.append((t, "aspnet_version", "HEAD", "/", 0, "FAIL" if asp else "PASS", None))
        out.append((t, "x_generator", "HEAD", "/", 0, "WARN" if has("x-generator") else "PASS", None))
        for h in R.RECOMMENDED_HEADERS:
            out.append((t, h, "HEAD", "/", 0, "PASS" if has(h) else "WARN", None))

        any_cookie = False
        for method, path in [("GET", p) for p in get_paths] + [("POST", R.POST_PATH)]:
            cl = [x for x in lines(method, path) if name_of(x) == "set-cookie"]
            if method == "GET" and cl:
                any_cookie = True
            for i, x in enumerate(cl):
                ok = HTTPONLY.search(x) and SECURE.search(x) and SAMESITE.search(x)
                out.append((t, "cookie_flags", method, path, i, "PASS" if ok else "FAIL", x))
        if not any_cookie:
            out.append((t, "no_cookies", None, None, 0, "WARN", None))

        for p in R.SENSITIVE_PATHS:
            ls = lines("HEAD", p)
            st = status_of(ls)
            if st == "404":
                continue
            if st == "403":
                sev = "WARN"
            else:
                cc = [x for x in ls if starts(x, "cache-control")]
                if not cc:
                    sev = "FAIL"
                else:
                    low = cc[0].lower()
                    sev = "PASS" if all(d in low for d in R.NO_CACHE_DIRECTIVES) else "FAIL"
            out.append((t, "sensitive_cache", "HEAD", p, 0, sev, None))
        for p in R.PUBLIC_PATHS:
            cc = [x for x in lines("HEAD", p) if starts(x, "cache-control")]
            out.append((t, "public_cache", "HEAD", p, 0, "PASS" if cc else "WARN", None))

        eligible = [p for p in get_paths
                    if body(p) is not None and len(body(p).rstrip("\r\n")) >= R.MIN_PAGE_CHARS]
        js_any = False
        for p in eligible:
            for i, m in enumerate(JS_WRITE.finditer(body(p))):
                if i >= R.MAX_JS_WRITES:
                    break
                js_any = True
                text = m.group(0)
                out.append((t, "js_cookie_write", "GET", p, i,
                            "PASS" if "secure" in text.lower() else "FAIL", text[:120]))
        sb = False
        for p in eligible:
            b = body(p)
            if not SBJS.search(b):
                continue
            srcs = [m.group(1) for m in SCRIPT_SRC.finditer(b)]
            src = next((x for x in srcs if SBJS.search(x)), None)
            script = ""
            if src is not None:
                url = "https:" + src if src.startswith("//") else (t + src if src.startswith("/") else src)
                content = script_of.get(url) or ""
                script = content.encode("utf-8")[:R.MAX_SCRIPT_BYTES].decode("utf-8", "ignore")
            ok = SBJS_SECURE.search(b + "\n" + script)
            out.append((t, "sourcebuster", "GET", p, 0, "PASS" if ok else "FAIL", None))
            sb = True
            break
        wpf = False
        for p in eligible:
            b = body(p)
            a = [x for x in lines("GET", p) if name_of(x) == "set-cookie" and "_wpfuuid" in x.lower()]
            srcs = [m.group(1) for m in SCRIPT_SRC.finditer(b)]
            bb = any("wpforms-tracking" in x.lower() for x in srcs)
            c = any("_wpfuuid" in x.lower() and not WPF_IGNORE.search(x) for x in b.split("\n"))
            if a or bb or c:
                sev = ("WARN" if any(SECURE.search(x) for x in a) else "FAIL") if a else "WARN"
                out.append((t, "wpforms", "GET", p, 0, sev, None))
                wpf = True
                break
        if not (js_any or sb or wpf):
            out.append((t, "no_client_side", None, None, 0, "WARN", None))
    return out


def site_reachability(data_dir: str) -> dict:
    """Normalised target -> True, False or None, as the audit decides it."""
    targets = pd.read_parquet(f"{data_dir}/targets.parquet")
    out = {}
    for r in targets.itertuples(index=False):
        t = r.target[:-1] if r.target.endswith("/") else r.target
        v = None if pd.isna(r.reachable) else bool(r.reachable)
        prev = out.get(t, None)
        out[t] = True if (prev is True or v is True) else (False if (prev is False or v is False) else None)
    return out


def server_values(data_dir: str) -> dict:
    """Reachable site -> set of Server values on its HEAD '/' capture."""
    caps = pd.read_parquet(f"{data_dir}/http_captures.parquet")
    head = {}
    for r in caps.itertuples(index=False):
        if r.method == "HEAD" and r.path == "/":
            head.setdefault(r.target, r.raw_headers)
    out = {}
    for t, reach in site_reachability(data_dir).items():
        if reach is True:
            out[t] = {x.split(":", 1)[1].strip(" \t") for x in lines_of(head.get(t))
                      if name_of(x) == "server"}
    return out
