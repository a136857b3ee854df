"""URL rules against a direct test of every rule, and against SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from clickflow.llm import url_rules
from compare import assert_same

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "Shop.example.net/es/deep/er/"), ("allow", "example.org/page"), ("block", "example.org/page"),
         ("block", "b.c/a/"), ("allow", "c/a/b/"), ("block", None)]

# Made-up URLs, some of them broken on purpose.
URLS = [None, "", "no scheme.com/en/", "http://", "http://com", "http://com/", "https://EXAMPLE.com/en/1", "http://x.example.com/en",
        "http://www.example.com/en/?q=/es/", "http://a.www.Example.com/en/x#top", "http://badexample.com/en/", "http://a.net/es/",
        "http://a.net/es", "http://shop.example.net/es/deep/er/x", "http://shop.example.net/es/deep/", "http://example.org/page",
        "http://example.org/page?x", "http://example.org/page/", "http://example.com.:80/en/", "http://a.com?x=http://b.net/es/",
        "x\ny://a.net/es/\n/b#", "http://É.com/é/", "http://b.c/a/b/", "http://a.b.c/a/b/c", "http://" + "a." * 500 + "net/es/" + "d/" * 500]


def slow(url):
    parts = (url or "").split("://", 1)
    rest = parts[1] if len(parts) == 2 else ""
    at = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:at])
    path = rest[at:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in RULES[:-1]:
        name, _, below = rule.partition("/")
        name, below = name.lower(), "/" + below
        if ("." + host).endswith("." + name) and (path.startswith(below) if below.endswith("/") else path == below):
            fits.append((len(name + below), len(name), verdict, name + below))
    return (host, path, *(max(fits)[:1:-1] if fits else (None, "allow")))


def test_verdicts_equal_a_test_of_every_rule(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(3, URLS[6], "x"), (None, URLS[6], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    got = [tuple(r) for r in url_rules.judge(pages, rules).collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(((i, *slow(u)) for i, u, _ in rows), key=key)
    assert {r[4] for r in got} == {"allow", "block"}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0), "block").collect()} == {"block"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_equal_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, 'pages.parquet')}')")
    assert_same(url_rules.run_url_verdicts(spark, os.path.join(data_root, folder)), con, url_rules.URL_VERDICTS_SQL)
