"""Parts of URLs, rules, features, and how well the trees judge URLs that they haven't seen."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from cuadra.llm.url_verdicts import entropy, fit_url_model, host_of, judge_urls, longest_rule, path_of

RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/a": "block"}


def test_hosts_paths_and_rules(spark):
    expected = {
        "https://WWW.Shop.com/en/1?x=/y#z": ("www.shop.com", "/en/1", "www.shop.com/en/"),
        "http://a.shop.com/en/": ("a.shop.com", "/en/", "shop.com/en/"),
        "http://shop.com/en": ("shop.com", "/en", "com/"),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/"),
        "http://x.com?q=http://y.net/a": ("x.com", "", None),
        "//net/abc": ("", "", None),
        "ftp://net/abc\nd#e": ("net", "/abc\nd", "net/a"),
        "http://com": ("com", "", None),
        "": ("", "", None),
        "http://ÄB.net/b://c": ("Äb.net", "/b://c", None),
        None: ("", "", None),
    }
    urls = spark.createDataFrame([(u, "x") for u in expected], "url string, rule string")
    parts = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    assert {r.url: (r.host, r.path, r.found) for r in parts.select("*", longest_rule(RULES).alias("found")).collect()} == expected


def test_entropy_equals_its_definition(spark):
    texts = ["aab", "", "a", "a.b$c\\", "éééx"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", entropy(F.col("t")).alias("bits")).collect()
    for row in rows:
        shares = [n / len(row.t) for n in Counter(row.t).values()]
        assert math.isclose(row.bits, -sum(p * math.log2(p) for p in shares), abs_tol=1e-9)


def made_up_urls(n: int, seed: int) -> list[tuple[str, bool]]:
    """Blocked URLs have long hosts of digits and dashes and many parameters."""
    chance = random.Random(seed)
    rows = []
    for _ in range(n):
        name, bad = "".join(chance.choices("abcdefgh", k=6)), chance.random() < 0.4
        tail = "&".join(f"p{i}={chance.randint(0, 99999)}" for i in range(chance.randint(2, 6))) if bad else "page=1"
        rows.append((f"http://{name}-{chance.randint(100, 99999)}.top/{name}?{tail}" if bad else f"http://{name}.org/a/{name}.html?{tail}", bad))
    return rows


def test_trees_judge_unseen_urls(spark):
    labelled = spark.createDataFrame([*made_up_urls(400, 1), (None, True), ("http://x", None)], "url string, blocked boolean")
    unseen = made_up_urls(200, 2)
    pages = spark.createDataFrame([(i, url, 1.0) for i, (url, _) in enumerate(unseen)] + [(None, None, 1.0), (None, None, 1.0)], "page_id int, url string, score double")
    rows = judge_urls(pages, {"org/none/": "block"}, fit_url_model(labelled, rounds=5, depth=3)).collect()
    assert len(rows) == 202 and all(0 <= r.score <= 1 for r in rows)
    right = sum((r.verdict == "block") == unseen[r.page_id][1] for r in rows if r.page_id is not None)
    assert right >= 195


def test_without_labels_of_both_kinds_only_rules_block(spark):
    pages = spark.createDataFrame([(1, "http://a.net/abc"), (2, "http://a.net/b"), (3, None)], "page_id int, url string")
    assert fit_url_model(pages.select("url", F.lit(True).alias("blocked"))) is None
    assert fit_url_model(pages.select("url", F.lit(None).cast("boolean").alias("blocked"))) is None
    found = judge_urls(pages, RULES, None).collect()
    assert {(r.page_id, r.verdict, r.score) for r in found} == {(1, "block", None), (2, "allow", None), (3, "allow", None)}
    assert judge_urls(pages.limit(0), {}, None).count() == 0
