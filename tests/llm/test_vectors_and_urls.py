"""Nearest vectors and URL rules against brute-force versions."""

import random
import re
from fnmatch import fnmatchcase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carestar.llm.neighbours import nearest_neighbours, search_shard
from carestar.llm.urls import SITE_RULES, compile_patterns, judge_urls, match_patterns


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[700:760] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (None, [1.0] * 24), (5080, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("shard", F.lit("x"))
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:10]
        assert [n[0] for n in near] == list(range(1, 11))
        assert all(abs(scores[i] - score) < 1e-9 for _, i, score in near)
        hits += len({i for _, i, _ in near} & set(best))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [12, 100, 500, 2500])
def test_neighbours_in_tables_of_any_size(size):
    vectors = np.random.default_rng(size).standard_normal((size, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pd.DataFrame({"vec_id": range(size), "vector": list(vectors)})
    found = search_shard(table, table[:40], 20)
    scores = vectors[:40] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, : min(20, size - 1)]
    near = found.groupby("query_id")["vec_id"].agg(set)
    assert sum(len(near[q] & set(b)) for q, b in enumerate(best.tolist())) >= 0.9 * best.size


def test_patterns_match_like_globs():
    rng = random.Random(3)
    patterns = ["".join(rng.choices("ab*", k=rng.randint(1, 9))) for _ in range(60)]
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(200)]
    got = match_patterns([t.encode() for t in texts], compile_patterns([p.encode() for p in patterns]))
    assert got.tolist() == [[fnmatchcase(t, p) for p in patterns] for t in texts]


def test_url_rules(spark):
    rng = random.Random(4)
    hosts = ["example.org", "WWW.Example.org", "notexample.org", "a.com", "com", "org", "example.net", "x.spam-farm.net", ""]
    urls = [f"{s}{h}{p}{q}" for s in ("http://", "") for h in hosts for p in ("", "/", "/es/1", "/en/12", "/fr/", "/de/x") for q in ("", "?a=/es/", "#://")]
    rows = list(enumerate(rng.sample(urls, len(urls)))) + [(900, None), (901, "http://" + "a" * 5000), (None, "http://a.org/")]
    for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect():
        url = dict(rows)[r.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [s for s in SITE_RULES if ("." + host).endswith("." + s[1]) and path.startswith(s[2])]
        best = max(fits, key=lambda s: len(s[1] + s[2]), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best[1] + best[2])
        assert r.verdict == (best[0] if best else "block" if "spam-" in host else "allow")
