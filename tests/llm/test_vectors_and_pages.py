"""Vector search and page verdicts on small tables made up for these tests."""

import numpy as np

from framekit.llm.host_trust import judge_pages
from framekit.llm.multiprobe import nearest
from framekit.llm.shared import components


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[10:20] = points[5]
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    odd = [(5000, None, ""), (5001, [0.0] * 24, ""), (5002, [float("nan")] * 24, ""), (5003, [None] * 24, ""), (5004, [1.0], ""), (None, [1.0] * 24, "")]
    vectors = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>, cell string")
    found = nearest(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 5")).collect()
    hits = total = 0
    for q in {r.query_id for r in found}:
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(points)), distance))[:10]
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [distance[r.vec_id] for r in mine], atol=1e-12)
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
        total += 10
    assert hits / total >= 0.9
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 5), key=lambda r: r.rank)] == list(range(10, 20))
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_every_query_finds_its_nearest_at_any_scale(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 24))
    points *= 10 / np.linalg.norm(points, axis=1, keepdims=True)
    points[0] = 500.0  # far from all others
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    assert len(found) == 150
    hits = {}
    for q in range(0, 1500, 100):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits[q] = len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(distance)[:10].tolist()))
    assert hits[0] == 10 and sum(hits.values()) >= 0.9 * 150


def test_distrust_flows_back_over_links(spark):
    pages = [
        (1, "http://bad.net/fr/1", None), (2, "http://bad.net/es/2", ""),
        (3, "http://friend.org/x?y#z", '<a href="http://bad.net/">a</a>'), (4, "http://other.org/", "<a href='/local'>"),
        (5, "HTTPS://A.Example.COM/en/", ""), (6, None, None), (7, "no address", ""), (8, "http://good.com/", '<a href="//other.org/">'), (9, "http://bad.net/en/", ""),
    ]
    rows = {r.page_id: r for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (rows[5].host, rows[5].path, rows[5].rule, rows[5].verdict) == ("a.example.com", "/en/", "example.com/en/", "block")
    assert [rows[k].verdict for k in (1, 2, 3, 4, 6, 7, 8, 9)] == ["block", "block", "block", "allow", "allow", "allow", "allow", "block"]
    assert (rows[3].host, rows[3].path, rows[3].rule) == ("friend.org", "/x", None) and rows[6].host == rows[7].path == ""


def test_distrust_reaches_all_hosts_that_link_to_a_bad_one(spark):
    link = '<a href="http://{}/">'.format
    pages = [(0, "http://bad.net/fr/1", ""), *[(k, f"http://friend{k}.org/", link("bad.net")) for k in range(1, 101)]]
    pages += [(200, "http://good.com/", ""), (201, "http://fine.com/", ""), (202, "http://list.org/", link("bad.net") + link("good.com") + link("fine.com"))]
    rows = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k for k, v in rows.items() if v == "block"} == set(range(101))


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 120)}
