"""Product search against all products, and dated URL lists case by case."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from changeline.llm import top_products, url_lists


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(300, 12)) * rng.lognormal(0, 1, (300, 1))
    data[7] = data[8]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 12), (403, [float("inf")] * 12), (None, [1.0] * 12), (404, [2.0, 3.0]), (404, [2.0, 3.0]), (405, [0.0] * 12)]
    vectors = top_products.quantise(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = top_products.top_products(vectors.where("vec_id % 5 = 0"), vectors, k=4, block_rows=50, query_rows=16).collect()
    data = np.floor(np.vstack([data, np.zeros(12)]) * 1024)
    ids = np.append(np.arange(300), 405)
    expected = set()
    for q in np.flatnonzero(ids % 5 == 0):
        scores = data @ data[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:4]
        expected |= {(int(ids[q]), r + 1, int(ids[i]), int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_products.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_lists_count_as_of_the_fetch(spark):
    day = lambda n: datetime(2025, 3, n)
    entries = [("spam", False, "Bad.example.com.", True, day(3)), ("spam", False, "bad.example.com", False, day(10)),
               ("ads", False, "example.com", True, day(5)), ("ok", True, "https://bad.example.com/good/", True, day(4)),
               ("spam", False, "tie.example.org", True, day(2)), ("spam", False, "tie.example.org", False, day(2)),
               ("spam", False, None, True, day(2))]
    lists = spark.createDataFrame(entries, "list string, allows boolean, pattern string, active boolean, dated timestamp")
    asked = [(1, "http://www.bad.example.com:80/x?q=1", day(2)), (2, "http://www.bad.example.com/x", day(3)), (3, "https://bad.example.com/good/page#a", day(6)),
             (4, "bad.example.com", day(10)), (5, "http://notbad.example.com/", day(4)), (6, "http://tie.example.org", day(9)), (7, None, day(9)), (8, "http://bad.example.com", None),
             (2, "http://www.bad.example.com/x", day(3))]
    captures = spark.createDataFrame([(*a, "x") for a in asked], "id int, url string, fetched_at timestamp, verdict string")
    found = url_lists.check_captures(captures, lists)
    verdicts = {r.id: (r.listed.blocked, r.listed.pattern, r.listed.lists) for r in found.collect()}
    assert verdicts == {
        1: (False, None, []), 2: (True, "bad.example.com", ["spam"]), 3: (False, "bad.example.com/good", ["ads", "spam"]),
        4: (True, "example.com", ["ads"]), 5: (False, None, []), 6: (False, None, []), 7: (False, None, []), 8: (False, None, []),
    }
    assert found.count() == 9 and found.columns == [*captures.columns, "listed"]
    assert url_lists.check_captures(captures.where(F.lit(False)), lists).count() == 0


def test_path_entries_cover_subdomains(spark):
    day = datetime(2025, 3, 1)
    lists = spark.createDataFrame([("spam", False, "example.com/bad", True, day)], "list string, allows boolean, pattern string, active boolean, dated timestamp")
    asked = ["http://www.example.com/bad/page", "https://a.b.example.com/bad", "http://example.com/bad?x", "http://www.example.com/badly", "http://www.example.com/", "http://bad.example.org/bad"]
    captures = spark.createDataFrame([(i, url, day) for i, url in enumerate(asked)], "id int, url string, fetched_at timestamp")
    found = url_lists.check_captures(captures, lists).where("listed.blocked").collect()
    assert sorted(r.id for r in found) == [0, 1, 2]
