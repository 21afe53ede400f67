"""Vector search and hard negatives against a comparison with every row, with odd rows among them."""

import math
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from authlytics.llm import negatives, search, vectors

# Workers import the library as well.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score int, cluster int"


def rows_around(seed: int, n: int, width: int = 6) -> list[tuple]:
    """Made-up vectors around a few directions, with many copies and ties, and odd ones."""
    rng = random.Random(seed)
    around = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    found = []
    for i in range(n):
        center = rng.choice(around)
        found.append([round(x + rng.gauss(0, 0.3), 1) for x in center] if i % 3 else around[0])
    odd = {3: None, 4: [], 5: [1.0, None], 6: [math.nan] * width, 7: [math.inf] * width, 8: [0.0] * width, 9: [2.5], 10: [0.0] * width}
    return [(i, odd.get(i, v), None if i == 20 else rng.randrange(3), "x", 1, None) for i, v in enumerate(found)] + [(None, [1.0] * width, 1, "x", 1, None)]


def whole(rows: list[tuple], scale: int) -> dict[int, tuple]:
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    return {r[0]: ([math.floor(x * scale) for x in r[1]], r[2]) for r in rows if r[0] is not None and usable(r[1])}


def inner(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(scope="module", params=[(1, 900), (2, 12)])
def made(request, spark):
    # Tenths are kept as doubles' nearest floats, as a stored table has them.
    rows = rows_around(*request.param)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    return table, [(r.vec_id, r.embedding, r.label) for r in table.collect()]


def test_top_matches_equal_a_comparison_with_all_rows(made):
    table, rows = made
    known = whole(rows, 1024)
    expected = set()
    for query in (i for i in known if i % 4 == 0):
        best = sorted((-inner(known[query][0], v), i) for i, (v, _) in known.items() if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = search.top_matches(table, table.where("vec_id % 4 = 0"))
    assert {tuple(r) for r in found.collect()} == expected and found.columns == ["query_id", "rank", "vec_id", "score"]
    assert search.top_matches(table.where("vec_id < 0"), table).count() == 0
    assert search.top_matches(table, table.where("vec_id < 0")).count() == 0


def test_cutoffs_of_a_search_come_from_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "new_folder", lambda spark, name: str(tmp_path / name))
    # With one component, the best rows of a part are the best of all.
    table = spark.range(1, 401).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double")).alias("embedding")).repartition(3)
    found = search.top_matches(table, table.where("vec_id in (1, 399)"), k=5, scale=1)
    cutoffs = spark.read.parquet(str(tmp_path / "search" / "cutoffs"))
    assert {r.query_id: r.cutoff for r in cutoffs.collect()} == {1: 396, 399: 399 * 395}
    assert [r.vec_id for r in found.where("query_id = 399").orderBy("rank").collect()] == [400, 398, 397, 396, 395]


def test_hard_negatives_equal_a_comparison_with_all_rows(made, monkeypatch):
    table, rows = made
    monkeypatch.setattr(negatives, "ANCHORS_PER_CENTER", 20)
    known = {i: r for i, r in whole(rows, 256).items() if r[1] is not None}
    expected = set()
    for anchor, (vector, label) in known.items():
        if anchor % 4:
            continue
        scores = sorted((-inner(vector, v), i, other) for i, (v, other) in known.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scores if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            expected |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    found = negatives.hard_negatives(table, F.col("vec_id") % 4 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert negatives.hard_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_a_walk_ends_before_rows_that_cannot_count(monkeypatch):
    rng = np.random.default_rng(1)
    others = np.concatenate([np.tile([100, 0], (50, 1)), rng.integers(-9, 10, (20_000, 2))])
    seen = []
    monkeypatch.setattr(negatives, "products", lambda a, b: seen.append(len(b)) or vectors.products(a, b))
    ranges = pa.array([[{"slot": 0, "low": negatives.LEAST, "high": negatives.MOST}]])
    member = pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([[10, 0]]), ranges], ["anchor", "vector", "ranges"])
    highest = np.linalg.norm(others, axis=1)
    order = np.argsort(-highest, kind="stable")
    found = negatives._walked(member, np.array([1]), order, np.ones(len(order), int), others[order], highest[order], 5, True)
    assert found["id"].to_pylist() == [0, 1, 2, 3, 4] and seen == [1024]


def test_inner_products_beyond_floating_point_are_exact():
    a = np.array([[(1 << 30) + 1, 3]])
    assert vectors.products(a, a).tolist() == [[((1 << 30) + 1) ** 2 + 9]]
