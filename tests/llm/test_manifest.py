"""The dataset manifest against trees that are built node by node."""

import hashlib
import random

import pytest

from authlytics.llm.manifest import manifest, verify

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3]))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it on every level."""
    paths, above = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, at in enumerate(above):
            run = at - at % 3
            paths[i].append(("".join(digests[run:at]), "".join(digests[at + 1 : run + 3])))
        digests, above = [digest(*digests[i : i + 3]) for i in range(0, len(digests), 3)], [at // 3 for at in above]
    return digests[0], paths


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf(r) for r in members[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    found = {}
    for s, above in zip(sources, upper):
        for row, path in zip(members[s], trees[s][1]):
            found[row[0]] = (leaf(row), trees[s][0], root, digest(*(x for pair in path + above for x in pair)))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 1, "é": 4, "z": 10}, {"a": 1000, "b": 243, "c": 244, "d": 729, "e": 2}])
def test_manifest_equals_trees_built_node_by_node(spark, sizes):
    rng = random.Random(4)
    names = [s for s, n in sizes.items() for _ in range(n)]
    keys = rng.sample(range(-10_000, 10_000), len(names))
    rows = [(k, s, rng.choice([None, "", "a\nb", "日本 " * 50, f"text {k}"]), 1, "x") for k, s in zip(keys, names)]
    schema = "doc_id bigint, source string, text string, n int, `group` string"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    stored = manifest(docs, COLUMNS)
    found = {r.doc_id: r for r in verify(stored, docs, COLUMNS).collect()}
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in found.items()} == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found.values())

    changed = {k for k, _, text, *_ in rows if text == "a\nb"}
    now = spark.createDataFrame([(k, s, "a b" if k in changed else t, n, g) for k, s, t, n, g in rows if k != keys[0]], schema)
    found = {r.doc_id: r for r in verify(stored, now, COLUMNS).collect()}
    assert {k for k, r in found.items() if not r.verified} == changed | {keys[0]}
    assert found[keys[0]].folded_root is None


def test_many_groups_and_repeated_and_missing_keys(spark):
    rows = [(i, f"s{i}", "x") for i in range(300)] + [(1, "s1", "x"), (None, None, None), (None, "s1", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    found = verify(manifest(docs, COLUMNS), docs, COLUMNS).collect()
    assert len(found) == 303 and len({r.root for r in found}) == 1
    # Two rows without a key differ; only one of them can be the present one.
    assert [r.doc_id for r in found if not r.verified] == [None]
    assert verify(manifest(docs.where("false"), COLUMNS), docs, COLUMNS).count() == 0
