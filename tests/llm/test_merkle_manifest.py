"""The manifest against a plain recomputation of its trees, row by row."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from hackney.llm.merkle_manifest import folded, manifest, proven_documents, row_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields):
    return _hash(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(digests):
    """The top digest, and each leaf's siblings as (left, right) per level."""
    steps, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(at):
            pair = digests[place // 2 * 2 : place // 2 * 2 + 2]
            steps[leaf].append(("".join(pair[: place % 2]), "".join(pair[place % 2 + 1 :])))
            at[leaf] = place // 2
        digests = [_hash(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0], steps


def _plain_manifest(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, _leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text), r))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([leaf for _, _, leaf, _ in sorted(groups[name], key=lambda g: g[:3])]) for name in names}
    root, tops = _tree([trees[name][0] for name in names])
    for name, above in zip(names, tops):
        for (_, _, leaf, r), steps in zip(sorted(groups[name], key=lambda g: g[:3]), trees[name][1]):
            own = leaf
            if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None:
                own = _leaf(r.doc_id, r.source, r.lang, r.n_chars + 1, r.text)
            for left, right in steps + above:
                own = _hash(left, own, right)
            proof = _hash(*[part for step in steps + above for part in step])
            yield r.doc_id, leaf, trees[name][0], root, proof, own, own == root


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_documents_equal_a_plain_recomputation(spark, tables_root, table_set):
    tables = f"{tables_root}/{table_set}"
    got = proven_documents(spark, tables)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = [tuple(r) for r in got.collect()]
    assert sorted(rows) == sorted(_plain_manifest(spark.read.parquet(f"{tables}/documents.parquet").collect()))
    assert 0 < sum(not r[-1] for r in rows) < len(rows)


def _made_up(spark, rows):
    """Made-up rows with columns named like those the manifest uses inside."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, tree int, digest string").repartition(5)


@pytest.mark.parametrize("levels", [1, 3])
def test_small_blocks_uneven_groups_and_ties(spark, levels):
    rows = [(i, f"text {i}", "a") for i in range(21)] + [(5, "b", None), (None, "c", None), (1, None, ""), (2, "", "é")]
    rows += [(7, "same", "z")] * 3 + [(i, "one each", f"g{i}") for i in range(9)]
    found = manifest(_made_up(spark, rows), row_digest("doc_id", "text"), "lang", "doc_id", [F.col("lang").alias("name")], levels=levels)
    got = found.withColumn("top", folded("leaf", "steps")).collect()
    groups = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, text)))
    subroots = {name: _tree([leaf for *_, leaf in sorted(members)])[0] for name, members in groups.items()}
    root, _ = _tree([subroots[name] for name in sorted(groups, key=lambda name: (name is not None, (name or "").encode()))])
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((_leaf(i, text), subroots[lang]) for i, text, lang in rows)
    assert {r.root for r in got} == {r.top for r in got} == {root}


def test_one_row_and_no_row(spark):
    one = manifest(_made_up(spark, [(3, "x", "en")]), row_digest("doc_id"), "lang", "doc_id").collect()
    assert [(r.doc_id, r.leaf, r.root, r.steps) for r in one] == [(3, _leaf(3), _leaf(3), [])]
    assert manifest(_made_up(spark, []), row_digest("doc_id"), "lang", "doc_id").count() == 0
