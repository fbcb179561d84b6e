"""Hash trees against a plain recomputation. All documents are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from positra.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """The top of a tree, and for each leaf the digests beside its way, from the leaf up."""
    beside = [[] for _ in nodes]
    above = list(range(len(nodes)))  # place of each leaf's ancestor
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for k, at in enumerate(above):
            beside[k] += [d for j, d in enumerate(runs[at // 2]) if j != at % 2]
        above, nodes = [at // 2 for at in above], [digest(*run) for run in runs]
    return nodes[0], beside


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted(((r[0] is not None, r[0] or 0, leaf(r)), r) for r in rows if r[2] == lang)
        trees[lang] = [m[0][2] for m in members], *climb([m[0][2] for m in members])
    root, beside = climb([trees[v][1] for v in langs])
    out = []
    for lang, above in zip(langs, beside):
        leaves, subroot, paths = trees[lang]
        out += [(d, subroot, root, digest(*path, *above)) for d, path in zip(leaves, paths)]
    return sorted(out)


def documents(n):
    rows = [(k, f"s{k % 3}", ("en", "de", None, "")[min(k % 7, 3)], k, "é" * (k % 5), "x") for k in range(n)]
    return rows + [(5, None, "en", None, None, None), (None, None, "-", 1, "", ""), (None, None, "en", 1, "", "")]


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_proofs_equal_a_plain_recomputation(spark, levels):
    rows = documents(40)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.audited(docs.withColumn("found", F.struct(*manifest.FIELDS)), levels).collect()
    assert sorted(tuple(r[1:5]) for r in found) == expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_changed_documents_lead_elsewhere(spark):
    docs = spark.createDataFrame(documents(9), SCHEMA)
    fields = {c: F.col(c) for c in manifest.FIELDS}
    for name, value in {"text": F.concat("text", F.lit("!")), "source": F.lit("")}.items():
        changed = F.struct(*[(value if c == name else v).alias(c) for c, v in fields.items()])
        for row in manifest.audited(docs.withColumn("found", changed)).collect():
            untouched = name == "text" and row["leaf"] == leaf((5, None, "en", None, None))
            assert row["verified"] == untouched


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", "")], SCHEMA)
    row = manifest.audited(one.withColumn("found", F.struct(*manifest.FIELDS))).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf((1, "a", "en", 1, "x")) and row["proof_sha256"] == digest()
    assert manifest.audited(one.limit(0).withColumn("found", F.struct(*manifest.FIELDS))).collect() == []


def test_equal_pages_are_stored_once(spark):
    rows = [(1, "a", "en", 1, "same", "")] * 8
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.audited(docs.withColumn("found", F.struct(*manifest.FIELDS)), levels=1).collect()
    assert len(found) == 8 and all(r["verified"] for r in found)
