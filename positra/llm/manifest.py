"""A manifest that proves which documents a data set has, and that none was changed.

Each document has a digest, its leaf. The leaves of a group (such as a language), in order of their ids, form a hash
tree: every ``FANOUT`` digests in a row are hashed together, level by level, until one is left. The
digests of the groups form one more tree, whose top is the root of the whole data set.

The manifest stores what each digest was made of: digest to children, ``PAGE_LEVELS`` levels of a
tree in one record. To prove a document, its place in the tree is written as digits, which lead
from the root down through the records. At each level the children not taken are collected; in reverse,
from the leaf up, they are the proof. Hashing a leaf with its proof gives the root, unless either was changed.

Defined results: a null field is told apart from an empty one; a null group comes first; rows that repeat an id are
leaves of their own, ordered by their digests; a single leaf is its own root; an empty table gives an
empty result; other columns are not used.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from positra.llm.storage import stored
from positra.operators.sequence import sequence_numbers

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 2
PAGE_LEVELS = 9
HEX = 64  # characters of a digest
RECORDS = "array<struct<digest: string, children: array<string>>>"
# From the leaf up: the other digests hashed together with a node, and how many of them come before it.
PATH = "array<struct<before: int, others: string>>"


def leaf_digest(*fields: Column) -> Column:
    """The SHA-256 digest of a row; each field has its length in bytes before it, so no two rows read alike."""
    written = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in fields]
    return F.sha2(F.concat(*[F.coalesce(c, F.lit("-")) for c in written]), 256)


def _levels(size: int, most: int) -> int:
    """Levels of a page in a tree level of ``size`` nodes."""
    levels = 0
    while levels < most and FANOUT**levels < size:
        levels += 1
    return levels


def _page_records(most: int, size: int, nodes: list[str]) -> list[tuple]:
    """What the digests above ``nodes`` are made of, the topmost last."""
    records = []
    for _ in range(_levels(size, most)):
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records += zip(nodes, runs)
    return records


def _descended(most: int, size: int, top: str, records: list | None, places: list[int]) -> list[tuple]:
    """The nodes at ``places`` below ``top``, and the way from each up to it."""
    children = {record["digest"]: record["children"] for record in records or []}
    found = []
    for place in places:
        node, path = top, []
        for level in reversed(range(_levels(size, most))):
            digit = place // FANOUT**level % FANOUT
            run = children[node]
            path.append((digit, "".join(run[:digit] + run[digit + 1 :])))
            node = run[digit]
        found.append((node, path[::-1]))
    return found


@dataclass
class Trees:
    """Hash trees, stored in pages of ``levels`` levels. ``nodes`` (tree, size, place, digest and others) are the leaves with their places in trees of
    ``size`` leaves, ``records[k]`` (digest, records) the stored pages of height k, ``roots`` (tree, digest)."""

    levels: int
    nodes: DataFrame
    records: list[DataFrame]
    roots: DataFrame


def hash_trees(nodes: DataFrame, levels: int = PAGE_LEVELS) -> Trees:
    """The trees over ``nodes`` (tree, size, place, digest)."""
    page, page_records = FANOUT**levels, F.udf(partial(_page_records, levels), RECORDS)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    level, records = nodes.select("tree", "size", "place", "digest"), []
    while largest > 1:
        pages = level.groupBy("tree", "size", F.expr(f"place div {page}").alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("nodes")
        )
        pages = pages.withColumn("records", page_records("size", "nodes"))
        # A tree that already has a single node keeps it.
        top = F.coalesce(F.try_element_at("records", F.lit(-1))["digest"], F.get("nodes", F.lit(0)))
        pages = stored(pages.select("tree", F.expr(f"(size + {page - 1}) div {page}").alias("size"), "place", top.alias("digest"), "records"), "digests")
        # Equal pages are one record.
        records.append(pages.groupBy("digest").agg(F.first("records").alias("records")))
        level, largest = pages.drop("records"), -(-largest // page)
    return Trees(levels, nodes, records, level.select("tree", "digest"))


def descended(trees: Trees, starts: DataFrame) -> DataFrame:
    """``trees.nodes`` with the path of each: from the node to its tree's root, then on as ``starts`` (tree, digest, path) has it."""
    page = FANOUT**trees.levels
    way = F.udf(partial(_descended, trees.levels), f"array<struct<digest: string, path: {PATH}>>")
    kept = [c for c in trees.nodes.columns if c not in ("tree", "size", "place", "digest")]
    tops = starts.withColumn("place", F.lit(0).cast("long"))
    for height in reversed(range(len(trees.records))):
        unit = page**height
        wanted = trees.nodes.select(
            "tree",
            F.expr(f"(size + {unit - 1}) div {unit}").alias("size"),
            F.expr(f"place div {unit}").alias("node"),
            *(kept if height == 0 else []),
        )
        wanted = wanted if height == 0 else wanted.distinct()
        pages = wanted.groupBy("tree", "size", F.expr(f"node div {page}").alias("place")).agg(
            F.collect_list(F.struct("node", *(kept if height == 0 else []))).alias("wanted")
        )
        pages = pages.join(tops, ["tree", "place"]).join(trees.records[height], "digest", "left")
        found = pages.withColumn("found", way("size", "digest", "records", F.col("wanted.node")))
        each = found.select("tree", F.col("path").alias("above"), F.inline(F.arrays_zip("wanted", "found")))
        path = F.concat("found.path", "above").alias("path")
        tops = each.select("tree", F.col("wanted.node").alias("place"), "found.digest", path, *[f"wanted.{c}" for c in kept if height == 0])
        if height:
            tops = stored(tops, "paths")
    return tops if trees.records else trees.nodes.join(tops.drop("digest", "place"), "tree")


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their tree (the same number for all rows of a group), its size and their place in it."""
    numbered = sequence_numbers(rows, [group, *order], "_number")
    sizes = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_number").alias("tree"), F.count("*").alias("size"))
    placed = numbered.join(sizes, F.col(group).eqNullSafe(F.col("_group")))
    return placed.withColumn("place", F.col("_number") - F.col("tree")).drop("_number", "_group")


def proved(leaves: DataFrame, levels: int = PAGE_LEVELS) -> DataFrame:
    """``leaves`` (doc_id, lang, digest and others) with the digest of their language (``subroot``), the ``root`` and the ``path`` there."""
    trees = hash_trees(_placed(leaves, "lang", ["doc_id", "digest"]), levels)
    langs = trees.nodes.select("lang", "tree").distinct()
    subroots = stored(trees.roots.join(langs, "tree").withColumnRenamed("tree", "subtree").withColumn("all", F.lit(0)), "subroots")
    top = hash_trees(_placed(subroots, "all", ["lang"]), levels)
    root = top.roots.select("tree", "digest", F.array().cast(PATH).alias("path"))
    starts = descended(top, root).select(F.col("subtree").alias("tree"), "digest", "path")
    starts = stored(starts, "starts")
    found = descended(trees, starts).join(starts.select("tree", F.col("digest").alias("subroot")), "tree")
    return found.crossJoin(F.broadcast(top.roots.select(F.col("digest").alias("root")))).drop("tree", "size", "place")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its path lead to."""

    def up(node: Column, step: Column) -> Column:
        cut = step["before"] * HEX
        return F.sha2(F.concat(F.substring(step["others"], F.lit(1), cut), node, F.substring(step["others"], cut + 1, F.lit(FANOUT * HEX))), 256)

    return F.aggregate(path, leaf, up)


def audited(docs: DataFrame, levels: int = PAGE_LEVELS) -> DataFrame:
    """The manifest's proof for each of ``docs``, and whether the document as it was ``found`` later, a struct of the same fields, still leads to the root."""
    found = [F.col("found")[c] for c in FIELDS]
    leaves = docs.select("doc_id", "lang", leaf_digest(*[F.col(c) for c in FIELDS]).alias("digest"), leaf_digest(*found).alias("found"))
    proofs = proved(stored(leaves, "leaves"), levels)
    return proofs.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join("path.others", ""), 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
