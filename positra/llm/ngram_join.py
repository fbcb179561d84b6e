"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

A chosen-path join. One run sends every document down a path of n-grams, each the smallest by
another hash function; two sets agree in one as often as they are similar. Documents that share the first
n-gram meet in a bucket, and a bucket that is too large is split by the next one. A run may part two
similar documents, so runs are repeated until a pair at the threshold is missed less often than ``1 - recall``.

Buckets are compared by brute force on sketches: the smallest n-gram hash in each of many bins. Each bin
that differs stands for another n-gram that only one of the sets has. Short texts are so
parted only if they can't be similar; in long ones, similar sets differ in far fewer bins than are allowed.

Pairs whose sketches look similar form loose groups. Within these, the full n-gram sets are
compared, so every link that is returned is exact.

Documents with the same n-grams are compared once and counted as often as they occur. Large
buckets and groups are dealt into pairs of blocks, so none is gathered in one task.

Defined results: a text with fewer words than an n-gram is one short n-gram; texts without words, null
included, and rows without an id are linked to nothing; rows that repeat an id are one document
(with one of their texts, if these differ); an empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.llm.links import LINKED, components, deal_blocks, grouped, linked_rows, pieces
from positra.llm.storage import broadcast_if_small, stored

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BINS = 128
DEPTH = 3
BUCKET_ROWS = 64
BLOCK_ROWS = 256
SKETCH_SHARE = 0.62  # of equal bins, from which full sets of long texts are compared; a pair at 0.8 lies five deviations above
_MIX = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = 8_192  # n-grams that are compared at a time


def runs_needed(threshold: float, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met in a bucket with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def ngram_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different word n-grams of a text."""
    found = (text or "").encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(found) - words + 1) if found else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(words, len(found))):
        out = (out ^ hashes[k : k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sketch(hashes: np.ndarray, bins: int = BINS) -> np.ndarray:
    """16 bits of the smallest hash in each bin of the sorted ``hashes``; 0 for an empty bin."""
    at = (hashes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    out = np.zeros(bins, np.uint16)
    out[at[first]] = hashes[first] * _MIX >> np.uint64(48)
    return out


def bins_apart(sizes: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """In how many bins the sketches of two sets may differ, for each of ``sizes`` with each of ``others``:
    no more than similar sets of these sizes have n-grams apart, and no more than long ones ever need."""
    apart = (sizes[:, None] + others[None, :]) * ((1 - threshold) / (1 + threshold)) + 1e-9
    return np.minimum(apart, (1 - SKETCH_SHARE) * BINS)


def sketches(docs: DataFrame, words: int, runs: int) -> DataFrame:
    """``docs`` (id, text) with two hashes of the whole n-gram set, its size, the sketch, and the path of each run."""
    factors = np.random.default_rng(17).integers(2**63, size=runs * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def paths(hashes: np.ndarray) -> np.ndarray:
        least = np.full(runs * DEPTH, 2**64 - 1, np.uint64)
        for start in range(0, len(hashes), _COLUMNS):
            part = hashes[start : start + _COLUMNS]
            np.minimum(least, (factors[:, None] * part).min(axis=1), out=least)
        least = least.reshape(runs, DEPTH)
        at, out = np.arange(1, runs + 1, dtype=np.uint64), []
        for level in range(DEPTH):
            at = (at ^ least[:, level]) * _MIX
            at = at ^ (at >> np.uint64(31))
            out.append(at)
        return np.stack(out, axis=1).view(np.int64)

    @F.pandas_udf("struct<h1: long, h2: long, n: long, sketch: binary, paths: array<long>>")
    def summarise(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                hashes = ngram_hashes(text, words)
                if len(hashes):
                    both = np.frombuffer(xxhash.xxh3_128_digest(hashes.tobytes()), np.int64)
                    rows.append((int(both[0]), int(both[1]), len(hashes), sketch(hashes).tobytes(), paths(hashes).ravel()))
                else:
                    rows.append((None,) * 5)
            frame = pd.DataFrame(rows, columns=["h1", "h2", "n", "sketch", "paths"])
            yield frame.astype({"h1": "Int64", "h2": "Int64", "n": "Int64"})

    return docs.select("id", summarise("text").alias("s")).select("id", "s.*")


def buckets(rows: DataFrame, runs: int) -> DataFrame:
    """(bucket, id, size) for every bucket in which ``rows`` (id, paths) meet others."""
    at = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * DEPTH + 1, DEPTH)))
    open_rows, done = rows.select("id", at.alias("run", "path")), None
    for level in range(DEPTH):
        here = open_rows.withColumn("bucket", F.get("path", F.lit(level)))
        sizes = here.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        met = stored(here.join(sizes, "bucket"), "buckets")
        small = F.col("size") <= BUCKET_ROWS if level < DEPTH - 1 else F.lit(True)
        leaves = met.filter(small).select("bucket", "id", "size")
        done = leaves if done is None else done.unionByName(leaves)
        open_rows = met.filter(~small).select("id", "run", "path")
    return done


def likely_links(rows: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Pairs (id, leader) that chain together all ids of ``rows`` whose sketches look similar."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for low, high in pieces(batches, ["bucket"]):
            a, b = (np.frombuffer(b"".join(x["sketch"]), np.uint16).reshape(-1, BINS) for x in (low, high))
            apart = np.count_nonzero(a[:, None, :] != b[None, :, :], axis=2)
            links, ids = apart <= bins_apart(low["n"].to_numpy(), high["n"].to_numpy(), threshold), low["id"].to_numpy()
            if low is high:
                np.fill_diagonal(links, False)
            if links.any():
                other = ids if low is high else high["id"].to_numpy()
                yield linked_rows(ids, other, links, (np.ones(len(a)), np.ones(len(b)))).query("id != leader")

    met = buckets(rows.select("id", "paths"), runs).join(rows.select("id", "n", "sketch"), "id")
    return deal_blocks(met, ["bucket"], "size", BLOCK_ROWS).mapInPandas(compare, LINKED).select("id", "leader").distinct()


def common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``; all are sorted."""
    columns = np.intersect1d(np.concatenate(a), np.concatenate(b))
    out = np.zeros((len(a), len(b)), np.float32)

    def matrix(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(part, values), len(part) - 1)
        hit = part[at] == values
        found = np.zeros((len(sets), len(part)), np.float32)
        found[row[hit], at[hit]] = 1
        return found

    for start in range(0, len(columns), _COLUMNS):
        part = columns[start : start + _COLUMNS]
        left = matrix(a, part)
        out += left @ (left if a is b else matrix(b, part)).T
    return out


def exact_links(docs: DataFrame, groups: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links within ``groups`` (id, h1, copies, component, size) by the full n-gram sets of ``docs`` (id, text)."""

    @F.pandas_udf("binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: ngram_hashes(t, words).tobytes())

    def own(rows: pd.DataFrame) -> pd.DataFrame:
        """One row for each id, with the text that its sketch was made of."""
        right = [h == np.frombuffer(xxhash.xxh3_128_digest(v), np.int64)[0] for h, v in zip(rows["h1"], rows["ngrams"])]
        return rows[right].drop_duplicates("id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for low, high in pieces(batches, ["component"]):
            low, high = (own(low),) * 2 if low is high else (own(low), own(high))
            a = [np.frombuffer(v, np.uint64) for v in low["ngrams"]]
            b = a if low is high else [np.frombuffer(v, np.uint64) for v in high["ngrams"]]
            common = common_counts(a, b).astype(np.float64)
            every = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :] - common
            links, ids = common >= threshold * every - 1e-9, low["id"].to_numpy()
            if low is high:
                np.fill_diagonal(links, False)
            if links.any():
                other = ids if low is high else high["id"].to_numpy()
                yield linked_rows(ids, other, links, (low["copies"].to_numpy(), high["copies"].to_numpy()))

    rows = docs.join(broadcast_if_small(groups), "id").withColumn("ngrams", hashed("text")).drop("text")
    return deal_blocks(rows, ["component"], "size", BLOCK_ROWS).mapInPandas(compare, LINKED)


def similar_documents(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """(doc_id, n_links, class_id) for every row of ``docs`` (doc_id, text): how many other rows it is
    linked to, and the smallest id that links reach."""
    runs = runs_needed(threshold, recall)
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    known = sketches(rows.filter("id IS NOT NULL"), words, runs).filter("h1 IS NOT NULL")
    known = stored(known.groupBy("id").agg(F.min(F.struct("h1", "h2", "n", "sketch", "paths")).alias("s")).select("id", "s.*"), "sketches")
    sets = known.groupBy("h1", "h2")
    sets = stored(sets.agg(F.min("id").alias("id"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n", "sketch", "paths")]), "sets")
    loose = stored(components(likely_links(sets, runs, threshold)), "loose")
    sizes = loose.groupBy("component").agg(F.count("*").alias("size"))
    members = stored(loose.join(sizes, "component").join(sets.select("id", "h1", "copies"), "id"), "members")
    found = grouped(sets.select("id", "h1", "h2", "copies"), exact_links(rows, members, words, threshold))
    found = found.select("h1", "h2", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("class_id"))
    linked = known.select("id", "h1", "h2").join(found, ["h1", "h2"]).select("id", "n_links", "class_id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and class for every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
