"""Drops documents that break plain quality rules or whose rule statistics are anomalous.

Two plain rules come first: too few words, or too large a share of words in phrases that
the document repeats. An isolation forest then judges the rest: its trees split the rule
statistics of labelled documents at random, and a document is anomalous when few splits
set it apart from the good ones. The labels set the score from which one is rejected.

The forest and its threshold are fitted on all labelled documents: their statistics are dealt
out over the trees, each of which grows in a task of its own, and the threshold is taken from
the scores of all of them. Every document is then judged where it lies, without moving its text.

Defined results: null and empty texts have no words and fail the rules; without labelled
rows, or when all labels agree, the forest rejects nothing; repeated rows get equal
verdicts; other columns are kept, those named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.llm.storage import stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_upper",)
SCHEMA = ", ".join(f"{c} long" for c in COUNTS + MORE_COUNTS) + ", base_failed boolean, anomaly double, kept boolean"

TREES = 100
TREE_ROWS = 256  # the fewest rows of a tree, if there are as many
SCORE_DIGITS = 5
MAX_DEPTH = 12
MAX_GOOD_LOSS = 0.002
_STEP = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the list."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = runs * _STEP + hashes[k : k + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def rule_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS and MORE_COUNTS. Words are divided by ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = b"".join(words)
    trail = letters.translate(None, bytes(range(0x80, 0xC0)))  # one byte for each character
    return (
        len(words),
        len(trail),
        sum(letters.count(b) for b in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def rates(counts: np.ndarray) -> np.ndarray:
    """Word length and the shares of symbols and capitals, which don't depend on a text's
    length. Repeated lines and phrases are left to the plain rules: short good documents
    with one repeated line would look as rare as bad ones."""
    words, chars, symbols, _, _, upper = counts.astype(float).T
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([chars / words, symbols / words, upper / chars], axis=1)


def _expected_depth(n: float) -> float:
    """Mean depth of an unsuccessful search in a random tree of ``n`` rows."""
    return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grown_tree(rows: np.ndarray, good: np.ndarray, seed: int | list[int]) -> np.ndarray:
    """Random splits of ``rows`` as nodes (column, split, left, length): the right child follows the
    left; a leaf is its own child. Lengths are shares of the mean length for as many rows."""
    rng, scale = np.random.default_rng(seed), _expected_depth(len(rows)) or 1.0
    nodes: list[list[float]] = [[0, np.inf, 0, 0]]
    todo = [(0, rows, good, 0)]
    while todo:
        at, part, ok, depth = todo.pop()
        splittable = np.flatnonzero(part.min(axis=0) < part.max(axis=0))
        if depth >= MAX_DEPTH or ok.sum() < 2 or not len(splittable):
            nodes[at] = [0, np.inf, at, (depth + _expected_depth(ok.sum())) / scale]
            continue
        column = int(rng.choice(splittable))
        split = rng.uniform(part[:, column].min(), part[:, column].max())
        below = part[:, column] <= split
        nodes[at] = [column, split, len(nodes), 0]
        todo += [(len(nodes), part[below], ok[below], depth + 1), (len(nodes) + 1, part[~below], ok[~below], depth + 1)]
        nodes += [[0, np.inf, 0, 0], [0, np.inf, 0, 0]]
    return np.array(nodes)


class IsolationForest:
    """Random trees; ``score`` is near 1 for rows that few splits set apart from the good
    ones. Splits are drawn over the range of all rows, path lengths count the good ones:
    so a dense group of bad rows, far from the good ones, has short paths."""

    def __init__(self, trees: list[np.ndarray]):
        self.trees = trees

    def score(self, rows: np.ndarray) -> np.ndarray:
        length, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree in self.trees:
            column, child = tree[:, 0].astype(int), tree[:, 2].astype(int)
            at = np.zeros(len(rows), int)
            for _ in range(MAX_DEPTH):
                at = child[at] + (rows[every, column[at]] > tree[at, 1])
            length += tree[at, 3]
        return np.round(2.0 ** (-length / len(self.trees)), SCORE_DIGITS)


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def calibrated_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, max_good_loss: float = MAX_GOOD_LOSS) -> float:
    """The score above which most bad rows lie, of those above which at most a share of
    ``max_good_loss`` of the good rows lies. ``good`` and ``bad`` count the rows of each score."""
    if not good.sum() or not bad.sum():
        return float("inf")
    order = np.argsort(scores)[::-1]
    above = np.cumsum(good[order])
    return float(scores[order][np.searchsorted(above, int(max_good_loss * above[-1]), side="right")]) + 1e-9


def verdict(model: tuple[IsolationForest, float] | None):
    """A column function from text to the counts, the anomaly score and the verdict."""

    @F.pandas_udf(SCHEMA)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = np.array([rule_statistics(t) for t in texts], np.int64).reshape(-1, len(COUNTS + MORE_COUNTS))
            out = pd.DataFrame(counts, columns=COUNTS + MORE_COUNTS)
            out["base_failed"] = base_failed(counts)
            out["anomaly"] = model[0].score(rates(counts)) if model else 0.0
            out["kept"] = ~out["base_failed"] & (out["anomaly"] <= (model[1] if model else 1.0))
            yield out

    return judge


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``good``, ``base_failed`` and the counts of all labelled documents. The texts stay where they are."""
    known = labels.filter("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    counted = docs.select("doc_id", verdict(None)("text").alias("v")).select("doc_id", "v.*")
    return counted.join(known, "doc_id").select("doc_id", "good", "base_failed", *COUNTS, *MORE_COUNTS)


def grown_forest(rows: DataFrame) -> IsolationForest:
    """Every row of ``rows`` goes to at least one tree, and to more if the trees would have less than TREE_ROWS rows."""
    copies = min(TREES, -(-TREES * TREE_ROWS // rows.count()))
    ranked = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(F.xxhash64("doc_id", "good", *COUNTS, t), t.alias("tree")))
    dealt = rows.select(F.explode(F.slice(F.array_sort(ranked), 1, copies)["tree"]).alias("tree"), "good", *COUNTS, *MORE_COUNTS)

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        tree = int(part["tree"].iloc[0])
        nodes = grown_tree(rates(part[[*COUNTS, *MORE_COUNTS]].to_numpy()), part["good"].to_numpy(bool), [17, tree])
        return pd.DataFrame({"tree": [tree], "nodes": [nodes.ravel()]})

    trees = dealt.groupBy("tree").applyInPandas(grow, "tree int, nodes array<double>").toPandas().sort_values("tree")
    return IsolationForest([np.reshape(nodes, (-1, 4)) for nodes in trees["nodes"]])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float] | None:
    """The forest and its threshold, from all labelled documents."""
    # Filtered once stored: before, the filter would count each text a second time.
    rows = stored(labelled_statistics(docs, labels), "quality-statistics").filter("NOT base_failed")
    if rows.count() < 2:
        return None
    forest = grown_forest(rows)

    @F.pandas_udf("double")
    def anomaly(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(rates(counts.to_numpy())))

    # Scores are rounded, so their number is bounded whatever the number of rows.
    scores = rows.select("good", anomaly(F.struct(*COUNTS, *MORE_COUNTS)).alias("score")).groupBy("score")
    found = scores.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()
    return forest, calibrated_threshold(*(found[c].to_numpy() for c in ("score", "good", "bad")))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` plus the rule counts, ``base_failed``, ``anomaly`` and ``kept``."""
    model = fit(docs, labels)
    names = [*COUNTS, "base_failed", "anomaly", "kept"]
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names], _verdict(model).alias("_v"))
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != "_v"], *[F.col(f"_v.{c}") for c in names])


def _verdict(model) -> Column:
    return verdict(model)(F.col("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judged(docs, spark.read.parquet(f"{folder}/labels.parquet")).drop("text")
