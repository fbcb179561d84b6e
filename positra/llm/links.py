"""Links between rows: who is linked in blocks that tasks compare, and the groups that links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.llm.storage import stored

LINKED = "id long, n_links long, leader long"


def deal_blocks(rows: DataFrame, group: list[str], size: str, block_rows: int) -> DataFrame:
    """``rows`` for comparison with each other within their group, without gathering a group.

    A group of ``size`` rows is dealt by hash into blocks of about ``block_rows``, and each
    pair of blocks, ``_low`` and ``_high``, is a piece of work of its own. ``_block`` says in
    which of the two a row lies. The pieces come out together and sorted, for :func:`pieces`.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows)).cast("int")
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")}).drop("_other", size)
    keys = [*group, "_low", "_high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "_block", "id")


def pieces(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """The two blocks of each piece of work; both are the same frame where a block meets itself."""
    keys, held = [*group, "_low", "_high"], None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        values = batch[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield _halves(batch.iloc[a:b])
        held = batch.iloc[cuts[-2] :] if len(batch) else None
    if held is not None and len(held):
        yield _halves(held)


def _halves(piece: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    if piece["_low"].iat[0] == piece["_high"].iat[0]:
        return piece, piece
    low = (piece["_block"] == piece["_low"]).to_numpy()
    return piece[low], piece[~low]


def linked_rows(left: np.ndarray, right: np.ndarray, links: np.ndarray, weights: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    """From a matrix of links between the ids ``left`` and ``right``: for each linked id the
    weight that it is linked to, and the smallest id that it reaches here. If both sides are the
    same ids, the diagonal has to be empty."""
    same = left is right
    counts = links @ weights[1] if same else np.concatenate([links @ weights[1], weights[0] @ links])
    ids = left if same else np.concatenate([left, right])
    a, b = np.nonzero(links)
    b = b if same else b + len(left)
    leader = ids.copy()
    while True:
        lowest = np.minimum(leader[a], leader[b])
        before = leader.copy()
        np.minimum.at(leader, a, lowest)
        np.minimum.at(leader, b, lowest)
        if (leader == before).all():
            break
    found = counts > 0
    return pd.DataFrame({"id": ids[found], "n_links": counts[found].astype("int64"), "leader": leader[found]})


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for all ids of ``edges`` (id, leader): the smallest id that links reach.

    In every round, each id passes the smallest of its neighbours on to the larger ones, and
    then to the smaller ones, until all edges point to the smallest id of their component.
    The number of rounds grows with the logarithm of the longest chain.
    """

    def star(pairs: DataFrame, keep: str) -> DataFrame:
        """Links the neighbours that ``keep`` chooses to the smallest one of ``id`` and its neighbours."""
        lowest = pairs.groupBy("id").agg(F.min("leader").alias("_low")).withColumn("_low", F.least("_low", "id"))
        moved = pairs.join(lowest, "id").filter(keep).select(F.col("leader").alias("id"), F.col("_low").alias("leader"))
        return moved.unionByName(lowest.select("id", F.col("_low").alias("leader"))).filter("id <> leader").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "leader").cast("decimal(38,0)"))).first())

    falling = edges.select(F.greatest("id", "leader").alias("id"), F.least("id", "leader").alias("leader"))
    current = stored(falling.filter("id <> leader").distinct(), "edges")
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("leader").alias("id"), F.col("id").alias("leader")))
        current = stored(star(star(both, "leader > id"), "leader <> _low"), "edges")
        now = state(current)
        if now == before:
            break
        before = now
    leaders = current.select(F.col("leader").alias("id"), F.col("leader").alias("component")).distinct()
    return current.select("id", F.col("leader").alias("component")).unionByName(leaders)


def grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (id, ...) plus ``n_links`` and ``component``, from rows of :func:`linked_rows`."""
    links = stored(links, "links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = counts.join(components(links.select("id", "leader")), "id", "left")
    return (
        nodes.join(found, "id", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long")))
        .withColumn("component", F.coalesce("component", "id"))
    )
