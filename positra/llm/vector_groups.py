"""Groups vectors of equal label whose cosine similarity reaches a threshold.

An epsilon grid order join: on unit vectors, a cosine of at least ``threshold`` is a distance of at
most ``epsilon``. The vectors are sorted by their grid cells, ``epsilon`` wide, on the
leading principal axes, and cut into blocks. Only blocks whose boxes lie within epsilon are compared;
a task halves them again and again and skips the halves that are too far apart. Projecting never
lengthens a distance, so no link is lost, however well the axes fit.

Equal vectors are compared once and counted as often as they occur.

Defined results: vectors that are null, empty, zero or have null or non-finite components, and
rows without label or id, are linked to nothing and form groups of their own; vectors of
different length are never linked; an empty table gives an empty result; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.llm.links import LINKED, grouped, linked_rows
from positra.llm.storage import stored

THRESHOLD = 0.93
AXES = 4
AXES_SAMPLE = 5_000
BLOCK_ROWS = 1_024
LEAF_ROWS = 128
_KIND = ["label", "_size"]  # only vectors that agree in both are compared


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def principal_axes(vectors: DataFrame, sample: int = AXES_SAMPLE) -> dict[int, np.ndarray]:
    """The leading principal axes for each length of vector, from a seeded sample."""
    rows = vectors.orderBy(F.xxhash64("id")).limit(sample).select("vector").toPandas()["vector"]
    out = {}
    for size in {len(v) for v in rows}:
        values = unit(np.stack([v for v in rows if len(v) == size]))
        out[size] = np.linalg.svd(values - values.mean(axis=0), full_matrices=False)[2][:AXES].T
    return out


def _axes(axes: dict[int, np.ndarray], size: int) -> np.ndarray:
    return axes.get(size, np.eye(size)[:, :AXES])


def apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance of the boxes around two sets of points."""
    gap = np.maximum(np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)), 0)
    return float(np.sqrt((gap * gap).sum()))


def join_intervals(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the links between two intervals of the grid order (unit vectors)."""
    links, flat_a, flat_b = np.zeros((len(a), len(b)), bool), a @ axes, b @ axes
    epsilon = np.sqrt(2 - 2 * threshold) + 1e-9
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if a0 == a1 or b0 == b1 or apart(flat_a[a0:a1], flat_b[b0:b1]) > epsilon:
            continue
        if max(a1 - a0, b1 - b0) <= LEAF_ROWS:
            links[a0:a1, b0:b1] = a[a0:a1] @ b[b0:b1].T >= threshold
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            todo += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            todo += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
    return links


def grid_blocks(vectors: DataFrame, axes: dict[int, np.ndarray], epsilon: float) -> DataFrame:
    """``vectors`` (id, copies, label, _size, vector) in grid order, cut into blocks with their boxes."""

    @F.pandas_udf("array<long>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = [np.floor(unit(v[None, :]) @ _axes(axes, len(v)) / epsilon)[0].astype(int).tolist() for v in batch]
            yield pd.Series(rows, dtype=object)

    schema = (
        "block long, label string, _size int, low array<double>, high array<double>, "
        "ids array<long>, copies array<long>, vectors binary"
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            out = []
            for (label, size), rows in batch.groupby(_KIND, sort=False):
                for start in range(0, len(rows), BLOCK_ROWS):
                    part = rows.iloc[start : start + BLOCK_ROWS]
                    values = np.stack(part["vector"].to_list())
                    flat = unit(values) @ _axes(axes, size)
                    box = flat.min(axis=0), flat.max(axis=0)
                    out.append((number, label, size, *box, part["id"].to_numpy(), part["copies"].to_numpy(), values.tobytes()))
                    number += 1
            yield pd.DataFrame(out, columns=["block", *_KIND, "low", "high", "ids", "copies", "vectors"])

    order = [*_KIND, "_cells", "id"]
    placed = vectors.withColumn("_cells", cells("vector"))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("_cells")
    return stored(placed.mapInPandas(cut, schema), "blocks")


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks whose boxes lie within ``epsilon``. They meet in cells of the first axis,
    so that blocks which are far apart there are never paired."""
    first = lambda c: F.floor(F.get(c, F.lit(0)) / F.lit(epsilon)).cast("long")
    boxes = blocks.select("block", *_KIND, "low", "high")
    a = boxes.withColumn("_cell", F.explode(F.sequence(first("low") - 1, first("high") + 1)))
    b = boxes.withColumn("_cell", F.explode(F.sequence(first("low"), first("high"))))
    b = b.select(*_KIND, "_cell", *[F.col(c).alias(f"{c}_b") for c in ("block", "low", "high")])
    over, under = (F.zip_with(x, y, lambda x, y: x - y) for x, y in (("low", "high_b"), ("low_b", "high")))
    gaps = F.zip_with(over, under, lambda x, y: F.greatest(x, y))
    far = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + F.pow(F.greatest(gap, F.lit(0.0)), F.lit(2.0)))
    near = a.join(b, [*_KIND, "_cell"]).filter((F.col("block") <= F.col("block_b")) & (far <= epsilon * epsilon + 1e-9))
    return near.select("block", "block_b").distinct()


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between ``vectors`` (id, copies, label, _size, vector), as ``linked_rows`` has them."""
    epsilon = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    axes = principal_axes(vectors)
    blocks = grid_blocks(vectors, axes, epsilon)
    side = lambda s: blocks.select(*[F.col(c).alias(f"{c}{s}") for c in ("block", "_size", "ids", "copies", "vectors")])
    pairs = near_blocks(blocks, epsilon).join(side(""), "block").join(side("_b"), "block_b")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                yield _compared(row, axes, threshold)

    named = pairs.withColumnsRenamed({"_size": "size", "_size_b": "size_b"})
    return named.repartition("block", "block_b").mapInPandas(compare, LINKED)


def _compared(row: dict, axes: dict[int, np.ndarray], threshold: float) -> pd.DataFrame:
    size = row["size"]
    a = unit(np.frombuffer(row["vectors"], np.float32).reshape(-1, size))
    if row["block"] == row["block_b"]:
        links = join_intervals(a, a, _axes(axes, size), threshold)
        np.fill_diagonal(links, False)
        return linked_rows(row["ids"], row["ids"], links, (row["copies"], row["copies"]))
    b = unit(np.frombuffer(row["vectors_b"], np.float32).reshape(-1, size))
    links = join_intervals(a, b, _axes(axes, size), threshold)
    return linked_rows(row["ids"], row["ids_b"], links, (row["copies"], row["copies_b"]))


def vector_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) plus n_links, component_id and kept."""
    names = ("n_links", "component_id", "kept")
    kept = [c for c in vectors.columns if c not in names]
    vector = F.col("embedding").cast("array<float>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & (length > 0)
    # Equal vectors share two 64-bit hashes. The others get none and so match nothing below.
    keyed = vectors.select(*[F.col(f"`{c}`") for c in kept]).withColumns(
        {"_h1": F.when(usable, F.xxhash64("label", vector)), "_h2": F.when(usable, F.xxhash64(F.lit(7), "label", vector))}
    )
    classes = stored(
        keyed.filter("_h1 IS NOT NULL")
        .groupBy("_h1", "_h2")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first(F.col("label").cast("string")).alias("label"),
            F.first(vector).alias("vector"),
        )
        .withColumn("_size", F.size("vector")),
        "vectors",
    )
    links = linked_vectors(classes.drop("_h1", "_h2"), threshold)
    found = grouped(classes.select("id", "_h1", "_h2", "copies"), links)
    found = found.select("_h1", "_h2", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    return (
        keyed.join(found, ["_h1", "_h2"], "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long")))
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
        .select(*[F.col(f"`{c}`") for c in kept], *names)
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and whether it stays, for every vector of the table."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    return vector_groups(vectors).drop("embedding")
