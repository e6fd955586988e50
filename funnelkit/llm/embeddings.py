"""Near copies among embedding vectors, found through E8 lattice cells.

A random projection takes a unit vector to eight dimensions, where the nearest
point of the E8 lattice names its cell; near vectors mostly share a cell or lie in
neighbouring ones.  Several projections, each probing the nearest neighbour cells,
find nearly all near pairs, and the exact cosine decides.

Equal vectors are one row with a count, so copies never multiply the work.  A pair
that meets in several cells counts only in the first of them, so links are counted
where they are found and no table of pairs is made.  A cell with very many vectors
is dealt out in blocks, each pair of blocks to a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import components
from funnelkit.llm.shared import groups_of, map_batches, mix, written

TABLES = 5
PROBES = 5
SCALE = 2.4
"""Lattice units per unit of distance: larger cells find more pairs and compare more vectors."""
CELL_ROWS = 4096


def shortest_vectors() -> np.ndarray:
    """The 240 steps to the neighbours of an E8 lattice point."""
    pairs = [a * np.eye(8)[i] + b * np.eye(8)[j] for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    signs = 1 - 2 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate([pairs, signs[signs.prod(axis=1) > 0] / 2])


STEPS = shortest_vectors()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: the better one of whole and half coordinates with an even sum."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(near.sum(axis=1) % 2)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] < 0, -1, 1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The cells of each vector: for every table its own and the nearest neighbours, as hashes."""
    out = []
    for table in range(tables):
        plane = np.random.Generator(np.random.PCG64(table)).standard_normal((unit.shape[1], 8))
        x = unit @ plane * (SCALE / np.sqrt(8))
        own = nearest_point(x)
        near = np.argsort(-((x - own) @ STEPS.T), axis=1, kind="stable")[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + STEPS[near]], axis=1)
        key = np.full(points.shape[:2], table + 1, np.uint64)
        for k in range(8):
            key = mix(key * np.uint64(31) + (2 * points[:, :, k]).astype(np.int64).astype(np.uint64))
        out.append(key)
    return np.concatenate(out, axis=1).view(np.int64)


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), size)
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def _pairs_of_cell(part: pa.RecordBatch, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The near pairs of a cell, or of two blocks of one, that no smaller cell has too."""
    side, own_cells = part["side"].to_numpy(), np.stack(part["cells"].to_pylist())
    left, right = (np.flatnonzero(side != 1), np.flatnonzero(side != 0))
    unit = _unit(part["vector"], len(part["vector"][0]))
    found = [(left[:0], left[:0])]
    for begin in range(0, len(left), 512):
        i, j = np.nonzero(unit[left[begin : begin + 512]] @ unit[right].T >= least)
        i, j = left[begin + i], right[j]
        once = (side[i] == 0) | (i < j)
        i, j = i[once], j[once]
        for at in range(0, len(i), 4096):
            a, b = i[at : at + 4096], j[at : at + 4096]
            shared = (own_cells[a][:, :, None] == own_cells[b][:, None, :]).any(axis=2)
            first = np.where(shared, own_cells[a], np.iinfo(np.int64).max).min(axis=1) == part["cell"].to_numpy()[a]
            found.append((a[first], b[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that links connect each of ``count`` numbers with."""
    root = np.arange(count)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for end in (root[a], root[b]):
            np.minimum.at(root, end, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, "place", 8 << 20):
            place, ids, copies = (table[c].to_numpy() for c in ("place", "id", "copies"))
            rows = table.combine_chunks().to_batches()[0]
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            found = [(first[:0], first[:0])]
            for at, size in zip(first, np.diff(np.append(first, len(place)))):
                if size > 1:
                    a, b = _pairs_of_cell(rows.slice(at, size), least)
                    found.append((a + at, b + at))
            a, b = (np.concatenate(x) for x in zip(*found))
            # Links are added up; of the pairs only what holds a group together leaves the task.
            nodes, where = np.unique(ids[np.concatenate([a, b])], return_inverse=True)
            links = np.bincount(where, copies[np.concatenate([b, a])], len(nodes)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"id": nodes, "root": nodes[_roots(len(nodes), where[: len(a)], where[len(a) :])], "links": links})

    return run


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least`` and group what links connect.

    One row per row of ``vectors``: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id of the group) and ``kept``, true for
    that one.  Vectors that are null, empty, zero or hold null or non-finite numbers,
    and those without a label, link with nothing; so do vectors of different length.
    Ids are whole numbers; rows that are equal link with each other.
    """
    vector = F.col(vector_col)
    squares = F.aggregate(vector, F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    usable = F.coalesce((F.size(vector) > 0) & (squares > 0) & (squares < float("inf")) & F.col(label_col).isNotNull(), F.lit(False))
    label = F.struct(F.col(label_col), F.size(vector))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("own"), F.when(usable, F.struct(F.xxhash64(label, vector), F.xxhash64(vector, label))).alias("class"), F.xxhash64(label).alias("label"), vector.alias("vector"))
    classes = rows.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("own").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))

    def place(batch: pa.RecordBatch) -> dict:
        sizes = np.array([len(v) for v in batch["vector"]])
        label, own = batch["label"].to_numpy(), np.zeros((len(sizes), TABLES * (PROBES + 1)), np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            own[at] = cells(_unit(batch["vector"].take(pa.array(at)), size)) ^ label[at, None]
        return {c: batch[c] for c in ("class", "id", "copies", "vector")} | {"cells": pa.array(list(own), pa.list_(pa.int64()))}

    kinds = dict(classes.dtypes)
    classes = written(map_batches(classes, place, f"class {kinds['class']}, id bigint, copies bigint, vector {kinds['vector']}, cells array<bigint>"), "vector-classes")
    located = classes.select("id", F.explode("cells").alias("cell"))
    shared = located.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell", F.ceil(F.col("n") / cell_rows).alias("blocks"))
    dealt = located.join(shared, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1)
    dealt = dealt.select("id", "cell", side.alias("side"), F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("place"))
    met = dealt.join(classes.drop("class"), "id").repartition("place").sortWithinPartitions("place")
    found = written(met.mapInArrow(_compare(least), "id bigint, root bigint, links bigint"), "vector-links")

    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.select("class", "id", "copies").join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    of_class = of_class.select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    out = rows.select("own", "class").join(of_class, "class", "left").select(F.col("own").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "own").alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
