"""Near duplicates among embeddings: k-means cells, and exact comparison within them.

Spherical k-means puts every vector into the cell of its nearest centroid.  A vector also visits
the cells whose border it is close to, since a near copy may have fallen on the other side.  Of two
vectors on both sides of a border, one is no further from it than half the angle between them, so
visits within half the largest angle of a link miss no link.  Within a cell, blocks of vectors are
compared by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.components import connected_components
from velomart.llm.stored import Workspace, table

#: Vectors per cell that the number of cells aims at, over all labels.
CELL_SIZE = 4000
MAX_CELLS = 2048
#: Vectors from which the centroids are learned.
TRAINING_VECTORS = 20_000
#: Vectors whose cosines with all centroids are held at once.
ASSIGNED = 1000
#: Residents or visitors of a cell compared in one task.
BLOCK = 1500


def spherical_means(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Unit centroids of unit vectors; fewer than ``cells`` if there are fewer vectors."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.permutation(len(vectors))[:cells]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def _units(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares from overflowing
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_to_visit(vectors: np.ndarray, centroids: np.ndarray, least: float) -> list[list[int]]:
    """For each unit vector its own cell, then those with a border within half the angle whose cosine is ``least``."""
    half = np.sqrt((1 - least) / 2)  # the sine of half that angle
    found = []
    for part in np.array_split(vectors, len(vectors) // ASSIGNED + 1):
        cosines = part @ centroids.T
        own = cosines.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, (centroids ** 2).sum(axis=1) + (centroids[own] ** 2).sum(axis=1)[:, None]
                                   - 2 * centroids[own] @ centroids.T))
        close = cosines.max(axis=1, keepdims=True) - cosines <= half * apart + 1e-6
        close[np.arange(len(part)), own] = False
        found += [[int(cell), *np.flatnonzero(row).tolist()] for cell, row in zip(own, close)]
    return found


def _assign(centroids: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            visits = [[0]] * batch.num_rows
            same = np.flatnonzero(sizes == centroids.shape[1])
            if len(same):
                units = _units(batch.column("embedding").take(pa.array(same)))
                for i, cells in zip(same, cells_to_visit(units, centroids, least)):
                    visits[i] = cells
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cells"])
    return run


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component number of each row and each column of a bipartite graph in which every column has a link."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for i in range(len(rows)):
        if rows[i] < 0:
            edge = np.array([i])
            while len(edge):
                rows[edge] = i
                reached = np.flatnonzero(linked[edge].any(axis=0) & (columns < 0))
                columns[reached] = i
                edge = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _compare(least: float):
    """Compare the residents of a cell with a block of residents and visitors."""
    schema = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("first_id")
        resident = np.flatnonzero(group.column("resident").to_numpy(zero_copy_only=False).astype(bool))
        other = np.flatnonzero(~group.column("resident").to_numpy(zero_copy_only=False).astype(bool))
        if not len(resident) or not len(other):
            return schema.empty_table()
        ids, copies = group.column("first_id").to_numpy(), group.column("copies").to_numpy()
        vectors = _units(group.column("embedding").combine_chunks())
        a, b = np.nonzero(vectors[resident] @ vectors[other].T >= least)
        differ = ids[resident[a]] != ids[other[b]]
        # Most vectors have no link: go on with those that have one.
        (resident, a), (other, b) = (np.unique(x[i[differ]], return_inverse=True) for x, i in ((resident, a), (other, b)))
        if not len(a):
            return schema.empty_table()
        linked = np.zeros((len(resident), len(other)), dtype=bool)
        linked[a, b] = True
        # A resident counts all its links here.  So does the other vector, unless it counts this link in its own cell.
        homes = np.array([cells[0] for cells in group.column("cells").take(pa.array(other)).to_pylist()])
        visited = np.zeros((len(resident), homes.max() + 1), dtype=bool)
        for i, cells in enumerate(group.column("cells").take(pa.array(resident)).to_pylist()):
            visited[i, [c for c in cells if c <= homes.max()]] = True
        links = np.concatenate([np.bincount(a, copies[other][b]),
                                np.bincount(b, copies[resident][a] * ~visited[a, homes[b]])]).astype(np.int64)
        nodes, root = np.concatenate([ids[resident], ids[other]]), ids[resident][np.concatenate(_roots(linked))]
        kept = np.flatnonzero((links > 0) | (nodes != root))
        return pa.table([pa.array(nodes[kept]), pa.array(root[kept]), pa.array(links[kept])], schema=schema)
    return run


def _centroids(vectors: DataFrame) -> np.ndarray:
    """Centroids from a sample of about ``TRAINING_VECTORS`` vectors of the most frequent length."""
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return np.zeros((1, 1))
    size, count = sizes[0]
    cells = min(MAX_CELLS, max(1, count // CELL_SIZE))
    dice = F.pmod(F.xxhash64("first_id"), F.lit(1_000_000)) / 1e6
    rows = (vectors.where((F.size("embedding") == size) & (dice < TRAINING_VECTORS / count))
            .select("first_id", "embedding").limit(2 * TRAINING_VECTORS).toArrow().combine_chunks())
    if not rows.num_rows:
        return np.zeros((1, size))
    return spherical_means(_units(rows.sort_by("first_id").column("embedding").combine_chunks()), cells)


def similar_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``least``, and group them.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked with it directly),
    ``component_id`` (the smallest ``vec_id`` reachable over links) and ``kept`` (whether it is that one).
    A vector links with nothing if its label is NULL, or if it is NULL, empty, zero, or holds a NULL, NaN or
    infinite component.  Vectors of different lengths do not link.  Equal vectors are compared as one.
    The result is exact: cells only save comparisons.
    """
    work = Workspace(embeddings.sparkSession, "similar-vectors")
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    every = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    vectors = every.where(usable)
    firsts = work.keep(vectors.groupBy("label", "embedding")
                       .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct")
    assigned = work.keep(firsts.mapInArrow(_assign(_centroids(firsts), least), "label " + dict(firsts.dtypes)["label"]
                                           + ", embedding array<double>, first_id long, copies long, cells array<int>"), "cells")
    found = work.keep(_blocks(assigned).applyInArrow(_compare(least), "node long, root long, n_links long"), "links")
    grouped = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), work, "groups")
    links = found.groupBy(F.col("node").alias("first_id")).agg(F.sum("n_links").alias("links"))
    groups = (firsts.join(links, "first_id", "left").join(grouped.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    linked = vectors.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = every.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                                  F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _blocks(assigned: DataFrame):
    """Every vector as a resident of its own cell and as a visitor of all its cells, dealt into blocks."""
    rows = (assigned.withColumn("size", F.size("embedding"))
            .select("*", F.explode("cells").alias("cell")).withColumn("home", F.col("cell") == F.col("cells")[0]))
    sizes = (rows.groupBy("label", "size", "cell")
             .agg(F.ceil(F.sum(F.col("home").cast("long")) / BLOCK).cast("int").alias("rows"),
                  F.ceil(F.count("*") / BLOCK).cast("int").alias("columns")).where("rows > 0"))
    own = F.expr("cast(pmod(xxhash64(first_id), rows) AS int)")
    visit = F.expr("cast(pmod(xxhash64(first_id), columns) AS int)")
    dealt = (rows.join(sizes, ["label", "size", "cell"])
             .withColumn("places", F.concat(
                 F.when(F.col("home"), F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(
                     own.alias("row"), c.alias("column"), F.lit(True).alias("resident")))).otherwise(F.array()),
                 F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(
                     r.alias("row"), visit.alias("column"), F.lit(False).alias("resident"))))))
    return (dealt.select("label", "size", "cell", "first_id", "copies", "cells", "embedding", F.explode("places").alias("p"))
            .select("*", "p.row", "p.column", "p.resident").drop("p")
            .groupBy("label", "size", "cell", "row", "column"))


def run_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among ``embeddings`` with the same label."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))
