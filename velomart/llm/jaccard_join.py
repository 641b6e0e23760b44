"""Similarity join of documents on the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures.  Sets are put into size bands so
that similar sets lie in the same band or in neighbouring ones.  For a band, at
most ``k`` shingles can be in one of two similar sets but not in the other.  The
hash domain is cut into partitions, and each partition into cells.  With enough
partitions, at least one holds no more than one of the ``k`` differences, so
leaving out each of its cells in turn gives a subset of cells with equal content
in both sets.  The hash of such a subset is a signature; two similar sets always
share one.

A few partitions more than needed guarantee several shared signatures.  That
allows each set to leave out as many of its signatures, less one.  It leaves out
those that dissimilar sets often share: made of few shingles, or only of shingles
known from many documents, such as a notice or a quoted passage.  Which shingles are
common is learned from a sample; that sample affects the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.llm.components import connected_components
from velomart.llm.stored import Workspace, table
from velomart.llm.words import hashed_words, mix, shingle_set, slices

#: Cells of a partition; a signature covers all but one of them.
CELLS = 3
#: Documents are sent to tasks in blocks of about this weight: a document weighs its shingles and DOCUMENT_WEIGHT.  A large
#: candidate group sends each document to many blocks, so larger blocks mean fewer copies.
BLOCK_WEIGHT = 1_920_000
DOCUMENT_WEIGHT = 50
#: Weight of the documents that a task compares at once; bounds its memory.
COMPARED_WEIGHT = 120_000
#: Documents from which common shingles are learned, how many of them must hold one, and most shingles kept.
SAMPLED_DOCUMENTS, COMMON_FROM, MOST_COMMON = 5000, 4, 50_000
#: A shingle that this many documents of a block share is counted by matrix products.
COMMON = 48


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words and the least Jaccard similarity, in hundredths."""

    words: int = 5
    percent: int = 80

    def bands(self, largest: int) -> np.ndarray:
        """First set size of each band: sets alike enough are at most one band apart."""
        return _bands(self.percent, int(largest).bit_length())

    def differences(self, band: int, bands: np.ndarray) -> int:
        """Most shingles that only one of two similar sets has, the smaller set being in this band."""
        return int((bands[band + 1] - 1) * (100 - self.percent) // self.percent)


@lru_cache(maxsize=64)
def _bands(percent: int, bits: int) -> np.ndarray:
    firsts = [1]
    while firsts[-1] < 1 << bits or len(firsts) < 3:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return np.array([*firsts, firsts[-1] * 100 // percent + 1], dtype=np.int64)


def signatures(shingles: np.ndarray, like: Similarity, common: np.ndarray | None = None) -> np.ndarray:
    """The signatures of one set; two sets that are similar but not equal share at least one.

    ``common`` flags common shingles by the first 20 bits of their hash, the same for all sets.
    """
    size = len(shingles)
    if not size:
        return shingles
    bands = like.bands(size)
    own = int(np.searchsorted(bands, size, side="right")) - 1
    known = np.zeros(size, dtype=bool) if common is None else common[shingles >> np.uint64(44)]
    found = [_band_signatures(shingles, band, like.differences(band, bands), known) for band in (own - 1, own) if band >= 0]
    return np.concatenate(found) if found else shingles[:0]


def _band_signatures(shingles: np.ndarray, band: int, differences: int, known: np.ndarray) -> np.ndarray:
    if not differences:
        return shingles[:0]  # only equal sets are similar
    spare = 1 + differences // 6
    partitions = differences // 2 + spare
    cells, size = partitions * CELLS, len(shingles)
    # The high half of the hash picks the cell, so every set cuts the domain alike.
    at = ((shingles >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
    # Sorted hashes lie in cell order: a cell's content is a difference of running sums.
    edges = np.searchsorted(at, np.arange(cells + 1))
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    content = (sums[edges[1:]] - sums[edges[:-1]]).reshape(partitions, CELLS)
    rare = np.append(0, np.cumsum(~known))
    # A rare shingle weighs more than any number of common ones.
    held = ((rare[edges[1:]] - rare[edges[:-1]]) * (size + 1) + np.diff(edges)).reshape(partitions, CELLS)
    rest = content.sum(axis=1, dtype=np.uint64, keepdims=True) - content
    count = (held.sum(axis=1, keepdims=True) - held).ravel()
    label = np.arange(cells, dtype=np.uint64) + np.uint64(band << 40)
    out = mix(rest.ravel() + mix(label + np.uint64(1)))
    if spare > 1:
        out = out[np.lexsort((out, count))[spare - 1:]]
    return out


def _describe(like: Similarity):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, borders = hashed_words(part.column("text"))
                out = np.zeros((3, part.num_rows), dtype=np.uint64)
                for i in range(part.num_rows):
                    found = shingle_set(words[borders[i]:borders[i + 1]], like.words)
                    out[:, i] = len(found), found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), *(pa.array(x.view(np.int64)) for x in out)], schema=schema)
    return run


def _sign(like: Similarity, common: np.ndarray):
    schema = pa.schema([("signature", pa.int64()), ("doc_id", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets of this partition of the table: copies sign once
        for batch in batches:
            for part in slices(batch, "text"):
                words, borders = hashed_words(part.column("text"))
                ids = part.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
                found, owners = [], []
                for i in range(part.num_rows):
                    shingles = shingle_set(words[borders[i]:borders[i + 1]], like.words)
                    content = int(mix(shingles).sum(dtype=np.uint64)) << 64 | int(shingles.sum(dtype=np.uint64))
                    if content not in seen:
                        seen.add(content)
                        found.append(signatures(shingles, like, common))
                        owners.append(i)
                if found:
                    signed = _thinned(np.concatenate(found), np.repeat(ids[owners], [len(x) for x in found]))
                    yield pa.RecordBatch.from_arrays([pa.array(signed[0].view(np.int64)), pa.array(signed[1])], schema=schema)
    return run


def _thinned(signed: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer rows that connect the same documents: each signature leaves with its first document only.

    Any other document that shares it here is tied to that first one by a signature of their own, once
    for each such pair.  So a signature that very many documents share never fills a task.
    """
    order = np.lexsort((ids, signed))
    signed, ids = signed[order], ids[order]
    first = np.append(True, signed[1:] != signed[:-1]) if len(signed) else np.zeros(0, dtype=bool)
    heads = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))] if len(ids) else ids
    tied = np.unique(np.stack([heads[~first], ids[~first]]), axis=1)
    own = mix(mix(tied[0].view(np.uint64)) + tied[1].view(np.uint64))
    return np.concatenate([signed[first], own, own]), np.concatenate([ids[first], tied[0], tied[1]])


def _common_shingles(texts: DataFrame, documents: int, like: Similarity) -> np.ndarray:
    """Flags, by the first 20 bits of the hash, of shingles that many of the sampled documents hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, borders = hashed_words(part.column("text"))
                found = [shingle_set(words[a:b], like.words) for a, b in zip(borders, borders[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["shingle"])
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    rows = (texts.where(dice < SAMPLED_DOCUMENTS / max(1, documents)).select("text").mapInArrow(run, "shingle long")
            .groupBy("shingle").count().where(F.col("count") >= COMMON_FROM)
            .orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).select("shingle").toArrow())
    out = np.zeros(1 << 20, dtype=bool)
    out[rows.column("shingle").to_numpy().astype(np.int64).view(np.uint64) >> np.uint64(44)] = True
    return out


def _shingle_rows(like: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, borders = hashed_words(part.column("text"))
                sets = [shingle_set(words[borders[i]:borders[i + 1]], like.words).tobytes() for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in ("doc_id", "candidate_group", "blocks")), pa.array(sets, pa.binary())],
                    names=["doc_id", "candidate_group", "blocks", "shingles"])
    return run


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """For each pair of sets, how many shingles both hold."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    held = np.diff(np.append(first, len(shingles)))
    both = np.zeros((n, n), dtype=np.float32)
    common = np.flatnonzero(held > COMMON)
    for i in range(0, len(common), 2048):
        chosen = common[i:i + 2048]
        has = np.zeros((n, len(chosen)), dtype=np.float32)
        for j, k in enumerate(chosen):
            has[owner[first[k]:first[k] + held[k]], j] = 1
        both += has @ has.T
    flat = np.zeros(n * n, dtype=np.int64)
    for times in range(2, COMMON + 1):  # shingles that so many sets share, all pairs at once
        at = first[held == times]
        for some in np.array_split(at, max(1, len(at) * times * times >> 22)):
            who = owner[some[:, None] + np.arange(times)]
            flat += np.bincount((who[:, :, None] * n + who[:, None, :]).ravel(), minlength=n * n)
    both += flat.reshape(n, n)
    both[np.arange(n), np.arange(n)] = [len(s) for s in sets]
    return both.astype(np.int64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it reaches."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            edge = np.array([i])
            while len(edge):
                root[edge] = i
                edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
    return root


def _pieces(members: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """``members`` in pieces of which any two can be compared at once."""
    piece = np.cumsum(weights[members]) * 2 // COMPARED_WEIGHT
    return np.split(members, np.flatnonzero(np.diff(piece)) + 1) if len(members) else []


def linked_sets(sets: list[np.ndarray], side: np.ndarray, like: Similarity) -> np.ndarray:
    """For each set, the first one of its component.

    If ``side`` tells two sides apart, links between them are found for certain, and links within a side may be left out.
    """
    root = np.arange(len(sets))
    weights = np.array([len(s) + DOCUMENT_WEIGHT for s in sets])
    if side.any():
        pairs = product(*(_pieces(np.flatnonzero(side == k), weights) for k in (0, 1)))
    else:
        pairs = combinations_with_replacement(_pieces(root, weights), 2)
        if weights.sum() <= COMPARED_WEIGHT:
            pairs = [(root, root)]
    for some, others in pairs:
        members = np.union1d(some, others)
        if (root[members] == root[members[0]]).all():
            continue  # connected already
        both = shared_shingles([sets[i] for i in members])
        sizes = both.diagonal()
        found = _roots(100 * both >= like.percent * (sizes[:, None] + sizes[None, :] - both))
        for a, b in zip(members, members[found]):
            if root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root[root == high] = low
    return root


def _compare(like: Similarity):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in group.column("shingles")]
        root = linked_sets(sets, group.column("side").to_numpy(), like)
        linked_to = np.flatnonzero(root != np.arange(len(root)))
        return pa.table([pa.array(ids[linked_to]), pa.array(ids[root[linked_to]])], schema=schema)
    return run


def similar_documents(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Words are runs without ASCII white space, A-Z taken as a-z.  Two
    documents link when the Jaccard similarity of their shingle sets reaches the
    threshold.  Returns one row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links.  A text with
    fewer words than a shingle counts as one shingle.  A NULL text or one without
    words has no shingles and links with nothing, not even with its like.  An
    empty table gives an empty result.

    Equal sets are one from the start.  Sets that share a signature form candidate
    groups, and each group is compared exactly: in one task if it is small, else by
    size band in pairs of blocks of bounded size.  Pairs of documents never become rows.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "similar-documents")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = work.keep(texts.mapInArrow(_describe(like), "doc_id long, n_shingles long, set_a long, set_b long"), "sets")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    copies = work.keep(sets.join(firsts, same, "left")
                       .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "copies")

    candidates = _candidate_groups(texts, copies, like, work)
    links = _verified_links(texts, copies, candidates, like)
    found = connected_components(links, work, "links")
    return (copies.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))


def _candidate_groups(texts: DataFrame, copies: DataFrame, like: Similarity, work: Workspace) -> DataFrame:
    """``first_id`` and ``candidate_group`` of all distinct sets that share signatures with another."""
    common = _common_shingles(texts, copies.count(), like)
    signed = texts.mapInArrow(_sign(like, common), "signature long, doc_id long")
    hubs = (signed.withColumn("hub", F.expr("min(doc_id) OVER (PARTITION BY signature)"))
            .where("hub < doc_id").select("hub", "doc_id").distinct())
    first = copies.select("doc_id", "first_id")
    pairs = (work.keep(hubs, "hubs")
             .join(first.select("doc_id", F.col("first_id").alias("b")), "doc_id")
             .join(first.select(F.col("doc_id").alias("hub"), F.col("first_id").alias("a")), "hub").select("a", "b"))
    grouped = connected_components(pairs, work, "candidates")
    return (grouped.select(F.col("node").alias("first_id"), F.col("component").alias("candidate_group"))
            .unionByName(grouped.select(F.col("component").alias("first_id"),
                                        F.col("component").alias("candidate_group")).distinct()))


def _dealt(copies: DataFrame, candidates: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id``, ``candidate_group`` and the ``blocks`` in which a document is compared with others of its group."""
    largest = copies.agg(F.max("n_shingles")).first()[0] or 1
    starts = F.lit([int(x) for x in like.bands(largest)])
    members = (candidates.join(copies.where("doc_id = first_id").drop("first_id"), F.col("first_id") == F.col("doc_id"))
               .select("doc_id", "candidate_group", (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
                       F.size(F.filter(starts, lambda start: start <= F.col("n_shingles"))).alias("band")))
    groups = (members.groupBy("candidate_group", "band").agg(F.sum("weight").alias("weight"))
              .groupBy("candidate_group").agg(F.sum("weight").alias("total"), F.collect_set("band").alias("bands"),
                                              F.ceil(F.max("weight") * 2 / BLOCK_WEIGHT).cast("int").alias("parts")))
    return (members.join(groups, "candidate_group")
            .withColumn("part", F.expr("cast(pmod(xxhash64(doc_id), parts) AS int)"))
            .select("doc_id", "candidate_group", F.expr(f"""
                CASE WHEN total <= {BLOCK_WEIGHT} THEN array(struct(0 AS band, 0 AS x, 0 AS y, 0 AS side))
                ELSE concat(
                    transform(sequence(0, parts - 1),
                              q -> struct(band AS band, least(part, q) AS x, greatest(part, q) AS y,
                                        cast(part > q AS int) AS side)),
                    CASE WHEN array_contains(bands, band + 1)
                         THEN transform(sequence(0, parts - 1), q -> struct(band AS band, part AS x, parts + q AS y, 0 AS side))
                         ELSE array() END,
                    CASE WHEN array_contains(bands, band - 1)
                         THEN transform(sequence(0, parts - 1), q -> struct(band - 1 AS band, q AS x, parts + part AS y, 1 AS side))
                         ELSE array() END) END""").alias("blocks")))


def _verified_links(texts: DataFrame, copies: DataFrame, candidates: DataFrame, like: Similarity) -> DataFrame:
    """Links ``a``, ``b`` between distinct sets, enough of them to connect all that are similar."""
    return (texts.join(_dealt(copies, candidates, like), "doc_id")
            .mapInArrow(_shingle_rows(like), "doc_id long, candidate_group long, "
                        "blocks array<struct<band: int, x: int, y: int, side: int>>, shingles binary")
            .select("doc_id", "candidate_group", F.explode("blocks").alias("block"), "shingles")
            .select("doc_id", "candidate_group", "block.*", "shingles")
            .groupBy("candidate_group", "band", "x", "y").applyInArrow(_compare(like), "a long, b long"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies in ``documents``: four-word shingles, similarity 0.85 or more."""
    return similar_documents(table(spark, tables_dir, "documents"), Similarity(words=4, percent=85))
