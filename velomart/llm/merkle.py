"""A Merkle manifest of a document table: one root digest, and a proof for every document.

Each document is a leaf.  The leaves of a language, in order of ``doc_id``, form a tree with
``FAN_OUT`` children to a node, and the roots of the languages form one more tree.  A node carries
the interval of leaf ranks that it covers.  Intervals nest, so

* a node's ancestor on a level is the one node whose interval contains its own; as all nodes of a
  level are equally wide, the rank divided by that width finds it with an equality join, and
* what is left of a parent's interval without a node's own are the node's siblings.

Proofs are handed down from the root level by level.  Every node passes them on to at most
``FAN_OUT`` others, so no join has a hot key, and ranks come from sorted ranges of rows, so a
language with most of the documents is still spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm.stored import Workspace, table

FAN_OUT = 8
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Siblings left and right of a node on each level up to the root, as joined digests.
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over the fields in turn: ``-`` for NULL, else the number of UTF-8 bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def ranked(rows: DataFrame, order: list[str], work: Workspace, name: str) -> DataFrame:
    """``rows`` with ``lo``, the rank from 0 within its ``tree``, and ``size``, the number of rows of the tree.

    Rows are sorted into ranges over all tasks.  A rank is the place in a range plus the sizes of the
    ranges before it, so no task ever holds a whole tree.
    """
    sort = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    # The id counts the rows of a range in its low 33 bits and has the range's number above them.
    placed = work.keep(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                       .withColumn("at", F.monotonically_increasing_id()), f"{name}-ranges")
    placed = placed.withColumn("range", F.shiftright("at", 33))
    held = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    in_tree = Window.partitionBy("tree")
    before = held.select("tree", "range", F.sum("held").over(in_tree).alias("size"),
                         (F.sum("held").over(in_tree.orderBy("range")) - F.col("held") - F.col("first")).alias("shift"))
    return placed.join(before, ["tree", "range"]).withColumn("lo", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def tree_levels(leaves: DataFrame, work: Workspace, name: str) -> list[DataFrame]:
    """The nodes above the leaves, level by level, up to the root of the largest tree.

    ``leaves`` has ``tree``, ``lo``, ``size``, ``digest`` and ``row``, any value to carry along.  A node covers the
    ranks from ``lo`` up to ``hi`` and lists its ``members``.  The node over a single leaf that is a whole tree
    has that leaf's digest.
    """
    def above(nodes: DataFrame, width: int, *carried: str) -> DataFrame:
        return (nodes.groupBy("tree", "size", F.expr(f"lo div {width}").alias("bucket"))
                .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", *carried))).alias("members"))
                .select("tree", "size", (F.col("bucket") * width).alias("lo"),
                        F.least(F.col("size"), (F.col("bucket") + 1) * width).alias("hi"), "members",
                        F.when(F.col("size") == 1, F.col("members")[0]["digest"])
                        .otherwise(F.sha2(F.array_join("members.digest", ""), 256)).alias("digest")))
    levels = [work.keep(above(leaves.withColumn("hi", F.col("lo") + 1), FAN_OUT, "row"), f"{name}-1")]
    largest, width = levels[0].agg(F.max("size")).first()[0] or 0, FAN_OUT
    while largest > width:
        parted = levels[-1].where(F.col("size") > width)
        width *= FAN_OUT
        levels.append(work.keep(above(parted, width), f"{name}-{len(levels) + 1}"))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the node that covers all leaves of each tree."""
    tops = [level.where("lo = 0 AND hi = size").select("tree", "digest") for level in levels]
    return reduce(DataFrame.unionByName, tops)


def _members(nodes: DataFrame) -> DataFrame:
    """The members of nodes that know their ``path``, each with its own path to the root."""
    def digests(kept) -> Column:
        return F.array_join(F.transform(F.filter("members", kept), lambda m: m["digest"]), "")
    own = F.col("own")
    step = F.struct(digests(lambda m: m["hi"] <= own["lo"]).alias("left"), digests(lambda m: m["lo"] >= own["hi"]).alias("right"))
    return (nodes.withColumn("own", F.explode("members"))
            .select("tree", "root", "own", F.when(F.col("size") == 1, F.col("path"))
                    .otherwise(F.concat(F.array(step), F.col("path"))).alias("path")))


def leaf_paths(levels: list[DataFrame], above_roots: DataFrame | None = None) -> DataFrame:
    """``row``, ``digest``, ``path`` and the ``root`` of its tree for every leaf.

    ``above_roots`` has the ``path`` from the root of each ``tree`` upwards; without it, nothing is above them.
    """
    handed = None
    for number in range(len(levels), 0, -1):
        nodes, width = levels[number - 1], FAN_OUT ** number
        tops = nodes.where("lo = 0 AND hi = size").withColumn("root", F.col("digest"))
        tops = tops.withColumn("path", F.lit([]).cast(PATH)) if above_roots is None else tops.join(above_roots, "tree")
        found = tops.select("tree", "size", "members", "root", "path")
        if handed is not None:
            containing = handed.select("tree", "root", "path", "own.lo", "own.hi", F.expr(f"own.lo div {width}").alias("bucket"))
            inner = nodes.select("tree", "size", "members", F.expr(f"lo div {width}").alias("bucket"),
                                 F.col("lo").alias("from"), F.col("hi").alias("to"))
            found = found.unionByName(inner.join(containing, ["tree", "bucket"]).where("lo <= from AND to <= hi")
                                      .select("tree", "size", "members", "root", "path"))
        handed = _members(found)
    return handed.select("own.row", "own.digest", "path", "root")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings on each level."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings from the leaf's level to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(leaves: DataFrame) -> DataFrame:
    """The tree over ``leaves``, as ``row``, ``leaf``, ``subroot``, ``root`` and ``path`` for each of them.

    ``leaves`` has ``lang``, ``doc_id``, ``leaf`` (a digest) and ``row``, any value to carry along.  NULL is a
    language of its own, before all others; a NULL ``doc_id`` comes first.  Repeated rows are leaves of their own, in
    order of their digests.  An empty table gives an empty result.
    """
    work = Workspace(leaves.sparkSession, "manifest")
    # Trees are named so that NULL has a name too, and sorts first: "-" comes before "=".
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"), "doc_id",
                          F.col("leaf").alias("digest"), "row")
    # Stored first: sorting into ranges reads its input twice, and the texts should be hashed once.
    named = work.keep(named, "leaves")
    levels = tree_levels(ranked(named, ["doc_id", "digest"], work, "documents"), work, "documents")
    subroots = tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    top = tree_levels(ranked(subroots, ["row"], work, "languages"), work, "languages")
    languages = work.keep(leaf_paths(top), "subroots")
    root = languages.select("root").first()
    return (leaf_paths(levels, languages.select(F.col("row").alias("tree"), "path"))
            .select("row", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                    F.lit(root and root[0]).cast("string").alias("root"), "path"))


def run_document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of ``documents``, and whether it notices texts whose capitals were lost.

    The text of every document whose id has a CRC-32 divisible by 3 is put into lower case (A-Z only).  Each
    document is then checked against the root with the siblings of the untouched tree.
    """
    docs = table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = leaf_digest(*fields, F.translate("text", _CAPITALS, _CAPITALS.lower()))
    leaves = docs.select("lang", "doc_id", leaf_digest(*fields, F.col("text")).alias("leaf"),
                         F.struct("doc_id", F.when(touched, lowered).alias("now")).alias("row"))
    found = manifest(leaves).withColumn("folded_root", folded(F.coalesce("row.now", "leaf"), F.col("path")))
    return found.select("row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
