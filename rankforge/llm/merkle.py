"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Every level is one table of nodes with their index.  A node finds the others of
its run by an equijoin on their computed indices (index XOR 1 for pairs, slot
offsets for longer runs), and the row in slot zero emits the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.llm.shared import saved

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated strings."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*fields: str | Column) -> Column:
    """Digest of a row: ``-`` for each null field, else its UTF-8 length, a colon and its value."""
    values = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, a row's place in its ``tree`` from 0, and the tree's ``size``.

    Rows are range-partitioned, so a tree of any size spreads over many tasks.
    """
    ranged = saved(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    inside = Window.partitionBy("tree", "part").orderBy(*order)
    return ranged.join(parts, ["tree", "part"]).withColumn(
        "index", F.col("before") + F.row_number().over(inside) - 1).drop("part", "before")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``others``: the digests of the rest of each node's run, in order, as bytes."""
    slot = F.col("index") % arity
    found = nodes
    for shift in range(1, arity):
        at = F.col("index").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("index") - slot + (slot + shift) % arity
        other = nodes.select("tree", F.col("index").alias("at"), F.struct("index", "digest").alias(f"other{shift}"))
        found = found.withColumn("at", at).join(other, ["tree", "at"], "left").drop("at")
    others = F.array_sort(F.array_compact(F.array(*[f"other{shift}" for shift in range(1, arity)])))
    return found.select(*nodes.columns, F.unhex(F.array_join(others["digest"], "")).alias("others"))


def _parent(digests: Column, others: Column, slot: Column) -> Column:
    """Digest of a run, from one of its nodes, the bytes of the others and the node's slot."""
    def text(data: Column) -> Column:
        return F.lower(F.hex(data))
    before = F.substring(others, F.lit(1), slot * 32)
    after = F.substring(others, slot * 32 + 1, F.length(others))
    return digest(text(before), digests, text(after))


def build(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees of ``leaves`` (tree, index, size, digest, row).

    Returns the roots (tree, digest) and the leaves with ``path``: per level,
    lowest first, the digests of the others in a node's run.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels: list[DataFrame] = []
    tops: list[DataFrame] = []
    nodes = leaves
    while True:
        tops.append(nodes.filter("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        if largest <= 1:
            break
        levels.append(saved(_with_siblings(nodes.filter("size > 1"), arity)))
        nodes = levels[-1].filter(F.col("index") % arity == 0).select(
            "tree", F.floor(F.col("index") / arity).alias("index"), F.ceil(F.col("size") / arity).alias("size"),
            _parent(F.col("digest"), F.col("others"), F.lit(0)).alias("digest"))
        largest = -(-largest // arity)
    roots = saved(reduce(DataFrame.union, tops))

    above = None
    for height in range(len(levels), -1, -1):
        tops_here = roots.filter(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("parent"), F.array().cast("array<binary>").alias("path"))
        if height == 0:
            lone = leaves.filter("size = 1").join(tops_here.drop("parent"), "tree")
            columns = [*leaves.columns, "path"]
            return roots.drop("height"), lone.select(columns) if above is None else above.select(columns).union(lone.select(columns))
        parents = tops_here if above is None else above.select("tree", F.col("index").alias("parent"), "path").union(tops_here)
        nodes = levels[height - 1].withColumn("parent", F.floor(F.col("index") / arity))
        above = (nodes.join(parents, ["tree", "parent"])
                 .withColumn("path", F.concat(F.array("others"), "path")).drop("parent", "others"))


def fold(start: Column, index: Column, path: Column, arity: int) -> Column:
    """The root that a leaf digest leads to, given the leaf's index and path."""
    first = F.struct(start.alias("digest"), index.alias("index"))
    return F.aggregate(path, first, lambda node, others: F.struct(
        _parent(node["digest"], others, (node["index"] % arity).cast("int")).alias("digest"),
        F.floor(node["index"] / arity).alias("index")))["digest"]


def manifest(docs: DataFrame, group: str = "lang", fields: list[str] = FIELDS, order: str = "doc_id",
             keep: list[str] | None = None, arity: int = 2) -> DataFrame:
    """A place in the dataset's Merkle tree for every row of ``docs``.

    Rows become leaves (see ``leaf``).  Per ``group``, leaves ascend by
    ``order``; runs of ``arity`` nodes are hashed until one is left.  These
    subroots, by group with null first, form the upper tree in the same way.

    Per row: the columns ``order`` and ``keep``, then leaf, subroot, root, and
    what ``verified`` needs: index and path within the group, upper_index and
    upper_path above it.  Rows equal in ``order`` stand by leaf digest, null
    before all others; repeated rows are leaves of their own.  An empty table
    gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    names = list(dict.fromkeys([order, *(keep or [])]))
    rows = docs.select(tree.alias("tree"), F.col(order).alias("place"), leaf(*fields).alias("digest"),
                       F.struct(*names).alias("row"))
    subroots, leaves = build(saved(numbered(rows, ["place", "digest"])).drop("place"), arity)
    upper = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree").alias("row"))
    roots, tops = build(saved(numbered(upper, ["place"])).drop("place"), arity)
    root = roots.first()
    tops = tops.select(F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"),
                       F.col("index").alias("upper_index"), F.col("path").alias("upper_path"))
    return leaves.join(tops, "tree").select(
        "row.*", F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        "index", "path", "upper_index", "upper_path")


def proof_digest() -> Column:
    """One digest for a row's whole proof: of all sibling digests, from its leaf up to the root."""
    siblings = F.concat("path", "upper_path")
    return digest(F.array_join(F.transform(siblings, lambda others: F.lower(F.hex(others))), ""))


def verify(places: DataFrame, received: str, arity: int = 2) -> DataFrame:
    """Add ``folded_root``, the root that the leaf digest in column ``received``
    leads to by the proof in ``places`` (from ``manifest``), and ``verified``:
    whether that is the dataset's root, so that the row is unchanged."""
    subroot = fold(F.col(received), F.col("index"), F.col("path"), arity)
    return (places.withColumn("folded_root", fold(subroot, F.col("upper_index"), F.col("upper_path"), arity))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
