"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are the leaves of a tree for each source, and the sources' roots are the
leaves of one more tree.  Every node is labelled with the interval of leaf ranks
that it covers.  A parent's interval holds those of its children, so nodes find
their ancestors by joining intervals within buckets as wide as one level's
nodes, and what is left of the parent's interval beside a node's own are its
siblings: the digests that prove the node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.llm.components import staged
from thermoflow.session import read_table

FAN = 16
"""Nodes that share a parent."""
_POSITIONS = 1 << 33
"""Spark numbers the rows of each partition from a multiple of this on."""


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _ranked(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's ``rank`` within its ``tree``, from 0, and the ``leaves`` of the tree.

    Rows are sorted across the cluster, so a tree of any size is shared by many
    tasks; only the number of rows of each tree in each partition is added up.
    """
    by = ["tree", *order]
    line = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    line = staged(line.withColumn("part", F.floor(F.col("at") / _POSITIONS)), name)
    parts = line.groupBy("tree", "part").agg(F.min("at").alias("first_at"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    parts = parts.withColumn("before", F.sum("here").over(tree.orderBy("part")) - F.col("here"))
    parts = parts.withColumn("leaves", F.sum("here").over(tree)).drop("here")
    rank = F.col("at") - F.col("first_at") + F.col("before")
    return line.join(parts, ["tree", "part"]).withColumn("rank", rank).drop("at", "part", "first_at", "before")


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The nodes of every level, leaves first; nodes above them hold their ``children`` in order."""
    covers = [F.col("rank").alias("first"), F.col("rank").alias("last")]
    levels = [staged(leaves.select("*", *covers).drop("rank"), name)]
    largest = levels[0].agg(F.max("leaves")).first()[0] or 0
    while largest > FAN ** (len(levels) - 1):
        below, width = levels[-1], FAN ** len(levels)
        several = below.where(F.col("leaves") > width // FAN)
        child = F.struct("first", "last", "digest", *(c for c in below.columns if c == "row"))
        runs = several.groupBy("tree", "leaves", F.floor(F.col("first") / width).alias("bucket")).agg(
            F.sort_array(F.collect_list(child)).alias("children")
        )
        nodes = runs.select(
            "tree",
            "leaves",
            F.col("children")[0]["first"].alias("first"),
            F.element_at("children", -1)["last"].alias("last"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            "children",
        )
        levels.append(staged(nodes, name))
    return levels


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with the ``proof`` of its way to the top and all else that ``roots`` tell of its tree.

    ``roots`` has a row per ``tree``, with the proof of the tree's own root.
    """
    told = [c for c in roots.columns if c not in ("tree", "proof")]
    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes, width = levels[level], FAN**level
        known = nodes.where(F.col("leaves") <= width).where(F.col("leaves") > width // FAN).join(roots.hint("merge"), "tree")
        if above is not None and level == 0:
            known = known.select(*above.columns).unionByName(above)  # parents hold their leaves whole
        elif above is not None:
            # Ancestors: intervals that hold the node's, looked up in the bucket that both fall into.
            inside = (
                (F.col("n.tree") == F.col("a.tree"))
                & (F.floor(F.col("n.first") / width) == F.floor(F.col("a.first") / width))
                & F.col("n.first").between(F.col("a.first"), F.col("a.last"))
                & (F.col("n.last") <= F.col("a.last"))
            )
            lower = nodes.where(F.col("leaves") > width).alias("n").join(above.alias("a").hint("merge"), inside)
            known = known.unionByName(lower.select("n.*", *(F.col(f"a.{c}") for c in ("proof", *told))))
        if level == 0:
            return known
        above = _children(known, told)
    raise AssertionError("a tree has leaves")


def _siblings(children: Column, node: Column) -> Column:
    """What the parent's interval holds before and after the node's own, as joined digests."""
    left = F.filter(children, lambda c: c["last"] < node["first"])
    right = F.filter(children, lambda c: c["first"] > node["last"])
    return F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))


def _children(nodes: DataFrame, told: Sequence[str]) -> DataFrame:
    proved = nodes.select("tree", "proof", *told, "children", F.explode("children").alias("child"))
    proof = F.concat(F.array(_siblings(F.col("children"), F.col("child"))), "proof")
    return proved.select("tree", "child.*", proof.alias("proof"), *told)


def prove_rows(rows: DataFrame, digest: str = "digest", key: str = "doc_id", group: str = "source") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest.

    The rows of each ``group`` (null is one of its own, before all others) are
    leaves in order of ``key``; every ``FAN`` neighbours, or what is left of them,
    are hashed into one node until a single one remains, the ``subroot``.
    Subroots in order of their group give ``root`` the same way.  ``proof`` lists,
    from the leaf up, the digests ``left`` and ``right`` of the node at each
    level.  Rows without a key come first; rows of equal key follow by digest.
    An empty table has no rows and no root.  Other columns stay; those named like an added one are replaced.
    """
    added = ["subroot", "root", "proof"]
    kept = [c for c in rows.columns if c not in added]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")
    )
    name = "merkle"
    levels = _levels(_ranked(staged(leaves, name), ["key", "digest"], name).drop("key"), name)
    tops = [n.where((F.col("leaves") <= FAN**i) & (F.col("leaves") > FAN**i // FAN)) for i, n in enumerate(levels)]
    subroots = tops[0].select("tree", "digest")
    for top in tops[1:]:
        subroots = subroots.union(top.select("tree", "digest"))
    upper = subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"), F.col("tree").alias("key"))
    upper_levels = _levels(_ranked(upper, ["key"], name).drop("key"), name)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = upper_levels[-1].select("tree", nothing.alias("proof"), F.col("digest").alias("root"))
    roots = _descend(upper_levels, root).select("row.tree", F.col("digest").alias("subroot"), "root", "proof")
    return _descend(levels, staged(roots, name)).select("row.*", *added)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda d, beside: F.sha2(F.concat(beside["left"], d, beside["right"]), 256))


def manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, each checked against a copy of the table of which a fifth has lost its capitals."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), F.when(changed, row_digest(*fields, lowered)).alias("found")
    )
    proved = prove_rows(leaves, "leaf")
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    folded = proved.withColumn("folded_root", fold_proof(F.coalesce("found", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
