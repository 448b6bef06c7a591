"""Merkle manifest of a dataset: one digest for everything, a proof for every row.

Rows are the leaves of hash trees, one tree per group, whose roots are the
leaves of a last tree.  Eight consecutive nodes have one parent.  Every node
carries the interval of leaf ranks that it covers; the whole manifest follows
from these intervals:

* a node's ancestor on a level is the one whose interval contains its own, found
  by an equi-join, since the intervals of a level are equally wide buckets;
* its siblings cover what its parent's interval has beyond its own.

Ancestors are attached from the root downwards, eight children to a parent, so
no join key is frequent, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.components import saved

FAN_OUT = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each preceded by its length in bytes; null is ``-``."""
    fields = []
    for value in values:
        shown = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(shown).cast("string"), F.lit(":"), shown), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Adds ``lo``, the rank of a leaf in its tree, and ``n``, the tree's number of leaves.

    The leaves are sorted by range, so a tree may spread over many tasks; a
    task's leaves of one tree then count on from those of the tasks before.
    """
    # The row number parts repeated leaves, which could otherwise fill one range.
    order = ["tree", "id", "digest", "_row"]
    numbered = saved(leaves.withColumn("_row", F.monotonically_increasing_id()))
    placed = saved(numbered.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row", "id"))
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_leaves"))
    tree = Window.partitionBy("tree")
    before = F.sum("_leaves").over(tree.orderBy("_task")) - F.col("_leaves")
    runs = runs.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_leaves").over(tree).alias("n"))
    return placed.join(runs, ["tree", "_task"]).withColumn("lo", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def hash_trees(leaves: DataFrame) -> list[DataFrame]:
    """Levels of the hash trees over ``leaves``, lowest first.

    ``leaves`` has ``tree`` (not null), ``id`` (the order within the tree, null
    first), ``digest`` and ``kept`` (anything to carry along).  A level has one row
    per node: ``tree``, ``n``, the interval ``lo`` to ``hi``, ``digest`` and its
    ``members``, the nodes or leaves below.  A tree with one leaf has that
    leaf's digest.
    """
    below = _ranked(leaves).withColumn("hi", F.col("lo") + 1)
    levels, width, largest = [], 1, None
    while largest is None or width < largest:
        member = F.struct("lo", "hi", "digest", *(["kept"] if not levels else []))
        width *= FAN_OUT
        joined = F.sha2(F.array_join("members.digest", ""), 256)
        level = (
            # A tree that has come down to one node is finished.
            below.where(F.lit(not levels) | (F.col("n") > width // FAN_OUT))
            .groupBy("tree", "n", F.expr(f"lo div {width}").alias("bucket"))
            .agg(F.sort_array(F.collect_list(member)).alias("members"))
            .withColumn("lo", F.col("members")[0]["lo"])
            .withColumn("hi", F.element_at("members", -1)["hi"])
            .withColumn("digest", F.when(F.col("n") == 1, F.col("members")[0]["digest"]).otherwise(joined))
        )
        below = saved(level)
        levels.append(below)
        if largest is None:
            largest = below.agg(F.max("n")).first()[0] or 0
    return levels


def _is_root() -> Column:
    return (F.col("lo") == 0) & (F.col("hi") == F.col("n"))


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree."""
    found = [level.where(_is_root()).select("tree", "digest") for level in levels]
    roots = found[0]
    for more in found[1:]:
        roots = roots.unionByName(more)
    return roots


def _step(lo: Column, hi: Column, members: Column) -> Column:
    """Digests of the siblings before and after a node: what the parent covers beyond it."""
    before = F.filter(members, lambda m: m["hi"] <= lo)
    after = F.filter(members, lambda m: m["lo"] >= hi)
    digests = lambda nodes: F.array_join(F.transform(nodes, lambda m: m["digest"]), "")
    return F.struct(digests(before).alias("left"), digests(after).alias("right"))


def proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its ``path``: the siblings on each level, lowest first.

    ``roots`` gives each ``tree`` the ``path`` above its root, and further
    columns that all its leaves take over.
    """
    given = [c for c in roots.columns if c not in ("tree", "path")]
    above = None
    for at in range(len(levels) - 1, -1, -1):
        level = levels[at]
        here = level.where(_is_root()).join(roots, "tree")
        if above is not None:
            wide = FAN_OUT ** (at + 2)
            inner = level.where(~_is_root()).withColumn("over_bucket", F.expr(f"lo div {wide}")).join(above, ["tree", "over_bucket"])
            inner = inner.where("lo >= over.lo and hi <= over.hi")
            step = _step(F.col("lo"), F.col("hi"), F.col("over.members"))
            here = here.unionByName(inner.withColumn("path", F.concat(F.array(step), "over_path")).select(here.columns))
        above = here.select("tree", F.col("bucket").alias("over_bucket"), F.struct("lo", "hi", "members").alias("over"), F.col("path").alias("over_path"), *given)
    leaf = here.select("tree", "n", "members", "path", *given, F.explode("members").alias("member"))
    step = _step(F.col("member.lo"), F.col("member.hi"), F.col("members"))
    path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path"))
    return leaf.select("member.kept", F.col("member.digest").alias("leaf"), *given, path.alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """Manifest of all rows: ``kept``, ``leaf``, ``subroot``, ``root`` and ``path`` per row.

    ``leaves`` has ``tree`` (the row's group, may be null), ``id``, ``digest`` and
    ``kept`` as in :func:`hash_trees`.  Groups are ordered by name, null first.
    Rows that share an id are ordered by digest; repeated rows all stay.  No
    rows give no manifest.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    groups = hash_trees(named)
    # The roots of the groups are the leaves of the last tree.
    last = tree_roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.struct("tree").alias("kept"))
    top = hash_trees(last)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    above = proofs(top, tree_roots(top).select("tree", F.col("digest").alias("root"), nothing.alias("path")))
    return proofs(groups, above.select("kept.tree", F.col("leaf").alias("subroot"), "root", "path"))


def tamper_report(documents: DataFrame) -> DataFrame:
    """Manifest of a documents table, checked against a partly altered copy.

    In the copy, the text of every document whose id has a CRC-32 divisible by
    three is in lower case (A to Z only).  ``folded_root`` follows from the copy's leaf
    and the original siblings; ``verified`` tells whether it is the true root.
    Documents without capitals, or without text, verify in either case.
    """
    row = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select(
        F.col("lang").cast("string").alias("tree"),
        F.col("doc_id").alias("id"),
        row(F.col("text")).alias("digest"),
        F.struct("doc_id", F.when(altered, row(F.translate("text", UPPER, LOWER))).alias("copy")).alias("kept"),
    )
    manifest = dataset_manifest(leaves)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return manifest.select(
        "kept.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("kept.copy", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
