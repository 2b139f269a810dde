"""A hash tree over a dataset, with a proof for every document.

Documents are leaves.  Those of one language form a tree, in order of doc_id, and the tops
of these trees are the leaves of one more tree, whose top is the root of the dataset.  A
node is the hash of up to eight neighbours.  Whoever holds the root can check a document
with the hashes that stand beside the way from its leaf to the root.

The proofs are found by pointer jumping.  A node first holds its own siblings and points to
its parent.  Joining the nodes with themselves appends to each what the node it points to
holds, and makes it point where that one points, so the distance doubles with every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

#: Neighbours that are hashed together.
ARITY = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(changed: dict[str, Column] | None = None) -> Column:
    """The hash of a document's fields, of which some may be replaced.

    Each field is written as its length in bytes, a colon and its value, or ``-`` for null.
    """
    fields = ((changed or {}).get(name, F.col(name)).cast("string") for name in FIELDS)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The top that a leaf's hash leads to with the siblings of its proof."""
    return F.aggregate(proof, digest, lambda held, step: F.sha2(F.concat(step["before"], held, step["after"]), 256))


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Leaves are sorted over all tasks.  Those of a task are counted first, so that a tree
    with a third of all leaves is numbered by many tasks.
    """
    dealt = stored(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest-leaves")
    whole = Window.partitionBy("tree")
    parts = dealt.groupBy("tree", "part").count().select(
        "tree", "part", F.sum("count").over(whole).alias("size"),
        (F.sum("count").over(whole.orderBy("part")) - F.col("count")).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (dealt.withColumn("inside", inside).join(parts, ["tree", "part"])
            .withColumn("place", F.col("earlier") + F.col("inside") - 1).drop("part", "inside", "earlier"))


def _siblings(digests: Column, at: Column) -> Column:
    """The hashes before and after the one at a place (from 0) of a run."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(digests, at + 2, F.lit(ARITY)), "").alias("after"))


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """Hash up to eight neighbours of each tree that has more than one node left."""
    above = F.floor(F.col("place") / ARITY)
    return (nodes.where("size > 1").groupBy("tree", F.ceil(F.col("size") / ARITY).alias("size"), above.alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests"))
            .select("tree", F.lit(level).alias("level"), "size", "place", "digests",
                    F.sha2(F.array_join("digests", ""), 256).alias("digest")))


def _jump(steps: DataFrame) -> DataFrame:
    """Double the distance of all nodes that don't point to a top yet."""
    further = steps.select("tree", F.col("level").alias("up_level"), F.col("place").alias("up_place"),
                           F.col("up_level").alias("next_level"), F.col("up_place").alias("next_place"),
                           F.col("at_top").alias("next_top"), F.col("proof").alias("more"))
    moved = steps.where("not at_top").join(further, ["tree", "up_level", "up_place"]).select(
        "tree", "level", "place", F.col("next_level").alias("up_level"), F.col("next_place").alias("up_place"),
        F.col("next_top").alias("at_top"), F.concat("proof", "more").alias("proof"))
    return steps.where("at_top").unionByName(moved)


def grow(leaves: DataFrame) -> DataFrame:
    """Add to leaves (``tree, place, size, digest``) their tree's ``top`` and a ``proof``.

    The proof has the hashes ``before`` and ``after`` the leaf or its ancestor in each run
    on the way up; folding it with the leaf's own hash gives the top.  Leaves themselves
    take part in the last join only, when their parents' proofs are complete.
    """
    levels = [stored(_runs(leaves, 1), "manifest-runs")]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(stored(_runs(levels[-1], len(levels) + 1), "manifest-runs"))
    runs = levels[0]
    for level in levels[1:]:
        runs = runs.union(level)
    tops = runs.where("size = 1").select("tree", F.col("digest").alias("top"))

    steps = runs.where("level > 1").select(
        "tree", (F.col("level") - 1).alias("level"), F.col("level").alias("up_level"), F.col("place").alias("up_place"),
        (F.col("size") == 1).alias("at_top"), "digests", F.posexplode("digests").alias("at", "digest")).select(
        "tree", "level", (F.col("up_place") * ARITY + F.col("at")).alias("place"), "up_level", "up_place", "at_top",
        F.array(_siblings(F.col("digests"), F.col("at"))).alias("proof"))
    distance = 1
    while distance < len(levels) - 1:
        steps, distance = stored(_jump(steps), "manifest-proofs"), 2 * distance

    above = (levels[0].select("tree", F.col("place").alias("run"), "digests")
             .join(steps.where("level = 1").select("tree", F.col("place").alias("run"), "proof"), ["tree", "run"], "left")
             .join(tops, "tree"))
    own = F.array(_siblings(F.col("digests"), (F.col("place") % ARITY).cast("int")))
    none = F.slice(own, 1, 0)
    return (leaves.withColumn("run", F.floor(F.col("place") / ARITY)).join(above, ["tree", "run"], "left")
            .withColumn("proof", F.when(F.col("digests").isNull(), none).otherwise(F.concat(own, F.coalesce("proof", none))))
            .withColumn("top", F.coalesce("top", "digest")).drop("run", "digests"))


def prove(leaves: DataFrame) -> DataFrame:
    """Add to leaves (``doc_id, lang, leaf``) their ``subroot``, ``root`` and ``proof``.

    Leaves of a language are ordered by doc_id, nulls first, and then by hash; repeated rows
    are leaves of their own.  Languages are ordered by their bytes, null first.  Other
    columns are kept; their names must not be those of ``numbered`` and ``grow``.
    """
    kept = leaves.columns
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))).withColumn("digest", F.col("leaf"))
    grown = grow(stored(numbered(leaves, ["doc_id", "leaf"]), "manifest-places")).drop("size", "place", "digest")
    trees = grown.groupBy(F.lit("").alias("tree"), F.col("tree").alias("name")).agg(F.first("top").alias("digest"))
    roots = grow(stored(numbered(trees, ["name"]), "manifest-trees")).select(
        F.col("name").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("further"))
    return grown.join(roots, "tree").select(
        *kept, F.col("top").alias("subroot"), "root", F.concat("proof", "further").alias("proof"))


def check_received(proven: DataFrame, received: str) -> DataFrame:
    """Check the hashes in column ``received`` against the root, each with its leaf's proof.

    Returns ``doc_id, leaf, subroot, root``, the digest of all siblings in the proof,
    ``folded_root`` and whether it is the root.
    """
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.col(received), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
