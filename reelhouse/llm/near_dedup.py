"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents with the same shingle set are one class and take part once.  In each of several
independent trees a document starts at the node named by one of its minwise tokens.  Nodes
with one document end there, small nodes are compared exhaustively, and larger ones branch
by the next minwise token, which splits documents that only share a common passage.

A node that no token splits holds a mass of documents that are much alike.  Masses of
different trees that overlap are joined, and each is compared as a whole in two passes.
The first cuts it into blocks that share a few members, which connects most true copies.
The second compares what is still outside the mass's main group with all other documents
of the mass, as pairs of blocks.

A node's comparison first uses one-byte sketches of the minwise tokens.  What may be alike
forms a cell; equal cells of different trees are compared once.  In a cell, links are
confirmed on the full shingle sets, and pairs that are already connected are passed over,
so a mass of copies costs one comparison per document and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.links import components
from reelhouse.llm.tables import documents, stored

TREES = 10
#: Branchings below the first node of a tree.
DEPTH = 6
#: Nodes up to this many documents are compared exhaustively.
NODE = 1000
#: A large child with more than this part of its parent's documents is a mass.  Copies of one
#: original share a token more often, pages with a common passage of half their text less often;
#: those are branched by further tokens, as are the smaller children.
UNSPLIT = 0.75
#: Members that all blocks of a mass share.
PIVOTS = 8
#: A pair whose sketches agree this much less than the wanted similarity is still confirmed.
#: All trees use the same ``TREES * (DEPTH + 1)`` tokens for it, so the margin is wide enough
#: to lose fewer pairs than the trees do.
MARGIN = 0.28

_MIX = np.random.default_rng(11).integers(1, 2**63, size=(2, TREES * (DEPTH + 1), 1), dtype=np.uint64)
_MIX[0] |= np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words has
    one shingle, the whole sequence; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(codes))
    rolled = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = (rolled ^ codes[k:len(codes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def minwise(found: np.ndarray) -> np.ndarray:
    """One minwise token per tree and level."""
    tokens = np.full(len(_MIX[0]), 2**64 - 1, np.uint64)
    for start in range(0, len(found), 1024):
        mixed = _MIX[0] * found[start:start + 1024]
        mixed += _MIX[1]
        np.minimum(tokens, mixed.min(axis=1), out=tokens)
    return tokens


def _signatures(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, words)
                tokens = minwise(found) if len(found) else np.empty(0, np.uint64)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             (tokens[::DEPTH + 1] >> np.uint64(1)).astype(np.int64),
                             (tokens >> np.uint64(40)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "roots", "sketch"])

    return run


def _known_parts(components: np.ndarray) -> np.ndarray:
    """Each item's part so far: the place of the first item of its component."""
    _, first, inverse = np.unique(components, return_index=True, return_inverse=True)
    return first[inverse]


def _clusters(known: np.ndarray, alike) -> np.ndarray:
    """Labels of the connected parts of items that start in ``known`` parts; ``alike(i, others)`` compares.

    Each item is compared only with those that are not yet connected to it.
    """
    part = known.copy()
    for i in range(len(part)):
        others = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
        if len(others):
            joined = np.unique(part[others[alike(i, others)]])
            if len(joined):
                joined = np.append(joined, part[i])
                part[np.isin(part, joined)] = joined.min()
    return part


def _cells(least: float):
    def alike_parts(sketches: np.ndarray, known: np.ndarray) -> np.ndarray:
        if len(sketches) == 2:
            return np.array([0, 1 - int((sketches[0] == sketches[1]).sum() >= least * sketches.shape[1])])
        columns = sketches.T.copy()

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            same = np.add.reduce(columns[:, i + 1:] == columns[:, i, None], axis=0, dtype=np.uint8)
            return same[others - i - 1] >= least * len(columns)

        return _clusters(known, alike)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Nodes arrive one after the other; the last one of a batch may go on in the next.
        rest = pd.DataFrame()
        for batch in chain(batches, [None]):
            rows = rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if rows.empty:
                continue
            node, ids, components = (rows[c].to_numpy() for c in ("node", "doc_id", "component"))
            sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(ids), -1)
            starts = np.append(np.flatnonzero(np.append(True, node[1:] != node[:-1])), len(node))
            if batch is not None:
                rest, starts = rows.iloc[starts[-2]:], starts[:-1]
            cells, members = [], []
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start == 1:
                    continue
                known = _known_parts(components[start:end])
                part = alike_parts(sketches[start:end], known)
                # Only parts that join several known ones have anything to confirm.
                for label in np.flatnonzero(np.bincount(part[np.unique(known)]) > 1):
                    found, places = np.unique(ids[start:end][part == label], return_index=True)
                    members.append((found, components[start:end][part == label][places]))
                    cells.append(np.full(len(found), xxhash.xxh3_64_intdigest(found.tobytes()) >> 1, np.int64))
            if cells:
                found, known = map(np.concatenate, zip(*members))
                yield pd.DataFrame({"cell": np.concatenate(cells), "doc_id": found, "component": known})

    return run


def _links(words: int, percent: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        ids, sets = cell["doc_id"].to_numpy(), [shingles(t, words) for t in cell["text"]]
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(codes, np.cumsum(sizes)[:-1])
        held = np.zeros(codes.max() + 1, bool)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            held[sets[i]] = True
            both = np.array([np.count_nonzero(held[sets[j]]) for j in others])
            held[sets[i]] = False
            return 100 * both >= percent * (sizes[i] + sizes[others] - both)

        part = _clusters(_known_parts(cell["component"].to_numpy()), alike)
        linked = part != np.arange(len(ids))
        return pd.DataFrame({"a": ids[part[linked]], "b": ids[linked]})

    return run


def _nodes(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``node, doc_id`` of the tree nodes of bounded size, and of those that no token splits."""
    sketches = classes.select("doc_id", "sketch")
    active = classes.select("doc_id", F.posexplode("roots").alias("tree", "token")).select(
        "doc_id", "tree", F.xxhash64("tree", "token").alias("node"))
    found, unsplit = [], []
    for level in range(1, DEPTH + 2):
        sizes = active.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = stored(active.join(sizes, "node"), "tree-nodes")
        found.append(shared.where(F.col("size") <= NODE).select("node", "doc_id"))
        large = shared.where(F.col("size") > NODE)
        if large.isEmpty():
            break
        if level > DEPTH:
            unsplit.append(large.select("node", "doc_id"))
            break
        token = F.expr(f"substring(sketch, tree * {DEPTH + 1} + {level + 1}, 1)")
        below = stored(large.join(sketches, "doc_id").select(
            "doc_id", "tree", "size", F.xxhash64("node", token).alias("node")), "tree-children")
        masses = stored(below.groupBy("node", "size").count().where((F.col("count") > NODE) & (F.col("count") > UNSPLIT * F.col("size")))
                        .select("node"), "tree-masses")
        unsplit.append(below.join(masses, "node", "left_semi").select("node", "doc_id"))
        active = below.join(masses, "node", "left_anti").select("doc_id", "tree", "node")
    return reduce(DataFrame.union, found), reduce(DataFrame.union, unsplit) if unsplit else None


def _masses(unsplit: DataFrame) -> DataFrame:
    """``mass, doc_id``: unsplit nodes, with those that share documents joined."""
    unsplit = stored(unsplit.distinct(), "unsplit-nodes")
    shared = unsplit.groupBy("doc_id").agg(F.min("node").alias("a"), F.collect_set("node").alias("nodes"))
    joined = components(shared.select("a", F.explode("nodes").alias("b")).distinct()).withColumnRenamed("doc_id", "node")
    return stored(unsplit.join(joined, "node", "left").select(
        F.coalesce("component", "node").alias("mass"), "doc_id").distinct(), "masses")


def _blocks(masses: DataFrame) -> DataFrame:
    """``node, doc_id``: masses cut into blocks of ``NODE`` documents that share ``PIVOTS`` of them."""
    blocks = F.ceil(F.count(F.lit(1)) / (NODE - PIVOTS)).cast("int").alias("blocks")
    pivots = masses.groupBy("mass").agg(blocks, F.array(*[
        F.min_by("doc_id", F.xxhash64("mass", "doc_id", F.lit(k))) for k in range(PIVOTS)]).alias("pivots"))
    dealt = masses.join(pivots.select("mass", "blocks"), "mass").select(
        "mass", F.pmod(F.xxhash64("mass", "doc_id"), F.col("blocks")).cast("int").alias("block"), "doc_id")
    pivots = (pivots.select("mass", "pivots", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
              .select("mass", "block", F.explode("pivots").alias("doc_id")))
    return dealt.union(pivots).select(F.xxhash64("mass", "block").alias("node"), "doc_id")


def _block_pairs(masses: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, doc_id, component``: pairs of blocks that hold every unconnected pair of a mass.

    Two documents in different components aren't both in the mass's largest one.  So blocks
    of documents outside it are paired with all blocks, and those inside only with them.
    """
    known = masses.join(roots, "doc_id", "left").select("mass", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = known.groupBy("mass", "component").count().groupBy("mass").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("all"), F.max("count").alias("inside"))

    def blocks(size: Column) -> Column:
        return F.ceil(2 * size / NODE).cast("int")

    counts = largest.where(F.col("all") > F.col("inside")).select(
        "mass", "largest", blocks(F.col("all") - F.col("inside")).alias("outer"), blocks(F.col("inside")).alias("inner"))
    outside, number = F.col("component") != F.col("largest"), F.xxhash64("doc_id", "mass")
    placed = known.join(counts, "mass").withColumn("block", F.when(outside, F.pmod(number, F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(number, F.col("inner"))).cast("int"))
    last = F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last))).where("block <> other")
    return paired.select(F.xxhash64("mass", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "doc_id", "component")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * common >= percent * all`` of their shingles.
    ``component_id`` is the smallest doc_id reachable over links and that document is kept.
    Documents without words are linked with nothing.  Rows that repeat a doc_id are linked
    through it; rows without a doc_id are left out.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInPandas(
        _signatures(words), "doc_id long, n_shingles long, set_hash binary, roots array<long>, sketch binary"),
        "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min_by(F.struct("doc_id", "roots", "sketch"), "doc_id").alias("first")).select("set_hash", "first.*"), "classes")

    def confirmed(nodes: DataFrame) -> DataFrame:
        # Most nodes are tiny, so a task gets its nodes in a row and not each by itself.
        cells = stored(nodes.join(classes.select("doc_id", "sketch"), "doc_id").repartition("node")
                       .sortWithinPartitions("node", "doc_id").mapInPandas(
            _cells(percent / 100 - MARGIN), "cell long, doc_id long, component long").distinct(), "cells")
        # Merged at every size: the cells of a large corpus are too many to send to each task.
        return stored(cells.join(texts.hint("merge"), "doc_id").groupBy("cell").applyInPandas(
            _links(words, percent), "a long, b long").distinct(), "links")

    nodes, unsplit = _nodes(classes)
    masses = None if unsplit is None else _masses(unsplit)
    if masses is not None:
        nodes = nodes.union(_blocks(masses))
    edges = confirmed(nodes.withColumn("component", F.col("doc_id")))
    roots = components(edges)
    if masses is not None:
        pairs = stored(_block_pairs(masses, roots), "block-pairs")
        if not pairs.isEmpty():
            roots = components(edges.union(confirmed(pairs)))
    named = classes.select("set_hash", "doc_id").join(roots, "doc_id", "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component"))
    return signed.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; rows without a doc_id stay."""
    gone = near_groups(docs, words, percent).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_groups(documents(spark, folder), words=3, percent=85)
