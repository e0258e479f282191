"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for
each of them.

A row's digest is a leaf. Per group, leaves stand in order, and every ``FANOUT``
consecutive nodes become one node above them until one is left; the groups' top
nodes form the last tree in the same way. A node is labelled with the interval of
leaf ranks that it covers. A leaf's ancestors are the nodes whose intervals contain
its rank, and its siblings at a level are what the parent's interval holds apart from
the node's own.

Several levels are handled at once: the leaves of one interval of ``BLOCK`` ranks meet
in one row with all nodes above them. What is above the blocks is a tree of its own,
smaller by that factor, whose proofs are joined to the blocks that they contain. No
group is gathered whole, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineforge.llm.storage import stored
from lineforge.plans.sizing import broadcast_if_small

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT**LEVELS

_NO_PROOF = "array<struct<before: string, after: string>>"


def digest(*values: Column | str) -> Column:
    """The SHA-256 of values in a row, as lower-case hex. Each value stands with its
    length in UTF-8 bytes, a missing one as a dash, so no two rows look alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _placed(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``place``, the number of rows before each in this order. Rows are
    sorted by ranges; a file's offset is the sum of the files before it, and the
    window over files holds a row per file."""
    files = stored(df.repartitionByRange(*order).sortWithinPartitions(*order), "ordered")
    rows = files.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(offsets), "_file").withColumn("place", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` holds tree, size (the tree's number of them), rank, digest and any
    other columns. Returns a row per interval of BLOCK ranks: tree, size, block, its
    members in order, and layers: the digests of each level from the members up."""
    members = F.array_sort(F.collect_list(F.struct("rank", *[c for c in nodes.columns if c not in ("tree", "size", "rank")])))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block")).agg(members.alias("members"))
    # A tree of one block ends where one node is left; other blocks rise in full.
    levels = sum(((F.col("size") > FANOUT**k).cast("int") for k in range(LEVELS)), F.lit(0))

    def parents(layer: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(layer) - 1) / FANOUT).cast("int"))
        return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(layer, i * FANOUT + 1, FANOUT), ""), 256))

    layers = F.aggregate(
        F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), levels),
        F.array(F.transform("members", lambda m: m["digest"])),
        lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))),
    )
    return stored(blocks.withColumn("layers", layers), "blocks")


def _siblings(rank: Column) -> Column:
    """For the member with this rank in its block, the siblings of each of its
    ancestors in the block from the bottom up: those before and those after it."""
    widths = F.array(*[F.lit(FANOUT**k) for k in range(LEVELS)])

    def level(layer: Column, k: Column) -> Column:
        # A node of width w covers [start, start + w); its parent starts at a multiple of 3 w.
        width = F.element_at(widths, k + 1)
        start = rank - rank % width
        parent = rank - rank % (width * FANOUT)

        def between(first: Column, end: Column) -> Column:
            return F.array_join(F.slice(layer, (first / width).cast("int") + 1, ((end - first) / width).cast("int")), "")

        return F.struct(between(parent, start).alias("before"), between(start + width, parent + width * FANOUT).alias("after"))

    return F.transform(F.slice("layers", F.lit(1), F.size("layers") - 1), level)


def _members(blocks: DataFrame) -> DataFrame:
    """The members of all blocks with the proof inside their block."""
    rows = F.transform("members", lambda m: F.struct(m.alias("node"), _siblings((m["rank"] % BLOCK).cast("int")).alias("proof")))
    return blocks.select("tree", "block", F.inline(rows)).select("tree", "block", "node.*", "proof")


def _above(blocks: DataFrame) -> DataFrame:
    """A row per block: tree, block, top (the tree's last node) and the proof from
    the block's own top node up to it."""
    own = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), F.element_at(F.element_at("layers", -1), 1).alias("digest"))
    if (own.agg(F.max("size")).first()[0] or 0) <= 1:
        return own.select("tree", F.col("rank").alias("block"), F.col("digest").alias("top"), F.array().cast(_NO_PROOF).alias("above"))
    upper = _blocks(own)
    return _with_above(_members(upper), _above(upper)).select("tree", F.col("rank").alias("block"), "top", F.col("proof").alias("above"))


def _with_above(members: DataFrame, above: DataFrame) -> DataFrame:
    return members.join(above, ["tree", "block"]).withColumn("proof", F.concat("proof", "above")).drop("above", "block")


def add_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with subroot, root and proof in place of columns of these names.
    ``proof`` holds for every level up to the root the digests of the siblings
    before and after, each as one text.

    Groups are ordered by name in UTF-8 bytes, a missing name first; leaves by
    ``order``, missing values first, and by their digests where these are equal.
    A group with one leaf has it as its subroot. No rows give no rows."""
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    own = leaves.select(F.col(group).cast("string").alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*[f"`{c}`" for c in kept]).alias("row"))
    placed = _placed(stored(own, "leaves"), "group", "order", "digest").drop("order")
    # A group's first place is its number: groups keep their order and need no names.
    groups = placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    nodes = placed.join(broadcast_if_small(stored(groups, "groups")), F.col("group").eqNullSafe(F.col("of")))
    blocks = _blocks(nodes.select("tree", "size", (F.col("place") - F.col("tree")).alias("rank"), "digest", "row"))
    above = stored(_above(blocks), "above")

    tops = _placed(above.filter("block = 0").select("tree", F.col("top").alias("digest")), "tree")
    last = _blocks(tops.select(F.lit(0).alias("tree"), F.lit(tops.count()).alias("size"), F.col("place").alias("rank"), "digest", F.col("tree").alias("group")))
    roots = stored(_with_above(_members(last), _above(last)).select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest")), "roots")
    above = above.join(broadcast_if_small(roots), "tree").withColumn("above", F.concat("above", "rest")).drop("rest")
    return _with_above(_members(blocks), above).select("row.*", F.col("top").alias("subroot"), "root", "proof")


def proof_digest(proof: str = "proof") -> Column:
    """The SHA-256 of all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column | str, proof: str = "proof") -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def check_received(docs: DataFrame) -> DataFrame:
    """Which documents arrived unchanged. ``docs`` holds doc_id, source, lang, n_chars,
    text, and ``received``: the text as it arrived.

    The manifest is made from the documents; each received text has to lead to the
    same root by its document's proof. Returns per row doc_id, leaf, subroot, root,
    proof_sha256, folded_root and verified. Missing values, also a missing doc_id,
    are part of the digests; rows that repeat are leaves of their own."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", digest(*fields, "text").alias("leaf"), digest(*fields, "received").alias("received"))
    found = add_proofs(leaves, "source", "doc_id").withColumn("folded_root", folded("received"))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
