"""A trie of conversations: which ones begin alike, and what sharing their prefixes saves.

Every distinct turn gets a number, so a conversation is a sequence of numbers.  Sequences
are dealt to range shards in sorted order.  Each shard builds ternary search trees over
bounded runs of its sequences, inserting medians first to keep them balanced, and sums
members, leaves and savings without recursion.  Only nodes at the border of a run can go on in
another one; these are few, and are merged with joins afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweld.session import ship_package
from tabweld.sources.tables import materialize

RUN_TURNS = 1 << 17  # turns in one tree, about
IDS_TOGETHER = 1 << 16  # a conversation's id counts among so many neighbours when ids are listed
NODES = (
    "shared boolean, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_bytes long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_NAMES = [c.split()[0] for c in NODES.split(", ")]


class _Tree:
    """A ternary search tree over numbered turns; node 0 is the textless root.

    ``below[i]`` is the first node found under node ``i``; its siblings hang from it
    by ``less`` and ``more``.  A node is always made after its parent.
    """

    def __init__(self):
        self.turn, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.below, self.less, self.more = [-1], [-1], [-1]
        self.ends: dict[int, tuple[int, int, str]] = {}

    def _add(self, turn: int, size: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.size, size), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        for links in (self.below, self.less, self.more):
            links.append(-1)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int], end: tuple[int, int, str]) -> None:
        node = 0
        for turn, size in zip(turns, sizes, strict=True):
            links, at, child = self.below, node, self.below[node]
            while child >= 0 and self.turn[child] != turn:
                links = self.less if turn < self.turn[child] else self.more
                at, child = child, links[child]
            if child < 0:
                child = links[at] = self._add(turn, size, node)
            node = child
        self.ends[node] = end

    def path(self, turns: list[int]) -> Iterator[int]:
        node = 0
        yield node
        for turn in turns:
            node = self.below[node]
            while self.turn[node] != turn:
                node = self.less[node] if turn < self.turn[node] else self.more[node]
            yield node


def _summed(run: list[tuple]) -> pa.RecordBatch:
    """The nodes of a sorted run of sequences ``(turns, sizes, (members, first, digest))``."""
    tree, ranges = _Tree(), [(0, len(run))]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            tree.insert(*run[middle])
            ranges += [(a, middle), (middle + 1, b)]
    n = len(tree.turn)
    shared = bytearray(n)
    keys: list[bytes | None] = [None] * n
    for node in sorted({*tree.path(run[0][0]), *tree.path(run[-1][0])}):
        shared[node] = 1
        above = keys[tree.parent[node]] if node else b""
        keys[node] = hashlib.sha256(above + tree.turn[node].to_bytes(8, "big", signed=True)).digest()
    members, firsts, children, leaves, saved, digests = [0] * n, [1 << 63] * n, [0] * n, [0] * n, [0] * n, [None] * n
    for node, (count, first, digest) in tree.ends.items():
        members[node], firsts[node], digests[node] = count, first, digest
    for node in range(n - 1, 0, -1):
        parent = tree.parent[node]
        members[parent] += members[node]
        firsts[parent] = min(firsts[parent], firsts[node])
        if shared[node]:
            continue  # its own sums are complete only after merging
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * tree.size[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    above = [keys[p] if p >= 0 else None for p in tree.parent]
    parents = [firsts[p] if p >= 0 and not shared[p] else None for p in tree.parent]
    columns = [list(map(bool, shared)), keys, above, tree.depth, firsts, parents, members, tree.size, children, leaves, saved, digests]
    types = [pa.bool_(), pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_NAMES)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Join sorted rows of one sequence; ids are read in order and never held together."""
    last = None
    for batch in batches:
        for turns, sizes, n, first, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if last is not None and last[0] == turns:
                last[2] += n
                digest.update(b",")
            else:
                if last is not None:
                    yield last[0], last[1], (last[2], last[3], digest.hexdigest())
                last, digest = [turns, sizes, n, first], hashlib.sha256()
            digest.update(ids.encode())
    if last is not None:
        yield last[0], last[1], (last[2], last[3], digest.hexdigest())


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run, size = [], 0
    for sequence in _sequences(batches):
        run.append(sequence)
        size += 1 + len(sequence[0])
        if size >= RUN_TURNS:
            yield _summed(run)
            run, size = [], 0
    if run:
        yield _summed(run)


def _merge_shared(parts: DataFrame) -> DataFrame:
    """Join the parts of nodes that several runs hold, and complete their sums.

    A node's sums cover all nodes below it.  They are gathered in steps that double in
    length, so a tree of depth ``d`` takes about ``log2(d)`` of them.
    """
    spark = parts.sparkSession
    whole = parts.groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent_key", "depth", "n_bytes", "ends_sha256")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    whole = materialize(spark, whole)
    more = whole.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    nodes = whole.join(more, "key", "left").withColumns({
        "n_children": children,
        "n_leaves": F.when(children == 0, 1).otherwise(F.col("n_leaves")),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_bytes"),
        "up": F.col("parent_key"),
    }).drop("more")
    nodes = materialize(spark, nodes)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for _ in range(deepest.bit_length()):
        below = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        higher = nodes.where("up is not null").select(F.col("key").alias("up"), F.col("up").alias("next"))
        nodes = materialize(spark, nodes.join(below, "key", "left").join(higher, "up", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
            "up": F.col("next"),
        }).drop("leaves", "saved", "next"))
    return nodes.drop("up")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` has ``conv_id, turn, role, text``: turns follow their number, null first, and an
    order set by their content where numbers are equal.  ``conversations (conv_id)`` may
    name conversations without turns.  A null role or text counts as empty, so repeated and empty
    turns count like any other; rows without ``conv_id`` are left out.  Other columns are ignored.

    A node of depth ``d`` stands for the first ``d`` turns of its ``n_convs`` members;
    the root has depth 0.  ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node
    above.  ``n_children`` counts the nodes right below, ``n_leaves`` the childless nodes
    in the subtree, top included.  ``saved_tokens`` sums, over the subtree, the bytes of each last
    turn that need not be stored again for further members.  ``ends_sha256`` digests the ids
    of conversations that end here.  Without conversations there is no node.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat_ws(":", F.length(role).cast("string"), role, text)
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), F.xxhash64(content).alias("tie"),
        F.unhex(F.sha2(content, 256)).alias("content"), F.octet_length(text).cast("long").alias("size"),
    )
    numbered = materialize(spark, said.select("content").distinct().withColumn("turn", F.monotonically_increasing_id()))
    spoken = said.join(numbered, "content").select("conv_id", F.struct("at", "tie", "turn", "size").alias("said"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast(spoken.schema["said"].dataType))
        spoken = spoken.union(silent)
    threads = spoken.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    together = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("together")
    alike = threads.groupBy(F.col("said.turn").alias("turns"), F.col("said.size").alias("sizes"), together).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    shards = alike.repartitionByRange("turns").sortWithinPartitions("turns", "together")
    rows = shards.select("turns", "sizes", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("ids"))
    nodes = materialize(spark, rows.mapInArrow(_trees, NODES))

    merged = _merge_shared(nodes.where("shared"))
    inner = nodes.where("not shared")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    columns = [c for c in _NAMES if c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")]
    at_border = inner.where("parent_key is not null").select("parent_key", *[c for c in columns if c != "parent_conv_id"])
    at_border = at_border.unionByName(merged.where("parent_key is not null").select(at_border.columns)).join(parents, "parent_key").withColumnRenamed("found", "parent_conv_id")
    root = merged.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    every = inner.where("parent_key is null").select(columns).unionByName(at_border.select(columns)).unionByName(root.select(columns))
    return every.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
