"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns.  Such a
tree shows what a cache of shared prefixes would save, and which prompts are common.

A conversation is the list of the hashes of its turns; texts are read once and then
left behind.  Equal conversations are counted together first.  Different ones are dealt
into shards in the order of their turns, so that a shard holds neighbouring branches
and a very common beginning is spread over many shards.  Each shard packs its branches
into a double-array trie over numbers for its turns and adds them up.  Only nodes on
the first and the last path of a shard can have members elsewhere.  These few are
merged across shards at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblake.llm.texts import stored

#: Turns of a shard, about.
SHARD_TURNS = 100_000
NOBODY = hashlib.sha256(b"").hexdigest()
ROOT = b""
_NODE = (
    "path binary, parent binary, above array<binary>, depth long, size long, n_convs long, conv_id long, "
    "parent_conv_id long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """A trie in two arrays.  From node ``s`` the turn with number ``c`` leads to ``t =
    base[s] + c`` if ``check[t]`` is ``s``.  Node 0 is the root."""

    def __init__(self):
        self.base, self.check, self.free = [0], [-2], 1

    def branch(self, node: int, codes: list[int]) -> list[int]:
        """Gives a node its children, at the first place where all of them fit; ``codes`` ascend."""
        while self.free < len(self.check) and self.check[self.free] != -1:
            self.free += 1
        at = self.free
        while not all(at + c - codes[0] >= len(self.check) or self.check[at + c - codes[0]] == -1 for c in codes):
            at += 1
        missing = at + codes[-1] - codes[0] + 1 - len(self.check)
        self.base += [0] * missing
        self.check += [-1] * missing
        self.base[node] = at - codes[0]
        children = [self.base[node] + c for c in codes]
        for child in children:
            self.check[child] = node
        return children

    def child(self, node: int, code: int) -> int:
        """The child that a turn leads to, or -1."""
        at = self.base[node] + code
        return at if 0 < at < len(self.check) and self.check[at] == node else -1


def _grown(sequences: list[list[bytes]]) -> tuple[DoubleArray, dict[bytes, int], list[tuple[int, int, int]]]:
    """The trie of sorted sequences, the number of every turn, and its nodes from the top
    down, each with its depth and a sequence that passes it.  Turns are numbered as they
    are met, so that the numbers of siblings lie close together."""
    trie, numbers, nodes = DoubleArray(), {}, [(0, 0, 0)]
    spans = [(0, len(sequences))]
    for (node, depth, _), (low, high) in zip(nodes, spans):
        while low < high and len(sequences[low]) == depth:
            low += 1
        starts = [i for i in range(low, high) if i == low or sequences[i][depth] != sequences[i - 1][depth]]
        if not starts:
            continue
        codes = {numbers.setdefault(sequences[i][depth], len(numbers)): j for j, i in enumerate(starts)}
        for code, child in zip(sorted(codes), trie.branch(node, sorted(codes))):
            j = codes[code]
            nodes.append((child, depth + 1, starts[j]))
            spans.append((starts[j], starts[j + 1] if j + 1 < len(starts) else high))
    return trie, numbers, nodes


def shard_nodes(sequences: list[list[bytes]], sizes: list[list[int]], n_convs: list[int], conv_ids: list[int], ends: list[str]) -> list[tuple]:
    """Rows of ``_NODE`` for one shard of different sequences in ascending order.

    Nodes on the first and last path have ``above``, the paths from the root to them, and
    count only what lies below them off these paths: the rest is known when shards are merged.
    """
    trie, numbers, nodes = _grown(sequences)
    cells = len(trie.check)
    members, smallest, ending, edge = [0] * cells, [None] * cells, [None] * cells, [False] * cells
    for i, turns in enumerate(sequences):
        node = 0
        for turn in [None, *turns]:
            node = node if turn is None else trie.child(node, numbers[turn])
            members[node] += n_convs[i]
            smallest[node] = conv_ids[i] if smallest[node] is None else min(smallest[node], conv_ids[i])
            edge[node] = edge[node] or i in (0, len(sequences) - 1)
        ending[node] = ends[i]
    size = [0] * cells
    paths, above = [ROOT] * cells, [[ROOT] if edge[0] else None] * cells
    for node, depth, i in nodes[1:]:
        up = trie.check[node]
        size[node] = sizes[i][depth - 1]
        paths[node] = hashlib.md5(paths[up] + sequences[i][depth - 1]).digest()
        above[node] = [*above[up], paths[node]] if edge[node] else None
    children, leaves, saved = [0] * cells, [0] * cells, [0] * cells
    for node, depth, _ in reversed(nodes):
        if not edge[node]:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * size[node]
            up = trie.check[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    out = []
    for node, depth, _ in nodes:
        up = trie.check[node] if depth else None
        known = depth and not edge[up]
        out.append((
            paths[node], None if not depth or known else paths[up], above[node], depth, size[node], members[node], smallest[node],
            smallest[up] if known else None, children[node], leaves[node], saved[node], ending[node],
        ))
    return out


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    if rows:
        turns = [[t["turn"] for t in row["turns"]] for row in rows]
        sizes = [[t["size"] for t in row["turns"]] for row in rows]
        columns = zip(*shard_nodes(turns, sizes, *([row[k] for row in rows] for k in ("n_convs", "conv_id", "ends"))))
        types = [pa.binary(), pa.binary(), pa.list_(pa.binary()), *[pa.int64()] * 8, pa.string()]
        names = [x.split()[0] for x in _NODE.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest and hash of the conversations of each sequence, which come in the
    order of sequence and id.  Holds one batch, however many are equal."""
    last, digest, n, smallest = None, None, 0, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([last]), pa.array([n], pa.int64()), pa.array([smallest], pa.int64()), pa.array([digest.hexdigest()])], ["sequence", "n_convs", "conv_id", "ends"])

    for batch in batches:
        ended = []
        for sequence, conv_id in zip(batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist()):
            if sequence != last:
                if last is not None:
                    ended.append(row())
                last, digest, n, smallest = sequence, hashlib.sha256(), 0, conv_id
            digest.update(f",{conv_id}".encode() if n else str(conv_id).encode())
            n += 1
        if ended:
            yield pa.Table.from_batches(ended).combine_chunks().to_batches()[0]
    if last is not None:
        yield row()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns``, each the hash of role and text and the text's number of characters.

    Turns are ordered by number, those without one first, and turns of one number by
    role and text.  A null role or text counts as empty.  Rows without a conversation
    are left out, as are other columns.
    """
    rows = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turn = F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    placed = rows.select("conv_id", F.struct(F.row_number().over(order).alias("at"), turn.alias("turn"), F.length("text").cast("long").alias("size")).alias("t"))
    turns = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["turn"].alias("turn"), t["size"].alias("size")))
    return placed.groupBy("conv_id").agg(turns.alias("turns"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one on.

    Takes ``conv_id`` and ``turns`` as ``numbered_turns`` gives them, each conversation
    once.  A node's members are the conversations that begin with it.

    * ``conv_id``: the smallest member; ``depth``: number of turns
    * ``parent_conv_id``: the smallest member of the node one turn shorter; null for the root
    * ``n_convs``, ``n_children``: members, and nodes one turn longer
    * ``n_leaves``: nodes without children among this one and all below it
    * ``saved_tokens``: over the same nodes, characters of the last turn for every member but one
    * ``ends_sha256``: SHA-256 of the ids of members that end here, ascending, with commas between

    Conversations without turns are members of the root.  Without conversations there is
    no root either.  One task holds the hashes of a conversation's turns, never its texts.
    """
    key = F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["turn"])), ""))
    keyed = stored(conversations.select("conv_id", "turns", key.alias("sequence")), "conversations")
    members = keyed.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    members = members.mapInArrow(_members, "sequence string, n_convs long, conv_id long, ends string")
    different = stored(keyed.select("sequence", "turns").dropDuplicates(["sequence"]).join(members, "sequence"), "sequences")
    turns = different.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = different.repartitionByRange(max(1, -(-turns // SHARD_TURNS)), "turns").sortWithinPartitions("turns")
    nodes = stored(shards.mapInArrow(_shard, _NODE), "nodes")

    same = {c: F.first(c).alias(c) for c in ("parent", "above", "depth", "size")}
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    edges = nodes.where("above IS NOT NULL").groupBy("path").agg(*same.values(), F.min("conv_id").alias("conv_id"), *sums.values(), F.max("ends_sha256").alias("ends_sha256"))
    below = edges.groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("more"))
    edges = edges.join(below, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = [(F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"), (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")]
    edges = stored(edges.drop("more"), "edges")
    totals = edges.select(F.explode("above").alias("path"), *own).groupBy("path").agg(sums["n_leaves"], sums["saved_tokens"])
    # Stored, it has a known size: Spark sends it to all tasks while it is small.
    edges = stored(edges.drop("n_leaves", "saved_tokens").join(totals, "path").withColumn("parent_conv_id", F.lit(None).cast("long")), "merged-edges")

    whole = nodes.where("above IS NULL").unionByName(edges.select(*nodes.columns))
    parents = edges.select(F.col("path").alias("parent"), F.col("conv_id").alias("up"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "up").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"),
    )
