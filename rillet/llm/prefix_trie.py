"""Trie of the turns that conversations start with, by vertical bitmaps.

Conversations are dealt to shards of about a thousand.  A shard keeps, for every
position and turn, the set of its conversations with that turn there, as a bitmap.
The members of a node are those of its parent that are also in the set of one more
turn, so a depth-first walk intersects bitmaps, counts bits and lists where
conversations end.  The same node has the same path digest in every shard.  Shards
learn the smallest member of each of their nodes from all shards, and then count
each node once in the sums over subtrees: in the shard that holds that member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settle

SHARD = 1024
WORD = r"[^\x20\x09-\x0D]+"
LOCAL = "shard long, node int, stop int, parent int, depth int, path binary, words long, members long, least long, ends array<long>"
SHARE = "path binary, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _bits(numbers: int) -> Iterator[int]:
    while numbers:
        low = numbers & -numbers
        yield low.bit_length() - 1
        numbers ^= low


def _walk(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one shard in depth-first order; ``stop`` is the first node behind the subtree."""
    rows = rows.sort_values(["conv_id", "turn", "mark"], na_position="first", kind="stable")
    ids = np.unique(rows["conv_id"].to_numpy())
    paths: list[list[tuple[bytes, int]]] = [[] for _ in ids]
    members: dict[tuple[int, bytes], int] = {}
    for i, mark, words in zip(np.searchsorted(ids, rows["conv_id"]).tolist(), rows["mark"], rows["words"]):
        if mark is not None:
            at = (len(paths[i]), mark)
            members[at] = members.get(at, 0) | 1 << i
            paths[i].append((mark, int(words)))
    endings: dict[int, int] = {}
    for i, path in enumerate(paths):
        endings[len(path)] = endings.get(len(path), 0) | 1 << i

    shard, nodes = int(rows["shard"].iloc[0]), []
    open_nodes = [((1 << len(ids)) - 1, 0, b"", 0, -1)]
    while open_nodes:
        found, depth, path, words, parent = open_nodes.pop()
        ends = found & endings.get(depth, 0)
        node, rest = len(nodes), found ^ ends
        least = int(ids[(found & -found).bit_length() - 1])
        nodes.append([shard, node, 0, parent, depth, path, words, found.bit_count(), least, [int(ids[i]) for i in _bits(ends)]])
        while rest:
            mark, count = paths[(rest & -rest).bit_length() - 1][depth]
            child = found & members[depth, mark]
            open_nodes.append((child, depth + 1, hashlib.blake2b(path + mark, digest_size=16).digest(), count, node))
            rest &= ~child
    for node in reversed(nodes):
        node[2] = max(node[2], node[1] + 1)
        if node[3] >= 0:
            nodes[node[3]][2] = max(nodes[node[3]][2], node[2])
    return pd.DataFrame(nodes, columns=[c.split()[0] for c in LOCAL.split(", ")])


def _sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """One shard's share in the counts of its nodes."""
    nodes = nodes.sort_values("node")
    parent, stop, words = (nodes[c].to_numpy() for c in ("parent", "stop", "words"))
    owned = (nodes["least"] == nodes["conv_id"]).to_numpy()
    inner = parent >= 0

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[stop] - sums[:-1]

    children = np.zeros(len(nodes), np.int64)
    np.add.at(children, parent[inner & owned], 1)
    above = nodes["conv_id"].astype("Int64").to_numpy()[np.maximum(parent, 0)]
    return pd.DataFrame(
        {
            "path": nodes["path"],
            "conv_id": nodes["conv_id"],
            "depth": nodes["depth"],
            "parent_conv_id": pd.array(above, "Int64"),
            "n_convs": nodes["n_convs"],
            "n_children": children,
            "n_leaves": below(owned & nodes["leaf"].to_numpy()),
            "saved_tokens": below((nodes["members"].to_numpy() - owned) * words),
        }
    ).assign(parent_conv_id=lambda found: found["parent_conv_id"].where(inner))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the trie of ``turns(conv_id, turn, role, text)`` of all ``conversations(conv_id)``.

    A node is a distinct sequence of first turns, compared by role and text; the root
    is the empty one.  Turns are taken in the order of ``turn``, null first, and of a
    digest of their content where that is equal.  Null roles and texts count as empty.
    Conversations without turns belong to the root alone; without conversations there
    are no nodes.  Other columns are left out.

    Returns two tables.  The first has one row for each node: ``path`` (its digest),
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``, the words that need no second
    reading below and at the node when members share their turns.  The second lists
    the conversations that end at a node: ``path`` and ``ends``, one row for each shard.

    A task holds the turns of about a thousand conversations, 16 bytes of digest and
    three numbers for each, so a single conversation's turns must fit in its memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    narrow = turns.select("conv_id", "turn", mark.alias("mark"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ids = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    shards = 1 + ids.count() // SHARD
    blank = ids.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).alias("mark"), F.lit(0).alias("words"))
    rows = narrow.union(blank).withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
    local = settle(rows.groupBy("shard").applyInPandas(_walk, LOCAL), "shard-tries")

    ending = F.sum(F.size("ends"))
    merged = local.groupBy("path").agg(
        F.min("least").alias("conv_id"), F.sum("members").alias("n_convs"), (ending == F.sum("members")).alias("leaf")
    )
    shares = local.drop("ends").join(merged, "path").groupBy("shard").applyInPandas(_sums, SHARE)
    keep = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    nodes = shares.groupBy("path").agg(*keep, *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    return nodes, local.where(F.size("ends") > 0).select("path", "ends")
