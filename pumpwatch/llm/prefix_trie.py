"""A prefix trie over conversations, built from vertical bitmaps shard by shard.

Conversations that begin with the same turns share the work of encoding and
attending to them, so training and serving want to know which prefixes are
shared and what that saves.  A shard holds a run of conversation ids.  For each
position and turn it keeps a bitmap of the conversations that have that turn
there; the members of a node are the members of its parent that are also in the
bitmap of its last turn.  Walking down from the root gives each node's members,
its children and the conversations that end there.

Shards know their own conversations only.  Their nodes are merged by a digest of
the whole prefix, and a second pass over each shard's nodes, in the order of the
walk, adds up what lies below each node.  A prefix that most conversations share
is thus one row per shard when it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged

#: A shard ends before it holds more conversations, or more turns, than this.
CONVERSATIONS, TURNS = 4096, 100_000

_NODE = (
    "shard long, place int, parent int, prefix binary, depth long, conv_id long, n_convs long, n_ending long, words long, ending string"
)
_SUMS = "conv_id long, depth long, prefix binary, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _walk(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> dict[str, list]:
    """All nodes of one shard, each before its descendants; ``ids`` ascend."""
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, sequence in enumerate(turns):
        ended[len(sequence)] |= 1 << i
        for position, turn in enumerate(sequence):
            having[position, turn] |= 1 << i
    out: dict[str, list] = {n.split()[0]: [] for n in _NODE.split(", ")[1:]}
    waiting = [((1 << len(ids)) - 1, 0, -1, bytes(16), 0)]
    while waiting:
        members, depth, parent, prefix, length = waiting.pop()
        place = len(out["place"])
        lowest = (members & -members).bit_length() - 1
        ending = members & ended[depth] if depth in ended else 0
        last = []
        rest = ending
        while rest:
            low = rest & -rest
            last.append(str(ids[low.bit_length() - 1]))
            rest ^= low
        row = (place, parent, prefix, depth, ids[lowest], members.bit_count(), len(last), length, ",".join(last) if last else None)
        for column, value in zip(out.values(), row):
            column.append(value)
        rest = members ^ ending
        while rest:
            first = (rest & -rest).bit_length() - 1
            turn = turns[first][depth]
            child = rest & having[depth, turn]
            waiting.append((child, depth + 1, place, hashlib.md5(prefix + turn).digest(), words[first][depth]))
            rest ^= child
    return out


def _shards(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a partition's conversations, which come by ascending id, into shards and walk each."""
    schema = pa.schema(
        [("shard", pa.int64()), ("place", pa.int32()), ("parent", pa.int32()), ("prefix", pa.binary()), ("depth", pa.int64()),
         ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_ending", pa.int64()), ("words", pa.int64()), ("ending", pa.string())]
    )
    held: tuple[list, list, list] = ([], [], [])
    size = 0

    def nodes() -> pa.RecordBatch:
        found = _walk(*held)
        columns = [pa.array([held[0][0]] * len(found["place"]), pa.int64())]
        columns += [pa.array(found[f.name], f.type) for f in schema if f.name != "shard"]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for part in parts:
        for conv_id, turns, words in zip(*(column.to_pylist() for column in part.columns)):
            if held[0] and (len(held[0]) == CONVERSATIONS or size + len(turns) > TURNS):
                yield nodes()
                held, size = ([], [], []), 0
            for column, value in zip(held, (conv_id, turns, words)):
                column.append(value)
            size += len(turns)
    if held[0]:
        yield nodes()


def _sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up one shard's share of what lies below each of its nodes.

    A node that several shards have counts as new in the one that holds its
    smallest conversation, so that over all shards it is counted once.
    """
    nodes = nodes.sort_values("place", ignore_index=True)
    parent = nodes["parent"].to_numpy()
    last = np.arange(len(nodes))
    for i in range(len(nodes) - 1, 0, -1):  # descendants follow their node
        if last[i] > last[parent[i]]:
            last[parent[i]] = last[i]

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[last + 1] - total[:-1]

    own = (nodes["conv_id"] == nodes["smallest"]).to_numpy()
    children = np.bincount(parent[1:], weights=own[1:], minlength=len(nodes)).astype(np.int64)
    saved = (nodes["n_convs"].to_numpy() - own) * nodes["words"].to_numpy()
    smallest = nodes["smallest"].to_numpy()
    parent_ids = pd.array(smallest[parent], dtype="Int64")
    parent_ids[0] = pd.NA  # the root comes first
    return pd.DataFrame(
        {
            "conv_id": smallest,
            "depth": nodes["depth"],
            "prefix": nodes["prefix"],
            "parent_conv_id": parent_ids,
            "n_convs": nodes["n_convs"],
            "n_children": children,
            "n_leaves": below((own & nodes["childless"].to_numpy()).astype(np.int64)),
            "saved_tokens": below(saved),
        }
    )


def _digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each prefix's ending lists, joined in the order they come."""
    current, digest = None, None
    for part in parts:
        done = []
        for prefix, ending in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            if prefix != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = prefix, hashlib.sha256(ending.encode())
            else:
                digest.update(b"," + ending.encode())
        yield pa.RecordBatch.from_pydict({"prefix": pa.array([p for p, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"prefix": pa.array([current], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order, as digests of role and text, with their word counts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", role.alias("role"), turn.alias("code"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("row")
    )
    if conversations is not None:
        missing = conversations.select("conv_id").where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(rows.schema["row"].dataType).alias("row"))
        rows = rows.unionByName(missing)
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return found.select("conv_id", F.col("rows.code").alias("turns"), F.col("rows.words").alias("words"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation, from none to all of its turns.

    Takes (conv_id, turn, role, text) and ignores other columns.  Turns are
    ordered by number, null first, and turns of one number by role and a digest of
    the text; a null role or text is empty, rows without conv_id don't count and
    repeated rows are repeated turns.  ``conversations`` may name ids that count
    even without turns.  Equal beginnings have the same roles and texts in order.

    Returns per node: conv_id, its smallest member; depth; parent_conv_id;
    n_convs, its members; n_children; n_leaves, the childless nodes from it down;
    saved_tokens, the words that need no second pass as several members share
    them, from it down; ends_sha256, the SHA-256 of the comma-joined ids of the
    conversations that end there.  Without conversations there are no nodes.
    """
    listed = staged(sequences(turns, conversations), "turn-digests")
    nodes = listed.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_shards, _NODE)
    nodes = staged(nodes, "shard-nodes")
    whole = nodes.groupBy("prefix").agg(F.min("conv_id").alias("smallest"), (F.sum("n_convs") == F.sum("n_ending")).alias("childless"))
    sums = nodes.drop("ending").join(whole, "prefix").groupBy("shard").applyInPandas(_sums, _SUMS)
    merged = sums.groupBy("conv_id", "depth", "prefix").agg(
        F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    ending = nodes.where("ending IS NOT NULL").select("prefix", "shard", "ending")
    ends = (
        ending.repartition("prefix").sortWithinPartitions("prefix", "shard").select("prefix", "ending")
        .mapInArrow(_digests, "prefix binary, ends_sha256 string")
    )
    none = F.sha2(F.lit("").cast("binary"), 256)
    return merged.join(ends, "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
