"""The prefix trie of conversations: what repeated beginnings are, and what sharing them saves.

Conversations are sorted by their turns, so everything that begins alike stands
together, and cut into shards of about equal size.  Each shard writes its part of the
trie as balanced parentheses, a node opening before and closing after everything
below it.  The node's closing parenthesis, found through the least excess of
blocks, delimits its subtree; the rank of "()" there counts its leaves, and sums kept
up to each parenthesis give its savings.

Only nodes on a shard's first and last branch can continue in another shard, however
many conversations begin alike.  These spines, a tiny part of the trie, are read in
order and merged with a stack as deep as the longest conversation; identifiers of
members are hashed on the way and never held together.

Turns are ordered by number, null first, and equal numbers by role, the text's
beginning and a digest of both.  Null roles and texts are empty ones.  Repeated turns
all count.  A turn is known by a 128-bit digest, so a conversation takes a few bytes
for each turn, whatever its texts.  An empty table gives an empty trie without a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import checkpointed
from ledgerline.llm.text_arrays import ragged

#: Conversations in groups of so many may start with turns of the group's first one.
GROUP = 20
MOST_SHARED_TURNS = 3

#: Turns in a shard; a longer conversation has one of its own.
SHARD_TURNS = 500_000
BLOCK = 64

NO_ENDS = hashlib.sha256().hexdigest()



def closing(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Where each parenthesis that opens at ``opened`` closes: the next place whose excess is lower than its own.

    ``excess`` counts opening minus closing parentheses up to each place.  The least
    excess of blocks, and of blocks of blocks, tells which can be skipped.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        least = levels[-1]
        padded = np.append(least, np.full(-len(least) % BLOCK, least[-1]))
        levels.append(padded.reshape(-1, BLOCK).min(axis=1))
    target = excess[opened] - 1
    at, level = opened + 1, np.zeros(len(opened), np.int64)
    result = np.full(len(opened), -1)
    going = np.arange(len(opened))
    while len(going):
        here, rise = at[going], level[going]
        least = np.empty(len(going), excess.dtype)
        for n, values in enumerate(levels):
            mine = rise == n
            least[mine] = values[np.minimum(here[mine], len(values) - 1)]
        found = least <= target[going]
        done = found & (rise == 0)
        result[going[done]] = here[done]
        # Down into the block that holds the place, else on to the next one, or up at the end of a block of blocks.
        down = found & (rise > 0)
        up = ~found & ((here + 1) % BLOCK == 0)
        at[going] = np.where(down, here * BLOCK, np.where(up, (here + 1) // BLOCK, here + ~found))
        level[going] = rise + up - down
        going = going[~done]
    return result


def _common_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before it; 0 for the first."""
    most = np.minimum(lengths[1:], lengths[:-1])
    same = (ragged(turns, starts[1:], most) == ragged(turns, starts[:-1], most)).all(axis=1)
    ends = np.cumsum(most)
    differences = np.flatnonzero(~same)
    first = np.searchsorted(differences, ends - most)
    at = np.append(differences, len(same))[first]
    return np.append(0, np.minimum(at - (ends - most), most))


def shard_nodes(conv_ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, words: np.ndarray) -> dict[str, np.ndarray]:
    """The trie of sorted conversations; ``turns`` has a row for each turn of each, ``words`` its number of words.

    Nodes are numbered in the order in which they open, the root first.  Those on the
    first and last branch are marked as ``spine``; their children, leaves and savings
    are those of what hangs off the spine.  ``up`` is the parent if that is on the spine.
    """
    starts = np.cumsum(lengths) - lengths
    common = _common_turns(turns, starts, lengths)
    new = lengths - common
    source = ragged(np.arange(len(turns)), starts + common, new)  # the turn of each node but the root
    depth = np.append(0, source - np.repeat(starts, new) + 1)
    nodes = np.arange(len(depth))
    # Every conversation closes the nodes that it does not share with the one before, and opens its own.
    closes = np.append(0, lengths[:-1] - common[1:])
    steps = np.repeat(np.tile([-1, 1], len(lengths)), np.stack([closes, new], axis=1).ravel())
    steps = np.concatenate([[1], steps, np.full(lengths[-1] + 1, -1)])
    opened = np.flatnonzero(steps > 0)
    past = nodes + (closing(np.cumsum(steps), opened) - opened + 1) // 2  # the first node after each subtree

    last = np.cumsum(new)  # the node at which each conversation ends
    members, past_members = np.searchsorted(last, nodes), np.searchsorted(last, past)
    n_convs = past_members - members
    smallest = np.minimum.reduceat(np.append(conv_ids, np.iinfo(np.int64).max), np.stack([members, past_members], axis=1).ravel())[::2]
    by_depth = np.lexsort((nodes, depth))
    parent = by_depth[np.searchsorted(depth[by_depth] * len(nodes) + by_depth, (depth - 1) * len(nodes) + nodes) - 1]
    parent[0] = 0

    spine = nodes <= lengths[0]
    at = last[-1]
    while not spine[at]:
        spine[at] = True
        at = parent[at]
    node_words = np.append(0, words[source])

    def hanging(own: np.ndarray) -> np.ndarray:
        """Sums of ``own`` over subtrees, without the spine and what hangs off its lower nodes."""
        sums = np.append(0, np.cumsum(np.where(spine, 0, own)))
        sums = sums[past] - sums[nodes]
        lower = np.flatnonzero(spine[1:]) + 1
        result = sums.copy()
        np.subtract.at(result, parent[lower], sums[lower])
        return result

    return {
        "node": nodes, "up": np.where(spine[parent], parent, -1), "spine": spine, "source": np.append(-1, source), "words": node_words,
        "conv_id": smallest, "parent_conv_id": smallest[parent], "depth": depth, "n_convs": n_convs,
        "n_children": np.bincount(parent[1:][~spine[1:]], minlength=len(nodes)),
        "n_leaves": hanging(past == nodes + 1), "saved_tokens": hanging((n_convs - 1) * node_words),
        "first_end": members, "past_end": np.searchsorted(last, nodes, side="right"),
    }


COUNTS = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
SHARD_COLUMNS = {"shard": pa.int64(), "node": pa.int64(), "up": pa.int64(), "spine": pa.bool_(), "parent_conv_id": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()),
                 "words": pa.int64(), "turn": pa.binary(), "ends": pa.binary(), "ends_sha256": pa.string()}
MERGED_COLUMNS = {"shard": pa.int64(), "node": pa.int64(), "main": pa.bool_(), "up_shard": pa.int64(), "up": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "ends_sha256": pa.string()}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{c} {names[t]}" for c, t in columns.items())


def _shard_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; for those on its spine, with the ids of conversations that end there."""
    filled = [b for b in batches if b.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    conv_ids, shard = table.column("conv_id").to_numpy(), table.column("shard")[0].as_py()
    lengths = np.concatenate([c.value_lengths().to_numpy() for c in table.column("words").chunks]).astype(np.int64)
    words = np.concatenate([c.flatten().to_numpy() for c in table.column("words").chunks]).astype(np.int64)
    turns = b"".join(t for c in table.column("turns").chunks for t in c.flatten().to_pylist())
    found = shard_nodes(conv_ids, lengths, np.frombuffer(turns, np.int64).reshape(-1, 2), words)
    ends, hashes, digests = [], [], []
    for spine, source, a, b in zip(*(found[c].tolist() for c in ("spine", "source", "first_end", "past_end")), strict=True):
        ids = ",".join(map(str, conv_ids[a:b].tolist())).encode() if b > a else b""
        ends.append(ids if spine else None)
        hashes.append(None if spine else hashlib.sha256(ids).hexdigest() if ids else NO_ENDS)
        digests.append(turns[16 * source : 16 * source + 16] if spine and source >= 0 else None)
    n = len(hashes)
    found |= {"shard": np.full(n, shard), "turn": digests, "ends": ends, "ends_sha256": hashes}
    yield from pa.Table.from_arrays([pa.array(found[c], t) for c, t in SHARD_COLUMNS.items()], names=list(SHARD_COLUMNS)).to_batches(max_chunksize=50_000)


@dataclass
class _Open:
    """A node of the merged spines that may still get members."""

    turn: bytes | None
    counts: dict[str, int]
    words: int
    places: list[tuple[int, int]] = field(default_factory=list)
    ends: object = field(default_factory=hashlib.sha256)
    any_ends: bool = False

    def add(self, row: dict) -> None:
        self.places.append((row["shard"], row["node"]))
        if row["ends"]:
            self.ends.update(b"," * self.any_ends + row["ends"])
            self.any_ends = True


def merged_spines(rows: Iterator[dict]) -> Iterator[dict]:
    """Joins the spines of all shards, which come in order; a node is returned once for each shard that has it."""
    branch: list[_Open] = []

    def close(down_to: int) -> Iterator[dict]:
        while len(branch) > down_to:
            node = branch.pop()
            counts = node.counts
            counts["n_leaves"] += counts["n_children"] == 0
            counts["saved_tokens"] += (counts["n_convs"] - 1) * node.words
            if branch:
                above = branch[-1].counts
                above["n_children"] += 1
                above["n_leaves"] += counts["n_leaves"]
                above["saved_tokens"] += counts["saved_tokens"]
            up_shard, up = branch[-1].places[0] if branch else (None, None)
            for i, (shard, place) in enumerate(node.places):
                yield {"shard": shard, "node": place, "main": i == 0, "up_shard": up_shard, "up": up, **counts, "ends_sha256": node.ends.hexdigest()}

    for row in rows:
        depth = row["depth"]
        if len(branch) > depth and branch[depth].turn == row["turn"]:
            counts = branch[depth].counts
            for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                counts[c] += row[c]
            counts["conv_id"] = min(counts["conv_id"], row["conv_id"])
        else:
            yield from close(depth)
            branch.append(_Open(row["turn"], {c: row[c] for c in COUNTS}, row["words"]))
        branch[depth].add(row)
    yield from close(0)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(MERGED_COLUMNS.items()))
    found = merged_spines(row for batch in batches for row in batch.to_pylist())
    while rows := list(islice(found, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def sequences(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as an array of digests and numbers of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int")
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), digest.alias("digest"), words.alias("words"))
    grouped = conversations.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def branched(found: DataFrame) -> DataFrame:
    """Sequences whose first turns are those of their group's first conversation, as many as the id's checksum says."""
    n = (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED_TURNS + 1)).cast("int")
    place = F.pmod("conv_id", F.lit(GROUP))
    heads = found.filter(place == 0).select(F.col("conv_id").alias("first"), F.slice("turns", 1, MOST_SHARED_TURNS).alias("head"))
    joined = found.withColumn("first", F.col("conv_id") - place).join(heads, "first", "left")
    own = F.slice("turns", n + 1, F.greatest(F.size("turns") - n, F.lit(0)))
    head = F.when(F.col("head").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("head", F.lit(1), n))
    return joined.select("conv_id", F.concat(head, own).alias("turns"))


def prefix_trie(found: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``found``, which has conv_id and turns, as ``sequences`` returns them.

    A node is a beginning that its ``n_convs`` members share, named by the smallest
    member and its number of turns.  ``saved_tokens`` is what its subtree saves if the
    words of a shared turn are kept once, and ``ends_sha256`` the digest of the
    members without further turns.
    """
    found = checkpointed(found.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.words").alias("words")))
    size = found.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    placed = found.repartitionByRange(max(1, -(-size // SHARD_TURNS)), "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = checkpointed(placed.withColumn("shard", F.spark_partition_id().cast("long")).mapInArrow(_shard_trie, _ddl(SHARD_COLUMNS)))
    spines = nodes.filter("spine").repartition(1).sortWithinPartitions("shard", "node")
    merged = checkpointed(spines.mapInArrow(_merge, _ddl(MERGED_COLUMNS)))
    names = merged.select(F.col("shard").alias("up_shard"), F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    values = ["conv_id", "depth", "parent_conv_id", *COUNTS[2:], "ends_sha256"]
    inner = nodes.filter("not spine")
    below = inner.filter("up >= 0").drop("parent_conv_id").withColumnRenamed("shard", "up_shard").join(names, ["up_shard", "up"])
    shared = merged.filter("main").join(names, ["up_shard", "up"], "left")
    return inner.filter("up < 0").select(values).unionByName(below.select(values)).unionByName(shared.select(values))


def conversation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each continued from its group's first one."""
    return prefix_trie(branched(sequences(spark.read.parquet(f"{data_dir}/conversations.parquet"))))
