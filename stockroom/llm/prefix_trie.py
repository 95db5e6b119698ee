"""Prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is built by halving depth, as in a van Emde Boas layout. A conversation is cut in the
middle; the turns before the cut, taken together, name the trie that hangs below it, so that the
upper trie and the forest of lower tries can be built without waiting for each other. Both are cut
again until single turns are left. Equal openings get equal names wherever they are worked on, so
nodes of all conversations meet in one aggregation.

Totals travel the other way. Every node counts once, for its smallest member. Along that
conversation the totals of a lower part are grafted onto the turns above it, and a node's total is
the sum over its members.

Long conversations are handled in stretches of ``STRETCH`` turns, and no step gathers one
conversation, or all copies of one, in a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.texts import U64, mix
from stockroom.session import cut_lineage

#: Turns handled together; a power of two.
STRETCH = 64

#: A node with more than this share of all links to parents is looked up by broadcast.
HOT_PARENTS = 1024

#: Upper end of the turns that one conversation may take over from another.
MOST_SHARED = 8

NAMED_SCHEMA = "conv_id long, depth long, name binary, parent binary, n_bytes long, ends boolean"

EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()

_PART_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its position in its conversation, from 0, its content's digest and its bytes.

    Turns are sorted over all tasks, so a long conversation may span several. Within a task a
    position is a row count; what earlier tasks hold of a conversation is added to it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    token = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", token.alias("token"), F.octet_length(text).cast("long").alias("n_bytes"))
    order = ["conv_id", F.asc_nulls_first("turn"), "token"]
    tagged = cut_lineage(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("tag", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("part", F.shiftright("tag", _PART_BITS))
    # At most one conversation of each task began in an earlier one: the first.
    edges = tagged.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    spanning = edges.select(F.explode(F.array("first", "last")).alias("conv_id"), "part").distinct()
    spanning = spanning.withColumn("parts", F.count("*").over(Window.partitionBy("conv_id"))).where("parts > 1").select("conv_id", "part")
    held = tagged.join(F.broadcast(spanning), ["conv_id", "part"], "left_semi").groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = held.select("conv_id", "part", before.alias("earlier"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("tag")) - 1
    numbered = tagged.withColumn("place", place).join(F.broadcast(earlier), ["conv_id", "part"], "left")
    return numbered.select("conv_id", (F.col("place") + F.coalesce("earlier", F.lit(0))).cast("long").alias("place"), "token", "n_bytes")


def rebuild(turns: DataFrame, source: Column, shared: Column) -> DataFrame:
    """Replace the first turns of conversations by those of others; depths count from 1.

    ``source`` and ``shared`` give, from ``conv_id``, the conversation to take turns from and how many,
    up to ``MOST_SHARED``. Every conversation also gets a row of depth 0 without content.
    """
    turn = F.struct("place", "token", "n_bytes")
    head = F.sort_array(F.collect_list(F.when(F.col("place") < MOST_SHARED, turn)))
    known = cut_lineage(turns.groupBy("conv_id").agg(head.alias("head"), F.count("*").alias("n")))
    plan = known.select("conv_id", "n", source.alias("source"), shared.cast("int").alias("shared"))
    taken = plan.join(known.select(F.col("conv_id").alias("source"), "head"), "source", "left")
    taken = taken.withColumn("head", F.slice(F.coalesce("head", F.array().cast("array<struct<place:bigint,token:binary,n_bytes:bigint>>")), 1, F.col("shared")))
    root = F.array(F.struct(F.lit(-1).cast("long").alias("place"), F.lit(None).cast("binary").alias("token"), F.lit(0).cast("long").alias("n_bytes")))
    opening = taken.select("conv_id", F.explode(F.concat(root, "head")).alias("t")).select("conv_id", (F.col("t.place") + 1).alias("depth"), "t.token", "t.n_bytes")
    # One row for each stretch of a conversation's own turns, so that no key has more than a stretch.
    stretch = F.floor(F.col("place") / STRETCH)
    moved = taken.select("conv_id", "shared", F.size("head").alias("got"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / STRETCH))).alias("stretch"))
    own = turns.withColumn("stretch", stretch).join(moved, ["conv_id", "stretch"]).where("place >= shared")
    return opening.unionByName(own.select("conv_id", (F.col("place") - F.col("shared") + F.col("got") + 1).alias("depth"), "token", "n_bytes"))


def join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of openings prolonged by what follows; both have two 64-bit lanes."""
    odd = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], U64)
    return mix(left * odd + mix(right + odd))


def halves(tokens: np.ndarray) -> list[np.ndarray]:
    """Digests of all aligned stretches of 1, 2, 4, ... turns; ``tokens`` is [rows, turns, lanes]."""
    levels = [tokens]
    while levels[-1].shape[1] > 1:
        levels.append(join_names(levels[-1][:, 0::2], levels[-1][:, 1::2]))
    return levels


def name_openings(levels: list[np.ndarray], root: np.ndarray) -> np.ndarray:
    """Names of the openings that end before each turn, given what names the whole stretch's start.

    Each step cuts all tries of one height at half depth: the upper half's digest names the cut.
    """
    width = levels[0].shape[1]
    names = np.zeros((len(root), width, 2), U64)
    names[:, 0] = root
    for level in range(len(levels) - 2, -1, -1):
        step = 1 << level
        names[:, step :: 2 * step] = join_names(names[:, 0 :: 2 * step], levels[level][:, 0::2])
    return names


def _lanes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(x or bytes(16) for x in column.to_pylist()), ">u8").reshape(-1, 2).astype(U64)


def _bytes(lanes: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(lanes), [None, pa.py_buffer(lanes.astype(">u8").tobytes())]).cast(pa.binary())


def _grid(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a batch of stretches on a grid, with each turn's row, column and bytes."""
    turns = batch.column("turns")
    lengths = np.diff(turns.offsets.to_numpy())
    flat = turns.flatten()
    depth = flat.field("depth").to_numpy()
    row = np.repeat(np.arange(batch.num_rows), lengths)[depth > 0]
    at = (depth[depth > 0] - 1) % STRETCH
    width = 1 << int(at.max(initial=0)).bit_length()
    tokens = np.zeros((batch.num_rows, width, 2), U64)
    tokens[row, at] = _lanes(flat.field("token").filter(pa.array(depth > 0)))
    return tokens, row, at, flat.field("n_bytes").to_numpy()[depth > 0]


def name_nodes(turns: DataFrame) -> DataFrame:
    """Name the trie node of every turn, and its parent; equal openings have equal names."""
    stretch = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / STRETCH)
    stretches = turns.groupBy("conv_id", stretch.alias("stretch")).agg(F.collect_list(F.struct("depth", "token", "n_bytes")).alias("turns"))
    stretches = cut_lineage(stretches)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, row, _, _ = _grid(batch)
            whole = np.bincount(row, minlength=batch.num_rows) == STRETCH
            code = np.zeros((batch.num_rows, 2), U64)
            if whole.any():
                place = batch.column("stretch").to_numpy().astype(U64)[whole, None]
                code[whole] = join_names(halves(tokens[whole])[-1][:, 0], np.repeat(place, 2, axis=1))
            yield pa.record_batch([batch.column("conv_id"), batch.column("stretch"), *(pa.array(code[:, i].view(np.int64)) for i in (0, 1))], names=["conv_id", "stretch", "high", "low"])

    # A stretch's start is named by all stretches before it; one narrow row stands for each of them.
    codes = stretches.select("conv_id", "stretch", "turns").mapInArrow(digest, "conv_id long, stretch long, high long, low long")
    in_order = Window.partitionBy("conv_id").orderBy("stretch")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    start = [F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("high", "low")]
    following = [F.bit_xor(c).over(in_order).alias(f"next_{c}") for c in ("high", "low")]
    roots = codes.select("conv_id", "stretch", *start, *following, F.lead("stretch").over(in_order).isNull().alias("final"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, row, at, n_bytes = _grid(batch)
            root, after = (np.stack([batch.column(p + c).to_numpy().view(U64) for c in ("high", "low")], axis=1) for p in ("", "next_"))
            levels = halves(tokens)
            before = name_openings(levels, root)
            # The last name of a full stretch is the next one's start.
            last = after if tokens.shape[1] == STRETCH else join_names(root, levels[-1][:, 0])
            names = np.concatenate([before, last[:, None]], axis=1)
            conv_id, stretch, final = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "stretch", "final"))
            turns_held = np.bincount(row, minlength=batch.num_rows)
            top = np.flatnonzero(stretch == 0)
            columns = [
                np.concatenate([conv_id[top], conv_id[row]]),
                np.concatenate([np.zeros(len(top), np.int64), stretch[row] * STRETCH + at + 1]),
                _bytes(np.concatenate([names[top, 0], names[row, at + 1]])),
                _bytes(np.concatenate([names[top, 0], names[row, at]])),
                np.concatenate([np.zeros(len(top), np.int64), n_bytes]),
                np.concatenate([turns_held[top] == 0, final[row] & (at + 1 == turns_held[row])]),
            ]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["conv_id", "depth", "name", "parent", "n_bytes", "ends"])

    return cut_lineage(stretches.join(roots, ["conv_id", "stretch"]).mapInArrow(name, NAMED_SCHEMA))


def graft_totals(named: DataFrame, nodes: DataFrame) -> DataFrame:
    """For every turn, the totals of the nodes from there on that count for its conversation.

    Totals run upward within each stretch; those of later stretches are grafted below its last turn.
    """
    stretch = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / STRETCH).alias("stretch")
    counted = nodes.select("conv_id", stretch, "depth", F.lit(None).cast("binary").alias("name"), F.lit(None).cast("binary").alias("parent"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), F.col("childless").cast("long").alias("leaves"))
    zero = F.lit(0).cast("long")
    turns = named.select("conv_id", stretch, "depth", "name", "parent", zero.alias("saved"), zero.alias("leaves"))
    rows = turns.unionByName(counted)
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    per_stretch = rows.groupBy("conv_id", "stretch").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    below = per_stretch.select("conv_id", "stretch", F.sum("saved").over(later).alias("saved"), F.sum("leaves").over(later).alias("leaves")).where("saved > 0 or leaves > 0")
    below = below.select("conv_id", "stretch", F.lit(1 << 62).alias("depth"), F.lit(None).cast("binary").alias("name"), F.lit(None).cast("binary").alias("parent"), "saved", "leaves")
    upward = Window.partitionBy("conv_id", "stretch").orderBy(F.desc("depth"))  # rows of equal depth count together
    summed = rows.unionByName(below).select("conv_id", "depth", "name", "parent", F.sum("saved").over(upward).alias("saved"), F.sum("leaves").over(upward).alias("leaves"))
    return summed.where("name is not null")


def ordered_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each name's conversation ids in ascending order, joined by commas.

    Tasks first join runs of ids into texts, so that the task that digests a common name reads few rows.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ids = batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i in range(len(ids)) if not i or names[i] != names[i - 1]]
            runs = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            yield pa.record_batch([pa.array([names[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()), pa.array(runs, pa.string())], names=["name", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_name, state = None, None
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name == open_name:
                    state.update(b",")
                else:
                    if state:
                        done.append((open_name, state.hexdigest()))
                    open_name, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in ((0, pa.binary()), (1, pa.string()))], names=["name", "digest"])
        if state:
            yield pa.record_batch([pa.array([open_name], pa.binary()), pa.array([state.hexdigest()])], names=["name", "digest"])

    runs = members.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInArrow(join_ids, "name binary, first long, ids string")
    return runs.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digest, "name binary, digest string")


def build_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct opening of conversations.

    ``turns`` needs ``conv_id``, ``depth`` (from 1; a row of depth 0 for every conversation), ``token`` (a
    16-byte digest of the turn) and ``n_bytes``. Returns each node's smallest member, depth, parent's
    smallest member, members, children, childless nodes below, bytes saved by storing it once, and a
    digest of the members that end there.
    """
    named = name_nodes(turns)
    nodes = named.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.bool_and("ends").alias("childless"), F.first("parent").alias("parent"))
    nodes = cut_lineage(nodes)
    none, zero = F.lit(None), F.lit(0).cast("long")
    no_node = none.cast("struct<conv_id:bigint,depth:bigint,n_convs:bigint,parent:binary>").alias("node")
    totals = graft_totals(named, nodes).select("name", "saved", "leaves", zero.alias("children"), none.cast("string").alias("digest"), no_node)
    children = nodes.where("depth > 0").select(F.col("parent").alias("name"), zero.alias("saved"), zero.alias("leaves"), F.lit(1).cast("long").alias("children"), none.cast("string").alias("digest"), no_node)
    ends = ordered_digests(named.where("ends").select("name", "conv_id")).select("name", zero.alias("saved"), zero.alias("leaves"), zero.alias("children"), "digest", no_node)
    own = nodes.select("name", zero.alias("saved"), zero.alias("leaves"), zero.alias("children"), none.cast("string").alias("digest"), F.struct("conv_id", "depth", "n_convs", "parent").alias("node"))
    parts = totals.unionByName(children).unionByName(ends).unionByName(own)
    whole = cut_lineage(
        parts.groupBy("name").agg(
            F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children"), F.coalesce(F.max("digest"), F.lit(EMPTY_DIGEST)).alias("ends_sha256"), F.first("node", ignorenulls=True).alias("node")
        )
    ).select("name", "node.*", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return with_parents(whole).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add the smallest member of each node's parent.

    At most ``HOT_PARENTS`` nodes can have more than that share of all children; these are broadcast,
    and the others' children are few enough for a shuffled join.
    """
    common = F.col("n_children") * HOT_PARENTS > nodes.count()
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), common.alias("common"))
    hot = parents.where("common")
    below = nodes.where("depth > 0")
    by_broadcast = below.join(F.broadcast(hot), "parent")
    by_shuffle = below.join(F.broadcast(hot.select("parent")), "parent", "left_anti").join(parents.where("not common"), "parent")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = [*nodes.columns, "parent_conv_id"]
    return by_broadcast.select(columns).unionByName(by_shuffle.select(columns)).unionByName(root.select(columns))


def shared_openings(conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations that each take their first turns from a neighbour.

    A conversation c starts with the first h turns of conversation c - c % 5, where h is the
    CRC-32 of its decimal id modulo 9, followed by its own turns after its first h.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn``, null first; equal ones by a digest of their content. A null role or text counts
    as empty. Rows without a conversation id take no part. Without rows there are no nodes.
    """
    source = F.col("conv_id") - F.col("conv_id") % 5
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    return build_trie(rebuild(number_turns(conversations), source, shared))
