"""The prefix trie of many dialogues, some of which begin with another one's turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.texts import column
from viewrank.operators.ordering import number_in_order
from viewrank.sources.tables import stored

# A sequence of turns t1, t2, ... has the fingerprint sum(t_i * BASE**i) modulo a
# prime, once for each base.  Sums of stretches add up to that of the whole, so
# a rebuilt dialogue's fingerprints follow from those of its parts.
_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 392_840_869, 1_812_433_253 % _PRIME)
_LANES = range(len(_BASES))
_PRINT = [f"f{i}" for i in _LANES]
_NODE = ["depth", *_PRINT]

# Running totals are taken within stretches of so many turns, then over the stretches.
STRETCH = 4096
# Dialogue ids whose text is put together in one row.
_IDS = 1 << 16


def prefix_trie(
    turns: DataFrame,
    splices: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each different beginning of the dialogues in ``turns``, the empty one included.

    ``splices`` has at most one row ``(conv_id, base_id, head)`` for a
    dialogue: it is rebuilt from the first ``head`` turns of ``base_id`` (fewer
    if that is shorter or absent), then its own turns after its first ``head``.
    Others stay as they are.

    A node is a sequence of ``depth`` turns, each a role and a text; its
    members are the dialogues that begin with it.  Columns: ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``, that of the node one turn
    shorter (null for the root); ``n_convs``, members; ``n_children``;
    ``n_leaves``, nodes without children in its subtree, itself included;
    ``saved_bytes``, what storing each node's last text once saves in the
    subtree; and ``ends_sha256``, the SHA-256 of the ids, in order and joined
    by commas, of members that end here.

    Ids are integers; rows without one belong to no dialogue and are ignored.
    Turns sort by number (null first), role and text, and repeated turns count
    as often as they occur.  A null role or text is empty.  An empty table has
    no nodes, and other columns are ignored.

    Dialogues are never put together: prefixes are grouped by fingerprints of
    numbers, and each group must agree on the address of its last turn, which
    makes equal all turns before it.  Were two different ones to meet, all
    fingerprints would be taken anew with other bases.
    """
    told = turns.select(
        column(id).cast("long").alias("conv_id"),
        column(turn).alias("turn"),
        F.coalesce(column(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(column(text).cast("string"), F.lit("")).alias("text"),
    ).filter("conv_id is not null")
    told = number_in_order(told, [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.col("text")], "n")
    for seed in count():
        # The address of a stored turn: 128 bits of its content.
        addressed = told.withColumns({"a": F.xxhash64(F.lit(seed), "role", "text"), "b": F.xxhash64(F.lit(~seed), "text", "role")})
        prefixes, dialogues = _prefixes(addressed.drop("role", "turn"), splices, seed)
        nodes = stored(
            prefixes.groupBy(_NODE).agg(
                F.min("conv_id").alias("conv_id"),
                F.max("length").alias("longest"),
                F.min("before").alias("before"),
                F.min("a").alias("a"),
                F.min("b").alias("b"),
                ((F.min("a") == F.max("a")) & (F.min("b") == F.max("b"))).alias("equal"),
            ),
            "trie-nodes",
        )
        if nodes.filter(~F.col("equal")).isEmpty() and _addresses_differ(addressed):
            return _measured(nodes, prefixes, dialogues, seed)


def _addresses_differ(addressed: DataFrame) -> bool:
    """Whether different turns have different addresses."""
    content = F.struct("role", "text")
    same = addressed.groupBy("a", "b").agg((F.min(content) == F.max(content)).alias("same"))
    return same.filter(~F.col("same")).isEmpty()


def _power(lane: int, exponent: Column, seed: int, inverse: bool = False) -> Column:
    """The lane's base to the power of ``exponent`` (below 2**32), modulo the prime, from a table for each byte of it."""
    base = pow(_BASES[lane] + seed, -1 if inverse else 1, _PRIME)
    out = F.lit(1).cast("long")
    for shift in (0, 8, 16, 24):
        table = F.expr(f"array({', '.join(f'{pow(base, i << shift, _PRIME)}L' for i in range(256))})")
        out = out * table[F.shiftright(exponent, shift).bitwiseAND(F.lit(255)).cast("int")] % _PRIME
    return out


def _term(lane: int, position: Column, seed: int) -> Column:
    """What a turn at ``position`` adds to the fingerprint."""
    address = [F.col("a"), F.col("b"), F.xxhash64("a", "b")][lane]
    return F.pmod(address, F.lit(_PRIME)) * _power(lane, position, seed) % _PRIME


def _prefixes(addressed: DataFrame, splices: DataFrame | None, seed: int) -> tuple[DataFrame, DataFrame]:
    """A row for every beginning of every rebuilt dialogue, and the dialogues with their ``length`` and ``total`` bytes."""
    told = addressed.select("conv_id", "n", "a", "b", F.octet_length("text").cast("long").alias("bytes"))
    lengths = told.groupBy("conv_id").agg(
        (F.min("n") - 1).alias("first"), F.count("*").alias("own"), F.sum("bytes").alias("own_bytes")
    )
    lengths = stored(lengths, "trie-lengths")
    placed = told.join(lengths.select("conv_id", "first"), "conv_id").withColumn("at", F.col("n") - F.col("first"))
    terms = {f"s{i}": _term(i, F.col("at"), seed) for i in _LANES} | {"upto": F.col("bytes")}
    sums = stored(
        running_totals(placed.select("conv_id", "at", "a", "b", "bytes", *[c.alias(k) for k, c in terms.items()]), list(terms)),
        "trie-turns",
    )

    # What each dialogue takes over, and the sums at which its two parts meet.
    if splices is None:
        splices = lengths.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head")).limit(0)
    plan = (
        lengths.drop("first")
        .join(splices.select("conv_id", "base_id", F.col("head").cast("long").alias("head")), "conv_id", "left")
        .withColumn("head", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)))
        .join(lengths.select(F.col("conv_id").alias("base_id"), F.col("own").alias("base")), "base_id", "left")
        .withColumn("taken", F.least("head", F.coalesce("base", F.lit(0))))
    )
    for name, of, at in (("base", "base_id", "taken"), ("own", "conv_id", "head")):
        there = sums.select(
            F.col("conv_id").alias(of), F.col("at").alias(at), *[F.col(c).alias(f"{name}_{c}") for c in terms]
        )
        plan = plan.join(there, [of, at], "left").fillna(0, [f"{name}_{c}" for c in terms])
    more = F.col("own") > F.col("head")
    plan = plan.withColumns(
        {
            "length": F.col("taken") + F.when(more, F.col("own") - F.col("head")).otherwise(0),
            "total": F.col("base_upto") + F.when(more, F.col("own_bytes") - F.col("own_upto")).otherwise(0),
        }
    )
    plan = stored(plan, "trie-splices")

    heads = (
        plan.select("conv_id", "length", "base_id", F.explode(F.sequence(F.lit(0).cast("long"), "taken")).alias("depth"))
        .join(sums.withColumnsRenamed({"conv_id": "base_id", "at": "depth"}), ["base_id", "depth"], "left")
        .fillna(0, ["a", "b", "bytes", *terms])
        .select(
            "conv_id", "length", "depth", *[F.col(f"s{i}").alias(f"f{i}") for i in _LANES], "a", "b",
            (F.col("upto") - F.col("bytes")).alias("before"),
        )
    )
    moved = F.col("head") - F.col("taken")
    joined = [
        (F.col(f"base_s{i}") + F.pmod(F.col(f"s{i}") - F.col(f"own_s{i}"), F.lit(_PRIME)) * _power(i, moved, seed, True))
        % _PRIME
        for i in _LANES
    ]
    tails = (
        sums.join(plan, "conv_id")
        .filter(F.col("at") > F.col("head"))
        .select(
            "conv_id", "length", (F.col("at") - moved).alias("depth"), *[c.alias(f"f{i}") for i, c in enumerate(joined)],
            "a", "b", (F.col("base_upto") + F.col("upto") - F.col("own_upto") - F.col("bytes")).alias("before"),
        )
    )
    return stored(heads.unionByName(tails), "trie-prefixes"), plan


def running_totals(rows: DataFrame, sums: list[str]) -> DataFrame:
    """``rows`` with each of ``sums`` added up along ``at`` (1, 2, ...) within ``conv_id``, fingerprints modulo the prime.

    No task gets a whole dialogue: totals run within stretches, and those of
    the stretches before are added.
    """
    rows = rows.withColumn("stretch", F.floor(F.col("at") / STRETCH))
    whole = rows.groupBy("conv_id", "stretch").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("conv_id", "stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums])
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({c: F.sum(c).over(so_far) for c in sums})
    totals = {c: F.col(c) + F.col(f"{c}_before") for c in sums}
    return (
        within.join(whole, ["conv_id", "stretch"])
        .withColumns({c: v % _PRIME if c.startswith("s") else v for c, v in totals.items()})
        .drop("stretch", *[f"{c}_before" for c in sums])
    )


def _measured(nodes: DataFrame, prefixes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The result's rows.

    The nodes of which a dialogue is the smallest member form a path, from
    where it parts from all smaller dialogues to its end.  So every node is
    counted at one dialogue, and a sum over a subtree is one over the members
    of its top: no step walks the tree.
    """
    entry = F.min(F.struct(*_NODE, "before", "a", "b")).alias("entry")
    childless = F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf")
    paths = stored(nodes.groupBy("conv_id").agg(entry, childless), "trie-paths")
    # A dialogue that a smaller one repeats or continues has no path: all its turns are saved.
    dialogues = plan.join(paths, "conv_id", "left").select(
        "conv_id",
        F.col("entry.depth").alias("entry"),
        F.coalesce("entry.before", "total").alias("saved_upto"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"),
    )
    measured = (
        prefixes.join(dialogues, "conv_id")
        .groupBy(_NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if((F.col("length") > F.col("depth")) & (F.col("entry") <= F.col("depth") + 1)).alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.col("saved_upto") - F.col("before"), F.lit(0))).alias("saved_bytes"),
        )
    )
    first = paths.select("conv_id", "entry.*").filter("depth > 0")
    shorter = [F.pmod(F.col(f"f{i}") - _term(i, F.col("depth"), seed), F.lit(_PRIME)).alias(f"f{i}") for i in _LANES]
    parents = (
        first.select(F.col("conv_id").alias("child"), (F.col("depth") - 1).alias("depth"), *shorter)
        .join(nodes.select(*_NODE, "conv_id"), _NODE)
        .select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    )
    return (
        measured.join(_ends(prefixes), _NODE, "left")
        .join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_bytes",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def _ends(prefixes: DataFrame) -> DataFrame:
    """``ends_sha256`` of every node at which a dialogue ends.

    A digest reads its input in order, so one task takes a node's ids, but
    already put together by ranges of ids and one range at a time.
    """
    ranges = (
        prefixes.filter(F.col("depth") == F.col("length"))
        .groupBy(*_NODE, F.floor(F.col("conv_id") / _IDS).alias("range"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").cast("binary").alias("ids"))
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b"," + ids)
                else:
                    if node:
                        done.append([*node, digest.hexdigest()])
                    node, digest = key, hashlib.sha256(ids)
            yield rows(done)
        if node:
            yield rows([[*node, digest.hexdigest()]])

    def rows(done: list) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * (len(_NODE) + 1)
        types = [pa.int64()] * len(_NODE) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*_NODE, "ends_sha256"])

    ordered = ranges.repartition(*_NODE).sortWithinPartitions(*_NODE, "range").select(*_NODE, "ids")
    return ordered.mapInArrow(digests, ", ".join(f"{c} long" for c in _NODE) + ", ends_sha256 string")
