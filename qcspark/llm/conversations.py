"""Repair of chat conversations whose turns were lost, repeated or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Edits make a broken one sound: keep a turn (K),
give it the role user or assistant (R), delete it (D) or insert an empty user
or assistant turn (I).  The cheapest edits are a shortest path in a lattice
whose nodes are (turns read, role of the last turn written).  It is searched
from both ends at once.

Long conversations are cut into blocks of BLOCK turns.  The search then gives
the cheapest edits of a block between each pair of roles at its borders, and
the blocks are joined afterwards, so a conversation with a large share of all
turns is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qcspark.operators.ordering import assign_group_index
from qcspark.plans.analysis import reliable_checkpoint

BLOCK = 512
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn costs nothing

# What was written last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (NOTHING, ASSISTANT)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
PREVIOUS = {node: [(before, role) for (before, role), after in NEXT.items() if after == node] for node in range(4)}
FOLLOWING = {node: [(after, role) for (before, role), after in NEXT.items() if before == node] for node in range(4)}

# One character for each turn: its role's initial (another one counts as "x"),
# upper case if the turn is truncated, or "-" if it must be deleted.
Edits = tuple[int, str, str]  # cost, edits, role written by each edit ("-" for none)


def steps(turns: str, read: int, last: int, forward: bool) -> Iterator[tuple[int, int, int, str, str]]:
    """Edges of a lattice node as (cost, turns read, role last written, edit,
    role written), towards the end or, if not forward, towards the start."""
    for other, role in (FOLLOWING if forward else PREVIOUS)[last]:
        if role != "s":
            yield INSERT, read, other, "I", role
    turn = turns[read:read + 1] if forward else turns[read - 1:read] if read else ""
    if not turn:
        return
    read += 1 if forward else -1
    yield DELETE, read, last, "D", "-"
    if turn == "-":
        return
    extra = TRUNCATED if turn.isupper() else 0
    for other, role in (FOLLOWING if forward else PREVIOUS)[last]:
        if role == turn.lower():
            yield extra, read, other, "K", role
        elif role != "s":
            yield extra + RELABEL, read, other, "R", role


def cheapest_edits(turns: str, first: int = NOTHING, ends: tuple[int, ...] = SOUND_ENDS) -> Edits | None:
    """The cheapest edits of the turns if first was written before them and one
    of ends is written last; of equally cheap ones, those whose letters come
    first in ASCII order.  None if there are none.

    Two heaps grow from the start and from the end.  They can stop once the
    costs at their tops add up to more than the best crossing; every crossing
    of that cost is compared."""
    best: Edits | None = None
    done: tuple[dict, dict] = ({}, {})  # node -> cheapest edits from that side
    # Of equal costs, the node nearer to its own end comes first: all ways to a
    # node are then known when it is taken, also those over free edits.
    heaps = ([(0, 0, "", "", first)], [(0, 0, "", "", last) for last in ends])
    while heaps[0] and heaps[1]:
        if best and heaps[0][0][0] + heaps[1][0][0] > best[0]:
            break
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, passed, edits, roles, last = heapq.heappop(heaps[side])
        read = len(turns) - passed if side else passed
        if (read, last) in done[side]:
            continue
        done[side][read, last] = cost, edits, roles
        edges = [(0, read, last, "", ""), *steps(turns, read, last, side == 0)]
        for price, to, other, edit, role in edges:
            own = (cost + price, edit + edits, role + roles) if side else (cost + price, edits + edit, roles + role)
            met = done[1 - side].get((to, other))
            if met:
                ahead, behind = (met, own) if side else (own, met)
                whole = ahead[0] + behind[0], ahead[1] + behind[1], ahead[2] + behind[2]
                best = whole if best is None else min(best, whole)
            if (to, other) not in done[side]:
                heapq.heappush(heaps[side], (own[0], len(turns) - to if side else to, *own[1:], other))
    return best


def with_places(turns: DataFrame) -> DataFrame:
    """turns with place, the number of each turn in its conversation from 0, by
    turn (nulls first), role and text, and fault, the first that applies:
    blank, duplicate or truncated."""
    materialize = reliable_checkpoint(turns.sparkSession)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.col("turn").isNotNull().alias("_numbered"), "role", "text")
    rows = materialize(assign_group_index(rows, ["conv_id"], ["_numbered", "turn", "role", "text"], materialize, "place"))
    # Equal turns of a conversation meet by digest; the first of them stays.
    rows = rows.withColumn("_key", F.sha2(F.to_json(F.struct("role", "text")), 256))
    first = rows.groupBy("conv_id", "_key").agg(F.min("place").alias("_first"))
    end = F.right(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+$", ""), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("place") > F.col("_first"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.join(first, ["conv_id", "_key"]).select("conv_id", "turn", "place", "role", "text", fault.alias("fault"))


def is_sound_pair(before: Column, after: Column) -> Column:
    return F.concat(before, after).isin("su", "ua", "au")


def blocks_of(placed: DataFrame) -> DataFrame:
    """One row for each block: its turns as characters, the first and last role
    initial, and the number of neighbours in it whose roles do not follow."""
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    turn = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = placed.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", turn.alias("turn"), initial.alias("initial")))).alias("rows")
    )
    initials = F.col("rows.initial")
    return rows.select(
        "conv_id", "block", F.array_join("rows.turn", "").alias("turns"), initials[0].alias("opens"), F.element_at(initials, -1).alias("closes"),
        unsound_neighbours(F.slice(initials, 1, F.size(initials) - 1), F.slice(initials, 2, F.size(initials))).alias("illegal"),
    )


def unsound_neighbours(before: Column, after: Column) -> Column:
    """How many roles do not follow the role at the same place in before."""
    return F.size(F.filter(F.zip_with(before, after, is_sound_pair), lambda sound: ~sound)).cast("long")


def block_ways(blocks: DataFrame) -> DataFrame:
    """The cheapest edits of each block between the roles at its borders: all
    columns of blocks with ways, a list of (first, last, cost, edits, roles).

    blocks: conv_id, block, final (whether it is its conversation's last) and
    turns."""
    way = "array<struct<first: int, last: int, cost: long, edits: string, roles: string>>"
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string()), ("roles", pa.string())]))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block, final, turns in zip(*(batch.column(c).to_pylist() for c in ("block", "final", "turns")), strict=True):
                ways = []
                for first in range(4) if block else [NOTHING]:
                    for ends in [SOUND_ENDS] if final else [(last,) for last in range(4)]:
                        edits = cheapest_edits(turns, first, ends)
                        if edits:
                            ways.append(dict(zip(("first", "last", "cost", "edits", "roles"), (first, ends[0], *edits), strict=True)))
                found.append(ways)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "ways"])

    return blocks.mapInArrow(run, f"{schema}, ways {way}")


def join_ways(blocks: list[list[dict]]) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest way through consecutive blocks.

    Two equally cheap ways to the same node have as many edits other than
    insertions, so neither is the beginning of the other, and the one that is
    least so far stays the least."""
    best = {NOTHING: (0, "", "")}
    for ways in blocks:
        after: dict[int, Edits] = {}
        for w in ways:
            if w["first"] in best:
                cost, edits, roles = best[w["first"]]
                own = cost + w["cost"], edits + w["edits"], roles + w["roles"]
                after[w["last"]] = min(own, after.get(w["last"], own))
        best = after
    return best[SOUND_ENDS[0]]


def whole_edits(blocks: DataFrame) -> DataFrame:
    """conv_id, cost, audit (the letters of all edits) and steps, the edits of
    each turn: pairs of an edit's letter and the role that it writes.  blocks:
    conv_id and ways, the output of block_ways in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [join_ways(ways.as_py()) for ways in batch.column("ways")]
            steps = [re.findall("(?:I.)*[KRD].(?:(?:I.)+$)?", "".join(map("".join, zip(edits, roles, strict=True)))) for _, edits, roles in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string()), pa.array(steps, pa.list_(pa.string()))],
                ["conv_id", "cost", "audit", "steps"],
            )

    return blocks.select("conv_id", "ways").mapInArrow(run, "conv_id long, cost long, audit string, steps array<string>")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the
    repaired turns.

    turns: conv_id, turn, role and text.  A turn is blank, the repetition of an
    earlier one, or truncated (its text does not end in . ! or ?).  Blank and
    repeated turns are deleted; a truncated one that stays adds to the cost.

    The first table has one row for each conversation: gaps (turn numbers
    missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours whose roles do not follow), cost and audit, the letters
    of the edits.  The second has conv_id, place and part (the order), edit,
    role and text.

    Null roles and texts count as empty ones and stay null where a turn is
    kept, null turn numbers come first, turns with one number are ordered by
    role and text, and rows without conv_id belong to no conversation.  Other
    columns are ignored."""
    materialize = reliable_checkpoint(turns.sparkSession)
    placed = materialize(with_places(turns))
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    faults = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        fault("blank"), fault("duplicate"), fault("truncated"), F.floor(F.max("place") / BLOCK).alias("last_block"),
    )
    faults = materialize(faults)
    blocks = blocks_of(placed).join(faults.select("conv_id", "last_block"), "conv_id")
    ways = block_ways(blocks.withColumn("final", F.col("block") == F.col("last_block")).drop("last_block"))
    joined = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "illegal", "opens", "closes", "ways"))).alias("blocks"))
    joined = materialize(joined.select(
        "conv_id", F.col("blocks.ways").alias("ways"),
        (F.aggregate("blocks.illegal", F.lit(0).cast("long"), lambda a, b: a + b) + unsound_neighbours(
            F.slice("blocks.closes", 1, F.size("blocks") - 1), F.slice("blocks.opens", 2, F.size("blocks")))).alias("illegal"),
    ))
    edits = materialize(whole_edits(joined))
    summary = faults.drop("last_block").join(joined.select("conv_id", "illegal"), "conv_id").join(edits.drop("steps"), "conv_id")
    each = placed.join(edits.select("conv_id", F.posexplode("steps").alias("place", "step")), ["conv_id", "place"])
    each = each.withColumn("part", F.explode(F.expr("sequence(1, length(step), 2)")))
    edit, role = F.expr("substr(step, part, 1)"), F.expr("substr(step, part + 1, 1)")
    repaired = each.where(edit != "D").select(
        "conv_id", "place", "part", edit.alias("edit"),
        F.when(edit == "K", F.col("role")).when(role == "u", "user").otherwise("assistant").alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return summary, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written as role:text and joined by
    line feeds.  The turns of a conversation pass one task in order, but are
    never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if conv != own:
                    if digest:
                        ids.append(own)
                        digests.append(digest.hexdigest())
                    own, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([own], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    text = lambda c: F.coalesce(c, F.lit(""))
    lines = repaired.select("conv_id", "place", "part", F.concat(text("role"), F.lit(":"), text("text")).alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return lines.select("conv_id", "line").mapInArrow(run, "conv_id long, sha256 string")
