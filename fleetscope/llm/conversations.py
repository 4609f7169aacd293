"""Repair of the turn structure of conversations.

A well-formed conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant. The cheapest edits that make a
conversation so are found by aligning its turns with that alternation at each length it
can have (Wagner-Fischer), in a band that narrows with the best cost so far (Ukkonen).

Long conversations are aligned in pieces. A piece knows the last role before it and leaves
one behind it, so its cheapest edits are worked out for every such pair, wherever Spark
runs the piece, and joined per conversation afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.steps import store
from fleetscope.session import fresh_dir

WHITE_SPACE = "\t\n\u000b\f\r "
PIECE = 32  # turns

# Costs: a deleted turn, an inserted one, one with another role, and a truncated one that stays.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# A turn is one letter: the initial of its role (x for any other than user, assistant and system), in upper case if its
# text is truncated, and as a digit if it has to go.
INITIALS = str.maketrans("UASX1230", "uasxuasx")
# An edit is one letter too: K keeps a turn, D deletes it, u and a change its role, U and A insert a turn.
AUDIT = str.maketrans("uaUA", "RRII")
# What ends a conversation after the last role it has (none: it is empty), and at which cost.
ENDINGS = {"": (0, ""), "s": (2 * INSERT, "UA"), "u": (INSERT, "A"), "a": (0, "")}


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits that turn ``turns`` into the roles ``target``; None if dearer than ``limit``.

    Of equal costs the alphabetically first audit counts. Nothing is inserted after the last turn.
    """
    n, m = len(turns), len(target)
    apart = lambda d: INSERT * d if d > 0 else -DELETE * d
    # A path through diagonal d needs that many more inserted than deleted turns before it, and the rest after it.
    band = [d for d in range(-n, m + 1) if apart(d) + apart(m - n - d) <= limit]
    if not band:
        return None
    stay = [staying(turn) for turn in turns]
    insert = [limit + 1 if role == "s" else INSERT for role in target] + [limit + 1]
    # Cheapest edits after i turns and j roles; row n allows no more of them.
    rest = [[limit + 1] * (m + 2) for _ in range(n)] + [[limit + 1] * m + [0, 0]]
    for i in range(n - 1, -1, -1):
        here, after, of_turn = rest[i], rest[i + 1], stay[i]
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            keep = of_turn[target[j]] + after[j + 1] if j < m else limit + 1
            here[j] = min(DELETE + after[j], insert[j] + here[j + 1], keep)
    if rest[0][0] > limit:
        return None
    i, j, edits = 0, 0, ""
    while i < n:
        if rest[i][j] == DELETE + rest[i + 1][j]:
            i, edits = i + 1, edits + "D"
        elif rest[i][j] == insert[j] + rest[i][j + 1]:
            j, edits = j + 1, edits + target[j].upper()
        else:
            edits += "K" if turns[i].lower() == target[j] else target[j]
            i, j = i + 1, j + 1
    return rest[0][0], edits


@lru_cache
def staying(turn: str) -> dict[str, float]:
    """What it costs that a turn stays, by the role it then has."""
    late = float("inf") if turn.isdigit() else TRUNCATED if turn.isupper() else 0
    return {role: late if turn.lower() == role else float("inf") if role == "s" else late + REROLE for role in "uas"}


@lru_cache(maxsize=50_000)
def options(turns: str) -> list[tuple[str, str, int, str]]:
    """The cheapest edits of a piece for each role before it and each last role after it: (before, after, cost, edits)."""
    n = len(turns)
    found = [(role, role, DELETE * n, "D" * n) for role in ENDINGS]
    for opening, before in (("u", ("", "s", "a")), ("a", ("u",)), ("s", ("",))):
        if opening == "s" and "s" not in turns.lower():
            continue
        best, limit = {}, 2 * INSERT
        # Deleting all turns and inserting a pair never costs more than this.
        while len(best) < 2 + (opening == "s") and limit < 2 * (DELETE * n + 2 * INSERT):
            known = set(best)
            for m in sorted(range(1, n + limit // INSERT + 1), key=lambda m: abs(m - n)):
                target = (opening + ("ua" if opening != "u" else "au") * m)[:m]
                if target[-1] in known:
                    continue
                cost, edits = best.get(target[-1], (limit, None))
                got = align(turns, target, cost)
                if got and (edits is None or (got[0], got[1].translate(AUDIT)) < (cost, edits.translate(AUDIT))):
                    best[target[-1]] = got
            limit *= 2
        found += [(role, after, *got) for role in before for after, got in best.items()]
    return found


def join_pieces(pieces: list[list[tuple[str, str, int, str]]]) -> tuple[int, list[str]]:
    """The cheapest edits of a conversation, piece by piece, and their cost; of equal costs the first audit counts.

    As no piece but the last ends with an inserted turn, different audits of a piece differ before either ends.
    """
    rest = [{role: cost for role, (cost, _) in ENDINGS.items()}]
    for piece in reversed(pieces):
        costs = {}
        for before, after, cost, _ in piece:
            if after in rest[-1]:
                costs[before] = min(costs.get(before, float("inf")), cost + rest[-1][after])
        rest.append(costs)
    rest.reverse()
    role, chosen = "", []
    for piece, here, later in zip(pieces, rest, rest[1:], strict=False):
        edits, role = min(((edits, after) for before, after, cost, edits in piece if before == role and cost + later.get(after, float("inf")) == here[role]),
                          key=lambda e: e[0].translate(AUDIT))
        chosen.append(edits)
    if chosen:
        chosen[-1] += ENDINGS[role][1]
    return rest[0][""], chosen


def illegal_pairs(turns: str) -> int:
    """Neighbouring turns whose roles do not follow each other in a well-formed conversation."""
    roles = turns.translate(INITIALS)
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))


def ordered_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """All turns in order, each with its place and its first fault: blank, duplicate, truncated or null.

    Conversations are sorted by turn, nulls first, then role and text. A null role or text counts as one space. A turn is a
    duplicate if an earlier one of its conversation has the same role and text, and truncated if its last character other
    than white space is none of ``.!?``. Places are ascending; a long conversation spreads over many partitions.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("seen"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    order = ["key", "turn", "role", "text", "seen"]
    placed = rows.withColumn("seen", seen).repartitionByRange(*order).sortWithinPartitions(*order).withColumns({"place": F.monotonically_increasing_id(), "fault": fault})
    return store(placed.drop("seen"), fresh_dir(turns.sparkSession, "turns"))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row per conversation of ``ordered_turns``: its faults, and the cheapest edits that mend it.

    Columns: key; gaps, the turn numbers missing between the first and the last; blank, duplicate and truncated turns;
    illegal, neighbours whose roles do not follow each other; cost; audit, the initials of the edits (Keep, Delete, Rerole,
    Insert); and pieces, the edits with the places they belong to.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("u", "a", "s"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(known, "uasx", "1230")).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    faults = ordered.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")))
    pieces = ordered.groupBy("key", F.expr(f"place div {PIECE}").alias("piece")).agg(F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))).alias("turns"))
    pieces = pieces.select("key", "first", F.array_join("turns.letter", "").alias("turns"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("before", "after", "cost", "edits"), o, strict=True)) for o in options(t)] for t in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, option_type)], names=[*batch.schema.names, "options"])

    option_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
    schema = T.StructType([*pieces.schema.fields, T.StructField("options", T.ArrayType(T._parse_datatype_string("before string, after string, cost long, edits string")))])
    whole = pieces.mapInArrow(choose, schema).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "turns", "options"))).alias("pieces"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, illegal, edits = [], [], []
            for parts in batch.column("pieces").to_pylist():
                cost, chosen = join_pieces([[tuple(o.values()) for o in p["options"]] for p in parts])
                costs.append(cost)
                illegal.append(illegal_pairs("".join(p["turns"] for p in parts)))
                edits.append([{"first": p["first"], "edits": e} for p, e in zip(parts, chosen, strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(edits, pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.string())])))],
                                             names=["key", "illegal", "cost", "pieces"])

    schema = T.StructType([whole.schema["key"], *T._parse_datatype_string("illegal long, cost long, pieces array<struct<first: bigint, edits: string>>").fields])
    repairs = whole.mapInArrow(join, schema).withColumn("audit", F.translate(F.array_join("pieces.edits", ""), "uaUA", "RRII"))
    same = F.col("f.key").eqNullSafe(F.col("r.key"))
    return faults.alias("f").join(repairs.alias("r"), same).select("f.*", "illegal", "cost", "audit", "pieces")


def apply_repairs(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: key, place (ascending in each), edit, role and text (empty if inserted)."""
    edits = repairs.select("key", F.explode("pieces").alias("p")).select("key", "p.*").select("key", "first", "edits", F.posexplode(F.split("edits", "")).alias("n", "edit")).where("edit not in ('', 'D')")
    # Inserted turns have no place of their own among the old ones.
    old = F.col("first") + F.length(F.translate(F.left("edits", F.col("n")), "UA", ""))
    edits = edits.select("key", old.alias("place"), (F.expr(f"first div {PIECE}") * 16 * PIECE + F.col("n")).alias("at"), "edit")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant")
    inserted = edits.where("edit in ('U', 'A')").select("key", F.col("at").alias("place"), F.lit("I").alias("edit"), role.alias("role"), F.lit("").alias("text"))
    stayed = edits.where("edit not in ('U', 'A')").drop("key").join(ordered, "place").select("key", F.col("at").alias("place"), F.translate("edit", "ua", "RR").alias("edit"), F.coalesce(role, "role").alias("role"), "text")
    return stayed.unionByName(inserted)


def fingerprints(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines in order, as (key, sha256); no conversation is held as a whole."""
    lines = turns.select("key", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line")).repartition("key").sortWithinPartitions("key", "place").select("key", "line")
    schema = T.StructType([lines.schema["key"], T.StructField("sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("key").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if digest is None or key != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield result(done, batch)
        if digest:
            yield result([(current, digest.hexdigest())], batch)

    def result(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], like.column("key").type), pa.array([d for _, d in done], pa.string())], names=["key", "sha256"])

    return lines.mapInArrow(run, schema)
