"""Repair conversations whose turns don't alternate, with as few and as mild edits as possible.

A well-formed conversation is empty, or pairs of a user's and an assistant's turn
after at most one system turn.  For each number of turns there is one such
sequence of roles (two with the system turn), so the turns are aligned to each of them by the
dynamic programme of Wagner and Fischer.  Cells that can't lead to a cheaper
alignment than the best one so far are skipped (Ukkonen's band).  Each alignment is traced
back into an audit, the initials of its edits in order, which decides between equal costs.

A long conversation is aligned in windows of a few turns, once for each role that can
come next at its start; the cheapest way through all windows is then put together.
Equal windows are aligned once.  So the work grows with the turns, and a task
holds a few bytes for each turn of a conversation, never its texts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.operators.ordering import number_within

#: What the edits cost; a truncated turn that stays adds its own.
REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
#: Turns aligned at once, and turns whose facts are gathered in one string.
WINDOW, BLOCK = 16, 1024

# A turn is told by the initial of its role and its fault.
_GOOD, _TRUNCATED, _BLANK, _DUPLICATE = ".tbd"
# Edits by letter; a new role or an inserted turn by the role it gets.
_REROLED, _INSERTED = {"u": "u", "a": "a"}, {"u": "U", "a": "A"}
_LETTERS, _AUDIT = "uaUA", "RRII"
_AUDITED = str.maketrans(_LETTERS, _AUDIT)
_ROLES = {"u": "user", "a": "assistant"}
# What has been said before: nothing, the system turn, a user's turn or an assistant's.  The outer two may end a conversation.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPACE = " \t\n\x0b\f\r"


def _gap(surplus: int) -> int:
    """The least cost of having so many turns more than the target, or fewer."""
    return DELETE * surplus if surplus > 0 else -INSERT * surplus


def aligned(turns: str, target: str, limit: int, at_end: bool = True) -> tuple[int, str] | None:
    """Cost and edits of the cheapest alignment of ``turns`` to the roles ``target``, or None if it costs over ``limit``.

    Of equal costs the least audit is taken.  Turns are only inserted after the last
    one ``at_end``.
    """
    n, m = len(turns) // 2, len(target)
    never = 1 << 60
    cost = [[never] * (m + 2) for _ in range(n + 2)]

    def steps(i: int, j: int):
        """The edits possible at a cell, in the order of the audit, with their cost and the cell they lead to."""
        if i < n:
            yield "D", DELETE, i + 1, j
        if j < m and target[j] != "s" and (i < n or at_end):
            yield _INSERTED[target[j]], INSERT, i, j + 1
        if i < n and j < m and turns[2 * i + 1] in (_GOOD, _TRUNCATED):
            flaw = TRUNCATED if turns[2 * i + 1] == _TRUNCATED else 0
            if turns[2 * i] == target[j]:
                yield "K", flaw, i + 1, j + 1
            elif target[j] != "s":
                yield _REROLED[target[j]], REROLE + flaw, i + 1, j + 1

    cost[n][m] = 0
    for i in range(n, -1, -1):
        for j in range(min(m, i + limit // INSERT), max(0, i - limit // DELETE) - 1, -1):
            if (i < n or j < m) and _gap(i - j) + _gap(n - i - m + j) <= limit:
                cost[i][j] = min((c + cost[a][b] for _, c, a, b in steps(i, j)), default=never)
    if cost[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        edit, i, j = next((e, a, b) for e, c, a, b in steps(i, j) if c + cost[a][b] == cost[i][j])
        edits.append(edit)
    return cost[0][0], "".join(edits)


@lru_cache(maxsize=100_000)
def _ways(turns: str, before: int, at_end: bool) -> tuple[tuple[int, int, str], ...]:
    """The best (cost, what is said last, edits) for each role that ``turns`` can end with after ``before``."""
    n, best = len(turns) // 2, {}
    targets = []
    for m in range(2 * n + 3):
        pairs = "au" * m if before == _USER else "ua" * m
        targets.append(pairs[:m])
        if before == _NOTHING and m:
            targets.append("s" + pairs[:m - 1])
    for target in sorted(targets, key=lambda t: _gap(n - len(t))):
        last = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}[target[-1]] if target else before
        if at_end and last in (_SYSTEM, _USER):
            continue
        end = _NOTHING if at_end else last
        limit = best[end][0] if end in best else DELETE * n + INSERT * len(target)
        if _gap(n - len(target)) > limit or not (found := aligned(turns, target, limit, at_end)):
            continue
        if end not in best or (found[0], found[1].translate(_AUDITED)) < (best[end][0], best[end][1].translate(_AUDITED)):
            best[end] = found
    return tuple((cost, end, edits) for end, (cost, edits) in best.items())


def repair(turns: str) -> tuple[int, list[str]]:
    """Cost and edits, by window, of the cheapest repair of a conversation, given as role initial and fault of each turn."""
    windows = [turns[k:k + 2 * WINDOW] for k in range(0, len(turns), 2 * WINDOW)]
    rest, chosen = {_NOTHING: 0}, []
    for k in range(len(windows) - 1, -1, -1):
        ways = {}
        for before in (_NOTHING, _SYSTEM, _USER, _ASSISTANT) if k else (_NOTHING,):
            through = [(cost + rest[end], edits.translate(_AUDITED), end, edits)
                       for cost, end, edits in _ways(windows[k], before, k == len(windows) - 1) if end in rest]
            if through:
                ways[before] = min(through)
        rest = {before: way[0] for before, way in ways.items()}
        chosen.append({before: way[2:] for before, way in ways.items()})
    edits, said = [], _NOTHING
    for ways in reversed(chosen):
        said, piece = ways[said]
        edits.append(piece)
    return rest[_NOTHING], edits


_PIECE = "struct<first: bigint, position: bigint, edits: string>"
_PLAN = f"struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, pieces: array<{_PIECE}>>"
_PLAN_TYPE = pa.struct([*((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), (
    "pieces", pa.list_(pa.struct([("first", pa.int64()), ("position", pa.int64()), ("edits", pa.string())])))])


def _plan(turns: str) -> dict:
    roles, faults = turns[::2], turns[1::2]
    cost, edits = repair(turns)
    pieces, position, each = [], 0, BLOCK // WINDOW
    for k in range(0, len(edits), each):
        piece = "".join(edits[k:k + each])
        pieces.append({"first": k * WINDOW + 1, "position": position, "edits": piece})
        position += len(piece) - piece.count("D")
    legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
    return {"blank": faults.count(_BLANK), "duplicate": faults.count(_DUPLICATE), "truncated": faults.count(_TRUNCATED),
            "illegal": len(roles) - 1 - legal, "cost": cost, "pieces": pieces}


def _marked(conversations: DataFrame) -> DataFrame:
    """All turns in order as ``seq``, with the initial of their role and their fault as ``mark``."""
    rows = number_within(conversations.select("conv_id", "turn", "role", "text"), ["conv_id"], ["turn", "role", "text"])
    said = F.rtrim(F.col("text"), F.lit(_SPACE))
    rows = rows.withColumns({"said": F.right(said, F.lit(1)), "digest": F.sha2("text", 256)})
    again = rows.groupBy("conv_id", "role", "digest").agg(F.min("seq").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = again.select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    initial = F.left("role", F.lit(1))
    fault = (F.when(F.col("said") == "", _BLANK).when(F.col("seq") > F.col("first"), _DUPLICATE)
             .when(~F.col("said").isin(".", "!", "?"), _TRUNCATED).otherwise(_GOOD))
    return rows.join(again, same, "left").select(
        "conv_id", "turn", "seq", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault).alias("mark"), "role", "text")


def repaired(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audits of all ``conversations`` (conv_id, turn, role, text), and their repaired turns.

    Turns are taken by ``turn``, nulls first and ties by role and text.  A null role
    or text counts as one space; rows with a null ``conv_id`` are one conversation.  Turns that are blank or repeat an
    earlier one have to go.

    Audits: ``conv_id``, ``gaps`` (numbers missing between the turns), the first faults ``blank``,
    ``duplicate`` and ``truncated``, ``illegal`` neighbours, ``cost``, and ``audit``, the initials of
    Keep, Rerole, Insert and Delete.  Repaired turns: ``conv_id``, ``position`` from 0, ``role``, ``text``.
    """
    marked = _marked(conversations.withColumns({c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")}))

    @F.arrow_udf(_PLAN)
    def plan(turns: pa.Array) -> pa.Array:
        return pa.array([_plan(t) for t in turns.to_pylist()], _PLAN_TYPE)

    @F.arrow_udf("array<struct<seq: bigint, position: bigint, role: string>>")
    def edited(first: pa.Array, position: pa.Array, edits: pa.Array) -> pa.Array:
        out = []
        for seq, at, piece in zip(first.to_pylist(), position.to_pylist(), edits.to_pylist()):
            rows = []
            for edit in piece:
                inserted = edit in "UA"
                if edit != "D":
                    # An inserted turn has no row; its own negative number keeps such turns apart.
                    rows.append({"seq": -at - 1 if inserted else seq, "position": at, "role": _ROLES.get(edit.lower())})
                    at += 1
                seq += not inserted
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct([("seq", pa.int64()), ("position", pa.int64()), ("role", pa.string())])))

    joined = lambda parts, part: F.array_join(F.transform(F.sort_array(F.collect_list(parts)), lambda p: p[part]), "")
    blocks = marked.groupBy("conv_id", F.floor((F.col("seq") - 1) / BLOCK).alias("block")).agg(
        joined(F.struct("seq", "mark"), "mark").alias("turns"))
    plans = blocks.groupBy("conv_id").agg(joined(F.struct("block", "turns"), "turns").alias("turns")).select(
        "conv_id", plan("turns").alias("plan"))
    turn = F.col("turn")
    numbers = marked.groupBy(F.col("conv_id").alias("c")).agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"))
    audit = F.translate(F.array_join("plan.pieces.edits", ""), _LETTERS, _AUDIT).alias("audit")
    audits = plans.join(numbers, F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "conv_id", "gaps", *(F.col(f"plan.{c}") for c in ("blank", "duplicate", "truncated", "illegal", "cost")), audit)
    pieces = plans.select(F.col("conv_id").alias("c"), F.inline("plan.pieces"))
    kept = pieces.select("c", F.inline(edited("first", "position", "edits"))).toDF("c", "s", "position", "new_role")
    turns = kept.join(marked, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("seq") == F.col("s")), "left").select(
        F.col("c").alias("conv_id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return audits, turns
