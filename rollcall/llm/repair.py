"""Conversations brought back to alternating turns with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user turn and an assistant turn.  Four edits lead there:

========== ===== =====================================================
edit       cost  what it does
========== ===== =====================================================
``K`` keep    0  leaves a turn as it is
``R`` rerole  2  gives a turn to the user or the assistant
``D`` delete  3  drops a turn; blank and repeated turns always go
``I`` insert  2  adds a user or assistant turn without text
========== ===== =====================================================

A turn that stays but breaks off, without a full stop, question or exclamation
mark at its end, adds 1.  The edits' letters in order are the audit; of equally
cheap audits the first in ASCII order wins.

The edits form a lattice of (turns read, grammar state).  Two Dijkstra searches
run towards each other from its ends until no cheaper path can turn up, and
all crossings of least cost are kept.  The audit is then read off the paths
through them, letter by letter.  Only the kinds of the turns matter, so
conversations that look alike are searched once in each worker.

Turns are ordered by turn number, NULL first, then role and text.  Roles count
by their first letter; NULL roles and texts are empty.  Rows with a NULL
conversation id form one conversation.  An empty table gives an empty result.  A
conversation has to fit in one row, as it does when it is trained on.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL_STATES = (0, 3)
REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
_NAMES = {"u": "user", "a": "assistant"}
#: Conversations of at most so many turns share the results of equal searches.
CACHED_TURNS = 100
_JUDGED = ("blank long, duplicate long, truncated long, cost long, audit string, "
           "edits array<struct<source:int,role:string>>")
_JUDGEMENT = [("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("cost", pa.int64()),
              ("audit", pa.string()), ("edits", pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())])))]

Node = tuple[int, int]
Step = tuple[int, str, Node, str]


def _steps(kinds: str, node: Node) -> Iterator[Step]:
    """Cost, letter, next node and the role set or written by each edit possible at ``node``.

    A turn's kind is its role's first letter, a capital if it breaks off, or
    ``-`` if it has to go.
    """
    read, state = node
    for role in "ua":
        after = NEXT_STATE.get((state, role))
        if after is not None:
            yield INSERT, "I", (read, after), role
            if read < len(kinds) and kinds[read] != "-":
                yield REROLE + BROKEN_OFF * kinds[read].isupper(), "R", (read + 1, after), role
    if read < len(kinds):
        yield DELETE, "D", (read + 1, state), ""
        after = NEXT_STATE.get((state, kinds[read].lower()))
        if after is not None:
            yield BROKEN_OFF * kinds[read].isupper(), "K", (read + 1, after), ""


def _steps_back(kinds: str, node: Node) -> Iterator[tuple[int, Node]]:
    """Cost and start of each edit that ends at ``node``."""
    read, state = node
    for before in ((r, s) for r in (read - 1, read) if r >= 0 for s in range(4)):
        for cost, _, after, _ in _steps(kinds, before):
            if after == node:
                yield cost, before


def _least_costs(kinds: str) -> tuple[int, dict[Node, int], dict[Node, int]]:
    """The least total cost, and the costs from the start and to the end of all nodes on cheapest paths."""
    sides = [({(0, 0): 0}, [(0, (0, 0))], set()),
             ({(len(kinds), s): 0 for s in FINAL_STATES}, [(0, (len(kinds), s)) for s in FINAL_STATES], set())]
    best = min((cost for node, cost in sides[0][0].items() if node in sides[1][0]), default=float("inf"))
    # Beyond this sum no path is as cheap as the best; up to it, others of equal cost may cross.
    while all(heap for _, heap, _ in sides) and sides[0][1][0][0] + sides[1][1][0][0] <= best:
        side = int(sides[1][1][0][0] < sides[0][1][0][0])
        (costs, heap, done), others = sides[side], sides[1 - side][0]
        cost, node = heapq.heappop(heap)
        if node in done:
            continue
        done.add(node)
        steps = _steps_back(kinds, node) if side else ((c, after) for c, _, after, _ in _steps(kinds, node))
        for more, after in steps:
            if cost + more < costs.get(after, float("inf")):
                costs[after] = cost + more
                heapq.heappush(heap, (cost + more, after))
                best = min(best, cost + more + others.get(after, float("inf")))
    return int(best), sides[0][0], sides[1][0]


def cheapest_edits(kinds: str) -> tuple[int, str, str]:
    """Cost and audit of the cheapest repair, and for each letter the role it writes or a space."""
    best, ahead, behind = _least_costs(kinds)
    # Costs to the end, carried back from the crossings over the nodes that the first search reached.
    left = {n: c for n, c in behind.items() if ahead.get(n, best + 1) + c == best}
    stack = list(left)
    while stack:
        node = stack.pop()
        for cost, before in _steps_back(kinds, node):
            if before not in left and ahead.get(before, best + 1) + cost + left[node] == best:
                left[before] = cost + left[node]
                stack.append(before)

    def to_end(node: Node) -> int:
        return left[node] if node in left else behind.get(node, best + 1)

    audit, roles, at = [], [], {(0, 0)}
    while not any(read == len(kinds) and state in FINAL_STATES and to_end((read, state)) == 0 for read, state in at):
        ways = [(letter, after, role) for node in at for cost, letter, after, role in _steps(kinds, node)
                if to_end(after) + cost == to_end(node)]
        letter = min(w[0] for w in ways)
        at = {after for w, after, _ in ways if w == letter}
        audit.append(letter)
    # The audit fixes the roles: they alternate, and only a kept system turn can come before.
    state, read = 0, 0
    for letter in audit:
        role = " "
        if letter == "K":
            state = NEXT_STATE[state, kinds[read].lower()]
        elif letter in "RI":
            role = "a" if state == 2 else "u"
            state = NEXT_STATE[state, role]
        read += letter != "I"
        roles.append(role)
    return best, "".join(audit), "".join(roles)


_cached_edits = functools.lru_cache(maxsize=100_000)(cheapest_edits)


def _judged(letters: str, keys: list[str]) -> tuple:
    """Faults of each kind, and the cheapest repair with the source and new role of each turn that it leaves."""
    blank = duplicate = truncated = 0
    kinds, seen = [], set()
    for letter, key in zip(letters, keys):
        if letter == "-":
            blank += 1
        elif key in seen:
            duplicate, letter = duplicate + 1, "-"
        else:
            truncated += letter.isupper()
            seen.add(key)
        kinds.append(letter)
    cost, audit, roles = (_cached_edits if len(kinds) <= CACHED_TURNS else cheapest_edits)("".join(kinds))
    edits, read = [], 0
    for letter, role in zip(audit, roles):
        if letter != "D":
            edits.append((None if letter == "I" else read, _NAMES.get(role)))
        read += letter != "I"
    return blank, duplicate, truncated, cost, audit, edits


def _judgements(letters: pa.Array, keys: pa.Array) -> pa.Array:
    columns = zip(*map(_judged, letters.to_pylist(), keys.to_pylist())) if len(letters) else [[]] * len(_JUDGEMENT)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _JUDGEMENT)],
                                      names=[n for n, _ in _JUDGEMENT])


def _illegal_pairs(turns: Column) -> Column:
    """How many neighbours do not follow each other in any repaired conversation."""
    letters, n = F.transform(turns, lambda t: F.substring(t["role"], 1, 1)), F.greatest(F.size(turns) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(letters, F.lit(1), n), F.slice(letters, F.lit(2), n), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the repaired turns.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the first and
    the last); ``blank``, ``duplicate`` and ``truncated`` turns, each counted
    under its first fault; ``illegal`` neighbours; ``cost``; ``audit``; and
    ``turns``, an array of role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    first = F.substring(role, 1, 1)
    letter = F.when(first.isin("s", "u", "a"), first).otherwise("x")
    letter = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "-")
              .when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), letter).otherwise(F.upper(letter)))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                    text.alias("text"), letter.alias("letter"), key.alias("key"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("source"))
    numbers = F.array_distinct(F.filter("source.turn", lambda t: t.isNotNull()))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    judge = F.arrow_udf(_judgements, _JUDGED)
    judged = rows.withColumn("found", judge(F.array_join("source.letter", ""), F.col("source.key")))

    def repaired(edit: Column) -> Column:
        source = F.get("source", edit["source"])
        return F.struct(F.coalesce(edit["role"], source["role"]).alias("role"),
                        F.coalesce(source["text"], F.lit("")).alias("text"))

    return judged.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "found.blank", "found.duplicate",
                         "found.truncated", _illegal_pairs(F.col("source")).alias("illegal"), "found.cost", "found.audit",
                         F.transform("found.edits", repaired).alias("turns"))
