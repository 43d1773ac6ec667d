"""Repair conversations with the cheapest edits, so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn. Turns may be kept, given the other role, deleted
or inserted. Where the roles stand after each turn gives four states, and all
ways to repair a conversation are the paths through them.

A path's weight is one big integer. Its high digits are the cost. Below them
each turn has a field of two letters for what is done there, ended by zeros, so
that of equally cheap repairs the one whose letters come first weighs least, and
the lightest path is found by plain minimum and addition.

Conversations of any length are spread over tasks in blocks of turns. A block's
lightest paths from each state to each other are summed up by their costs and
their order, which is all that is needed to choose where the blocks meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
#: States: nothing yet, after the system, after the user, after the assistant. The role that an edit gives follows from the state.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_GIVEN = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEPT = {"s": {_START: _SYSTEM}, "u": {s: _USER for s in (_START, _SYSTEM, _ASSISTANT)}, "a": {_USER: _ASSISTANT}}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_LETTERS = " DIKR"
_FIELD = 6
#: What the end of a conversation costs in each state, with its letter: nothing, or a last assistant turn.
_ENDS = {_START: (0, 0), _ASSISTANT: (0, 0), _USER: (COSTS["I"], _LETTERS.index("I") << 3)}
_SPACE = " \t\n\x0b\x0c\r"

_ROW = "conv_id {kind}, block bigint, place bigint, turn bigint, old_role string, fault string, edit string, cost int, role string, text string"


def _edits(initial: str, fault: str | None) -> list[list[tuple[int, int, int]]]:
    """For each state, the ways to handle a turn: the state after it, the cost and the field of letters."""
    ways: list[list[tuple[int, int, int]]] = []
    for state in _GIVEN:
        ways.append([])
        for inserted in (False, True):
            at = _GIVEN[state] if inserted else state
            after = {"D": at}
            if fault not in ("blank", "duplicate"):
                after["R"] = _GIVEN[at]
                if at in _KEPT.get(initial, ()):
                    after["K"] = _KEPT[initial][at]
            for letter, to in after.items():
                cost = COSTS[letter] + inserted * COSTS["I"] + (TRUNCATED_COST if fault == "truncated" and letter != "D" else 0)
                code = _LETTERS.index(letter)
                ways[-1].append((to, cost, _LETTERS.index("I") << 3 | code if inserted else code << 3))
    return ways


_WAYS = {(i, f): _edits(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


def lightest(turns: list[tuple[str, str | None]], ends: dict[int, tuple[int, int]]) -> list[int | None]:
    """The weight of the lightest path from each state over ``turns`` (role initial and fault) to one of ``ends`` (cost and last field)."""
    top = _FIELD * (len(turns) + 1)
    best = [(ends[s][0] << top | ends[s][1]) if s in ends else None for s in _GIVEN]
    for back, turn in enumerate(reversed(turns), 1):
        shift = _FIELD * back
        best = [
            min((best[to] + (cost << top) + (field << shift) for to, cost, field in ways if best[to] is not None), default=None)
            for ways in _WAYS[turn]
        ]
    return best


def _letters(weight: int, n: int) -> list[str]:
    """The letters of each of ``n`` turns, and those after the last."""
    fields = [weight >> _FIELD * back & 63 for back in range(n, -1, -1)]
    return [(_LETTERS[f >> 3] + _LETTERS[f & 7]).strip() for f in fields]


def _initial(role: str | None) -> str:
    return role[0] if role and role[0] in "sua" else ""


def _faults(rows: list[dict]) -> None:
    """Note each turn's first fault among the turns of one block."""
    seen = set()
    for row in rows:
        text = (row["text"] or "").rstrip(_SPACE)
        said = (row["role"], row["text"])
        row["fault"] = "blank" if not text else "duplicate" if said in seen else "truncated" if text[-1] not in ".!?" else None
        seen.add(said)


def _repair(rows: list[dict], start: int, ends: dict[int, tuple[int, int]]) -> Iterator[dict]:
    """The rows with their edits, and the inserted turns, of the lightest path from ``start`` to ``ends``."""
    turns = [(_initial(row["role"]), row["fault"]) for row in rows]
    state, last = start, rows[-1]["place"]
    for row, letters in zip([*rows, None], _letters(lightest(turns, ends)[start], len(turns))):
        if letters[:1] == "I":
            state = _GIVEN[state]
            yield {"conv_id": rows[0]["conv_id"], "place": row["place"] - 1 if row else last + 1, "edit": "I", "cost": COSTS["I"], "role": _NAMES[state], "text": ""}
        if row is None:
            return
        edit, role = letters[-1], row["role"]
        if edit == "R":
            state = _GIVEN[state]
            role = _NAMES[state]
        elif edit == "K":
            state = _KEPT[role[0]][state]
        cost = COSTS[edit] + (TRUNCATED_COST if row["fault"] == "truncated" and edit != "D" else 0)
        yield row | {"block": None, "old_role": row["role"], "edit": edit, "cost": cost, "role": role}


def _spread(turns: DataFrame, block_turns: int) -> DataFrame:
    """Conversations that lie in one block repaired, and the turns of others with ``block`` set and no edit yet."""
    spark = turns.sparkSession
    schema = _ROW.format(kind=turns.schema["conv_id"].dataType.simpleString())
    columns = turns.select("conv_id", F.col("turn").cast("bigint"), "role", "text", F.monotonically_increasing_id().alias("_n"))
    # The start of the text is enough to spread turns; the number keeps a crowd of equal ones apart.
    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64), F.xxhash64("text"), "_n"]
    ordered = columns.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order).drop("_n")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("conv_id", conv_type), *_ARROW])
        place = (TaskContext.get().partitionId() << 40) + 1
        held: list[dict] = []
        out: list[dict] = []
        first = True

        def close(more: bool, last: bool = False) -> None:
            """End a block; ``more`` turns of its conversation may follow."""
            nonlocal first
            _faults(held)
            if first or more or last:
                out.extend(row | {"block": held[0]["place"]} for row in held)
            else:
                out.extend(_repair(held, _START, _ENDS))
            first = more
            held.clear()

        for part in parts:
            for row in part.to_pylist():
                if held and row["conv_id"] != held[0]["conv_id"]:
                    close(more=False)
                elif len(held) == block_turns:
                    close(more=True)
                held.append(row | {"place": place})
                place += 2
            yield pa.RecordBatch.from_pylist(out, kind)
            out.clear()
        if held:
            close(more=False, last=True)
        yield pa.RecordBatch.from_pylist(out, kind)

    conv_type = _arrow_type(turns)
    return ordered.mapInArrow(batches, schema)


_ARROW = [
    ("block", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()),
    ("edit", pa.string()), ("cost", pa.int32()), ("role", pa.string()), ("text", pa.string()),
]


def _arrow_type(turns: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(turns.schema["conv_id"].dataType)


def _seen_before(parts: DataFrame) -> DataFrame:
    """``parts`` with turns marked as duplicates that an earlier block of their conversation holds too."""
    said = F.sha2(F.concat(F.coalesce(F.length("role"), F.lit(-1)), F.lit(":"), F.coalesce("role", F.lit("")), "text"), 256)
    # Within a block each is noted once already, so that no saying has more rows than its conversation has blocks.
    once = parts.where("fault is null or fault = 'truncated'").select("conv_id", "place", said.alias("said"))
    firsts = once.groupBy("conv_id", "said").agg(F.sort_array(F.collect_list("place")).alias("places")).where("size(places) > 1")
    later = firsts.select(F.explode(F.slice("places", 2, F.size("places") - 1)).alias("place"), F.lit(True).alias("again"))
    return parts.join(later, "place", "left").withColumn("fault", F.when(F.col("again"), "duplicate").otherwise(F.col("fault"))).select(parts.columns)


def _meetings(parts: DataFrame) -> DataFrame:
    """For each block of a longer conversation, the states in which its path starts and ends, and whether it is the last."""
    kind = parts.schema["conv_id"].dataType.simpleString()
    conv_type = _arrow_type(parts)

    def summary(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["place"])
        turns = [(r["initial"], r["fault"]) for r in rows]
        top = _FIELD * (len(turns) + 1)
        weights = {(s, t): w for t in _GIVEN for s, w in enumerate(lightest(turns, {t: (0, 0)})) if w is not None}
        letters = {pair: w & (1 << top) - 1 for pair, w in weights.items()}
        rank = {x: i for i, x in enumerate(sorted(set(letters.values())))}
        paths = [{"start": s, "end": t, "cost": w >> top, "rank": rank[letters[s, t]]} for (s, t), w in weights.items()]
        return pa.Table.from_pylist([{"conv_id": rows[0]["conv_id"], "block": rows[0]["block"], "paths": paths}], summary_schema)

    def choose(table: pa.Table) -> pa.Table:
        blocks = sorted(table.to_pylist(), key=lambda b: b["block"])
        after = dict(_ENDS)
        choices = []
        for block in reversed(blocks):
            best: dict[int, tuple[int, int, int, int]] = {}
            for p in block["paths"]:
                if p["end"] in after:
                    cost, rank = after[p["end"]]
                    way = (p["cost"] + cost, p["rank"], rank, p["end"])
                    best[p["start"]] = min(way, best.get(p["start"], way))
            order = sorted({way[1:3] for way in best.values()})
            after = {s: (way[0], order.index(way[1:3])) for s, way in best.items()}
            choices.append({s: way[3] for s, way in best.items()})
        state, out = _START, []
        for block, choice in zip(blocks, reversed(choices)):
            out.append({"block": block["block"], "start": state, "end": choice[state], "last": block is blocks[-1]})
            state = choice[state]
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())]))

    path = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32())])
    summary_schema = pa.schema([("conv_id", conv_type), ("block", pa.int64()), ("paths", pa.list_(path))])
    initial = F.coalesce(F.regexp_extract("role", "^[sua]", 0), F.lit("")).alias("initial")
    slim = parts.select("conv_id", "block", "place", initial, "fault")
    blocks = slim.groupBy("block").applyInArrow(summary, f"conv_id {kind}, block bigint, paths array<struct<start: int, end: int, cost: bigint, rank: int>>")
    return blocks.groupBy("conv_id").applyInArrow(choose, "block bigint, start int, end int, last boolean")


def repaired(turns: DataFrame, block_turns: int = 2000) -> DataFrame:
    """Every turn with its fault and edit, and the inserted turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    in order of ``turn`` (nulls first), then role and text. A turn's fault is the first of

    * ``blank``: nothing but ASCII white space, or null
    * ``duplicate``: an earlier turn has the same role and text
    * ``truncated``: the last character is none of ``.!?``

    Returns ``conv_id``, ``place`` (which orders a conversation), ``turn``,
    ``old_role``, ``fault``, ``edit`` (Keep, Rerole, Delete or Insert by
    initial), ``cost``, and the new ``role`` and ``text``. Blank and duplicate
    turns are always deleted. A null or unknown role is never kept. Rows without
    a ``conv_id`` make up one conversation, and repeated rows are duplicates.
    At most ``block_turns`` turns of a conversation are handled together.
    """
    schema = _ROW.format(kind=turns.schema["conv_id"].dataType.simpleString())
    kind = pa.schema([("conv_id", _arrow_type(turns)), *_ARROW])
    rows = stored(_spread(turns, block_turns), "conversation-repair")
    parts = _seen_before(rows.where("block is not null"))

    def finish(table: pa.Table) -> pa.Table:
        own = sorted(table.to_pylist(), key=lambda r: r["place"])
        start, end, last = (own[0].pop(k) for k in ("_start", "_end", "_last"))
        return pa.Table.from_pylist(list(_repair(own, start, {end: _ENDS[end] if last else (0, 0)})), kind)

    met = _meetings(parts).select("block", F.col("start").alias("_start"), F.col("end").alias("_end"), F.col("last").alias("_last"))
    rest = parts.join(met, "block").groupBy("block").applyInArrow(finish, schema)
    return rows.where("block is null").unionByName(rest).drop("block")


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row for each conversation in ``edits``, as :func:`repaired` gives them.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, and ``illegal`` the neighbouring turns whose roles
    did not follow each other before the repair. ``audit`` has the edits'
    initials in order, and ``repaired_sha256`` is a hash of the repaired turns as
    lines of ``role:text``. A hash needs its text in order, so one task reads each
    conversation through, a turn at a time.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", _arrow_type(edits)), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    legal = {"su", "ua", "au"}

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict | None = None
        out: list[dict] = []

        def close() -> None:
            span = now["high"] - now["low"] + 1 - now["numbers"] if now["numbers"] else 0
            out.append({"conv_id": now["conv_id"], "gaps": span, "audit": "".join(now["edits"]), "repaired_sha256": now["hash"].hexdigest(), **{c: now[c] for c in counts[1:]}})

        for part in parts:
            for row in part.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now:
                        close()
                    now = {"conv_id": row["conv_id"], "low": None, "high": None, "numbers": 0, "before": None, "edits": [], "hash": hashlib.sha256(), "empty": True} | dict.fromkeys(counts, 0)
                now["edits"].append(row["edit"])
                now["cost"] += row["cost"]
                if row["edit"] != "I":
                    # Turn numbers ascend, so that a new one differs from the last.
                    if row["turn"] is not None and row["turn"] != now["high"]:
                        now["low"] = row["turn"] if now["low"] is None else now["low"]
                        now["high"], now["numbers"] = row["turn"], now["numbers"] + 1
                    initial = (row["old_role"] or "")[:1]
                    if now["before"] is not None and now["before"] + initial not in legal:
                        now["illegal"] += 1
                    now["before"] = initial
                    if row["fault"]:
                        now[row["fault"]] += 1
                if row["edit"] != "D":
                    line = f"{row['role']}:{row['text']}"
                    now["hash"].update((line if now["empty"] else "\n" + line).encode("utf-8", "surrogatepass"))
                    now["empty"] = False
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
        if now:
            close()
        yield pa.RecordBatch.from_pylist(out, schema)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(batches, f"conv_id {kind}, {', '.join(c + ' bigint' for c in counts)}, audit string, repaired_sha256 string")
