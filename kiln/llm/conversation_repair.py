"""Conversation repair: the cheapest edits after which a conversation alternates between user and assistant.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant turn. Blank and
repeated turns must go. Keeping a turn costs nothing, a new role 1, deleting 2 and inserting an empty turn 5; a
turn whose text breaks off costs 5 more unless it is deleted. The edits are written as their initials in order
(K, R, D, I); of equally cheap repairs the one whose initials come first in the alphabet is taken.

What may follow depends on the turns so far only by one of four states: nothing yet, or the last role. The search is
Hirschberg's: costs of all states run forward through the first half of the turns and backward through the second. They
meet in the middle, where the best state is chosen, and each half is solved in the same way. That takes memory
for the turns but not for the ways through them. Beside each cost runs the rank of its edits in the alphabet,
which settles ties.

Long conversations are cut into blocks. Each block tells what it costs to get from any state to any other. The same
search over the blocks of a conversation finds the states between them, and then every block is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import materialize, run_folder

BLOCK_TURNS = 1 << 14
RECORDS_PER_BATCH = 1 << 10

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The state after a turn whose role is free to choose, and the role that it gets.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = (None, "blank", "duplicate", "truncated")

NO_SPACE = r"[^\x20\x09-\x0D]"
WHOLE_TEXT = r"[.!?][\x20\x09-\x0D]*\z"


class Step:
    """For each state before, the states after with the cost to get there and what orders the edits: ``{after: (cost, order)}``."""

    def __init__(self, ways: Sequence[dict]):
        self.ways = ways


def turn_step(initial: int, fault: str | None) -> Step:
    """The edits of one turn, after up to two inserted ones."""
    ways = []
    for before in STATES:
        options: dict[int, list] = {}
        state = before
        for inserted in range(3):
            found = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                whole = BROKEN_OFF if fault == "truncated" else 0
                found.append((NEXT[state], REROLE + whole, "R"))
                if initial == SYSTEM and state == NOTHING or initial in ROLES and initial == NEXT[state]:
                    found.append((initial, whole, "K"))
            for after, cost, edit in found:
                options.setdefault(after, []).append((cost + INSERT * inserted, "I" * inserted + edit))
            state = NEXT[state]
        ways.append({after: min(edits) for after, edits in options.items()})
    return Step(ways)


#: After the last turn: a conversation may not end with a system or a user turn.
CLOSING = ({NOTHING: (0, "")}, {NOTHING: (2 * INSERT, "II")}, {NOTHING: (INSERT, "I")}, {NOTHING: (0, "")})


def _ahead(costs: tuple, ranks: tuple, step: Step) -> tuple[float, tuple, tuple]:
    """Costs and ranks of all states one step on. The smallest cost is taken off all and returned first."""
    best = {}
    for after in STATES:
        ways = [(costs[p] + step.ways[p][after][0], ranks[p], step.ways[p][after][1]) for p in STATES if costs[p] < inf and after in step.ways[p]]
        if ways:
            best[after] = min(ways)
    order = sorted(best, key=lambda state: best[state][1:])
    least = min(way[0] for way in best.values())
    return least, tuple(best[s][0] - least if s in best else inf for s in STATES), tuple(order.index(s) if s in best else inf for s in STATES)


def _behind(costs: tuple, step: Step) -> tuple:
    """What it costs from every state to get through a step and then on, less the smallest of these costs."""
    found = [min((cost + costs[after] for after, (cost, _) in step.ways[before].items()), default=inf) for before in STATES]
    return tuple(cost - min(found) for cost in found)


class Search:
    """Ways through steps. Few different costs occur side by side, so each is worked out once for each kind of turn."""

    def __init__(self):
        self.ahead, self.behind = lru_cache(1 << 14)(_ahead), lru_cache(1 << 14)(_behind)

    def forward(self, steps: Sequence[Step], start: int) -> tuple[float, tuple, tuple]:
        total, costs, ranks = 0, *(tuple(0 if s == start else inf for s in STATES),) * 2
        for step in steps:
            least, costs, ranks = self.ahead(costs, ranks, step)
            total += least
        return total, costs, ranks

    def states(self, steps: Sequence[Step], start: int, end: int) -> list[int]:
        """The state after each step on the best way from ``start`` to ``end``."""
        if len(steps) == 1:
            return [end]
        half = len(steps) // 2
        _, costs, ranks = self.forward(steps[:half], start)
        rest = tuple(0 if s == end else inf for s in STATES)
        for step in reversed(steps[half:]):
            rest = self.behind(rest, step)
        middle = min(STATES, key=lambda s: (costs[s] + rest[s], ranks[s]))
        return self.states(steps[:half], start, middle) + self.states(steps[half:], middle, end)

    def block(self, steps: Sequence[Step]) -> list[list[list[int]]]:
        """What a row of steps costs from every state: lists of (after, cost, rank)."""
        found = [self.forward(steps, start) for start in STATES]
        return [[[s, int(total + costs[s]), ranks[s]] for s in STATES if costs[s] < inf] for total, costs, ranks in found]


def edits_of(step: Step, before: int, after: int, closing: str = "") -> list[dict]:
    """Edit and new role of a turn and of the turns inserted around it; the role is None where it stays."""
    found, state = [], before
    for edit in step.ways[before][after][1]:
        state = NEXT[state] if edit in "IR" else state
        found.append({"edit": edit, "new_role": ROLES[state] if edit in "IR" else None})
    for edit in closing:
        after = NEXT[after]
        found.append({"edit": edit, "new_role": ROLES[after]})
    return found


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)


def _arrow(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(records, RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def _kinds() -> list[Step]:
    """The step of a turn by 4 * (state of its role, 0 for other roles) + place of its fault in ``FAULTS``."""
    return [turn_step(initial, fault) for initial in STATES for fault in FAULTS]


WAYS = pa.list_(pa.list_(pa.list_(pa.int64())))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order (conv_id, row, kind, part) to blocks of one conversation each, with their costs."""
    search, kinds = Search(), _kinds()

    def blocks() -> Iterator[dict]:
        place = 0
        for conversation, turns in groupby(_records(batches), key=lambda turn: turn[0]):
            for some in batched(turns, BLOCK_TURNS):
                _, rows, codes, parts = zip(*some, strict=True)
                ways = search.block([kinds[code] for code in codes])
                yield {"conv_id": conversation, "block": (parts[0] << 33) + place, "rows": rows, "kinds": bytes(codes), "ways": ways}
                place += len(some)

    fields = [("conv_id", pa.int64()), ("block", pa.int64()), ("rows", pa.list_(pa.int64())), ("kinds", pa.binary()), ("ways", WAYS)]
    return _arrow(blocks(), pa.schema(fields))


def _route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations as lists of blocks (block, ways) to the states before and after each block."""
    search = Search()

    def routes() -> Iterator[dict]:
        for (blocks,) in _records(batches):
            steps = [Step([{after: (cost, rank) for after, cost, rank in ways} for ways in block["ways"]]) for block in blocks]
            states = [NOTHING, *search.states([*steps, Step(CLOSING)], NOTHING, NOTHING)]
            for i, block in enumerate(blocks):
                closing = CLOSING[states[i + 1]][NOTHING][1] if block is blocks[-1] else ""
                yield {"block": block["block"], "before": states[i], "after": states[i + 1], "closing": closing}

    return _arrow(routes(), pa.schema([("block", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("closing", pa.string())]))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the states around them to the edits of every turn."""
    search, kinds = Search(), _kinds()

    def solved() -> Iterator[dict]:
        for block, rows, codes, before, after, closing in _records(batches):
            steps = [kinds[code] for code in codes]
            states = [before, *search.states(steps, before, after)]
            for i, row in enumerate(rows):
                edits = edits_of(steps[i], states[i], states[i + 1], closing if i == len(rows) - 1 else "")
                yield {"row": row, "place": block + i, "edits": edits}

    edit = pa.struct([("edit", pa.string()), ("new_role", pa.string())])
    return _arrow(solved(), pa.schema([("row", pa.int64()), ("place", pa.int64()), ("edits", pa.list_(edit))]))


def _fault(repeated: Column) -> Column:
    fault = F.when(~F.col("text").rlike(NO_SPACE), "blank").when(repeated, "duplicate")
    return fault.when(~F.col("text").rlike(WHOLE_TEXT), "truncated")


def repair(turns: DataFrame) -> DataFrame:
    """One row for every turn and every inserted turn: ``conv_id, place, step, turn, role, text, fault, edit, new_role``.

    ``turns`` has conv_id, turn, role and text. place and step order the rows of a conversation. edit is K, R, D or I,
    new_role the role after the edit (NULL for deleted turns). fault is the first that holds: blank (no text but
    white space), duplicate (role and text stood there before) or truncated (no ``.``, ``!`` or ``?`` at the end).

    Turns go by number, NULL first; those of one number by a digest of role and text. A NULL role or text is empty,
    rows without conv_id are one conversation, a role counts by its first letter, repeated rows are duplicates, and
    other columns are ignored. Texts and conversations may be of any length.
    """
    folder = run_folder(turns.sparkSession, "repair")
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    numbered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *filled)
    rows = materialize(numbered.withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")

    said = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text")
    slim = rows.select("conv_id", "turn", "row", F.unhex(F.sha2(said, 256)).alias("said"), F.substring("role", 1, 1).alias("initial"), _fault(F.lit(False)).alias("alone"))
    first = slim.groupBy("said").agg(F.min(F.struct("turn", "row")).alias("first"))
    fault = F.when((F.col("alone").isNull() | (F.col("alone") != "blank")) & (F.col("first.row") != F.col("row")), "duplicate").otherwise(F.col("alone"))
    place = lambda value, places: F.coalesce(F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in places))[value], F.lit(0))
    kind = 4 * place(F.col("initial"), INITIALS.items()) + place(F.coalesce("fault", F.lit("")), [(f, i) for i, f in enumerate(FAULTS) if f])
    faults = slim.join(first, "said").withColumn("fault", fault).select("conv_id", "turn", "said", "row", kind.cast("int").alias("kind"))
    faults = materialize(faults, f"{folder}/faults")

    order = ["conv_id", "turn", "said", "row"]
    ordered = faults.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "row", "kind", F.spark_partition_id().cast("long").alias("part"))
    blocks = ordered.mapInArrow(_cut, "conv_id long, block long, rows array<long>, kinds binary, ways array<array<array<long>>>")
    blocks = materialize(blocks, f"{folder}/blocks")
    conversations = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
    routes = conversations.select("blocks").mapInArrow(_route, "block long, before int, after int, closing string")
    solved = blocks.join(routes, "block").select("block", "rows", "kinds", "before", "after", "closing")
    solved = solved.mapInArrow(_solve, "row long, place long, edits array<struct<edit: string, new_role: string>>")

    own = lambda c: F.when(F.col("edit") != "I", F.col(c)).alias(c)
    steps = rows.join(solved, "row").join(faults.select("row", "kind"), "row").select("*", F.posexplode("edits").alias("step", "done"))
    steps = steps.withColumns({"edit": F.col("done.edit"), "fault": F.get(F.array(*map(F.lit, FAULTS)), F.col("kind") % 4)})
    new_role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("done.new_role")).alias("new_role")
    return steps.select("conv_id", "place", "step", own("turn"), own("role"), own("text"), own("fault"), "edit", new_role)


def audits(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs, with a digest of the repaired turns.

    ``repaired`` comes from ``repair``. gaps counts the turn numbers missing between the first and the last, illegal the
    neighbouring turns whose roles may not follow each other. audit has the initials of all edits. repaired_sha256 is
    taken over ``role:text`` of the repaired turns, joined by line feeds. Turns stream by in order, none is kept.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for conversation, turns in groupby(_records(batches), key=lambda turn: turn[0]):
                faults, numbers, illegal, cost, audit, digest = dict.fromkeys(FAULTS, 0), [], 0, 0, [], sha256()
                last, joint = None, b""
                for _, number, role, text, fault, edit, new_role in turns:
                    audit.append(edit)
                    cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
                    if edit != "I":
                        faults[fault] += 1
                        cost += BROKEN_OFF if fault == "truncated" and edit != "D" else 0
                        illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
                        last = role[:1]
                        if number is not None:  # in order, so the smallest, the largest and how many are enough
                            numbers = [numbers[0], number, numbers[2] + (number != numbers[1])] if numbers else [number, number, 1]
                    if edit != "D":
                        digest.update(joint + f"{new_role}:{text or ''}".encode())
                        joint = b"\n"
                gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                values = [conversation, gaps, *(faults[f] for f in FAULTS[1:]), illegal, cost, "".join(audit), digest.hexdigest()]
                yield dict(zip(names, values, strict=True))

        return _arrow(found(), pa.schema(list(zip(names, kinds, strict=True))))

    order = ["conv_id", "place", "step"]
    turns = repaired.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault", "edit", "new_role")
    return turns.mapInArrow(run, ", ".join(f"{n} {'string' if k == pa.string() else 'long'}" for n, k in zip(names, kinds, strict=True)))
