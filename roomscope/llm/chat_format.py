"""Repair the order of roles in conversations and render them for training.

A legal conversation has at most one system turn, at the start, and then user
and assistant turns in alternation.  Dynamic programming over the automaton of
legal turns finds the cheapest repair: merge a turn into the one before it,
relabel it, or insert an empty turn.

A long conversation is repaired in parts.  What a part costs between each pair
of states is a small table; the tables of a conversation's parts give the state
at each border, and then every part is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomscope.llm.arrow_rows import grouped_rows
from roomscope.session import reliable_checkpoint

# Role of the latest turn; "" before the first.
STATES = ("", "system", "user", "assistant")
NEXT_ROLES = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
# A conversation may end with a question.
FINAL_STATES = ("user", "assistant")
MERGE_COST, RELABEL_COST, UNKNOWN_ROLE_COST, INSERT_COST = 1, 2, 1, 3
# Turns in a part; only the last part of a conversation has fewer.
PART_TURNS = 4096
IMPOSSIBLE = 10 ** 9


def _moves(role: str) -> dict[tuple[int, int], tuple[int, bool, tuple[str, ...]]]:
    """For a turn's role, the cheapest way from each state to each other one:
    (cost, whether the turn is merged, empty turns inserted before it)."""
    moves: dict = {}

    def offer(state: str, label: str, cost: int, merged: bool, inserted: tuple[str, ...]) -> None:
        cost += 0 if label == role else RELABEL_COST if role in STATES[1:] else UNKNOWN_ROLE_COST
        key = STATES.index(state), STATES.index(label)
        moves[key] = min(moves.get(key, (IMPOSSIBLE, False, ())), (cost, merged, inserted))

    for state in STATES:
        if state:
            offer(state, state, MERGE_COST, True, ())
        for label in NEXT_ROLES[state]:
            offer(state, label, 0, False, ())
            for after in NEXT_ROLES[label]:
                offer(state, after, INSERT_COST, False, (label,))
    return moves


MOVES = {role: _moves(role) for role in (*STATES[1:], "unknown")}


def _known(role: str | None) -> str:
    role = (role or "").strip().lower()
    return role if role in STATES[1:] else "unknown"


def _advance(costs: list[int], moves: dict) -> tuple[list[int], list[int]]:
    """Costs of all states after one more step, and the states they come from."""
    after, source = [IMPOSSIBLE] * len(STATES), [0] * len(STATES)
    for (i, j), move in moves.items():
        if costs[i] + move[0] < after[j]:
            after[j], source[j] = costs[i] + move[0], i
    return after, source


def part_costs(roles: list[str]) -> list[list[int]]:
    """The cheapest repair of consecutive turns from each state to each other."""
    table = []
    for entry in range(len(STATES)):
        costs = [0 if i == entry else IMPOSSIBLE for i in range(len(STATES))]
        for role in roles:
            costs, _ = _advance(costs, MOVES[role])
        table.append(costs)
    return table


def cheapest_path(steps: list[dict], entry: int, exits: list[int]) -> list[int]:
    """The states after each step of the cheapest way from ``entry`` into one
    of ``exits``; the first of equally cheap ones."""
    costs, sources = [0 if i == entry else IMPOSSIBLE for i in range(len(STATES))], []
    for moves in steps:
        costs, source = _advance(costs, moves)
        sources.append(source)
    state, path = min(exits, key=lambda i: costs[i]), []
    for source in reversed(sources):
        path.append(state)
        state = source[state]
    return path[::-1]


def _part_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conv_id, part), rows in grouped_rows(batches, 2):
        costs = part_costs([_known(row[3]) for row in rows])
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "part": part, "costs": sum(costs, [])}], pa.schema(
            {"conv_id": pa.int64(), "part": pa.int64(), "costs": pa.list_(pa.int64())}))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part the states before and after it, and whether it is the last."""
    n, finals = len(STATES), [STATES.index(s) for s in FINAL_STATES]
    for (conv_id,), rows in grouped_rows(batches, 1):
        parts, tables = [], []
        for _, part, costs in rows:
            parts.append(part)
            tables.append({(i, j): (costs[i * n + j],) for i in range(n) for j in range(n) if costs[i * n + j] < IMPOSSIBLE})
        path = [0] + cheapest_path(tables, 0, finals)
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array([conv_id] * len(parts), pa.int64()), "part": pa.array(parts, pa.int64()),
            "entry": pa.array(path[:-1], pa.int64()), "exit": pa.array(path[1:], pa.int64()),
            "last": [i == len(parts) - 1 for i in range(len(parts))]})


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conv_id, part, entry, exit_, last), rows in grouped_rows(batches, 5):
        turns = [(_known(row[6]), row[7] or "") for row in rows]
        path = cheapest_path([MOVES[role] for role, _ in turns], entry, [exit_])
        out, state = [], entry
        for i, ((role, text), after) in enumerate(zip(turns, path)):
            cost, merged, inserted = MOVES[role][state, after]
            opened = [] if merged else [*((label, "") for label in inserted), (STATES[after], text)]
            # A turn is closed by what follows it, for that may be merged into it.
            pieces = [f"\n\n{text}"] if merged else [
                f"{'<|im_end|>' + chr(10) if state or n else ''}<|im_start|>{label}\n{content}" for n, (label, content) in enumerate(opened)]
            end = "<|im_end|>\n" if last and i == len(turns) - 1 else ""
            out.append({"conv_id": conv_id, "part": part, "i": i, "role": STATES[after], "n_opened": len(opened),
                        "cost": cost, "text": "".join(pieces) + end})
            state = after
        yield pa.RecordBatch.from_pylist(out, pa.schema({
            "conv_id": pa.int64(), "part": pa.int64(), "i": pa.int64(), "role": pa.string(), "n_opened": pa.int64(), "cost": pa.int64(), "text": pa.string()}))


def _in_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the order of all turns and their
    ``part``, cut by the number of rows whatever the turns' numbers are.

    All turns are sorted over the tasks, so even rows with one number are dealt
    out.  The order is stored, for another run could set other task borders.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = reliable_checkpoint(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                                 .withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of a place are the number of its task.
    task = F.shiftright("place", 33)
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("conv_id", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .where(F.col("before") + F.col("n") > PART_TURNS).withColumnRenamed("conv_id", "c"))
    part = F.floor((F.col("before") + F.col("place") - F.col("first")) / PART_TURNS)
    return placed.join(starts, F.col("conv_id").eqNullSafe(F.col("c")) & (task == F.col("task")), "left").select(
        "conv_id", F.coalesce(part, F.lit(0)).alias("part"), "place", "role", "text")


def format_chats(turns: DataFrame) -> DataFrame:
    """The repaired conversations, a row for each turn given: ``conv_id``, the
    turn's ``position`` from 0, its ``role`` after the repair, the number of turns
    that it opens (``n_opened``: 0 if merged into the one before, more than 1 after
    inserted ones), the ``cost`` of its repair, and its ``text``.  A conversation's
    texts joined by position are the text to train on, whatever its length.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Equal rows
    count once.  Turns with one number follow each other by role and text, and
    those without a number come first.  Null or unknown roles are relabelled,
    null texts are empty, and turns without a ``conv_id`` form one conversation.
    """
    rows = _in_parts(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").distinct())
    spread = rows.select("conv_id", "part", "place", "role").repartition("conv_id", "part")
    tables = spread.sortWithinPartitions("conv_id", "part", "place").mapInArrow(
        _part_tables, "conv_id long, part long, costs array<long>")
    borders = tables.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _borders, "conv_id long, part long, entry long, exit long, last boolean").toDF("c", "p", "entry", "exit", "last")
    joined = rows.join(borders, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
    keys = ["conv_id", "part", "entry", "exit", "last"]
    return (joined.select(*keys, "place", "role", "text").repartition("conv_id", "part")
            .sortWithinPartitions(*keys, "place")
            .mapInArrow(_render, "conv_id long, part long, i long, role string, n_opened long, cost long, text string")
            .select("conv_id", (F.col("part") * PART_TURNS + F.col("i")).alias("position"), "role", "n_opened", "cost", "text"))


def formatted_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored conversation, repaired and rendered."""
    return format_chats(spark.read.parquet(f"{tables}/conversations.parquet"))
