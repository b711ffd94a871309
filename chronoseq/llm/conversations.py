"""Repair of conversation structure: the cheapest edits after which roles alternate as a chat template needs.

What is cheapest for a row depends on all rows after it, through one cost for each state that the repaired
conversation can be in. Such cost vectors are few if a constant is set aside, so they are compiled into a
table. Conversations are cut into pieces, and a piece starts from every cost vector that can follow it. After a
few rows these runs differ only by constants and go on as one. Small records of the pieces then tell which
start was right, the piece is run again from it, and the costs lead the choice of edits from the first row on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronoseq.session import new_output_dir

WHITE = " \t\n\x0b\x0c\r"
#: Rows and characters of a piece. A longer conversation comes in several.
PIECE_ROWS, PIECE_CHARS = 128, 1 << 20
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: The repaired conversation so far: nothing, a system message, or ending in a user's or an assistant's message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that can be given or inserted in each state, and the state after it.
NEXT_ROLE = [("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER)]
KEEPS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: A row's kind: twice the place of its role's initial here, one more if truncated, or that it must go.
INITIALS, MUST_GO = "sua?", 8
#: Edits that end a conversation in each state, and what they cost.
LAST_EDITS = ["", "II", "I", ""]


@cache
def automaton() -> tuple[list[list[int]], list[list[list[tuple[str, int]]]]]:
    """Cost vectors as numbers: 0 stands after the last row. By vector after a row and kind of row, the vector
    before it; and by state as well, the row's edits with the state after them."""
    vectors, before, edits = [tuple(INSERT * len(e) for e in LAST_EDITS)], [], []
    for after in vectors:
        before.append([])
        edits.append([])
        for kind in range(MUST_GO + 1):
            choices = []  # in each state: (letter, cost to the end, next state) in the order of letters
            for state in range(4):
                ways = [("D", DELETE + after[state], state)]
                if kind != MUST_GO:
                    flaw = TRUNCATED * (kind % 2)
                    kept = KEEPS.get((INITIALS[kind // 2], state))
                    ways += [] if kept is None else [("K", flaw + after[kept], kept)]
                    ways.append(("R", flaw + REROLE + after[NEXT_ROLE[state][1]], NEXT_ROLE[state][1]))
                choices.append(ways)
            costs = [min(c for _, c, _ in ways) for ways in choices]
            for _ in range(3):
                costs = [min(c, INSERT + costs[NEXT_ROLE[s][1]]) for s, c in enumerate(costs)]
            best = []
            for state in range(4):
                made = ""
                while True:
                    ways = sorted([*choices[state], ("I", INSERT + costs[NEXT_ROLE[state][1]], NEXT_ROLE[state][1])])
                    letter, _, following = next(w for w in ways if w[1] == costs[state])
                    made, state = made + letter, following
                    if letter != "I":
                        break
                best.append((made, state))
            vector = tuple(c - min(costs) for c in costs)
            if vector not in vectors:
                vectors.append(vector)
            before[-1].append(vectors.index(vector))
            edits[-1].append(best)
    return before, edits


def vectors_before(kinds: bytes) -> list[int]:
    """For every cost vector after the rows, the one before them."""
    before, _ = automaton()
    runs = list(range(len(before)))  # runs by start; those that differ only by a constant go on as one
    for at in range(len(kinds) - 1, -1, -1):
        moved = {v: before[v][kinds[at]] for v in set(runs)}
        runs = [moved[v] for v in runs]
        if len(moved) == 1:
            one = runs[0]
            for kind in reversed(kinds[:at]):
                one = before[one][kind]
            return [one] * len(runs)
    return runs


def least_audits(kinds: bytes, after: int, last: bool) -> tuple[list[str], list[int]]:
    """The cheapest edits of the rows from each state, of equal ones the first by letter, and the state after them."""
    before, edits = automaton()
    vectors = [after]
    for kind in reversed(kinds):
        vectors.append(before[vectors[-1]][kind])
    audits, states = [], []
    for state in range(4):
        made = []
        for kind, vector in zip(kinds, vectors[-2::-1]):
            letters, state = edits[vector][kind][state]
            made.append(letters)
        audits.append("".join(made) + (LAST_EDITS[state] if last else ""))
        states.append(state)
    return audits, states


def judged(piece: dict, seen: Iterable[str] = ()) -> tuple[bytes, dict]:
    """Kinds with repeated messages marked to go, and how many rows have which first fault."""
    known, kinds, duplicate = set(seen), bytearray(piece["kinds"]), 0
    blank = kinds.count(MUST_GO)
    for i, digest in enumerate(piece["digests"]):
        if kinds[i] != MUST_GO and digest in known:
            kinds[i] = MUST_GO
            duplicate += 1
        known.add(digest)
    return bytes(kinds), {"blank": blank, "duplicate": duplicate, "truncated": sum(k % 2 for k in kinds)}


def repaired(piece: dict, audit: str, state: int) -> tuple[list[dict], int]:
    """The messages that the edits leave, and what the edits cost."""
    rows, out, cost = iter(zip(piece["kinds"], piece["messages"])), [], 0
    for letter in audit:
        kind, message = (0, {"text": ""}) if letter == "I" else next(rows)
        if letter == "D":
            cost += DELETE
            continue
        if letter == "K":
            state = KEEPS[INITIALS[kind // 2], state]
        else:
            role, state = NEXT_ROLE[state]
            message = {"role": role, "text": message["text"]}
            cost += INSERT if letter == "I" else REROLE
        cost += TRUNCATED * (kind % 2)
        out.append(message)
    return out, cost


def _rows(df: DataFrame, step: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Map a stream of rows to another in Arrow batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for row in step(row for batch in batches for row in batch.to_pylist()):
            ready.append(row)
            if len(ready) == 256:
                yield pa.RecordBatch.from_pylist(ready, arrow)
                ready = []
        yield pa.RecordBatch.from_pylist(ready, arrow)

    return df.mapInArrow(run, schema)


MESSAGES = "messages array<struct<role string, text string>>"
#: What is known of a piece's rows before any edit: turns, role initials at both ends, and faults between neighbours.
FACTS = "least_turn long, greatest_turn long, turns long, initials string, illegal long"
FAULTS = "blank long, duplicate long, truncated long"


def _illegal(pair: str) -> bool:
    return pair not in ("su", "ua", "au")


def _cut(rows: Iterator[dict], most: int) -> Iterator[dict]:
    """Pieces of conversations of ``most`` rows at most, from rows in order. ``whole`` pieces are a conversation of their own; at either
    end of a partition that is not known."""
    number, pieces = TaskContext.get().partitionId() << 33, 0

    def piece(run: list[dict], whole: bool) -> dict:
        turns = [r["turn"] for r in run if r["turn"] is not None]
        initials = [r["role"][:1] or "?" for r in run]
        return {"conv_id": run[0]["conv_id"], "piece": number + pieces, "whole": whole, "kinds": bytes(r["kind"] for r in run),
                "digests": [r["digest"] for r in run], "messages": [{"role": r["role"], "text": r["text"]} for r in run],
                "least_turn": min(turns, default=None), "greatest_turn": max(turns, default=None), "turns": len(set(turns)),
                "initials": initials[0] + initials[-1], "illegal": sum(_illegal(a + b) for a, b in zip(initials, initials[1:]))}

    run, chars, begun = [], 0, True  # begun: the conversation may have rows in a piece or partition before
    for row in rows:
        new = run and row["conv_id"] != run[0]["conv_id"]
        if new or len(run) == most or chars > PIECE_CHARS:
            yield piece(run, bool(new) and not begun)
            run, chars, begun, pieces = [], 0, not new, pieces + 1
        run.append(row)
        chars += len(row["text"])
    if run:
        yield piece(run, False)


def repair_conversations(rows: DataFrame, *, id_col: str = "conv_id", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Repair every conversation so that its roles read: system if at all, then user and assistant in turn.

    ``rows`` has the conversation, ``turn``, ``role`` and ``text``. Rows are taken by turn, NULL first, then by role
    and text. Messages without text and those said before must be deleted. Keeping a message is free, giving it
    the role user or assistant costs 1, deleting it 2, inserting an empty one 5, and leaving one that does not end
    in ``.``, ``!`` or ``?`` 5 more. Of equally cheap edits those whose letters (D, I, K, R) come first are made.

    One row per piece of a conversation, in the order of ``piece``: ``messages`` after the edits, the edits as
    ``audit``, their ``cost``, and what was found before them. Most conversations are one piece (``whole``). NULL
    role and text count as empty, a NULL id is a conversation like any other; other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    place = F.coalesce(*[F.when(F.left(role, F.lit(1)) == c, i) for i, c in enumerate(INITIALS[:3])], F.lit(3))
    kind = F.when(end == "", MUST_GO).otherwise(2 * place + F.when(end.isin(".", "!", "?"), 0).otherwise(1))
    said = F.md5(F.to_json(F.struct(F.col(id_col).alias("i"), role.alias("r"), text.alias("t"))))
    listed = rows.select(F.col(id_col).alias("conv_id"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                         kind.alias("kind"), said.alias("digest"))
    # Equal rows may change places, so a number spreads them over ranges.
    ranges = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.monotonically_increasing_id()]
    ordered = listed.repartitionByRange(*ranges).sortWithinPartitions("conv_id", "turn", "role", "text")
    conv = f"conv_id {listed.schema['conv_id'].dataType.simpleString()}"
    folder = new_output_dir(rows.sparkSession, "conversation-pieces")
    _rows(ordered, partial(_cut, most=piece_rows), f"{conv}, piece long, whole boolean, kinds binary, digests array<string>, {MESSAGES}, {FACTS}").write.parquet(folder)
    pieces = rows.sparkSession.read.parquet(folder)
    schema = f"{conv}, piece long, whole boolean, audit string, cost long, {MESSAGES}, {FACTS}, {FAULTS}"

    def alone(stream: Iterator[dict]) -> Iterator[dict]:
        for p in stream:
            kinds, faults = judged(p)
            audit = least_audits(kinds, 0, True)[0][NOTHING]
            messages, cost = repaired(p, audit, NOTHING)
            yield p | faults | {"audit": audit, "messages": messages, "cost": cost}

    def edited(stream: Iterator[dict]) -> Iterator[dict]:
        for p in stream:
            messages, cost = repaired(p, p["audit"], p["state"])
            yield p | {"messages": messages, "cost": cost}

    parts = pieces.where("NOT whole")
    return (_rows(pieces.where("whole"), alone, schema)
            .unionByName(_rows(parts.join(_stitched(parts.drop("messages"), conv), "piece"), edited, schema)))


def _stitched(parts: DataFrame, conv: str) -> DataFrame:
    """Edits for pieces of longer conversations: ``piece``, ``audit``, the ``state`` before it, and the faults."""
    said = parts.select("piece", F.explode("digests").alias("digest")).distinct()
    first = said.groupBy("digest").agg(F.min("piece").alias("first"), F.count(F.lit(1)).alias("k")).where("k > 1")
    seen = said.join(first, "digest").where("piece > first").groupBy("piece").agg(F.collect_list("digest").alias("seen"))

    def start(stream: Iterator[dict]) -> Iterator[dict]:
        for p in stream:
            kinds, faults = judged(p, p["seen"] or ())
            yield p | faults | {"kinds": kinds, "vectors": vectors_before(kinds)}

    def backward(stream: Iterator[dict]) -> Iterator[dict]:
        conversation, vector = None, 0
        for p in stream:
            last = conversation != (p["conv_id"],)
            conversation, vector = (p["conv_id"],), 0 if last else vector
            yield p | {"after": vector, "last": last}
            vector = p["vectors"][vector]

    def trace(stream: Iterator[dict]) -> Iterator[dict]:
        for p in stream:
            audits, states = least_audits(p["kinds"], p["after"], p["last"])
            yield p | {"audits": audits, "states": states}

    def forward(stream: Iterator[dict]) -> Iterator[dict]:
        conversation, state = None, NOTHING
        for p in stream:
            state = state if conversation == (p["conv_id"],) else NOTHING
            conversation = (p["conv_id"],)
            yield p | {"audit": p["audits"][state], "state": state}
            state = p["states"][state]

    known = f"{conv}, piece long, {FAULTS}"
    runs = _rows(parts.join(seen, "piece", "left"), start, f"{known}, kinds binary, vectors array<int>")
    ends = _rows(runs.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece")), backward,
                 f"{known}, kinds binary, after int, last boolean")
    traces = _rows(ends.repartition("piece"), trace, f"{known}, audits array<string>, states array<int>")
    return _rows(traces.repartition("conv_id").sortWithinPartitions("conv_id", "piece"), forward,
                 f"{known}, audit string, state int").drop("conv_id")


def conversation_summaries(pieces: DataFrame) -> DataFrame:
    """One row per conversation from its repaired pieces: ``gaps`` in its turns, rows by first fault, ``illegal``
    neighbours, the edits with their cost, and the SHA-256 of the repaired ``role:text`` lines.

    That hash is read line by line, so a conversation of any length passes without being held."""
    conv = f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}"
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def fold(stream: Iterator[dict]) -> Iterator[dict]:
        total = None

        def done() -> dict:
            span = 0 if total["low"] is None else total["high"] - total["low"] + 1 - total["turns"]
            return total | {"gaps": span, "audit": "".join(total["audits"]), "repaired_sha256": total["hash"].hexdigest()}

        for p in stream:
            if total is None or total["conv_id"] != p["conv_id"]:
                if total is not None:
                    yield done()
                total = {"conv_id": p["conv_id"], "low": None, "high": None, "turns": 0, "end": None, "audits": [],
                         "hash": hashlib.sha256(), "lines": False} | dict.fromkeys(sums, 0)
            for name in sums:
                total[name] += p[name]
            total["illegal"] += total["end"] is not None and _illegal(total["end"] + p["initials"][0])
            total["end"] = p["initials"][-1]
            if p["least_turn"] is not None:
                total["turns"] += p["turns"] - (total["high"] == p["least_turn"])
                total["low"] = p["least_turn"] if total["low"] is None else total["low"]
                total["high"] = p["greatest_turn"]
            total["audits"].append(p["audit"])
            for m in p["messages"]:
                total["hash"].update(("\n" if total["lines"] else "").encode() + f"{m['role']}:{m['text']}".encode("utf-8", "surrogatepass"))
                total["lines"] = True
        if total is not None:
            yield done()

    schema = f"{conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    parts = pieces.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return _rows(pieces.where("whole"), fold, schema).unionByName(_rows(parts, fold, schema))
