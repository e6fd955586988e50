"""Cheapest repair of damaged conversations, with a record of the edits.

A sound conversation is empty or has an optional system turn and then user and
assistant turns in alternation.  Each turn is reduced to a sign, its role and fault, so
a conversation is a short word.  Words that end alike need the same repairs from there
on: seen from the end, all conversations share the nodes of one automaton.  Sorted by
their reversed words, conversations that share an ending are neighbours, so a task holds
just one path of the automaton, and works out the cost and the best edit of each node
and place in the grammar once for all of them.

The turns of a conversation are read in order and never held together, so that memory
follows the signs of the longest conversation, not its text.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.shared import type_of, written

BLANK = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
"""Places in the grammar: nothing yet, or the role that came last.  START and ASSISTANT may end a conversation."""
EXPECTED = (USER, USER, ASSISTANT, USER)
"""The role that an inserted or renamed turn gets at each place."""
ROLES = {USER: "user", ASSISTANT: "assistant"}
ALLOWED = {(START, "s"): SYSTEM} | {(place, "sua"[role - 1]): role for place, role in enumerate(EXPECTED)}
DELETE, INSERT, KEEP, RENAME = b"DIKR"
COSTS = {DELETE: 2, INSERT: 5, RENAME: 1}
CUT_OFF = 5
"""What a turn that ends in mid-sentence costs if it stays."""
NEVER = 1 << 60


def with_faults(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with their position in the conversation, their first fault and the sign that stands for both role and fault.

    One shuffle by conversation serves both windows; neither holds more than a row at a time.
    """
    turns = rows.select(
        F.struct(F.col(id_col).alias("id")).alias("chat"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("chat").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.left("role", F.lit(1))
    before = F.lag(initial).over(order)
    placed = turns.select(
        "*",
        F.row_number().over(order).cast("bigint").alias("position"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
    )
    said_before = F.row_number().over(Window.partitionBy("chat", "role", "text").orderBy("position")) > 1
    words = F.btrim("text", F.lit(BLANK))
    fault = F.when(words == "", "blank").when(F.col("said_before"), "duplicate").when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated")
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    return placed.withColumn("said_before", said_before).withColumn("fault", fault).withColumn("sign", sign).drop("said_before")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the signs of each conversation; position 1 begins a new one."""
    chat, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        signs = "".join(batch["sign"].to_pylist())
        first = np.flatnonzero(batch["position"].to_numpy() == 1).tolist()
        edges = [*first, len(signs)]
        held.append(signs[: edges[0]])
        if first:
            done = ["".join(held), *(signs[a:b] for a, b in zip(first, first[1:]))]
            chats = batch["chat"].take(pa.array(first))
            known = pa.concat_arrays([chat, chats[:-1]]) if chat is not None else chats[:-1]
            yield pa.RecordBatch.from_pydict({"chat": known, "word": pa.array(done[len(done) - len(known) :], pa.string())})
            chat, held = chats[-1:], [signs[first[-1] :]]
    if chat is not None:
        yield pa.RecordBatch.from_pydict({"chat": chat, "word": pa.array(["".join(held)])})


class Endings:
    """The automaton's path for the last word: for each of its endings and places, the cost to the end and the best first edit."""

    def __init__(self) -> None:
        self.word = ""  # from the end
        self.cost, self.edit = array("q"), bytearray()
        self._add(None)

    def _add(self, sign: str | None) -> None:
        """Put one more turn before the ending; None is the end itself."""
        if sign is None:
            best = [(0, 0) if place in (START, ASSISTANT) else (NEVER, 0) for place in range(4)]
        else:
            after = self.cost[-4:]
            best = [(COSTS[DELETE] + after[place], DELETE) for place in range(4)]
            if sign != "x":
                extra = CUT_OFF if sign.isupper() else 0
                for place, role in enumerate(EXPECTED):
                    best[place] = min(best[place], (extra + COSTS[RENAME] + after[role], RENAME))
                    if (kept := ALLOWED.get((place, sign.lower()))) is not None:
                        best[place] = min(best[place], (extra + after[kept], KEEP))
        for _ in range(2):  # two turns at most are worth inserting in a row
            best = [min(own, (COSTS[INSERT] + best[EXPECTED[place]][0], INSERT)) for place, own in enumerate(best)]
        self.cost.extend(c for c, _ in best)
        self.edit.extend(e for _, e in best)

    def repair(self, word: str) -> tuple[int, str]:
        """The least cost of repairing a word, given from the end, and its edits; of equally cheap ones the first in ASCII order."""
        same = len(commonprefix((word, self.word)))
        del self.cost[4 * (same + 1) :], self.edit[4 * (same + 1) :]
        for sign in word[same:]:
            self._add(sign)
        self.word = word
        left, place, edits = len(word), START, bytearray()
        while edit := self.edit[4 * left + place]:
            edits.append(edit)
            if edit != INSERT:
                left -= 1
            if edit == KEEP:
                place = ALLOWED[place, word[left].lower()]
            elif edit != DELETE:
                place = EXPECTED[place]
        return self.cost[-4], edits.decode()


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings, last, found = Endings(), None, (0, "")
    for batch in batches:
        out = []
        for word in batch["word"].to_pylist():
            if word != last:
                last, found = word, endings.repair(word)
            out.append(found)
        yield pa.RecordBatch.from_pydict({"chat": batch["chat"], "cost": pa.array([c for c, _ in out], pa.int64()), "audit": pa.array([a for _, a in out], pa.string())})


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit the turns of each conversation; a row with its audit comes before them."""
    chat, edits, at, place, count = None, "", 0, START, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, count
        while at < len(edits) and edits[at] == "I":
            at, place, count = at + 1, EXPECTED[place], count + 1
            yield chat, count, "I", ROLES[place], ""

    for batch in batches:
        out = []
        for own, audit, role, text in zip(*(batch[c].to_pylist() for c in ("chat", "audit", "role", "text"))):
            if audit is not None:
                out += inserted()
                chat, edits, at, place, count = own, audit, 0, START, 0
                continue
            out += inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            place = ALLOWED[place, role[0]] if edit == "K" else EXPECTED[place]
            count += 1
            out.append((chat, count, edit, role if edit == "K" else ROLES[place], text))
        yield _turns(out, batch.schema.field("chat").type)
        kind = batch.schema.field("chat").type
    if rest := [*inserted()]:
        yield _turns(rest, kind)


def _turns(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * 5
    return pa.RecordBatch.from_pydict({k: pa.array(c, t) for k, c, t in zip(("chat", "position", "edit", "role", "text"), columns, (kind, pa.int64(), pa.string(), pa.string(), pa.string()))})


def repair_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and repair it with the cheapest edits.

    Returns two tables.  The first has a row for each conversation: the id, ``gaps``
    (turn numbers missing between the first and the last), the number of turns whose first
    fault is ``blank``, ``duplicate`` (role and text were said before) or ``truncated`` (the
    text doesn't end in ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose roles don't follow
    each other), ``cost`` and ``audit``, the initials of the edits: Delete (2), Insert an
    empty turn (5), Keep, Rename the role (1); a truncated turn that stays costs 5 more.
    The second has the repaired turns: the id, ``position``, ``edit``, ``role`` and ``text``;
    those of a conversation lie in one partition, in order.

    Turns are ordered by number, nulls first, and equal numbers by role and text.  Null roles
    and texts are empty; a null id is a conversation like others.  Other columns are ignored.
    """
    kind = type_of(rows, id_col)
    chat = f"chat struct<id:{kind}>"
    turns = written(with_faults(rows, id_col, turn_col, role_col, text_col), "turns")
    ordered = turns.select("chat", "position", "sign").repartition("chat").sortWithinPartitions("chat", "position")
    words = ordered.mapInArrow(_words, f"{chat}, word string").withColumn("word", F.reverse("word"))
    # A word that very many conversations share is split over tasks by their ids.
    audits = written(words.repartitionByRange("word", "chat").sortWithinPartitions("word", "chat").mapInArrow(_repairs, f"{chat}, cost bigint, audit string"), "audits")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint")
    faults = turns.groupBy("chat").agg(gaps.alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"))
    reports = faults.join(audits, "chat").select(F.col("chat.id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    nothing = F.lit(None).cast("string")
    both = turns.select("chat", "position", nothing.alias("audit"), "role", "text").unionByName(audits.select("chat", F.lit(0).cast("bigint").alias("position"), "audit", nothing.alias("role"), nothing.alias("text")))
    repaired = both.repartition("chat").sortWithinPartitions("chat", "position").mapInArrow(_apply, f"{chat}, position bigint, edit string, role string, text string")
    return reports, repaired.select(F.col("chat.id").alias(id_col), "position", "edit", "role", "text")


def turn_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines; takes repaired turns as they come, in order."""
    kind = type_of(turns, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, digest = None, None
        for batch in batches:
            ids, out = [], []
            for i, (position, role, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("position", "role", "text")))):
                if position == 1:
                    if digest:
                        ids.append(chat), out.append(digest.hexdigest())
                    chat, digest = batch[id_col][i].as_py(), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({id_col: pa.array(ids, batch.schema.field(id_col).type), "repaired_sha256": pa.array(out, pa.string())})
            last = batch.schema.field(id_col).type
        if digest:
            yield pa.RecordBatch.from_pydict({id_col: pa.array([chat], last), "repaired_sha256": pa.array([digest.hexdigest()])})

    return turns.mapInArrow(run, f"`{id_col}` {kind}, repaired_sha256 string")


def repair_digests(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired turns for each ``conv_id`` of ``ids``, also those without any turn in ``rows``."""
    reports, turns = repair_turns(rows)
    out = ids.select("conv_id").distinct().join(reports, "conv_id", "left").join(turn_digests(turns), "conv_id", "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return out.fillna(empty | {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")})
