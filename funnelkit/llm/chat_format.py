"""Chat records of any layout as training text, with the parts to learn from marked.

The nested field paths of a record are hashed; each new hash looks once for the
declared layout whose fields the record has.  Layouts say where roles and texts
lie, so a new format is one more line in ``LAYOUTS``.

In the formatted text a turn is ``[INST]role``, a new line, its text and
``[/INST]``; an assistant's turn is its text and ``</s>``.  Such marks inside a text
get a backslash after their first character, which reading takes off again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shared import map_batches, type_of


def text_of(value: object) -> str:
    """A field as text: null is empty, and of a list of parts only those of text count, a line each."""
    if isinstance(value, list):
        parts = [p.get("text") if isinstance(p, dict) else p for p in value]
        return "\n".join(p for p in parts if isinstance(p, str))
    return "" if value is None else str(value)


class Turns(NamedTuple):
    """A list with a record for each turn."""

    turns: str
    role: str
    text: str

    def fits(self, paths: set[str]) -> bool:
        """Whether a record with these field paths has this layout; a list without turns shows no fields."""
        return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} <= paths or f"{self.turns}[0]" in paths

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for turn in record[self.turns] or []:
            if isinstance(turn, dict):
                yield text_of(turn.get(self.role)), text_of(turn.get(self.text))


class Columns(NamedTuple):
    """A field for each turn; those of one role that follow each other are one turn."""

    parts: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def fits(self, paths: set[str]) -> bool:
        return {name for name, _ in self.parts if name not in self.optional} <= paths

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        held: list[tuple[str, str]] = []
        for name, role in self.parts:
            text = text_of(record.get(name))
            if not text and name in self.optional:
                continue
            if held and held[-1][0] == role:
                held[-1] = role, f"{held[-1][1]}\n\n{text}"
            else:
                held.append((role, text))
        yield from held


LAYOUTS = (
    Turns("messages", "role", "content"),
    Turns("conversations", "from", "value"),
    Turns("turns", "role", "text"),
    Columns((("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")), ("system", "input")),
    Columns((("system", "system"), ("instruction", "user"), ("context", "user"), ("response", "assistant")), ("system", "context")),
    Columns((("system", "system"), ("prompt", "user"), ("response", "assistant")), ("system",)),
    Columns((("system", "system"), ("prompt", "user"), ("completion", "assistant")), ("system",)),
    Columns((("question", "user"), ("answer", "assistant"))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "chatbot": "assistant"}
"""Other names of the usual roles."""
MARK = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?s>)")


def field_paths(value: object, path: str = "", found: set[str] | None = None) -> set[str]:
    """The paths of all fields of a record; the items of a list share one path, and an empty list ends in ``[0]``."""
    found = set() if found is None else found
    if path:
        found.add(path)
    if isinstance(value, dict):
        for name, part in value.items():
            field_paths(part, f"{path}.{name}" if path else name, found)
    elif isinstance(value, list):
        if not value:
            found.add(f"{path}[0]")
        for part in value:
            field_paths(part, f"{path}[]", found)
    return found


class Reader:
    """Canonical turns of records; remembers the layout of each schema fingerprint."""

    def __init__(self) -> None:
        self.layouts: dict[int, Turns | Columns | None] = {}

    def turns(self, record: str | None) -> list[tuple[str, str]] | None:
        try:
            found = json.loads(record or "")
        except ValueError:
            return None
        if not isinstance(found, dict):
            return None
        paths = field_paths(found)
        print_ = xxhash.xxh64_intdigest("\n".join(sorted(paths)))
        if print_ not in self.layouts:
            self.layouts[print_] = next((layout for layout in LAYOUTS if layout.fits(paths)), None)
        layout = self.layouts[print_]
        return layout and [(ROLES.get(role, role), text) for role, text in layout.read(found)]


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of a chat and the spans of its assistant texts."""
    out, at, learn = [], 0, []
    for role, text in turns:
        text = MARK.sub(r"\1\\\2\3", text)
        if role == "assistant":
            learn.append((at, at + len(text)))
            turn = text + "</s>"
        else:
            name = MARK.sub(r"\1\\\2\3", role.replace("\\", "\\\\").replace("\n", "\\n"))
            turn = f"[INST]{name}\n{text}[/INST]"
        out.append(turn)
        at += len(turn)
    return "".join(out), learn


def plain(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def read_back(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat."""
    turns, at = [], 0
    while at < len(text):
        if text.startswith("[INST]", at):
            line, end = text.index("\n", at), text.index("[/INST]", at)
            name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], plain(text[at + 6 : line]))
            turns.append((name, plain(text[line + 1 : end])))
            at = end + 7
        else:
            end = text.index("</s>", at)
            turns.append(("assistant", plain(text[at:end])))
            at = end + 4
    return turns


SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def format_chats(records: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Format chats given as JSON records: the id, ``formatted`` and ``learn``, the spans of assistant texts in code points.

    Null roles and texts are empty.  A record that is null, no JSON object or of no
    known layout gives nulls; a chat without turns gives an empty text.
    """

    def run(batch: pa.RecordBatch) -> dict:
        reader = Reader()
        found = [None if turns is None else formatted(turns) for turns in map(reader.turns, batch["__record"].to_pylist())]
        spans = [f and [{"begin": a, "end": b} for a, b in f[1]] for f in found]
        return {id_col: batch[id_col], "formatted": pa.array([f and f[0] for f in found], pa.string()), "learn": pa.array(spans, SPANS)}

    rows = records.select(id_col, F.col(record_col).alias("__record"))
    return map_batches(rows, run, f"`{id_col}` {type_of(records, id_col)}, formatted string, learn array<struct<begin:bigint,end:bigint>>")


def read_chats(chats: DataFrame, id_col: str) -> DataFrame:
    """Read formatted chats back: the id, ``formatted``, ``turns`` (role and text) and ``learned``, the text of each marked span."""

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch["formatted"].to_pylist()
        turns = [None if t is None else [{"role": r, "text": x} for r, x in read_back(t)] for t in texts]
        learned = [None if t is None else [plain(t[s["begin"] : s["end"]]) for s in spans] for t, spans in zip(texts, batch["learn"].to_pylist())]
        return {id_col: batch[id_col], "formatted": batch["formatted"], "turns": pa.array(turns, TURNS), "learned": pa.array(learned, pa.list_(pa.string()))}

    return map_batches(chats.select(id_col, "formatted", "learn"), run, f"`{id_col}` {type_of(chats, id_col)}, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")


def turn_rows_to_records(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Chats stored a row for each turn as one JSON record each, ordered by turn; equal turn numbers by role and text."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    turns = F.struct(F.array_sort(F.collect_list(turn)).alias("turns"))
    return rows.groupBy(id_col).agg(F.to_json(turns, {"ignoreNullFields": "false"}).alias("record"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return lengths and digests of its turns and of the text to learn from."""
    read = read_chats(format_chats(turn_rows_to_records(conversations), "conv_id"), "conv_id")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))
