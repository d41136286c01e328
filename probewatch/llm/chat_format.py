"""Conversations as training text that reads back exactly.

A template marks who speaks. A text may itself hold such marks; it is only changed
where that matters: what was written is parsed again, and the turns that come back
otherwise are escaped, until all turns are the same as before. The grammar is
deterministic: the next mark alone decides how reading goes on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What stands before and after each turn. Other roles are written out by name.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
NAMED, SAYS, NAMED_END = "[ROLE]", "[SAYS]", "[/ROLE]"
SPEAKERS = {start: role for role, (start, _) in MARKS.items() if start}
LEARNED_ROLE = "assistant"
CONTROL = "|".join(re.escape(m) for m in [*sum(MARKS.values(), ()), NAMED, SAYS, NAMED_END] if m)
MARK = re.compile(rf"(?<!\\)(?:{CONTROL})")
MARK_IN_TEXT = re.compile(rf"\\*(?:{CONTROL})")
ESCAPED = re.compile(rf"\\(\\*(?:{CONTROL}))")

# Turn numbers of one row of output, and its characters, unless a single turn has more.
STRETCH = 1024
PIECE_CHARS = 1 << 20
FORMAT_SCHEMA = ("conv_id long, stretch long, piece long, formatted string, "
                 "loss_mask array<struct<start: int, end: int>>")
READ_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")

Turn = tuple[str, str]


def escape(text: str) -> str:
    """One more backslash before every mark in ``text``."""
    return MARK_IN_TEXT.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turn: Turn, escaped: bool = False) -> str:
    """One turn between its marks, each set off by a blank."""
    role, text = map(escape, turn) if escaped else turn
    if turn[0] in MARKS:
        start, end = MARKS[turn[0]]
        return f"{start} {text} {end}"
    return f"{NAMED} {role} {SAYS} {text} {NAMED_END}"


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]]:
    """The turns in ``formatted``, and where the text of each stands. Stops where it finds no turn."""
    marks = [(m.start(), m.end(), m[0]) for m in MARK.finditer(formatted)] + [(-1, -1, "")] * 3
    turns, spans, at, i = [], [], 0, 0
    while at < len(formatted):
        begin, end, mark = marks[i]
        if begin != at:  # no mark here: the assistant speaks
            role, text_at, closing = LEARNED_ROLE, at, MARKS[LEARNED_ROLE][1]
        elif mark in SPEAKERS:
            role, text_at, i = SPEAKERS[mark], end, i + 1
            closing = MARKS[role][1]
        elif mark == NAMED and marks[i + 1][2] == SAYS:
            role = unescape(formatted[end + 1:marks[i + 1][0] - 1])
            text_at, closing, i = marks[i + 1][1], NAMED_END, i + 2
        else:
            break
        begin, end, mark = marks[i]
        if mark != closing:
            break
        spans.append((text_at + 1, begin - 1))
        turns.append((role, unescape(formatted[text_at + 1:begin - 1])))
        at, i = end, i + 1
    return turns, spans


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted turns, which parse to ``turns``, and the spans that a model learns to write."""
    parts = [render(turn) for turn in turns]
    formatted = "".join(parts)
    found, spans = parse(formatted)
    conflicts = range(len(turns))
    while found != turns:
        conflicts = [i for i in conflicts if parse(parts[i])[0] != [turns[i]]]
        for i in conflicts:
            turn = render(turns[i], escaped=True)
            if turn == parts[i]:
                raise ValueError("a turn cannot be told from the marks around it")
            parts[i] = turn
        formatted = "".join(parts)
        found, spans = parse(formatted)
    return formatted, [span for (role, _), span in zip(turns, spans) if role == LEARNED_ROLE]


def format_chats(turns: DataFrame) -> DataFrame:
    """All conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as training text.

    A conversation has one row, or several for very long ones, in order of
    ``stretch`` and ``piece``; ``loss_mask`` has the spans of ``formatted`` (in code
    points) with assistant text. Turns go by number, nulls first, then by role and
    text. Null roles and texts are formatted as empty. Repeated rows are turns of
    their own. Rows without a ``conv_id`` are left out.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, piece, held, chars = None, 0, [], 0

        def formatted() -> tuple:
            text, spans = format_turns(held)
            return (*key, piece, text, [{"start": a, "end": b} for a, b in spans])

        for batch in batches:
            done = []
            for conv_id, stretch, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (key != (conv_id, stretch) or chars + len(text) > PIECE_CHARS):
                    done.append(formatted())
                    piece, held, chars = piece + 1, [], 0
                if key != (conv_id, stretch):
                    key, piece = (conv_id, stretch), 0
                held.append((role, text))
                chars += len(text)
            yield _table(done, FORMAT_SCHEMA)
        if held:
            yield _table([formatted()], FORMAT_SCHEMA)

    empty = {c: F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")}
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    return (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long"), "turn", stretch.alias("stretch"),
                    *[text.alias(c) for c, text in empty.items()])
            .repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
            .drop("turn").mapInArrow(write, FORMAT_SCHEMA))


def read_chats(formatted: DataFrame) -> DataFrame:
    """What the rows of ``format_chats`` say, read by the grammar: one row per conversation.

    ``turns_sha256`` digests role, newline, text and newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n_turns, n_loss, n_chars, said, learned = None, 0, 0, 0, None, None

        def summary() -> tuple:
            return key, n_turns, said.hexdigest(), n_loss, learned.hexdigest(), n_chars

        for batch in batches:
            done = []
            for conv_id, text, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_mask"))):
                if conv_id != key:
                    if key is not None:
                        done.append(summary())
                    key, n_turns, n_loss, n_chars, said, learned = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                turns, _ = parse(text)
                said.update("".join(f"{role}\n{words}\n" for role, words in turns).encode())
                loss = "".join(unescape(text[span["start"]:span["end"]]) for span in mask)
                learned.update(loss.encode())
                n_turns, n_loss, n_chars = n_turns + len(turns), n_loss + len(loss), n_chars + len(text)
            yield _table(done, READ_SCHEMA)
        if key is not None:
            yield _table([summary()], READ_SCHEMA)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "piece")
            .mapInArrow(read, READ_SCHEMA))


TYPES = {"long": pa.int64(), "string": pa.string(),
         "array<struct<start: int, end: int>>": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))}


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split(" ", 1) for column in re.split(", (?!end)", schema)))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(list(c), TYPES[kind]) for c, kind in zip(columns, kinds)], names=list(names))
