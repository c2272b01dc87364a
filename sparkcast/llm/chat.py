"""Format conversations for training by a template that is only known by what it renders.

A template is any function from turns to text. Each turn's part of the text is found by
rendering the conversation with and without it; where the earlier text changes too, the
template rewrites history and the turn is not trained on. What an assistant says is found
by rendering the turn once more with a mark in place of its text.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcast.session import ship_package

Turn = tuple[str, str]
#: A private-use character: stands for a text while its place is looked for.
MARK = "\ue000"
#: The template's control strings, also with backslashes after their first character.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"\[INST\] (.*?)\n(.*?) \[/INST\]|<s>(.*?)</s>", re.S)
PIECES = "conv_id long, place long, piece string, loss_from long, loss_to long, rewritten long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """Put a backslash into every control string, also into those that have some already."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def write_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def instruction_template(turns: list[Turn]) -> str:
    """Assistants speak between ``<s>`` and ``</s>``, others, by role, between ``[INST]`` and ``[/INST]``."""
    return "".join(f"<s>{escape(text)}</s>" if role == "assistant" else f"[INST] {write_role(role)}\n{escape(text)} [/INST]"
                   for role, text in turns)


#: How many earlier turns are rendered with a turn. Here none changes what follows; comparing with one confirms it.
instruction_template.looks_back = 1


def read_turns(piece: str) -> list[Turn]:
    """The turns of a text that ``instruction_template`` made."""
    return [("assistant", unescape(m[3])) if m[3] is not None else (read_role(m[1]), unescape(m[2]))
            for m in TURN.finditer(piece)]


def locate(before: list[Turn], turn: Turn, template: Callable[[list[Turn]], str]) -> tuple[str, int, int, int]:
    """A turn's text as rendered, where in it an assistant's words lie, and how much earlier text it changed."""
    old, new = template(before) if before else "", template([*before, turn])
    same = len(old) if new.startswith(old) else len(os.path.commonprefix([old, new]))
    piece = new[same:]
    if turn[0] != "assistant" or same < len(old):
        return piece, 0, 0, len(old) - same
    marked = template([*before, (turn[0], MARK)])[same:]
    begin = marked.index(MARK)
    return piece, begin, len(piece) - (len(marked) - begin - 1), 0


def by_turn(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(b.column(c).to_pylist() for c in columns))


def format_turns(turns: DataFrame, template: Callable[[list[Turn]], str] = instruction_template,
                 context: int | None = None) -> DataFrame:
    """Rendered turns, in order: ``conv_id, place, piece, loss_from, loss_to, rewritten``.

    ``turns`` needs ``conv_id, turn, role, text``. A conversation's text is its pieces one after
    another; characters from ``loss_from`` up to ``loss_to`` of a piece are trained on. A turn is
    rendered after all turns before it. Only a template that says in ``looks_back`` how many of them
    it depends on gets no more than these (or ``context``, if given), so that a conversation of any
    length passes through a task without being held there. Null roles and texts are empty; null
    turns come last; rows with the same turn are ordered by role and text.
    """
    ship_package(turns.sparkSession)
    back = getattr(template, "looks_back", None) if context is None else context

    def run(batches):
        now, before, place, rows = None, [], 0, []
        for conv, role, text in by_turn(batches, "conv_id", "role", "text"):
            if conv != now or place == 0:
                now, before, place = conv, [], 0
            rows.append((conv, place, *locate(before, (role, text), template)))
            before.append((role, text))
            if back is not None:
                del before[:max(len(before) - back, 0)]
            place += 1
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = [c.split()[0] for c in PIECES.split(", ")]
    t = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    return (t.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
            .mapInArrow(run, PIECES))


def summarize(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, texts under the loss mask, and their SHA-256."""
    ship_package(pieces.sparkSession)

    def run(batches):
        now, said, kept, n, loss, size, rows = None, None, None, 0, 0, 0, []
        for conv, piece, begin, end in by_turn(batches, "conv_id", "piece", "loss_from", "loss_to"):
            if said is None or conv != now:
                if said is not None:
                    rows.append((now, n, said.hexdigest(), loss, kept.hexdigest(), size))
                now, said, kept, n, loss, size = conv, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for role, text in read_turns(piece):
                said.update(f"{role}\n{text}\n".encode())
                n += 1
            trained = unescape(piece[begin:end])
            kept.update(trained.encode())
            loss, size = loss + len(trained), size + len(piece)
        if said is not None:
            rows.append((now, n, said.hexdigest(), loss, kept.hexdigest(), size))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in DIGESTS.split(", ")])

    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, DIGESTS)
