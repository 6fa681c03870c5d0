"""Chat formatting with a template seen as a black box, and loss masks from successive renderings."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

CONTROL = re.compile(r"\\|</?s>|\[/?INST\]|\[/?ROLE\]")
TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|<s> (?P<assistant>.*?) </s>|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<text>.*?) </s>", re.DOTALL)


def escape(text: str) -> str:
    """Breaks up control strings by a backslash after their first character; a backslash is doubled."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\\\|\\", lambda m: m[0][1:], text)


def instruct_template(turns: list[Turn]) -> str:
    """Users stand in [INST], assistants in <s>, all others after their role; texts are escaped."""
    marks = {"user": "[INST] {} [/INST]", "assistant": "<s> {} </s>"}
    return "".join(marks[role].format(escape(text)) if role in marks else f"[ROLE]{escape(role)}[/ROLE] {escape(text)} </s>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a string that ``instruct_template`` made."""
    return [(unescape(m["role"]), unescape(m["text"])) if m["role"] is not None else (kind := m.lastgroup, unescape(m[kind])) for m in TURN.finditer(formatted)]


def locate_turns(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]], int]:
    """Renders ``turns``; returns the string, each turn's ``(start, text_start, text_end, end)`` and the first turn that
    rewrote what stood before it (-1: none). After a rewrite, no spans are given: they would point at other text.

    Every prefix of the conversation is rendered and compared with the one before; what was added is the turn. Two
    renderings of the turn with other texts show which part of it is the template's own. So the work grows with the square
    of the number of turns: a template may rewrite history at any of them, and only its output tells.
    """
    before, spans = "", []
    for k, (role, text) in enumerate(turns):
        now, a, b = (template([*turns[:k], (role, t)]) for t in (text, "a", "b"))
        if not all(x.startswith(before) for x in (now, a, b)):
            return template(turns), [], k
        at = len(before)
        head = next((i for i in range(at, len(a)) if a[i] != b[i]), len(a))
        spans.append((at, head, len(now) - (len(a) - head - 1), len(now)))
        before = now
    return before, spans, -1


SPANS = "array<struct<start: int, text_start: int, text_end: int, end: int>>"


def format_conversations(turns: DataFrame, template: Template = instruct_template) -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, turns, loss, rewritten_at)``.

    ``turns`` has where each turn and its text stand in ``formatted``, ``loss`` the ``(start, end)`` of every assistant's
    text. ``rewritten_at`` is the first turn at which the template changed its earlier output, else null; such a
    conversation has no spans.

    Rows of a conversation are ordered by turn, then role, then text, nulls first; null texts and roles are empty, and
    repeated rows are turns of their own. An empty table gives no rows; other columns are ignored. A conversation is one
    string, so it has to fit into a task's memory.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, said in zip(batch["conv_id"], batch["said"], strict=True):
                own = [(t["role"], t["text"]) for t in said]
                formatted, spans, broken = locate_turns(template, own)
                loss = [(a, b) for (role, _), (_, a, b, _) in zip(own, spans, strict=False) if role == "assistant"]
                rows.append((conv_id, formatted, spans, loss, broken if broken >= 0 else None))
            out = pd.DataFrame(rows, columns=["conv_id", "formatted", "turns", "loss", "rewritten_at"])
            yield out.astype({"rewritten_at": "Int32"})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(render, f"conv_id {kind}, formatted string, turns {SPANS}, loss array<struct<start: int, end: int>>, rewritten_at int")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from formatted conversations."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"], strict=True):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                said = "".join(f"{role}\n{x}\n" for role, x in turns)
                rows.append((conv_id, len(turns), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss").mapInPandas(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
