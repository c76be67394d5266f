"""Formatting conversations for training with any chat template, and finding what to learn.

A template is a function from a list of (role, text) turns to one string, and is treated as
a black box.  Each turn's span is found by rendering the turns up to it and comparing with
the rendering without it: what was added is the turn.  A second rendering, with a marker in
place of the text, shows where the text lies inside the span.  If the longer output does not
start with the shorter one, the template rewrites history, and the turn is flagged.

Conversations are streamed turn by turn through sorted partitions, so memory is bounded by a
few turns, however long a conversation is, for templates declared to render each turn alone.
Other templates may number turns, check their order or look back at any of them, so they are
always given the whole conversation up to the current turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

from kandis.llm.arrow import in_batches, rows

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_MARKER = "\ue000"
_PIECE = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def each_turn_alone(template: Template) -> Template:
    """Declare that a turn's rendering depends on no other turn, nor on its position."""
    template.each_turn_alone = True
    return template


def escape(text: str) -> str:
    """Text without control strings; :func:`unescape` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


@each_turn_alone
def chatml(turns: list[Turn]) -> str:
    """``<|im_start|>role``, the text on the next lines, ``<|im_end|>``; both are escaped."""
    return "".join(
        "<|im_start|>" + escape(role).replace("\n", "\\n") + "\n" + escape(text) + "<|im_end|>\n" for role, text in turns
    )


def turn_span(template: Template, context: list[Turn], turn: Turn) -> dict:
    """What ``turn`` adds to the rendering of ``context``, and where its text lies in it."""
    before, after = template(context) if context else "", template([*context, turn])
    same = after.startswith(before)
    added = after[len(before) if same else len(commonprefix([before, after])):]
    probe = template([*context, (turn[0], _MARKER)])
    head, _, tail = probe[len(before):].rpartition(_MARKER) if same and probe.startswith(before) else ("", "", "")
    found = same and added.startswith(head) and added.endswith(tail) and len(added) >= len(head) + len(tail)
    return {
        "formatted": added, "rewrites_history": not same,
        "text_start": len(head) if found else None, "text_end": len(added) - len(tail) if found else None,
    }


def format_conversations(
    conversations: DataFrame, template: Template = chatml, trained_role: str = "assistant", context: int = 8
) -> DataFrame:
    """One row per turn: the ``formatted`` piece, and its span under the loss mask.

    The pieces of a conversation, joined in the order of ``position``, are the formatted
    conversation.  ``loss_start`` and ``loss_end`` are character positions in the piece, set
    for turns of ``trained_role`` only; they are null if the template rewrites history or
    hides the text, so that nothing wrong is learned.  Turns are ordered by ``turn``, nulls
    first, then by role and text.  Null roles and texts are empty; repeated rows are turns of
    their own.  Rows come out sorted, a conversation's all in one partition.

    Each turn is rendered after all turns before it, which takes time that grows with the
    square of a conversation's length.  Only templates marked :func:`each_turn_alone` are given
    just the first turn and the last few, ``context`` in all.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
        ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("rewrites_history", pa.bool_()),
    ])

    alone = getattr(template, "each_turn_alone", False)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[dict]:
            for conv_id, turns in groupby(rows(batches), itemgetter("conv_id")):
                earlier: list[Turn] = []
                for position, row in enumerate(turns):
                    turn = (row["role"] or "", row["text"] or "")
                    span = turn_span(template, earlier, turn)
                    trained = turn[0] == trained_role
                    yield {
                        "conv_id": conv_id, "position": position, "role": turn[0], "formatted": span["formatted"],
                        "loss_start": span["text_start"] if trained else None,
                        "loss_end": span["text_end"] if trained else None,
                        "rewrites_history": span["rewrites_history"],
                    }
                    earlier.append(turn)
                    if alone and len(earlier) > context:
                        del earlier[1]

        yield from in_batches(schema, pieces())

    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(render, "conv_id long, position long, role string, formatted string, loss_start long, loss_end long, rewrites_history boolean")
    )


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Read :func:`chatml` output back: turn counts, lengths and digests per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, and
    ``loss_sha256`` all text under the loss mask, as they were before escaping.  ``pieces``
    must come straight from :func:`format_conversations`, whose partitions hold whole
    conversations in order.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for conv_id, group in groupby(rows(batches), itemgetter("conv_id")):
                turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for row in group:
                    chars += len(row["formatted"])
                    for role, text in _PIECE.findall(row["formatted"]):
                        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                        n_turns += 1
                    if row["loss_start"] is not None:
                        learned = unescape(row["formatted"][row["loss_start"]:row["loss_end"]])
                        loss.update(learned.encode())
                        loss_chars += len(learned)
                yield {
                    "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
                }

        yield from in_batches(schema, conversations())

    return pieces.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
