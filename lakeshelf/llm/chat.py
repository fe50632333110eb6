"""Chat formatting of conversations whose turns hold typed content parts.

A turn is written as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Its content parts are
flattened in order: text is escaped, and an image, audio or document part becomes a
placeholder, while its reference and the tokens it expands to are recorded. Control strings
inside texts are escaped reversibly, so a formatted turn can always be read back.

Null roles, texts and references count as empty. A part of an unknown kind counts as text.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
#: Pixels a side of an image patch, and tokens for a second of audio and a document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024

PART = (
    "struct<kind:string,text:string,reference:string,width:int,height:int,"
    "seconds:double,pages:int>"
)
ATTACHMENT = "struct<kind:string,reference:string,tokens:bigint>"


def escape(text: str) -> str:
    """Texts hold no ``<|`` afterwards: one more backslash goes between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


class PartVisitor:
    """Flattens the parts of one turn; one method for each kind of part."""

    def __init__(self):
        self.content: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part["kind"] if part["kind"] in ("image", "audio", "document") else "text"
        getattr(self, kind)(part)

    def text(self, part: dict) -> None:
        self.content.append(part["text"] or "")

    def image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH))

    def audio(self, part: dict) -> None:
        """A length that is no finite number counts as none."""
        seconds = part["seconds"] or 0
        self._attach(part, math.ceil(seconds * AUDIO_RATE) if math.isfinite(seconds) else 0)

    def document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * PAGE_TOKENS)

    def _attach(self, part: dict, tokens: int) -> None:
        self.content.append(None)
        self.attachments.append(
            {"kind": part["kind"], "reference": part["reference"] or "", "tokens": max(tokens, 1)}
        )

    def result(self) -> str:
        """Neighbouring texts are escaped together; placeholders name the attachment's place."""
        out, run, number = [], [], 0
        for piece in [*self.content, None]:
            if piece is not None:
                run.append(piece)
                continue
            out.append(escape("".join(run)))
            run = []
            if number < len(self.attachments):
                out.append(f"<|{self.attachments[number]['kind']}_{number}|>")
                number += 1
        return "".join(out)


def text_parts(text: Column) -> Column:
    """A plain text column as the parts of a turn."""
    nothing = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *nothing)).cast(f"array<{PART}>")


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_chars, attachments`` of every row of
    ``turns (conv_id, turn, role, parts)``.

    The loss mask covers the content of assistant turns: ``loss_chars`` characters of
    ``formatted`` from ``loss_start``.
    """

    def write(batches):
        for batch in batches:
            rows = []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                visitor = PartVisitor()
                for part in parts or []:
                    if part:
                        visitor.visit(part)
                head, content = START + _role_line(role or "") + BETWEEN, visitor.result()
                trained = len(content) if role == TRAINED_ROLE else 0
                rows.append((head + content + END, len(head), trained, visitor.attachments))
            columns = [list(c) for c in zip(*rows, strict=True)] or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)]
                + [pa.array(c, t) for c, t in zip(columns, _FORMATTED, strict=True)],
                ["conv_id", "turn", "formatted", "loss_start", "loss_chars", "attachments"],
            )

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(
        write,
        "conv_id long, turn long, formatted string, loss_start long, loss_chars long, "
        f"attachments array<{ATTACHMENT}>",
    )


_FORMATTED = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())])),
)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of a formatted turn."""
    role, _, content = formatted.removeprefix(START).removesuffix(END).partition(BETWEEN)
    return _role_of(role), unescape(content)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all turns and read the conversations back: ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars``.

    Turns follow each other by turn number, equal numbers by their formatted text. The turns
    of a conversation stream through one task in order, as a digest needs them, and are never
    held together.
    """

    def digest(batches):
        state = None
        for batch in batches:
            done = []
            for conv, text, start, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or state[0] != conv:
                    done += [state] if state else []
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                loss = unescape(text[start : start + chars])
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode())
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(text)
            yield _digest_rows(done)
        yield _digest_rows([state] if state else [])

    ordered = (
        format_turns(turns)
        .select("conv_id", "turn", "formatted", "loss_start", "loss_chars")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_chars")
    )
    return ordered.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _digest_rows(states: list[list]) -> pa.RecordBatch:
    rows = [(c, n, a.hexdigest(), chars, b.hexdigest(), total) for c, n, a, chars, b, total in states]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names
    )
