"""Chat conversations as training text with a loss mask aligned to token offsets.

A conversation is rendered once (``<|turn|>role<|text|>text<|end|>`` for each turn) and
encoded once with character offsets. The tokens that count for the loss are those that a
binary search finds between the ends of each assistant text. The three control strings are
special tokens, so no token reaches across the edge of a text; a control string inside a
text is escaped by a backslash (``<\\|``) and restored on reading.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
PART_CHARS = 1_000_000       # a longer conversation is formatted in parts of whole turns

FORMAT_SCHEMA = ("conv_id {id}, part long, n_turns long, text string, token_ids array<int>, "
                 "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>")


def escaped(text: str) -> str:
    """``text`` in which nothing reads as a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@lru_cache(2)
def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, with the control strings and untrimmed offsets."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted turns (role, text) and the spans of the assistant texts in them."""
    pieces: list[str] = []
    spans, length = [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == "assistant":
            spans.append((length + len(head), length + len(head) + len(body)))
        pieces += head, body, END
        length += len(head) + len(body) + len(END)
    return "".join(pieces), spans


def mask_of(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in the sorted spans; both token edges are in ascending order."""
    edges = np.asarray(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(ends, edges[:, 0], "right")
    last = np.maximum(np.searchsorted(starts, edges[:, 1], "left"), first)
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last, -1)
    return np.cumsum(steps[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Formatted text, tokens and loss mask of every conversation (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role and text; null roles and texts are
    empty; repeated rows are turns of their own; other columns are ignored. A conversation
    is one row, or several (part 0, 1, ...) beyond a million characters, so memory stays
    bounded however many turns share a conv_id. The rows of a conversation follow each other
    in one partition. ``tokenizer_file`` defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    def row(conv_id, part: int, waiting: list[tuple[str, str]]) -> tuple:
        text, spans = render(waiting)
        encoded = tokenizer_of(definition).encode(text, add_special_tokens=False)
        offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
        return (conv_id, part, len(waiting), text, encoded.ids, offsets[:, 0], offsets[:, 1],
                mask_of(offsets[:, 0], offsets[:, 1], spans))

    def format_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in FORMAT_SCHEMA.split(", ")]
        current, part, size = None, 0, 0
        waiting: list[tuple[str, str]] = []
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"],
                                           strict=True):
                conv_id = None if pd.isna(conv_id) else conv_id
                if waiting and (conv_id != current or size > PART_CHARS):
                    rows.append(row(current, part, waiting))
                    part, size, waiting = part + 1 if conv_id == current else 0, 0, []
                current = conv_id
                waiting.append((role, text))
                size += len(role) + len(text)
            if rows:
                yield pd.DataFrame(rows, columns=names)
        if waiting:
            yield pd.DataFrame([row(current, part, waiting)], columns=names)

    ordered = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in (
        "role", "text"))).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(format_all, FORMAT_SCHEMA.format(id=kind))


def _said_under_mask(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The unescaped text of the tokens under the loss mask."""
    starts, ends = np.asarray(starts)[mask], np.asarray(ends)[mask]
    if not len(starts):
        return ""
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return "".join(unescaped(text[a:b]) for a, b in zip(
        starts[np.append(0, apart + 1)], ends[np.append(apart, -1)], strict=True))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the output of :func:`format_conversations`.

    turns_sha256 covers the role and text of every turn, loss_chars and loss_sha256 the text
    under the loss mask, formatted_chars the rendered text. The parts may come in any order and
    partition, as from a saved table.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, part, text, starts, ends, mask in batch.itertuples(index=False):
                turns = FORMATTED.findall(text)
                rows.append((None if pd.isna(conv_id) else conv_id, part, len(turns), "".join(
                    f"{unescaped(role)}\n{unescaped(said)}\n" for role, said in turns),
                    _said_under_mask(text, starts, ends, np.asarray(mask, bool)), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "part", "n_turns", "turns", "loss", "chars"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current = None
        row = lambda: (current[0], current[1], current[2].hexdigest(), current[3],
                       current[4].hexdigest(), current[5])
        for batch in batches:
            rows = []
            for conv_id, part, n_turns, turns, loss, chars in batch.itertuples(index=False):
                if part == 0:
                    rows += [row()] if current else []
                    current = [None if pd.isna(conv_id) else conv_id, 0, hashlib.sha256(), 0,
                               hashlib.sha256(), 0]
                current[1] += n_turns
                current[2].update(turns.encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += chars
            yield pd.DataFrame(rows, columns=names)
        if current:
            yield pd.DataFrame([row()], columns=names)

    parts = formatted.select("conv_id", "part", "text", "token_starts", "token_ends", "loss_mask"
                             ).mapInPandas(read, f"conv_id {kind}, part long, n_turns long, "
                                           "turns string, loss string, chars long")
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long")
