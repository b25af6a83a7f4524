"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie.

Every piece of the vocabulary has a log score; a text is cut into the pieces with the
highest sum. The pieces sit in a double-array trie (state ``s`` goes by byte ``b`` to
``base[s] + b`` if that cell's ``check`` is ``s``), which NumPy walks from all positions of
many words at once. Characters without a piece become one piece for each of their bytes.
A space is part of the piece after it, and one is put before the text; decoding restores the
exact text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

MARKER = "▁"            # stands for a space in the vocabulary file
SLICE_BYTES = 100_000        # text encoded at once
REMEMBERED = 60_000          # chunks whose pieces an encoder keeps
UNKNOWN_PENALTY = 10.0       # below the lowest score, for a character without a piece


class DoubleArrayTrie:
    """Byte strings to ids, as the arrays base, check and value (-1: no string ends here)."""

    def __init__(self, ids: dict[bytes, int]) -> None:
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for key, number in ids.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        size = 2 * len(children) + 1024
        taken = bytearray(size)
        taken[0] = 1
        self.base, self.check, self.value = (np.full(size, -1, np.int32) for _ in range(3))
        self.value[0] = ends[0]
        waiting = [(0, 0)]
        for node, cell in waiting:
            if not children[node]:
                continue
            least = min(children[node])
            free = taken.find(0, least)
            while any(taken[free - least + b] for b in children[node]):
                free = taken.find(0, free + 1)
            self.base[cell] = free - least
            for byte, child in children[node].items():
                to = free - least + byte
                taken[to], self.check[to], self.value[to] = 1, cell, ends[child]
                waiting.append((child, to))


@dataclass
class Vocabulary:
    """What encoding and decoding need of a SentencePiece model, a few megabytes in all."""

    trie: DoubleArrayTrie
    scores: np.ndarray           # log score of each id
    byte_ids: np.ndarray         # id of each byte value
    raw: list[bytes]             # the text of each id, a space for the marker
    unknown: float               # score of a character that has no piece
    chunks: re.Pattern           # stretches that no piece reaches across


def log_scores(scores: np.ndarray) -> np.ndarray:
    """``scores`` as log probabilities.

    A vocabulary made by merging pairs carries merge ranks (0, -1, -2, ...) instead; their
    probabilities are taken to fall as Zipf's law says, one over the rank.
    """
    ranks = -scores
    if not np.array_equal(np.sort(ranks), np.arange(len(ranks))):
        return scores
    logs = -np.log(ranks + 2.0)
    return logs - np.log(np.exp(logs).sum())


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte fallback."""
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    raw = [p.replace(MARKER, " ").encode() for p in pieces]
    byte_ids = np.full(256, -1, np.int32)
    plain = []
    for i, piece in enumerate(pieces):
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            raw[i] = bytes([int(piece[3:5], 16)])
        elif model.is_control(i) or model.is_unknown(i):
            raw[i] = b""
        elif not model.is_unused(i):
            plain.append(i)
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no byte fallback")
    scores = np.zeros(size)
    scores[plain] = log_scores(np.array([model.get_score(i) for i in plain]))
    across = any(re.search(rb"[^ ] |\n", raw[i]) for i in plain)
    return Vocabulary(DoubleArrayTrie({raw[i]: i for i in plain}), scores, byte_ids, raw,
                      scores[plain].min() - UNKNOWN_PENALTY,
                      re.compile(rb"(?s).+" if across else rb"\n| *[^ \n]+| +"))


def best_pieces(vocabulary: Vocabulary, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``chunks`` one after another, and the number of ids of each.

    Viterbi over byte positions: pieces are tried from every position at once, then the best
    sums move forward position by position, for all chunks together.
    """
    trie, sizes = vocabulary.trie, np.fromiter(map(len, chunks), np.int64, len(chunks))
    text = np.frombuffer(b"".join(chunks), np.uint8).astype(np.int32)
    n, starts = len(text), np.cumsum(sizes) - sizes
    chunk_of = np.repeat(np.arange(len(chunks), dtype=np.int32), sizes)
    within = (np.arange(n) - starts[chunk_of]).astype(np.int32)
    left = sizes[chunk_of] - within

    first = np.flatnonzero((text & 0xC0) != 0x80).astype(np.int32)  # where characters start
    char_size = np.select([text[first] < 0x80, text[first] < 0xE0, text[first] < 0xF0],
                          [1, 2, 3], 4)
    alone = np.zeros(n, bool)                                     # has a piece of one character
    one_char = np.zeros(n, np.int64)
    one_char[first] = char_size
    found: list[tuple[np.ndarray, int, np.ndarray]] = []
    at, state, depth = first, np.zeros(len(first), np.int32), 0
    while len(at):
        to = trie.base[state] + text[at + depth]
        ok = (trie.base[state] >= 0) & (to < len(trie.check))
        ok &= trie.check[np.where(ok, to, 0)] == state
        at, state, depth = at[ok], to[ok], depth + 1
        ids = trie.value[state]
        ends = ids >= 0
        found.append((at[ends], depth, ids[ends]))
        alone[at[ends][one_char[at[ends]] == depth]] = True
        more = left[at] > depth
        at, state = at[more], state[more]
    bare = first[~alone[first]]
    found += [(bare[one_char[bare] == size], size, np.full((one_char[bare] == size).sum(), -1))
              for size in (1, 2, 3, 4)]

    start = np.concatenate([a for a, _, _ in found])
    size = np.concatenate([np.full(len(a), d) for a, d, _ in found])
    ids = np.concatenate([i for _, _, i in found])
    key = within[start] * (depth + 5) + size
    order = np.argsort(key, kind="stable")
    start, size, ids, key = start[order], size[order], ids[order], key[order]
    gain = np.where(ids < 0, vocabulary.unknown, vocabulary.scores[ids])
    node = start + chunk_of[start]                                # one more node ends each chunk
    best = np.full(n + len(chunks), -np.inf)
    best[starts + np.arange(len(chunks))] = 0.0
    back = np.zeros(n + len(chunks), np.int64)
    cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else []
    for a, b in zip(cuts, [*cuts[1:], len(key)], strict=True):    # one start and size: no clashes
        to = node[a:b] + size[a]
        total = best[node[a:b]] + gain[a:b]
        better = total > best[to]
        best[to[better]] = total[better]
        back[to[better]] = np.arange(a, b)[better]

    chosen = np.full(n, -1, np.int64)
    behind = np.flatnonzero(sizes > 0)
    here = starts[behind] + sizes[behind] + behind
    while len(here):
        edge = back[here]
        plain = ids[edge] >= 0
        chosen[start[edge[plain]]] = ids[edge[plain]]
        for k in range(4):                                        # the bytes of a bare character
            part = edge[~plain & (size[edge] > k)]
            chosen[start[part] + k] = vocabulary.byte_ids[text[start[part] + k]]
        here = node[edge]
        here = here[within[start[edge]] > 0]
    picked = chosen >= 0
    return chosen[picked].astype(np.int32), np.bincount(chunk_of[picked], minlength=len(chunks))


class Encoder:
    """Encodes texts and remembers the pieces of up to REMEMBERED chunks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts one after another, and where those of each text end."""
        number, known = self.number, len(self.number)
        found = [self.vocabulary.chunks.findall(b" " + t.encode("utf-8", "surrogatepass"))
                 if t else [] for t in texts]
        codes = np.array([number.setdefault(c, len(number)) for chunks in found for c in chunks],
                         np.int64)
        if not len(codes):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        if len(number) > known:
            ids, counts = best_pieces(self.vocabulary, list(islice(number, known, None)))
            self.ids = np.concatenate((self.ids, ids))
            self.counts = np.concatenate((self.counts, counts))
        offsets, sizes = (np.cumsum(self.counts) - self.counts)[codes], self.counts[codes]
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(offsets - (ends - sizes), sizes) + np.arange(ends[-1])]
        last = np.append(0, ends)[np.cumsum([len(chunks) for chunks in found])]
        if len(number) > REMEMBERED:
            self.forget()
        return flat, last


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of piece ids, without the space that encoding puts before it."""
    return b"".join([vocabulary.raw[i] for i in ids]).removeprefix(b" ").decode(
        "utf-8", "replace")


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about SLICE_BYTES of text, to bound the memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            yield batch.slice(a, b - a)


def _with_column(docs: DataFrame, name: str, kind: T.DataType,
                 column_of: Callable) -> DataFrame:
    """``docs`` with the column ``name`` that ``column_of`` makes from slices of rows."""
    docs = docs.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = column_of()
        for part in _slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, make(part)],
                                             [*part.schema.names, name])
        # The next task in this process starts with what is left in use.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(add, T.StructType(
        [*docs.schema.fields, T.StructField(name, kind)]))


def _shared_vocabulary(docs: DataFrame, model_file: str | None) -> Broadcast:
    """The vocabulary for all executors, which need not have the file."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.sparkSession.sparkContext.broadcast(load_vocabulary(path))


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``: the pieces of the whole text (null or empty: none).

    All rows and columns are kept (an earlier piece_ids column is replaced). ``model_file``
    defaults to piece_bpe_32k.model in $TOKENIZER_DIR; executors get it with the job.
    """
    vocabulary = _shared_vocabulary(docs, model_file)

    def encoder() -> Callable:
        encoder = Encoder(vocabulary.value)

        def make(part: pa.RecordBatch) -> pa.Array:
            ids, ends = encoder.encode(part["text"].to_pylist())
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
        return make

    return _with_column(docs, "piece_ids", T.ArrayType(T.IntegerType()), encoder)


def decode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` (text, piece_ids) with ``decoded``: the text of its pieces (null: empty)."""
    vocabulary = _shared_vocabulary(docs, model_file)
    return _with_column(docs, "decoded", T.StringType(), lambda: lambda part: pa.array(
        [decode(vocabulary.value, ids.values.to_numpy() if ids.is_valid else ())
         for ids in part["piece_ids"]], pa.string()))
