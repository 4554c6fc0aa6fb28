"""Packing tokenised examples into training sequences by vector bin packing.

Every example asks for a vector of resources: tokens, one segment, and the tokens
that carry loss. A sequence has a limit on each. Sequences are filled one after
another with the waiting piece whose demand has the largest dot product with what
the sequence still has room for, so a piece that uses the plentiful resource goes
first. When no whole piece fits, the largest one is cut to fill the rest.

Packing is local to a partition and holds a bounded pool of waiting pieces, so a
job needs no shuffle and no task ever sees more than its own split.

Defined results: a null or empty text is the end token alone; repeated rows are
packed once per row; an empty table gives an empty result; columns other than the
id, the text and the prompt length are ignored.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that the vocabulary reads as one token of their own.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Pieces that wait in a task before sequences are filled from them.
POOL_PIECES = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of example ``row``; the first ``prompt`` tokens carry no loss."""

    row: object
    start: int
    ids: np.ndarray
    prompt: int
    total: int

    def loss(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.prompt))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.row, self.start, self.ids[:at], self.prompt, self.total),
            Piece(self.row, self.start + at, self.ids[at:], self.prompt, self.total),
        )


class Packer:
    """Fills sequences from a pool of pieces. Every sequence's length is ``limits.tokens`` or a power of two."""

    def __init__(self, limits: Limits, pool: int = POOL_PIECES):
        self.limits = limits
        self.pool = pool
        self.waiting: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece; yields the sequences that are complete."""
        full = min(self.limits.tokens, self.limits.loss_tokens)
        while full == self.limits.tokens and len(piece.ids) >= full:
            head, piece = piece.cut(full)
            yield [head]
        if len(piece.ids):
            self.waiting.append(piece)
        if len(self.waiting) >= self.pool:
            yield from self.fill(self.pool // 2)

    def fill(self, leave: int = 0) -> Iterator[list[Piece]]:
        """Yield sequences until at most ``leave`` pieces wait, or too few tokens for a full one."""
        while len(self.waiting) > leave:
            tokens = sum(len(p.ids) for p in self.waiting)
            if tokens >= self.limits.tokens:
                yield from self._sequences(leave)
            elif leave:
                return
            else:
                yield self._sequence(*self._demands(), 1 << (tokens.bit_length() - 1))

    def _demands(self) -> tuple[list[Piece], np.ndarray, np.ndarray]:
        pieces, self.waiting = self.waiting, []
        demand = np.array([(len(p.ids), 1, p.loss()) for p in pieces], dtype=np.int64)
        return pieces, demand, np.ones(len(pieces), dtype=bool)

    def _sequences(self, leave: int) -> Iterator[list[Piece]]:
        pieces, demand, free = self._demands()
        while free.sum() > leave and demand[free, 0].sum() >= self.limits.tokens:
            yield self._place(pieces, demand, free, self.limits.tokens)
        self.waiting += [p for p, left in zip(pieces, free) if left]

    def _sequence(self, pieces: list[Piece], demand: np.ndarray, free: np.ndarray, capacity: int) -> list[Piece]:
        out = self._place(pieces, demand, free, capacity)
        self.waiting += [p for p, left in zip(pieces, free) if left]
        return out

    def _place(self, pieces: list[Piece], demand: np.ndarray, free: np.ndarray, capacity: int) -> list[Piece]:
        limit = np.array([capacity, self.limits.segments, self.limits.loss_tokens], dtype=np.int64)
        room, chosen = limit.copy(), []
        while room[0] and room[1]:
            fits = free & (demand <= room).all(axis=1)
            if fits.any():
                score = demand @ (room / limit.astype(float) ** 2)
                at = int(np.where(fits, score, -1.0).argmax())
                chosen.append(pieces[at])
                free[at] = False
                room -= demand[at]
                continue
            at = int(np.where(free, demand[:, 0], -1).argmax())
            if not free[at]:
                break
            piece = pieces[at]
            take = min(int(room[0]), int(room[2]) + max(0, piece.prompt - piece.start))
            if not take:
                break
            head, pieces[at] = piece.cut(take)
            chosen.append(head)
            room -= (take, 1, head.loss())
            demand[at] = (len(pieces[at].ids), 1, pieces[at].loss())
        return self._whole_length(chosen, capacity)

    def _whole_length(self, chosen: list[Piece], capacity: int) -> list[Piece]:
        """Cut a sequence that a limit closed early to a power of two, which needs no padding."""
        length = sum(len(p.ids) for p in chosen)
        if length == capacity:
            return chosen
        excess = length - (1 << (length.bit_length() - 1))
        while excess:
            last = chosen.pop()
            keep = max(0, len(last.ids) - excess)
            head, tail = last.cut(keep)
            excess -= len(tail.ids)
            self.waiting.append(tail)
            if keep:
                chosen.append(head)
        return chosen


def load_encoder(ranks_path: str):
    """The byte-level BPE encoder of a rank file (one base64 token and its id a line)."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def pack_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
    end_id: int = 1,
) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack all tokens into sequences.

    One row per piece: the id, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``loss_tokens``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token lies
    in exactly one piece. ``prompt_col`` counts the leading tokens that carry no loss.
    ``ranks_path`` must be readable on the executors and defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    fields = [
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("loss_tokens", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(load_encoder(path).encode, allowed_special="all")
        packer = Packer(limits)
        number = TaskContext.get().partitionId() << 40

        def rows(sequences: list[list[Piece]], id_type: pa.DataType) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in fields]
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    values = (p.row, p.start, len(p.ids), p.ids.tobytes(), p.loss(), p.total, number, offset)
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(p.ids)
                number += 1
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.name for f in fields])

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            done: list[list[Piece]] = []
            held = 0
            for row, text, prompt in zip(*(batch.column(i) for i in range(3))):
                ids = np.frombuffer(array("I", [*encode(text.as_py() or ""), end_id]), dtype="<u4")
                for sequence in packer.add(Piece(row.as_py(), 0, ids, prompt.as_py() or 0, len(ids))):
                    done.append(sequence)
                    held += limits.tokens
                if held > 1 << 21:
                    yield rows(done, id_type)
                    done, held = [], 0
            if done:
                yield rows(done, id_type)
        if id_type is not None:
            yield rows(list(packer.fill()), id_type)

    prompt = F.col(prompt_col).cast("long") if prompt_col else F.lit(0).cast("long")
    rows_in = docs.select(F.col(id_col), F.col(text_col).alias("text"), prompt.alias("prompt"))
    return rows_in.mapInArrow(pack, T.StructType(fields))
