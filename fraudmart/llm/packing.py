"""Packed token ids for training: rows of one width, filled by best-fit decreasing.

Texts are encoded, cut losslessly where they exceed a row, and packed so that
little of each row is padding. Every row says where its segments end, where
positions start again, and which part of which document each segment is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fraudmart.llm.bpe import PIECES

class RoomTree:
    """A segment tree over amounts of free room; finds the tightest row that still fits."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)  # open rows below each node
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """The room and number of the row with the least room of ``size`` or more, removed."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], width: int) -> list[list[int]]:
    """Rows of segment numbers; each row's sizes add up to ``width`` at most."""
    rows: list[list[int]] = []
    tree = RoomTree(width)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, row = tree.take(sizes[i]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > sizes[i]:
            tree.add(room - sizes[i], row)
    return rows


class _Segment(NamedTuple):
    key: object
    start: int
    ids: np.ndarray


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """One encoder for each worker and rank file; special strings are ordinary text."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


def pack_tokens(docs: DataFrame, ranks_path: str, width: int = 2048, key: str = "doc_id",
                text: str = "text", pool: int = 1 << 21) -> DataFrame:
    """One row for each packed row of ``width`` token ids.

    ``ids`` holds little-endian ids, two bytes each where the vocabulary allows, else four. Every
    document ends with the id after the last rank, which also pads rows. ``cu_seqlens`` has the
    cumulative lengths of the segments from 0, ``position_resets`` the offsets where positions
    start at 0 again, the padding's included. ``keys`` and ``starts`` name each segment's document
    and its first token there, so ``unpack`` restores every document.

    Each task packs about ``pool`` tokens at a time. A null or empty text is its end token alone;
    equal rows are packed once each; a null key stays null.
    """
    schema = T.StructType([
        T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.IntegerType()),
        T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
        T.StructField("position_resets", T.ArrayType(T.IntegerType())),
        T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("starts", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def row(segments: list[_Segment], end: int, kind: str) -> dict:
        sums = np.cumsum([0, *(len(s.ids) for s in segments)])
        ids = np.full(width, end, kind)
        ids[:sums[-1]] = np.concatenate([s.ids for s in segments])
        return {"ids": ids.tobytes(), "n_tokens": int(sums[-1]), "cu_seqlens": sums.tolist(),
                "position_resets": [x for x in sums.tolist() if x < width],
                "keys": [s.key for s in segments], "starts": [s.start for s in segments]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks_path)
        end = encoding.max_token_value + 1
        kind = "<u2" if end < 1 << 16 else "<u4"
        segments: list[_Segment] = []
        held = 0

        def packed() -> pa.RecordBatch:
            rows = best_fit([len(s.ids) for s in segments], width)
            return pa.RecordBatch.from_pylist(
                [row([segments[i] for i in chosen], end, kind) for chosen in rows], arrow)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(content.as_py() or "",
                                                         disallowed_special=()), end).astype(kind)
                segments += [_Segment(name.as_py(), at, ids[at:at + width])
                             for at in range(0, len(ids), width)]
                held += len(ids)
                if held >= pool:
                    yield packed()
                    segments, held = [], 0
        if segments:
            yield packed()

    return docs.select(key, text).mapInArrow(run, schema)


def unpack(packed: DataFrame, ranks_path: str) -> DataFrame:
    """``key``, ``start`` and ``text`` bytes of every segment, for reading packed rows back."""
    schema = T.StructType([T.StructField("key", packed.schema["keys"].dataType.elementType),
                           T.StructField("start", T.LongType()),
                           T.StructField("text", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks_path)
        end = encoding.max_token_value + 1
        kind = "<u2" if end < 1 << 16 else "<u4"
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                ids, sums = np.frombuffer(r["ids"], kind), r["cu_seqlens"]
                for name, start, a, b in zip(r["keys"], r["starts"], sums, sums[1:]):
                    part = ids[a:b][ids[a:b] != end].tolist()
                    out.append({"key": name, "start": start, "text": encoding.decode_bytes(part)})
            yield pa.RecordBatch.from_pylist(out, arrow)

    return packed.mapInArrow(run, schema)
