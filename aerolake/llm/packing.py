"""Packing of tokenized documents into sequences of fixed capacity.

Documents are tokenized once, cut into pieces where they are longer than a
sequence, and packed by the sum-of-squares rule: with ``N(g)`` the number of open
sequences that have room for exactly ``g`` more tokens, a piece goes where the sum of all
``N(g)**2`` becomes smallest. That keeps the gaps of open sequences varied, so later pieces
find gaps they fill exactly. Longer pieces go first.

Pieces are dealt at random into groups of bounded size, each packed in one task.
A group ends with few sequences that are not full, so groups cost next to no space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.memory import releasing
from aerolake.llm.tokens import TokenEncoder
from aerolake.session import stored

#: Pieces packed together in one task, about.
GROUP = 50_000

#: Stands for no open sequence of a gap.
NONE = -(1 << 40)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids)``: every document's token ids, cut to ``capacity``.

    A document is its text's ids and then ``end_id``; NULL texts are empty. Only
    longer documents are cut: their first piece takes what does not fill whole pieces.
    ``ids`` holds the piece's ids as little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_json)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            names = ["id", "piece", "start", "length", "ids"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    slim = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return slim.mapInArrow(releasing(run), "id long, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, in the given order, its sequence (from 0) and its place there."""
    count = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by gap
    taken = np.full(capacity + 1, NONE)  # the same, far below zero where there are none
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        # What the sum of squares gains when a gap of ``left + size`` becomes one of ``left``.
        change = 2 * (count[: capacity + 1 - size] - taken[size:]) + 2
        change[0] -= 1  # a full sequence is no longer open
        left = int(change.argmin())
        if change[left] <= (2 * count[capacity - size] + 1 if size < capacity else 0):
            gap = left + size
            sequence = open_at[gap].pop()
            count[gap] -= 1
            taken[gap] = count[gap] or NONE
        else:
            left, sequence, made = capacity - size, made, made + 1
        bins[k], offsets[k] = sequence, capacity - size - left
        if left:
            open_at[left].append(sequence)
            count[left] += 1
            taken[left] = count[left]
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (with ``id``, ``piece``, ``start``, ``length``) plus ``sequence_id`` and ``offset``.

    Every piece is placed once; sequences have no gaps between pieces. ``length`` must lie
    between 1 and ``capacity``. An empty table gives an empty result.
    """
    groups = pieces.count() // GROUP + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "start"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=bins * groups + group["part"].to_numpy(), offset=offsets).drop(columns="part")

    return dealt.groupBy("part").applyInPandas(pack, ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces (see :func:`token_pieces`) with their sequence and offset.

    NULL ids stay NULL; repeated rows are packed as documents of their own; other columns are ignored.
    The token ids are not packed with the pieces but joined to their places.
    """
    pieces = token_pieces(docs, tokenizer_json, capacity, id_col=id_col, text_col=text_col)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    packed = pack_pieces(pieces.drop("ids"), capacity)
    return packed.join(pieces.select("row", "ids"), "row").select("id", "piece", "start", "length", "ids", "sequence_id", "offset")
