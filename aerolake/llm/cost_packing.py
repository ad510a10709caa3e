"""Packing of tokenized documents into sequences of about equal attention cost.

Attention inside a document costs time in proportion to the square of its length, everything
else in proportion to the length. Sequences of equal length thus differ in cost: one long document
costs far more than many short ones. Documents are taken in descending order of
estimated cost, and each goes to the sequence of least cost that still has room for it.

Sequences have exactly as much room as there are tokens: all have the full capacity but for a
few whose capacities are powers of two, which need no padding either. A document is cut only
where it is longer than a sequence, then into even parts, or where no gap holds it whole.

Documents are dealt at random into groups of bounded size, each packed in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tokens import byte_letters
from aerolake.session import stored

#: Bytes of text packed together in one task, about.
GROUP_BYTES = 16 << 20

#: What a token costs besides attention, as the number of tokens whose attention costs the same: about
#: six times a model's width.
LINEAR = 6 * 1024

#: Words whose ids a task remembers, and the longest of them in bytes.
KNOWN_WORDS = 500_000
WORD_BYTES = 64

#: Words of Latin letters, digits and ASCII signs, and the parts that the tokenizer makes of them in lower case.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]+")
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zÀ-ÖØ-öø-ſ]+|[0-9]|[^a-z0-9À-ÖØ-öø-ſ]+")

#: The letter that the vocabulary writes for each byte.
LETTERS = {byte: letter for letter, byte in byte_letters().items()}


class WordEncoder(dict):
    """Token ids of words, encoded once each.

    For tokenizers that lower-case, drop white space, and take each of the ``PARTS`` of a plain word for itself, so
    that only other words, and those that may spell a special token such as ``<|endoftext|>``, need their rules.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN.fullmatch(text) and "<|" not in text:
            parts = PARTS.findall(text.lower())
            if len(parts) > 1:
                ids = b"".join([self[p.encode()] for p in parts])
            else:
                part = parts[0] if word.isascii() else parts[0].encode().decode("latin-1").translate(LETTERS)
                ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(part)])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= WORD_BYTES and len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers, without special tokens added."""
        return b"".join(map(self.__getitem__, text.encode().split()))


def even_parts(length: int, capacity: int) -> list[int]:
    """Bounds that cut ``length`` tokens into as few parts as fit a sequence, equal up to one token."""
    parts = -(-length // capacity)
    return [length * k // parts for k in range(parts + 1)]


def token_parts(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, groups: int) -> DataFrame:
    """``(id, start, doc_tokens, ids, part)``: token ids of every document in parts that fit a sequence, and their group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_json), np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = encoder.encode(text.as_py()) + end
                bounds = even_parts(len(ids) // 4, capacity)
                rows += [(doc, a, len(ids) // 4, ids[4 * a : 4 * b], (place + k) % groups) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "start", "doc_tokens", "ids", "part"])

    return docs.mapInArrow(run, "id long, start long, doc_tokens long, ids binary, part long")


def cost(length: np.ndarray | int) -> np.ndarray | int:
    return length * (LINEAR + length)


def capacities(tokens: int, capacity: int) -> np.ndarray:
    """Room of the sequences for ``tokens`` tokens: full ones, then powers of two that add up to the rest."""
    rest = tokens % capacity
    return np.array([capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], dtype=np.int64)


def balance(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(document, first, length, sequence, offset)`` pieces that fill all sequences exactly.

    Documents go by descending length to the sequence of least cost with room for them. One that fits
    nowhere fills the widest gap, and its rest waits for its turn by length.
    """
    room = capacities(int(lengths.sum()), capacity)
    whole, spent, pieces = room.copy(), np.zeros(len(room)), []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(int(lengths.max(initial=0)) + 1)]
    for k, length in enumerate(lengths.tolist()):
        waiting[length].append((k, 0))
    for length in range(len(waiting) - 1, 0, -1):
        for document, first in waiting[length]:
            at = int(np.where(room >= length, spent, np.inf).argmin())
            size = length
            if room[at] < length:
                at = int(room.argmax())
                size = int(room[at])
                waiting[length - size].append((document, first + size))
            pieces.append((document, first, size, at, int(whole[at] - room[at])))
            room[at] -= size
            spent[at] += cost(size)
    return pieces


def pack_by_cost(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, start, length, ids, doc_tokens, sequence_id, offset)``: every document's pieces and their places.

    A document is its text's token ids and then ``end_id``; ``start`` counts its ids before the piece and
    ``ids`` holds the piece's as little-endian 32-bit numbers. NULL texts are empty, NULL ids stay NULL, repeated rows are
    documents of their own, other columns are ignored, and an empty table gives an empty result.
    """
    slim = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), *_place(docs))
    if "place" not in slim.columns:
        slim = stored(slim, "texts")
        slim = slim.select("id", "text", *_place(slim))
    groups = (slim.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // GROUP_BYTES + 1
    parts = token_parts(slim, tokenizer_json, capacity, end_id, groups)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "start"], kind="stable", ignore_index=True)
        found = balance(group["ids"].map(len).to_numpy() // 4, capacity)
        at, first, length, sequence, offset = np.array(found, dtype=np.int64).reshape(-1, 5).T
        chosen = group.take(at)
        ids = [i[4 * a : 4 * (a + n)] for i, a, n in zip(chosen["ids"], first, length)]
        places = {"length": length, "sequence_id": sequence * groups + chosen["part"].to_numpy(), "offset": offset}
        return chosen.assign(start=chosen["start"].to_numpy() + first, ids=ids, **places)[["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

    return parts.groupBy("part").applyInPandas(pack, "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _place(docs: DataFrame) -> list:
    """A number that spreads rows evenly and is the same each time a file is read, as ids may be NULL or repeated."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return []
    return [F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(1 << 40)).alias("place")]
