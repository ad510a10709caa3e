"""Mixing of document sources to target weights, over fixed-length blocks of words.

Each source is one long run of words, its documents in order of id, cut into
blocks of ``BLOCK`` words. The mix is a sequence of slots for blocks, grouped in shards.
A source gets as many slots as its target holds blocks of its mean length, since the
last block of a source is short, and the only one of a small source. They are spread evenly over the
shards; only the fraction of a slot that is left over is drawn. A source's slots are numbered through all shards, and
slot ``j`` takes the block at place ``j`` of a pseudorandom permutation of the
source's blocks, a new one for each pass. So a source is used up before any
block comes again, no shard needs to know another one's draws, and reruns agree.
Slots and blocks meet in a join on (source, block).

One row per source reaches the driver; everything else grows with the data and stays in tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.labelled import numbered
from aerolake.llm.text_hash import SPACE
from aerolake.session import stored

#: Words in a block, slots in a shard, and documents numbered together in one task, about.
BLOCK = 128
SHARD = 4096
RUN = 4096

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Source:
    """A source's place in the mix; ``blocks`` is how many blocks its words fill."""

    name: str | None
    number: int
    size: int
    target: float

    def blocks(self, block: int) -> int:
        return -(-self.size // block)

    def slots(self, block: int) -> float:
        """Slots that give the target on average."""
        return round(self.target * self.blocks(block) / self.size, 6) if self.size else 0.0


def targets(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Words each source should give so that all targets sum to the total size.

    Sources take ``weights`` in turn by code point of their name, NULL last. A target stops
    at ``most`` times the source's size; the excess is shared by weight among the others.
    """
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[k % len(weights)] for k, n in enumerate(names) if sizes[n]}
    total, full = float(sum(sizes.values())), {}
    while open_names := [n for n in weight if n not in full]:
        left, share = total - sum(full.values()), sum(weight[n] for n in open_names)
        wanted = {n: left * weight[n] / share for n in open_names}
        over = [n for n in open_names if wanted[n] > most * sizes[n]]
        if not over:
            return dict.fromkeys(names, 0.0) | full | wanted
        full |= {n: float(most * sizes[n]) for n in over}
    return dict.fromkeys(names, 0.0) | full


def permuted(places: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """``places`` (0 to ``size`` - 1) sent through a permutation chosen by ``key``.

    A four-round Feistel network permutes the next power of four; places that leave the
    range are sent through again until they are back inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 1 << 63, 4, dtype=np.uint64)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) & low
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *others: str) -> DataFrame:
    """``(id, source, size)`` and the columns ``others``: the number of words of every document; NULL texts have none."""
    size = F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), size.alias("size"), *others), "sizes")


def plan_sources(measured: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> list[Source]:
    """The sources of :func:`measure`'s table with their targets; one row per source is collected."""
    sizes = {r["source"]: r["size"] for r in measured.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(sizes, weights, most)
    return [Source(n, k, sizes[n], wanted[n]) for k, n in enumerate(wanted)]


def source_table(measured: DataFrame, sources: list[Source]) -> DataFrame:
    """``measured`` with its source's ``number``, ``source_size`` and ``target``."""
    # An Arrow table, as lists of rows would start further Python workers on the executors.
    kinds = {"name": pa.string(), "number": pa.int32(), "source_size": pa.int64(), "target": pa.float64()}
    columns = zip(*((s.name, s.number, s.size, s.target) for s in sources)) if sources else [()] * 4
    known = measured.sparkSession.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds)))
    return measured.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def place_documents(documents: DataFrame) -> DataFrame:
    """Add ``begin``: how many words of its source come before a document.

    Documents are numbered in runs of bounded size, so a source that holds most
    rows is spread over many tasks. Needs ``id``, ``number`` and ``size``; equal ids and sizes
    go by ``row`` where there is one.
    """
    runs = documents.count() // RUN + 1
    dealt = documents.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(runs)))
    before = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("number", "run").agg(F.sum("size").alias("words"))
    starts = starts.select(F.col("number").alias("of"), F.col("run").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("number", "run").orderBy(*[c for c in ("id", "size", "row") if c in documents.columns]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("begin", F.sum("size").over(inside) - F.col("size"))
    placed = placed.join(starts, (F.col("number") == F.col("of")) & (F.col("run") == F.col("at")))
    return placed.withColumn("begin", F.col("begin") + F.col("first")).drop("run", "of", "at", "first")


def draw_slots(measured: DataFrame, sources: list[Source], seed: int = 0, block: int = BLOCK, most: int = 3) -> DataFrame:
    """``(shard, number, turn, block)``: the block in every slot of the mix; ``turn`` counts the source's slots.

    Slots grow with the input but are drawn from a short list of shards. They are stored, so that a join
    knows their real size.
    """
    blocks = [s.blocks(block) for s in sources]
    wanted = np.array([s.slots(block) for s in sources])
    shards = math.ceil(wanted.sum() / SHARD)
    start = np.random.Generator(np.random.PCG64(seed)).random(len(sources))

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"].tolist():
                first, last = (np.floor(wanted * (k / shards) + start).astype(np.int64) for k in (shard, shard + 1))
                for number in np.flatnonzero(last > first).tolist():
                    turns = np.arange(first[number], min(last[number], most * blocks[number]))
                    for turn in np.unique(turns // blocks[number]):
                        mine = turns[turns // blocks[number] == turn]
                        places = permuted(mine % blocks[number], blocks[number], [seed, number, int(turn)])
                        yield pd.DataFrame({"shard": shard, "number": number, "turn": mine, "block": places})

    return stored(measured.sparkSession.range(shards).mapInPandas(fill, "shard long, number int, turn long, block long"), "slots")


def mixed_pieces(placed: DataFrame, slots: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(shard, number, turn, id, begin, first, words)``: the parts of documents in every slot.

    A part is ``words`` words of the document from word ``first`` on (from 0).
    """
    end = F.col("begin") + F.col("size")
    parts = placed.where(F.col("size") > 0).select(
        "id", "number", "begin", end.alias("end"), F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((end - 1) / block))).alias("block")
    )
    first = F.greatest(F.col("begin"), F.col("block") * block)
    parts = parts.select("id", "number", "block", "begin", (first - F.col("begin")).alias("first"), (F.least("end", (F.col("block") + 1) * block) - first).alias("words"))
    return slots.join(parts, ["number", "block"]).select("shard", "number", "turn", "id", "begin", "first", "words")


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """``(id, size, source_size, target, taken)`` per document: how many of its words the mix takes.

    The mix is as long as all documents together. Repeats count, and no document gives more than
    ``most`` times its size. NULL sources form one source. Documents without words
    give none. Repeated rows are documents of their own. An empty table gives an empty result.
    """
    measured = measure(docs, id_col, text_col, source_col)
    sources = plan_sources(measured, weights, most)
    placed = stored(place_documents(source_table(measured, sources)), "placed")
    pieces = mixed_pieces(placed, draw_slots(measured, sources, seed, most=most))
    taken = pieces.groupBy(F.col("number").alias("of"), F.col("begin").alias("at")).agg(F.sum("words").alias("taken"))
    mine = (F.col("number") == F.col("of")) & (F.col("begin") == F.col("at")) & (F.col("size") > 0)
    return placed.join(taken, mine, "left").select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, block: int, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each part of a document in each slot, with all columns of ``docs``.

    The text column holds the part, with the white space around its words; parts of
    one pass put together give the document again. Blocks should be longer than most documents,
    so that these stay whole. Rows with NULL or repeated ids are documents of their own.
    """
    columns = docs.columns
    docs = numbered(docs)
    measured = measure(docs, id_col, text_col, source_col, "row")
    sources = plan_sources(measured, weights, most)
    placed = stored(place_documents(source_table(measured, sources)), "placed")
    pieces = mixed_pieces(placed.withColumn("id", F.col("row")), draw_slots(measured, sources, seed, block, most), block)
    drawn = pieces.groupBy(F.col("id").alias("drawn_row")).agg(F.sort_array(F.collect_list(F.struct("turn", "first", "words"))).alias("drawn_parts"))

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, first: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, a, n) for t, a, n in zip(texts, first, words)])

    joined = docs.join(drawn, F.col("row") == F.col("drawn_row"))
    parts = F.explode(cut(F.col(f"`{text_col}`"), F.col("drawn_parts.first"), F.col("drawn_parts.words")))
    return joined.withColumn(text_col, parts).select(*[F.col(f"`{c}`") for c in columns])


def cut_words(text: str, first: Sequence[int], words: Sequence[int]) -> list[str]:
    """Parts of ``text`` of so many words from word ``first`` on; the parts of a whole text join up to it."""
    data = text.encode()
    inside = ~SPACE[np.frombuffer(data, dtype=np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate((np.zeros(1, bool), inside[:-1])))
    bounds = np.append(starts, len(data))
    bounds[0] = 0
    return [data[bounds[a] : bounds[a + n]].decode() for a, n in zip(first, words)]
