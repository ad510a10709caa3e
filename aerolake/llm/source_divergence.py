"""How far the wording of each document source departs from the other sources of its language.

Every document becomes a sparse vector of term counts. Vectors are summed per language and
source inside each task before anything is shuffled, and each language keeps the terms that
occur in enough of its documents, however many those are. The vocabulary stays a table: it
grows with the corpus, so it is neither collected nor broadcast.

With ``p`` and ``q`` the smoothed shares of a term in two groups, in parts of 10**9, a term
adds ``floor((p - q)**2 / q)`` to their divergence. All arithmetic is on whole numbers, so
results are exact and reruns agree. Terms that neither source uses all add the same amount; only
terms that one of them uses are evaluated one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import stored

#: Whole of a share.
ONE = 10**9

#: Summed terms that a task holds before it passes them on, and shares that it evaluates at a time.
HELD_TERMS = 200_000
CELLS = 1 << 18

#: Lower-cases A-Z and blanks every other ASCII byte that is not a letter. Bytes of longer characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Language(NamedTuple):
    """A language's sources with the counts of their kept terms, and the same over all sources."""

    sources: list[str]
    counts: list[int]
    terms: int
    count: int


def term_vector(text: str) -> Counter:
    """A text's sparse vector: its terms (as UTF-8) with their counts."""
    return Counter(text.encode().translate(LETTERS).split())


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, count, docs)`` sums of document vectors, and a row without term for each group met."""

    def rows() -> pa.RecordBatch:
        columns: tuple[list, ...] = ([], [], [], [], [])
        for (lang, source), terms in counts.items():
            found = [[lang] * (len(terms) + 1), [source] * (len(terms) + 1), [None, *terms], [0, *terms.values()], [0, *map(docs[lang, source].get, terms)]]
            for column, values in zip(columns, found):
                column += values
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "count", "docs"])

    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            vector = term_vector(text.as_py())
            counts[lang, source].update(vector)
            docs[lang, source].update(vector.keys())
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield rows()
            counts.clear()
            docs.clear()
    yield rows()


def group_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(lang, source, term, count, docs)``: occurrences of each term, and documents with it, per group.

    Every group also has a row without a term. NULLs in the three columns are empty texts.
    """
    slim = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)])
    sums = slim.mapInArrow(_sum_vectors, "lang string, source string, term string, count long, docs long")
    return stored(sums.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "group-counts")


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term, total, used)``: terms in at least ``min_docs`` documents of a language, with their count per source."""
    terms = counts.where(F.col("term").isNotNull()).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("used")
    )
    return stored(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")


def languages(counts: DataFrame, terms: DataFrame) -> dict[str, Language]:
    """Every language with its sources. One row per source is collected: the result has one for every two of them."""
    used = terms.select("lang", F.inline("used")).groupBy("lang", "source").agg(F.sum("count").alias("count"))
    groups = counts.where(F.col("term").isNull()).select("lang", "source").join(used, ["lang", "source"], "left")
    sizes = {r["lang"]: r["terms"] for r in terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")).collect()}
    by_lang = defaultdict(list)
    for r in groups.collect():
        by_lang[r["lang"]].append((r["source"], r["count"] or 0))
    return {lang: Language([s for s, _ in found], [n for _, n in found], sizes.get(lang, 0), sum(n for _, n in found)) for lang, found in by_lang.items()}


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / whole)``, exact for counts of any size."""
    more = counts + 1
    if more.size and int(more.max()) > (1 << 63) // ONE - 1:
        more = more.astype(object)
    return (1 + more * ONE // whole).astype(np.int64)


def departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_sums(term: np.ndarray, source: np.ndarray, p: np.ndarray, unused: np.ndarray) -> np.ndarray:
    """Departures of every source (row) from every other (column) over the terms that one of them uses.

    ``p`` holds the share of each (term, source) entry, and ``unused`` each source's share of a term it does not
    use. Counted is what an entry adds beyond the departure of two unused shares.
    """
    found = np.zeros((len(unused), len(unused)), dtype=np.int64)
    table = np.tile(unused, (term.max(initial=-1) + 1, 1))
    table[term, source] = p
    step = max(1, CELLS // len(unused))
    for part in (slice(k, k + step) for k in range(0, len(term), step)):
        at, mine = source[part], p[part, None]
        own, others = unused[at][:, None], table[term[part]]
        np.add.at(found, at, departure(mine, others) - departure(own, others))
        np.add.at(found.T, at, departure(unused, mine) - departure(unused, own))
    return found


def _evaluate(known: dict[str, Language]):
    """A task's departures: of each term from its language, and partial sums for each two sources."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                chosen = batch.filter(pa.array(langs == lang))
                names, counts, terms, count = known[lang]
                number = {name: k for k, name in enumerate(names)}
                used = chosen.column("used")
                term = np.repeat(np.arange(len(used)), used.value_lengths().to_numpy())
                source = np.array([number[s] for s in used.flatten().field("source").to_pylist()], dtype=np.int64)
                whole = np.array(counts, dtype=np.int64) + terms
                p = shares(used.flatten().field("count").to_numpy(), whole[source])
                q = shares(chosen.column("total").to_numpy(), np.int64(count + terms))[term]
                sums = pair_sums(term, source, p, shares(np.zeros_like(whole), whole))
                a, b = np.nonzero(sums)
                over = np.flatnonzero(p > q)
                items = chosen.column("term").take(pa.array(term[over])).to_pylist()
                rows = [
                    pa.array([lang] * (len(a) + len(over)), pa.string()),
                    pa.array([names[k] for k in (*a, *source[over])], pa.string()),
                    pa.array(["pair"] * len(a) + ["term"] * len(over), pa.string()),
                    pa.array([names[k] for k in b] + items, pa.string()),
                    pa.array(np.concatenate((sums[a, b], departure(p[over], q[over])))),
                ]
                yield pa.RecordBatch.from_arrays(rows, ["lang", "source", "part", "item", "value"])

    return run


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source that occurs.

    Part ``pair`` lists every other source of the language with the divergence from it over all
    kept terms; part ``term`` the ``top`` terms used more than in the language as a whole. Ranks go by
    value, greatest first, then by item. NULL languages, sources and texts are empty texts; repeated rows count as
    documents of their own; a language without kept terms has divergences of 0; an empty table gives no rows.
    """
    counts = group_counts(docs, lang_col, source_col, text_col)
    terms = kept_terms(counts, min_docs)
    known = languages(counts, terms)
    found = stored(terms.mapInArrow(_evaluate(known), "lang string, source string, part string, item string, value long"), "departures")
    rows = [(lang, s, n + k.terms, k.terms) for lang, k in known.items() for s, n in zip(k.sources, k.counts)]
    groups = docs.sparkSession.createDataFrame(rows, "lang string, source string, whole long, terms long")
    groups = groups.withColumn("unused", F.expr(f"1 + {ONE} div greatest(whole, 1)"))
    sums = found.where(F.col("part") == "pair").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other"))
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item")).join(sums, ["lang", "source", "item"], "left")
    base = F.expr("terms * ((unused - other) * (unused - other) div other)")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("value", F.lit(0)) + base).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, found.where(F.col("part") == "term"))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
