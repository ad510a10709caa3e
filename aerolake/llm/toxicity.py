"""Toxicity of texts by their nearest labelled examples.

Texts become TF-IDF vectors over all words of the examples. Stems that occur clearly and many times more often
in toxic examples weigh more. Stems are whole words, and beginnings of 4 to 7 bytes of longer
words, which leaves out endings in any language. A text is scored by the examples of greatest cosine, each voting for its
label with a power of its cosine as weight, so that a copy outvotes chance likeness; votes are mapped to probabilities by a logistic
curve fitted on the examples themselves, each scored without its own vote. The
nearest example is returned as evidence.

The nearest are found exactly, through inverted lists and, for common stems, their greatest weight in each block of
examples: a block is compared only where these leave room for a greater cosine than those found.

Examples are a bounded sample of labelled texts; document frequencies
are counted over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.labelled import labelled_sample
from aerolake.llm.memory import release_memory, releasing
from aerolake.llm.text_hash import Words, words_of
from aerolake.session import stored

#: Labelled texts in the index at most, and how many of the nearest vote.
EXAMPLES = 4000
NEIGHBOURS = 10
#: Standard errors by which a stem must be more frequent in toxic examples.
CLEARLY = 5.0
#: How many times more frequent it must be.
TIMES = 9
#: How many times more such a stem weighs than another word.
EMPHASIS = 8.0
#: The power of the cosine that an example votes with.
SHARPNESS = 3
#: Examples in a block of the index, and how many blocks are compared before others are ruled out.
BLOCK = 16
FIRST_BLOCKS = 4
#: How many stems, those of the most examples, have their weights in tables instead of lists.
COMMON = 1000
#: Texts compared together.
TOGETHER = 256


def _stems(words: Words) -> np.ndarray:
    """A row of stems per word; 0 stands for none."""
    return np.concatenate((words.hashes[:, None], words.beginnings), axis=1)


def stem_counts(texts: pa.Array, stems: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text, places in the sorted ``stems`` of those it has, and how often it has them."""
    for words in words_of(texts, edges=True):
        found = _stems(words).ravel()
        place = np.minimum(np.searchsorted(stems, found), max(len(stems) - 1, 0))
        hits = np.flatnonzero(stems[place] == found) if len(stems) else np.zeros(0, np.int64)
        cuts = np.searchsorted(hits, words.bounds * 5)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield np.unique(place[hits[a:b]], return_counts=True)


def toxic_stems(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Stems found in clearly and ``TIMES`` times more toxic than other texts, sorted."""
    parts, row = [], 0
    for words in words_of(pa.array(texts, pa.string()), edges=True):
        found, held = _stems(words), []
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            held.append(np.unique(found[a:b]))
        labels = np.repeat(toxic[row : row + len(held)], [len(h) for h in held])
        stems, place = np.unique(np.concatenate(held), return_inverse=True)
        parts.append((stems, np.bincount(place, labels, minlength=len(stems)), np.bincount(place, minlength=len(stems))))
        row += len(held)
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(0, np.uint64)
    stems, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    inside, total = (np.bincount(place, np.concatenate([p[k] for p in parts]), minlength=len(stems)) for k in (1, 2))
    outside = total - inside
    n, m = toxic.sum(), len(toxic) - toxic.sum()
    share = (inside + outside) / (n + m)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n + 1 / m))
    chosen = (inside / n - outside / m > CLEARLY * error) & (inside / n > TIMES * outside / m)
    return stems[chosen & (stems > 0)]


def example_words(texts: list[str]) -> np.ndarray:
    """All words of the examples, sorted."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(w.hashes) for w in words_of(pa.array(texts, pa.string())))]))


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``end[i] - 1`` of all ranges, one range after the other."""
    length = end - first
    return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)


def _alike_together(units: list[tuple[np.ndarray, np.ndarray]], n_stems: int) -> np.ndarray:
    """An order of unit vectors that puts like ones side by side: halved around two distant vectors, again and again."""
    stems, weights = (np.concatenate([np.zeros(0, kind), *(u[k] for u in units)]) for k, kind in ((0, np.int64), (1, np.float64)))
    bounds = np.concatenate(([0], np.cumsum([len(u[0]) for u in units]))).astype(np.int64)
    ready, waiting = [], [np.arange(len(units))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= BLOCK:
            ready.append(rows)
            continue
        at = _ranges(bounds[rows], bounds[rows + 1])
        begin = np.cumsum(bounds[rows + 1] - bounds[rows]) - (bounds[rows + 1] - bounds[rows])

        def cosines(row: int) -> np.ndarray:
            one = np.zeros(n_stems)
            one[units[row][0]] = units[row][1]
            return np.add.reduceat(one[stems[at]] * weights[at], begin)

        far = rows[np.argmin(cosines(rows[0]))]
        near = cosines(far)
        side = np.argsort(near - cosines(rows[np.argmin(near)]), kind="stable")
        half = len(rows) // BLOCK // 2 * BLOCK or BLOCK
        waiting += [rows[side[half:]], rows[side[:half]]]
    return np.concatenate([np.zeros(0, np.int64), *ready])


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors in a block-max inverted index.

    Like examples stand side by side in blocks of ``BLOCK``. The lists of rare stems are short and read whole. Common
    stems have a table of weights per block, and their greatest weight there. Together these bound the cosine of a text with
    every example of a block, so the tables of blocks that cannot hold one of the nearest are skipped.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, idf: np.ndarray, toxic_rate: float):
        self.idf = idf
        filled = np.array([len(t) > 0 for t, _ in vectors], dtype=bool)
        units = [self.unit(*vectors[i]) for i in np.flatnonzero(filled)]
        together = _alike_together(units, len(idf))
        self.order = np.flatnonzero(filled)[together]
        self.toxic = toxic[self.order].astype(float)
        mine = [units[i] for i in together]
        stem = np.concatenate([np.zeros(0, np.int64), *(u[0] for u in mine)]).astype(np.int64)
        by_stem = np.argsort(stem, kind="stable")
        stem = stem[by_stem]
        places = np.repeat(np.arange(len(mine)), [len(u[0]) for u in mine])[by_stem]
        weights = np.concatenate([np.zeros(0), *(u[1] for u in mine)])[by_stem]
        common = np.argsort(-np.bincount(stem, minlength=len(idf)), kind="stable")[:COMMON]
        self.column = np.full(len(idf), -1)
        self.column[common] = np.arange(len(common))
        column = self.column[stem]
        tabled, rare = column >= 0, column < 0
        self.tables = np.zeros((-(-len(mine) // BLOCK), len(common), BLOCK))
        self.tables[places[tabled] // BLOCK, column[tabled], places[tabled] % BLOCK] = weights[tabled]
        self.most = self.tables.max(axis=2).T
        self.places, self.weights = places[rare], weights[rare]
        self.entry = np.searchsorted(stem[rare], np.arange(len(idf) + 1))
        # The sample has another share of toxic texts than the labelled rows; weights undo that.
        share = min(max(toxic.mean(), 1e-6), 1 - 1e-6) if len(toxic) else 0.5
        self.weight = np.where(toxic > 0, toxic_rate / share, (1 - toxic_rate) / (1 - share))
        plain = ~filled
        self.without = (self.weight[plain] @ toxic[plain] + 0.5 * toxic_rate) / (self.weight[plain].sum() + 0.5) if len(toxic) else toxic_rate
        self.curve = np.array([0.0, 0.0])
        own = [np.arange(k, min(k + TOGETHER, len(mine))) for k in range(0, len(mine), TOGETHER)]
        votes = np.array([self.vote(*near) for rows in own for near in self.nearest([mine[k] for k in rows], skip=rows)])
        self.curve = self._fit_curve(votes, self.toxic, self.weight[self.order])

    def unit(self, stems: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = (1 + np.log(counts)) * self.idf[stems]
        return stems, weight / max(np.sqrt(weight @ weight), 1e-300)

    def nearest(self, units: list[tuple[np.ndarray, np.ndarray]], skip: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the examples nearest to each unit vector, nearest first; without the examples at ``skip``, one for each.

        The most promising blocks are compared first. The cosines found there rule out most others.
        """
        blocks, width, size = self.tables.shape
        if not blocks:
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(units)
        texts, found = np.zeros((len(units), width)), np.zeros((len(units), blocks * size))
        for row, (stems, weights) in enumerate(units):
            column = self.column[stems]
            tabled, rare = column >= 0, column < 0
            texts[row, column[tabled]] = weights[tabled]
            first, end = self.entry[stems[rare]], self.entry[stems[rare] + 1]
            at = _ranges(first, end)
            found[row] = np.bincount(self.places[at], self.weights[at] * np.repeat(weights[rare], end - first), minlength=blocks * size)
        found = found.reshape(len(units), blocks, size)
        bound = texts @ self.most + found.max(axis=2)
        least = np.partition(bound, -min(FIRST_BLOCKS, blocks), axis=1)[:, -min(FIRST_BLOCKS, blocks)]
        compared = np.zeros(bound.shape, dtype=bool)
        for _ in range(2):
            chosen = ~compared & (bound > 0) & (bound >= least[:, None] - 1e-9)
            compared |= chosen
            for block in np.flatnonzero(chosen.any(axis=0)):
                rows = np.flatnonzero(chosen[:, block])
                found[rows, block] += texts[rows] @ self.tables[block]
            cosines = np.where(compared[:, :, None], found, 0).reshape(len(units), -1)
            if skip is not None:
                cosines[np.arange(len(units)), skip] = 0
            least = np.partition(cosines, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] if blocks * size > NEIGHBOURS else np.zeros(len(units))
        out = []
        for row, lowest in zip(cosines, least):
            # Rounded, so that ties do not hang on which texts are compared together.
            best = np.flatnonzero((row >= lowest - 1e-12) & (row > 1e-12))
            near = np.round(row[best], 12)
            order = np.lexsort((best, -near))[:NEIGHBOURS]
            out.append((best[order], near[order]))
        return out

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the votes; one further vote of a tenth is split evenly."""
        votes = cosines**SHARPNESS
        return float((votes @ self.toxic[places] + 0.05) / (votes.sum() + 0.1))

    @staticmethod
    def _fit_curve(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Intercept and slope of a logistic curve from votes to labels, by Newton's method with a weak prior."""
        x = np.stack((np.ones(len(votes)), votes - 0.5), axis=1) if len(votes) else np.zeros((0, 2))
        prior, curve = np.array([0.0, 6.0]), np.array([0.0, 6.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            slope = x.T @ (weight * (p - toxic)) + 0.1 * (curve - prior)
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            curve = curve - np.clip(np.linalg.solve(bend, slope), -2, 2)
        return np.array([curve[0], max(curve[1], 0.0)])

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, int, float]]:
        """Probability of being toxic, and the nearest example with its cosine (-1 and 0 without any)."""
        out = []
        near = (found for k in range(0, len(texts), TOGETHER) for found in self.nearest([self.unit(*t) for t in texts[k : k + TOGETHER]]))
        for places, cosines in near:
            if len(places):
                p = 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * (self.vote(places, cosines) - 0.5))))
                out.append((float(p), int(self.order[places[0]]), float(cosines[0])))
            else:
                out.append((float(self.without), -1, 0.0))
        return out


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", examples: int = EXAMPLES, row_col: str | None = None) -> DataFrame:
    """``(id, score, nearest_text, cosine)`` for every row of ``docs``; ``score`` is the probability of label 1.

    ``labels`` has the ids and labels (0 or 1) of documents that may serve as examples; at
    most ``examples`` of them do. The result's ``id`` is ``row_col`` where given, else ``id_col``.
    ``nearest_text`` is the start of the nearest example. Texts that are NULL, empty
    or share no word with any example get the toxic rate of such examples. Repeated rows
    score alike; other columns are ignored.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, examples)
    texts, toxic = [t for t, _ in sample], np.array([y for _, y in sample], dtype=np.int64)
    rate = labels.agg(F.avg(F.col(f"`{label_col}`").cast("double"))).first()[0] or 0.0
    telling = toxic_stems(texts, toxic)
    stems = np.union1d(example_words(texts), telling)
    release_memory()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(stem_counts(batch.column(1), stems))
            lists = [pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "stems", "counts"])

    slim = docs.select(F.col(f"`{row_col or id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    vectors = stored(slim.mapInArrow(releasing(count), "id long, stems array<int>, counts array<int>"), "stem-counts")
    # At most one row per word of the examples comes back.
    frequency = np.zeros(len(stems))
    counted = vectors.select(F.explode("stems").alias("stem")).groupBy("stem").count().toArrow()
    frequency[counted["stem"].to_numpy()] = counted["count"].to_numpy()
    idf = (np.log((1 + vectors.count()) / (1 + frequency)) + 1) * np.where(np.isin(stems, telling), EMPHASIS, 1)
    index = ExampleIndex(list(stem_counts(pa.array(texts, pa.string()), stems)), toxic, idf, rate)
    release_memory()
    # Each Python worker keeps its own copy of what the function below refers to.
    starts = [t[:80] for t in texts]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = index.scores([(np.asarray(s, np.int64), np.asarray(n, np.int64)) for s, n in zip(frame["stems"], frame["counts"])])
            yield pd.DataFrame(
                {"id": frame["id"], "score": [f[0] for f in found], "nearest_text": [starts[f[1]] if f[1] >= 0 else None for f in found], "cosine": [f[2] for f in found]}
            )

    return vectors.mapInPandas(releasing(score), "id long, score double, nearest_text string, cosine double")
