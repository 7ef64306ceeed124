"""Score texts for toxicity by their nearest labelled examples.

Texts become TF-IDF vectors over the terms that set toxic examples apart.  A term is a word or the
first letters of one, so new inflections of a known stem count too; a term that a text repeats
also stands for itself as a repeated one.  A text's score is the
distance-weighted vote of its nearest examples by exact cosine, and those examples are its
evidence.

The examples are held in an inverted index of blocks.  For every term a block keeps its largest
weight, which bounds the cosine of all its examples; blocks that cannot beat the neighbours
found so far are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

MAX_EXAMPLES = 3000
"""Labelled texts learnt from, per label; chosen at random by a hash of their id."""
MAX_TERMS = 3000
MIN_EXAMPLES_WITH_TERM = 4
MIN_Z = 4.0
"""Standard errors by which a term's share of toxic examples must exceed its share of others."""
STEMS = (4, 5)
HEAD = 4
REPEATS = (2, 4)
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 0.25

_WORD = re.compile(r"\w+")


def terms(words: Iterable[str]) -> dict[str, int]:
    """Count words, their stems and, for repeated ones, how often they repeat."""
    counts: dict[str, int] = {}
    for word, n in Counter(words).items():
        for term in (word, *(word[:k] + "*" for k in STEMS if len(word) >= k)):
            counts[term] = counts.get(term, 0) + n
    for least in REPEATS:
        counts |= {f"{least}x{term}": n for term, n in counts.items() if n >= least and not term[0].isdigit()}
    return counts


@dataclass
class Block:
    """Up to ``BLOCK`` examples: the terms they hold and one weight row per term."""

    terms: np.ndarray
    weights: np.ndarray
    examples: np.ndarray


class ToxicityModel:
    """Labelled examples with their index; fit it with :meth:`fit`."""

    def __init__(self, ids: list, labels: np.ndarray, votes: np.ndarray, vocabulary: dict[str, int], idf: np.ndarray):
        self.ids, self.labels, self.votes = ids, labels, votes
        self.vocabulary, self.idf = vocabulary, idf
        self.blocks: list[Block] = []
        self.largest = np.zeros((len(idf), 0), dtype=np.float32)
        self.base = float((votes * labels).sum() / max(votes.sum(), 1e-9))
        # Every known term starts with one of these, after a repeat mark.
        self.heads = {re.sub(r"^\dx", "", term).removesuffix("*")[:HEAD] for term in vocabulary}

    @classmethod
    def fit(cls, ids: list, texts: list[str], labels: Iterable[int], rates: dict[int, float]) -> ToxicityModel:
        """Learn from labelled texts; ``rates`` holds the share of each label's rows that was taken."""
        labels = np.asarray(list(labels), dtype=np.float64)
        toxic, clean = Counter(), Counter()
        for text, label in zip(texts, labels):
            (toxic if label else clean).update(terms(_WORD.findall((text or "").lower())).keys())
        n_toxic, n_clean = max(1.0, labels.sum()), max(1.0, len(labels) - labels.sum())
        ranked = []
        for term, count in toxic.items():
            here, there = count / n_toxic, clean[term] / n_clean
            both = (count + clean[term]) / (n_toxic + n_clean)
            if count >= MIN_EXAMPLES_WITH_TERM and here > 3 * there:
                ranked.append(((here - there) / np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_clean) + 1e-12), term))
        ranked = sorted(((z, t) for z, t in ranked if z > MIN_Z), key=lambda x: (-x[0], x[1]))[:MAX_TERMS]
        vocabulary = {term: i for i, (_, term) in enumerate(ranked)}
        idf = np.array([np.log((1 + len(texts)) / (1 + toxic[t] + clean[t])) + 1 for t in vocabulary], dtype=np.float64)
        votes = np.array([1 / rates.get(int(label), 1.0) for label in labels])
        model = cls(ids, labels, votes, vocabulary, idf)
        vectors = [model.vector(text) for text in texts]
        empty = np.array([not v for v in vectors], dtype=bool)
        if empty.any():  # texts without any telling term share the rate of such examples
            model.base = float((votes * labels)[empty].sum() / votes[empty].sum())
        model._index(vectors)
        return model

    def vector(self, text: str | None) -> dict[int, float]:
        """Unit TF-IDF vector of a text, by term number; empty if it has no known term."""
        heads = self.heads
        words = [w for w in _WORD.findall((text or "").lower()) if w[:HEAD] in heads]
        if not words:
            return {}
        known = {self.vocabulary[t]: n for t, n in terms(words).items() if t in self.vocabulary}
        weights = {t: (1 + np.log(n)) * self.idf[t] for t, n in known.items()}
        norm = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def _index(self, vectors: list[dict[int, float]]) -> None:
        # Examples with the same strongest term stand together, which keeps the bounds tight.
        order = sorted((i for i, v in enumerate(vectors) if v), key=lambda i: (max(vectors[i], key=vectors[i].get), i))
        self.largest = np.zeros((len(self.idf), -(-len(order) // BLOCK)))
        for first in range(0, len(order), BLOCK):
            members = order[first : first + BLOCK]
            terms = np.array(sorted({t for i in members for t in vectors[i]}))
            weights = np.zeros((len(terms), len(members)))
            for column, i in enumerate(members):
                weights[np.searchsorted(terms, list(vectors[i])), column] = list(vectors[i].values())
            self.largest[terms, len(self.blocks)] = weights.max(axis=1)
            self.blocks.append(Block(terms, weights, np.array(members)))

    def nearest(self, vector: dict[int, float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine above 0, and their cosines."""
        terms = np.array(list(vector), dtype=np.int64)
        values = np.array(list(vector.values()))
        bounds = values @ self.largest[terms]
        best, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or (len(best) == k and bounds[b] < cosines[-1]):
                break
            block = self.blocks[b]
            at = np.minimum(np.searchsorted(block.terms, terms), len(block.terms) - 1)
            held = block.terms[at] == terms
            found = values[held] @ block.weights[at[held]]
            best, cosines = np.concatenate([best, block.examples]), np.concatenate([cosines, found])
            top = np.lexsort((best, -cosines))[:k]
            best, cosines = best[top], cosines[top]
        return best[cosines > 0], cosines[cosines > 0]

    def score(self, text: str | None) -> tuple[float, list]:
        """Probability that a text is toxic, and the ids of its three nearest examples."""
        vector = self.vector(text)
        if not vector:
            return self.base, []
        near, cosines = self.nearest(vector)
        weight = cosines**2 * self.votes[near] / self.votes.mean()
        rate = float((self.votes * self.labels).sum() / self.votes.sum())
        score = ((weight * self.labels[near]).sum() + PRIOR_WEIGHT * rate * weight.mean()) / (weight.sum() + PRIOR_WEIGHT * weight.mean())
        return float(min(1.0, max(0.0, score))), [self.ids[i] for i in near[:3]]


def held_out(id_col: str):
    """One row in five, by a checksum of its id, is never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``MAX_EXAMPLES`` labelled texts per label, without held-out rows.

    Rows with a null id, label or text are not learnt from; of repeated ids one row counts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(id_col))
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    taken = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
        taken = some if taken is None else taken.union(some)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(taken), "id").toArrow().sort_by([("id", "ascending"), ("text", "ascending")]).to_pydict()
    one = {i: n for n, i in enumerate(rows["id"])}.values()
    rates = {label: min(1.0, MAX_EXAMPLES / n) for label, n in counts.items()}
    return ToxicityModel.fit(*([rows[c][n] for n in one] for c in ("id", "text", "label")), rates)


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples, as strings).

    All rows and columns stay; columns with these two names are replaced.  A null, empty or
    unfamiliar text gets the rate of toxic ones among examples without any telling term.
    """
    docs = docs.drop("score", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(text.as_py()) for text in batch.column(at)]
            scores = pa.array([s for s, _ in found], pa.float64())
            evidence = pa.array([[str(i) for i in near] for _, near in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores, evidence], [*batch.schema.names, "score", "evidence"])

    added = [StructField("score", DoubleType()), StructField("evidence", ArrayType(StringType()))]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added]))
