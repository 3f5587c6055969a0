"""Scoring texts for toxicity with a subsequence string kernel and a linear support vector machine.

The kernel compares words by the subsequences of ``LENGTH`` characters that they share. A
subsequence may skip characters, up to a stretch of ``STRETCH``, and counts less for each one
skipped (``DECAY``). So "stuupid" stays close to "stupid", and inflected forms to their stem.
Punctuation inside words is skipped, and runs of single characters ("s t u p i d") are read as
one word as well.

Training uses labelled texts only, at most ``MAX_TEXTS`` of them, chosen by a hash of doc_id, and of their
words those of 2 to 40 characters, the ``MAX_WORDS`` that occur in the largest shares of texts. Both bounds are
parameters of ``train``; scoring looks at all words of all texts:

1. Every word of the labelled sentences is an example, with the share of toxic and of clean texts
   that hold it as its weights for either class.
2. Nyström landmarks are the words that most favour toxic texts, and the most common ones. They
   span the space in which the machine (squared hinge loss) finds its separating direction.
3. The direction is a sum of landmarks' subsequences, so it unrolls into one table of weights per
   subsequence. Scoring a word takes a few look-ups, whatever the number of landmarks.
4. A logistic curve over how far the words of a text score above two levels gives its score.

Edge cases: null, empty and wordless texts get the score of a text in which nothing was found.
Labels that are null are skipped; of several labels of one doc_id the largest counts. Without
labels of both classes every score is 0. Repeated rows get equal scores. An empty table gives an
empty result. Other columns of the inputs are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .words import split_words

LENGTH = 4
STRETCH = 6
DECAY = 0.6
TABLE_BITS = 20
MAX_TEXTS = 20_000
MAX_WORDS = 30_000
LANDMARKS = 400
FOLDS = 5
#: Texts that a worker looks at together; this bounds its memory.
AT_ONCE = 1000
#: A text is judged by how far its words score above these levels.
LEVELS = (0.1, 0.3)
PATTERNS = [(0, *middle) for middle in combinations(range(1, STRETCH), LENGTH - 1)]
WEIGHTS = np.array([DECAY ** (pattern[-1] + 1 - LENGTH) for pattern in PATTERNS], np.float32)


class Subsequences:
    """Where the subsequences of words stand in a table of weights.

    Each word stands between two marks, so that subsequences can tell its start and end.
    ``slots`` has a row per pattern and a column per character; what would reach into the next
    word points at the last place of the table, which is always zero.
    """

    def __init__(self, words: pa.Array):
        marked = pc.binary_join_element_wise("\x02", words, "\x03", "")
        sizes = pc.utf8_length(marked).to_numpy(zero_copy_only=False)
        characters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        self.starts = np.cumsum(sizes) - sizes
        self.slots = np.full((len(PATTERNS), len(characters)), 1 << TABLE_BITS, np.int32)
        for row, pattern in zip(self.slots, PATTERNS):
            n = max(0, len(characters) - pattern[-1])
            mixed = np.zeros(n, np.uint64)
            for offset in pattern:
                mixed += characters[offset:offset + n]
                mixed *= np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            inside = word[:n] == word[pattern[-1]:]
            row[:n][inside] = (mixed >> np.uint64(64 - TABLE_BITS))[inside]
        self.norms = np.sqrt(np.maximum(self.totals(lambda row: row < 1 << TABLE_BITS, WEIGHTS ** 2), 1e-6))

    def totals(self, values, weights: np.ndarray) -> np.ndarray:
        """For each word the sum of ``values`` of its slots, weighted by pattern."""
        if not len(self.starts):
            return np.zeros(0, np.float32)
        total = np.zeros(self.slots.shape[1], np.float32)
        for row, weight in zip(self.slots, weights):
            total += values(row) * weight
        return np.add.reduceat(total, self.starts)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each word the kernel with what ``table`` holds, over the word's own length."""
        return self.totals(table.__getitem__, WEIGHTS) / self.norms


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number and word number of each word, and the distinct words in lower case.

    Three or more single characters in a row appear once more, as one word.
    """
    words = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    bare = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", "")
    single = (pc.utf8_length(bare).to_numpy(zero_copy_only=False) == 1)[words.codes]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], single, [0]]).astype(np.int8)))
    joined, owners = [], []
    for a, b in zip(edge[::2], edge[1::2]):
        if b - a >= 3:
            cuts = np.flatnonzero(np.diff(text[a:b])) + 1
            for run in np.split(np.arange(a, b), cuts):
                if len(run) >= 3:
                    joined.append("".join(bare.take(pa.array(words.codes[run])).to_pylist()))
                    owners.append(text[run[0]])
    encoded = pa.concat_arrays([bare, pa.array(joined, bare.type)]).dictionary_encode()
    renamed = encoded.indices.to_numpy(zero_copy_only=False)
    return (np.concatenate([text, np.array(owners, np.int64)]),
            np.concatenate([renamed[:len(bare)][words.codes], renamed[len(bare):]]), encoded.dictionary)


def text_features(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """For each text the squared excess of its words over each level, and its length, as logarithms."""
    text, word, vocabulary = plain_words(texts)
    scores = Subsequences(vocabulary).sums(table)
    excess = [np.bincount(text, (np.maximum(scores - level, 0) ** 2)[word], len(texts)) for level in LEVELS]
    return np.log1p(np.column_stack([*(10 * x for x in excess), np.bincount(text, minlength=len(texts))]))


class Model(NamedTuple):
    """Weights of subsequences, and of a text's features; the last of these is the intercept."""

    table: np.ndarray
    features: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1."""
        parts = [text_features(texts.slice(i, AT_ONCE), self.table) for i in range(0, len(texts), AT_ONCE)]
        features = np.concatenate(parts) if parts else np.zeros((0, len(self.features) - 1))
        return 1 / (1 + np.exp(-(features @ self.features[:-1] + self.features[-1])))


def fit_direction(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int) -> np.ndarray:
    """The table of subsequence weights that separates words of toxic texts from those of clean ones.

    ``toxic`` and ``clean`` are the shares of either class's texts that hold a word.
    """
    favour = (toxic - clean) / np.sqrt(toxic + clean)
    half = landmarks // 2
    chosen = np.unique(np.concatenate([np.argsort(-favour)[:half], np.argsort(-(toxic + clean))[:half]]))
    parts = Subsequences(pa.array(words, pa.string()))
    spread = []
    for mark in chosen:
        slots = Subsequences(pa.array([words[mark]], pa.string())).slots
        used, at = np.unique(slots, return_inverse=True)
        values = np.bincount(at.ravel(), weights=np.repeat(WEIGHTS, slots.shape[1])) * (used < 1 << TABLE_BITS)
        spread.append((used, (values / max(1e-6, float(np.linalg.norm(values)))).astype(np.float32)))
    kernel, table = np.zeros((len(words), len(chosen)), np.float32), np.zeros((1 << TABLE_BITS) + 1, np.float32)
    for i, (used, values) in enumerate(spread):
        table[used] = values
        kernel[:, i] = parts.sums(table)
        table[used] = 0

    among = kernel[chosen].astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-3 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    points = kernel @ root.astype(np.float32)
    del kernel
    scale = 1 / (toxic + clean).max()
    beta, ridge = np.zeros(points.shape[1]), 1e-3
    for _ in range(12):  # Newton steps of the squared hinge loss; the active words settle in a few
        margin = points @ beta
        up, down = np.where(margin < 1, toxic, 0) * scale, np.where(margin > -1, clean, 0) * scale
        weighted = points * (up + down).astype(np.float32)[:, None]
        new = np.linalg.solve(weighted.T @ points + ridge * np.eye(len(beta)), points.T @ (up - down))
        done = np.abs(new - beta).max() < 1e-4
        beta = new
        if done:
            break
    for (used, values), weight in zip(spread, root @ beta):
        table[used] += np.float32(weight) * values
    return table


def fit_table(stats: DataFrame, toxic_texts: int, clean_texts: int, landmarks: int) -> np.ndarray | None:
    """The table of ``fit_direction`` for the words of ``stats`` (word, toxic, clean), or None without words.

    ``stats`` is bounded and sorted, in one partition. Its task fits the table, so that neither the words nor
    the kernel's matrices take memory of the driver, which has to serve all jobs.
    """
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            words = pa.Table.from_batches(parts)
            toxic, clean = words["toxic"].to_numpy() / toxic_texts, words["clean"].to_numpy() / clean_texts
            table = fit_direction(words["word"].to_pylist(), toxic, clean, landmarks)
            yield pa.record_batch([pa.array([table.tobytes()], pa.binary())], ["weights"])

    found = stats.select("word", "toxic", "clean").mapInArrow(fitted, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else None


def fit_logistic(points: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    points = np.column_stack([points, np.ones(len(points))])
    beta, penalty = np.zeros(points.shape[1]), ridge * np.diag([1.0] * (points.shape[1] - 1) + [0.0]) * len(labels) / 1000
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(points @ beta, -30, 30)))
        hessian = (points * (chance * (1 - chance))[:, None]).T @ points + penalty + 1e-9 * np.eye(len(beta))
        step = np.linalg.solve(hessian, points.T @ (labels - chance) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS, max_words: int = MAX_WORDS,
          landmarks: int = LANDMARKS) -> Model | None:
    """Fit a model to the texts of ``docs`` that ``labels`` (doc_id, toxic) marks; None without both classes."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    # The sample is bounded, so it can travel to the documents.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, AT_ONCE) for whole in batches for i in range(0, len(whole), AT_ONCE)):
            text, word, vocabulary = plain_words(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            pairs = np.unique(text * (len(vocabulary) + 1) + word)
            text, word = pairs // (len(vocabulary) + 1), pairs % (len(vocabulary) + 1)
            all_texts = np.bincount(word, minlength=len(vocabulary))
            bad = np.bincount(word, weights=toxic[text], minlength=len(vocabulary)).astype(np.int64)
            yield pa.record_batch([vocabulary, pa.array(bad), pa.array(all_texts - bad)], ["word", "toxic", "clean"])

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return None
    stats = rows.mapInArrow(word_rows, "word string, toxic long, clean long").groupBy("word") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("length(word) BETWEEN 2 AND 40") \
        .orderBy(F.desc(F.col("toxic") / totals[1] + F.col("clean") / totals[0]), "word").limit(max_words)
    table = fit_table(stats, totals[1], totals[0], landmarks)
    if table is None:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), AT_ONCE):
                part = batch.slice(i, AT_ONCE)
                features = text_features(part.column(0), shared.value)
                yield pa.record_batch([pa.array(list(features), pa.list_(pa.float64())), part.column(1)], ["features", "toxic"])

    found = rows.mapInArrow(feature_rows, "features array<double>, toxic int").collect()
    return Model(table, fit_logistic(np.array([r["features"] for r in found]), np.array([r["toxic"] for r in found], float)))


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) for every row, the score from 0 to 1."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["doc_id", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document is kept for testing: the CRC-32 of its id leaves no remainder."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def drop_toxic(docs: DataFrame, model: Model | None, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return docs.where(score("text") < limit)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fold."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))
