"""Hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times
that of the word within its class. Class scores are sums of weights of hashed
features: the last word, the last two together, and the words two and three back
by themselves (skips). The table of weights grows with the vocabulary, so that a
larger corpus does not crowd its features together. The most frequent words are classes of their own; the
others are classed by their last letters, so rare and unseen words have a class.
Within a class only a bias per word is fitted, whose best value is known: the
word's smoothed share of the class.

Tasks follow the gradient over their part of the corpus and their weights are
averaged, for a few rounds. Word counts cover the whole training corpus and stay
distributed: a fixed number of frequent words is sent to every task, and the
counts of all other words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.components import stored
from meritgrid.llm.rolling import FOLD, RangeHash, mix, slices, words

SINGLE = 32  # frequent words with a class of their own
ENDINGS = 32  # classes by last letters
CLASSES = SINGLE + ENDINGS
LEAST_ROWS = 1 << 14  # of the table of weights
TAUGHT = CLASSES  # a word that occurs so often, once for each weight of a row, adds a row to the table
BLOCK = 1 << 12  # rows that are averaged together
FREQUENT = 1 << 18  # words whose counts every task gets
END = np.uint64(0x0E0D)  # stands for the end of a text, and before its beginning
BATCH = 2048
RATE = 0.08


@dataclass
class Model:
    weights: np.ndarray  # rows of the hashed features x CLASSES
    bias: np.ndarray  # log of each class's share
    single: np.ndarray  # hashes of the words that are classes, in order
    frequent: np.ndarray  # hashes of frequent words, in order
    log_counts: np.ndarray  # log10(count + 0.5) of these
    log_sizes: np.ndarray  # log10 of each class's total, smoothed


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: the row, hash and class by ending of every token. Each text closes with END."""
    for row, data, bounds in slices(texts):
        folded = FOLD[data]
        start, end, first = words(data, bounds)
        hashes = RangeHash(folded).ranges(start, end)
        letters = folded[end - 1].astype(np.uint64) + np.where(end - start > 1, folded[np.maximum(end - 2, 0)], 0).astype(np.uint64) * np.uint64(256)
        ending = (mix(letters) % np.uint64(ENDINGS)).astype(np.int64)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first) + 1)
        yield row + owner, np.insert(hashes, first[1:], END), np.insert(ending, first[1:], 0)


def _classes(model: Model, tokens: np.ndarray, ending: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(model.single, tokens), len(model.single) - 1)
    return np.where(model.single[at] == tokens, at, SINGLE + ending)


def _features(rows: np.ndarray, tokens: np.ndarray, size: int) -> np.ndarray:
    """The hashed features of the words before each token, as rows of a table of ``size`` rows (a power of two)."""
    back = []
    for k in (1, 2, 3):
        before = np.full(len(tokens), END)
        before[k:] = np.where(rows[k:] == rows[:-k], tokens[:-k], END)
        back.append(before)
    named = (back[0] + np.uint64(1), mix(back[0]) + back[1], back[1] + np.uint64(2), back[2] + np.uint64(3))
    return np.stack([(mix(x) & np.uint64(size - 1)).astype(np.int64) for x in named])


def _probabilities(model: Model, features: np.ndarray) -> np.ndarray:
    scores = model.weights.take(features[0], 0)
    for f in features[1:]:
        scores += model.weights.take(f, 0)
    scores += model.bias
    np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    scores /= (scores @ np.ones(CLASSES, np.float32))[:, None]
    return scores


def _row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sums of runs of rows that begin at ``first``. Most runs are short, so they are added up side by side."""
    size = np.diff(np.append(first, len(values)))
    total = values.take(first, 0)
    for k in np.flatnonzero(size > 8).tolist():
        total[k] = np.ones(size[k], np.float32) @ values[first[k] : first[k] + size[k]]
    short = np.flatnonzero(size <= 8)
    for j in range(1, 8):
        short = short[size[short] > j]
        total[short] += values.take(first[short] + j, 0)
    return total


def _follow_gradient(model: Model, batches: Iterator[pa.RecordBatch]) -> int:
    """Fit the weights to the texts, batch by batch; the number of tokens seen."""
    squares, seen, draw = np.full(len(model.weights), 1.0, np.float32), 0, np.random.default_rng(0)
    for batch in batches:
        for rows, tokens, ending in _tokens(batch.column(0)):
            features, true = _features(rows, tokens, len(model.weights)), _classes(model, tokens, ending)
            order = draw.permutation(len(tokens))
            for part in np.array_split(order, max(1, len(order) // BATCH)):
                slope = _probabilities(model, features[:, part])
                slope[np.arange(len(part)), true[part]] -= 1
                for f in features[:, part]:
                    by = np.argsort(f)
                    first = np.flatnonzero(np.diff(f[by], prepend=-1))
                    total, at = _row_sums(slope.take(by, 0), first), f[by[first]]
                    squares[at] += np.einsum("ij,ij->i", total, total)
                    total *= (RATE * CLASSES**0.5 / np.sqrt(squares[at]))[:, None]
                    model.weights[at] -= total
            seen += len(tokens)
    return seen


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash), ending (its class by last letters) and count over all texts, ends included."""

    def counted(batches):
        for batch in batches:
            parts = [(t, e) for _, t, e in _tokens(batch.column(0))]
            if parts:
                tokens, ending = map(np.concatenate, zip(*parts))
                word, at, count = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[at].astype(np.int32)), pa.array(count)], ["word", "ending", "count"])

    return docs.select("text").mapInArrow(counted, "word long, ending int, count long").groupBy("word", "ending").agg(F.sum("count").alias("count"))


def train(docs: DataFrame, counts: DataFrame, rounds: int = 2) -> Model:
    """Fit a model to the whole texts of ``docs``, whose words ``counts`` holds."""
    context = docs.sparkSession.sparkContext
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
    word, count = top["word"].to_numpy().view(np.uint64), top["count"].to_numpy()
    single, order = np.sort(word[:SINGLE]), np.argsort(word)
    if not len(single):
        single = np.array([END])
    own = F.col("word").isin([int(x) for x in single.view(np.int64)])
    sizes = counts.groupBy(F.when(own, F.col("word")).alias("single"), F.when(~own, F.col("ending")).alias("ending")).agg(F.sum("count").alias("n"), F.count("*").alias("v"), F.count_if(F.col("count") >= TAUGHT).alias("taught")).collect()
    total, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in sizes:  # at most one row for each class
        at = SINGLE + r["ending"] if r["single"] is None else int(np.searchsorted(single, np.int64(r["single"]).view(np.uint64)))
        total[at], kinds[at] = r["n"], r["v"]
    size = max(LEAST_ROWS, 1 << sum(r["taught"] for r in sizes).bit_length())
    unseen = np.where(np.arange(CLASSES) < SINGLE, 0, 1)
    bias = np.log((total + 0.5 * unseen) / (total + 0.5 * unseen).sum() + 1e-12).astype(np.float32)
    model = Model(np.zeros((size, CLASSES), np.float32), bias, single, word[order], np.log10(count[order] + 0.5), np.log10(np.maximum(total + 0.5 * (kinds + unseen), 0.5)))

    for _ in range(rounds):
        shared = context.broadcast(model)

        def fitted(batches):
            given = shared.value
            own = Model(given.weights.copy(), given.bias, given.single, given.frequent, given.log_counts, given.log_sizes)
            if n := _follow_gradient(own, batches):
                for k, block in enumerate(np.split(own.weights, size // BLOCK)):
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([n], pa.int64()), pa.array([block.astype(np.float16).tobytes()])], ["block", "n", "weights"])

        def averaged(rows: pa.Table) -> pa.Table:
            n = rows["n"].to_numpy().astype(np.float64)
            mean = sum(w * np.frombuffer(b.as_py(), np.float16).astype(np.float32) for w, b in zip(n / n.sum(), rows["weights"])).astype(np.float32)
            return pa.table({"block": rows["block"][:1].cast(pa.int32()), "weights": pa.array([mean.tobytes()], pa.binary())})

        # A few long tasks for each core: every one of them returns a whole set of weights.
        parts = docs.select("text").coalesce(2 * context.defaultParallelism).mapInArrow(fitted, "block int, n long, weights binary")
        for row in parts.groupBy("block").applyInArrow(averaged, "block int, weights binary").collect():
            model.weights[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["weights"], np.float32).reshape(BLOCK, CLASSES)
    return model


def score(docs: DataFrame, training: Column, rounds: int = 2) -> DataFrame:
    """Learn from the documents for which ``training`` holds, and score all of ``docs`` (doc_id, text).

    Words are runs without white space, A-Z lower-cased; every text has one more
    token, its end, and a null text has only that. Returns doc_id, n_tokens,
    n_known (tokens that training texts hold), train_tokens, base_score (log10
    probability by smoothed word frequency) and score (by the model), one row
    for each input row; rows without a doc_id and repeated ones are scored each
    by itself.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(training).select("text")
    counts = stored(count_words(texts), "words")
    model = train(texts, counts, rounds)
    n, v = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        given = shared.value
        for batch in batches:
            for rows, tokens, ending in _tokens(batch.column(0)):
                first, size = int(rows[0]), int(rows[-1] - rows[0]) + 1
                own, classes, features = rows - first, _classes(given, tokens, ending), _features(rows, tokens, len(given.weights))
                chance = np.concatenate([_probabilities(given, features[:, k : k + BATCH])[np.arange(len(classes[k : k + BATCH])), classes[k : k + BATCH]] for k in range(0, len(tokens), BATCH)])
                context = np.bincount(own, np.log10(np.maximum(chance, 1e-30)) - given.log_sizes[classes], size)
                at = np.minimum(np.searchsorted(given.frequent, tokens), max(len(given.frequent) - 1, 0))
                known = given.frequent[at] == tokens if len(given.frequent) else np.zeros(len(tokens), bool)
                counts_ = np.bincount(own[known], given.log_counts[at[known]], size) if known.any() else np.zeros(size)
                rare, rare_of = tokens[~known], own[~known]
                order = np.lexsort((rare, rare_of))
                rare, rare_of = rare[order], rare_of[order]
                new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (rare_of[1:] != rare_of[:-1])])[: len(rare)])
                times = np.diff(np.append(new, len(rare)))
                # One row for each text, and one for each of its words whose count is not at hand.
                owner = np.concatenate([np.arange(size), rare_of[new]])
                word = np.concatenate([mix(np.arange(size, dtype=np.uint64) + tokens[0]), rare[new]])
                pad = lambda x: np.concatenate([x, np.zeros(len(new), x.dtype)])
                at_row = pa.array(owner + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(at_row), batch.column(2).take(at_row), *map(pa.array, (word.view(np.int64), np.concatenate([np.zeros(size, np.int64), times]), pad(np.bincount(own, minlength=size)), pad(np.bincount(own[known], minlength=size)), pad(context), pad(counts_)))],
                    ["row", "doc_id", "word", "times", "n_tokens", "n_known", "context", "counts"],
                )

    rows = docs.select("text", F.monotonically_increasing_id().alias("row"), "doc_id").mapInArrow(scored, f"row long, doc_id {kind}, word long, times long, n_tokens long, n_known long, context double, counts double")
    held = F.coalesce("count", F.lit(0))
    summed = rows.join(counts.select("word", "count"), "word", "left").groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(held > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("counts") + F.sum(F.col("times") * F.log10(held + 0.5))).alias("counts"),
        F.sum("context").alias("context"),
    )
    base = F.col("counts") - F.col("n_tokens") * math.log10(n + 0.5 * (v + 1))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("counts") + F.col("context")).alias("score"))
