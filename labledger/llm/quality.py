"""A text quality classifier: averaged subword embeddings with a softmax output.

Words, word pairs and character n-grams are hashed to buckets, each with a learned
vector.  A document is the mean of its vectors, and a softmax over two classes
gives the probability of good quality.  Training is plain stochastic gradient
descent in numpy over a bounded sample of labelled documents; scoring covers every
whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import table

BUCKETS, WIDTH, EPOCHS, RATE = 1 << 15, 8, 5, 20.0
CHAR_GRAMS = (3, 4)
#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 2_500
#: One fold of this many is held out of training.
FOLDS = 5
ACCEPTED = 0.3

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))
_SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's n-grams, one for each occurrence; the first is there in every text, empty ones too."""
    data = np.frombuffer(f" {text or ''} ".encode(), np.uint8).astype(np.uint64)
    gaps = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    starts = gaps[:-1][np.diff(gaps) > 1] + 1
    found = [np.zeros(1, np.uint64)]
    if len(starts):
        place = np.arange(len(data)) - np.repeat(gaps, np.diff(gaps, append=len(data)))
        letters = np.where(place > 0, (data + np.uint64(1)) * _POWERS[place & 63], np.uint64(0))
        word = np.add.reduceat(letters, starts)
        # A word said twice in a row is one feature, whatever the word.
        pair = np.where(word[:-1] == word[1:], np.uint64(1), word[:-1] * np.uint64(3) + word[1:])
        found += [word * _PRIME, pair * _PRIME]
        gram = data
        for size in range(2, max(CHAR_GRAMS) + 1):
            gram = (gram[:-1] << np.uint64(8)) | data[size - 1:]
            if size in CHAR_GRAMS:
                found.append((gram + np.uint64(size)) * _PRIME)
    return (np.concatenate(found) >> _SHIFT).astype(np.int32)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """What each bucket adds to the log-odds of label 1, from (buckets, shares) of each document.

    With two classes the softmax of the mean vector depends only on the difference
    of the two output weights, so that difference times each vector is all that
    scoring needs.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, 2), np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(EPOCHS)])
    for step, i in enumerate(order):
        buckets, shares = bags[i]
        mean = shares @ vectors[buckets]
        scores = np.exp(mean @ output - np.max(mean @ output))
        error = scores / scores.sum()
        error[labels[i]] -= 1
        rate = RATE * (1 - step / len(order))
        back = output @ error
        output -= rate * np.outer(mean, error)
        vectors[buckets] -= rate * np.outer(shares, back)
    return vectors @ (output[:, 1] - output[:, 0])


def fold(key: Column) -> Column:
    """The fold of a row by the checksum of its key as text; null for a null key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(FOLDS))


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
        label: str = "quality", sample: int = SAMPLE) -> np.ndarray:
    """Log-odds of each bucket, learned from at most ``sample`` labelled rows outside fold 0.

    The rows are chosen by a hash of their key, alike at every size.  Only their
    n-gram counts reach the driver, at most one number for each bucket and row.
    Without any labelled row all log-odds are zero.
    """

    @F.arrow_udf("struct<buckets:array<int>,counts:array<int>>")
    def bagged(texts: pa.Array) -> pa.Array:
        bags = [np.unique(features(t.as_py()), return_counts=True) for t in texts]
        offsets = np.cumsum([0, *(len(b) for b, _ in bags)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, np.concatenate([b[k] for b in bags]).astype(np.int32)) for k in (0, 1)]
        return pa.StructArray.from_arrays(lists, ["buckets", "counts"])

    chosen = (labels.where(F.col(label).isin(0, 1) & (fold(F.col(key)) != 0))
              .select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(sample))
    # The sample's size is bounded, so its ids can go to every executor.
    found = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .join(F.broadcast(chosen), F.col("key") == F.col("labelled"))
             .select("key", "label", bagged("text").alias("bag"))
             .select("key", "label", "bag.*").toArrow().sort_by([("key", "ascending"), ("label", "ascending")]))
    if not len(found):
        return np.zeros(BUCKETS, np.float32)
    lists = [found[name].combine_chunks() for name in ("buckets", "counts")]
    offsets = lists[0].offsets.to_numpy()
    buckets, counts = (x.values.to_numpy() for x in lists)
    bags = [(buckets[a:b], (counts[a:b] / counts[a:b].sum()).astype(np.float32))
            for a, b in zip(offsets, offsets[1:], strict=False)]
    return train(bags, found["label"].to_numpy())


def score(text: Column, log_odds: np.ndarray) -> Column:
    """Probability that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        means = np.array([log_odds[features(t.as_py())].mean(dtype=np.float64) for t in texts])
        return pa.array(1 / (1 + np.exp(-np.clip(means, -500, 500))), pa.float64())

    return scored(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of training."""
    docs = table(spark, folder, "documents")
    model = fit(docs, table(spark, folder, "labels"))
    return (docs.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                        score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
