"""Toxicity scores from character n-grams.

A text is the mean of the vectors of its words' character n-grams, so an unseen
misspelling shares most of its vectors with the word it hides. Vectors and the
softmax layer above them are trained together on a bounded sample of labelled
texts. As the layer is linear, scoring needs one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, INVERSE, powers, prefix_sums, row_slices, text_bytes
from quarry.sources.tables import load_table

# Bytes per n-gram; a space stands for a word's edge.
SIZES = (3, 4, 5, 6)
BUCKET_BITS = 17
DIMENSIONS = 8

# The model is trained on at most this many labelled texts of each class.
TRAINING_TEXTS = 3000
MIN_TEXTS = 4
EPOCHS = 10
BATCH = 64
STEP = 0.1
# Mean vectors are small; this brings scores into the softmax's working range.
SCALE = 30.0


def gram_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Row range, text starts and, for each n-gram size, the bucket at each byte and whether an n-gram starts there."""
    edge, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(edge, pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), edge, none)
    data, starts = text_bytes(padded)
    for a, b in row_slices(starts):
        part = data[starts[a]:starts[b]]
        part = np.where(ALPHANUMERIC[part], part, 32).astype(np.uint8)
        sums, back = prefix_sums(part), powers(INVERSE, len(part) + 1)
        gaps = np.concatenate([[0], np.cumsum(part == 32)])
        grams = []
        for n in SIZES:
            count = max(0, len(part) - n + 1)
            bucket = (sums[n:n + count] - sums[:count]) * back[:count] >> np.uint64(64 - BUCKET_BITS)
            grams.append((bucket.astype(np.int64), gaps[n - 1:n - 1 + count] == gaps[1:1 + count]))
        yield a, b, starts[a:b + 1] - starts[a], grams


@dataclass
class ToxicityModel:
    """Contribution of each n-gram bucket to the log odds, and the log odds of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        for a, b, starts, grams in gram_buckets(texts):
            total, number = np.zeros(b - a), np.zeros(b - a)
            for bucket, valid in grams:
                ends = np.minimum(starts, len(bucket))
                for into, values in ((total, np.where(valid, self.weights[bucket], 0.0)), (number, valid)):
                    sums = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
                    into += sums[ends[1:]] - sums[ends[:-1]]
            out[a:b] = 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(number, 1), -50, 50)))
        return out


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Fit n-gram vectors and the softmax layer by adaptive gradient steps; without both classes, score the base rate."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    bags = []
    for a, b, starts, grams in gram_buckets(texts):
        for i in range(b - a):
            own = np.concatenate([bucket[starts[i]:starts[i + 1]][valid[starts[i]:starts[i + 1]]] for bucket, valid in grams])
            buckets, counts = np.unique(own, return_counts=True)
            bags.append((buckets.astype(np.int32), (counts * SCALE / max(1, len(own))).astype(np.float32)))
    # Rare n-grams say nothing about other texts; their weights stay 0.
    common = np.bincount(np.concatenate([buckets for buckets, _ in bags]), minlength=1 << BUCKET_BITS) >= MIN_TEXTS
    bags = [(buckets[common[buckets]], weights[common[buckets]]) for buckets, weights in bags]
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen_vectors = np.full(len(vectors), 1e-6, np.float32)
    seen_layer, seen_bias = np.full_like(layer, 1e-6), np.full_like(bias, 1e-6)
    for _ in range(EPOCHS):
        order = draw.permutation(len(bags))
        for part in np.split(order, range(BATCH, len(order), BATCH)):
            index = np.concatenate([bags[i][0] for i in part])
            weight = np.concatenate([bags[i][1] for i in part])
            text = np.repeat(np.arange(len(part)), [len(bags[i][0]) for i in part])
            used, place = np.unique(index, return_inverse=True)
            bag = np.zeros((len(part), len(used)), np.float32)
            bag[text, place] = weight
            mean = bag @ vectors[used]
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            error /= len(part)
            slope = bag.T @ (error @ layer.T)
            for value, seen, change in ((layer, seen_layer, mean.T @ error), (bias, seen_bias, error.sum(0))):
                seen += change ** 2
                value -= STEP * change / np.sqrt(seen)
            seen_vectors[used] += (slope ** 2).mean(1)
            vectors[used] -= STEP * slope / np.sqrt(seen_vectors[used])[:, None]
    odds = layer[:, 1] - layer[:, 0]
    return ToxicityModel(np.where(common, SCALE * vectors @ odds, 0).astype(np.float32), float(bias[1] - bias[0]))


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["id", "score"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled texts of each class, chosen by a hash of their id."""
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("text", "label").toArrow())
    return train(pa.concat_arrays([pa.array([], pa.string()), *[c.cast(pa.string()) for c in sample["text"].chunks]]),
                 sample["label"].to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every whole text; a null or empty text scores the model's base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(lambda b: _scored(b, shared.value), f"id {id_type}, score double").withColumnRenamed("id", id_col))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text in ``documents``; a fifth of the ids is never trained on."""
    docs, labels = load_table(spark, root, "documents"), load_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
