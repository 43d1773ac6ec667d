"""A text-quality classifier with learned embeddings of words and character n-grams.

Words and the character n-grams of each word are hashed into buckets, each with
a learned vector. A document is the mean of its vectors, and a softmax layer
turns the mean into class probabilities. As both steps are linear, the trained
model folds into one number per bucket and class, and scoring a text is one
look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_arrays import span_hashes, text_blocks, word_spans

#: Characters in an n-gram of a word. The borders of the word count as characters.
SIZES = (3, 4, 5)
BUCKET_BITS = 16
#: Bucket of the token "same word again", which stands for runs of any word, also of words never seen in training.
AGAIN = 0

_BASE = np.uint64(0xD6E8FEB86659FD93)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _features(block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and n-gram in a block of texts.

    A word that equals the one before it also counts as ``AGAIN``, once for each of its bytes.
    """
    data, shift = block.data, np.uint64(64 - BUCKET_BITS)
    texts = np.arange(len(block.starts))
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts, ends, firsts = word_spans(in_word, block.starts)
    words = span_hashes(data.astype(np.uint16) + 1, starts, ends)
    row = np.repeat(texts, np.diff(firsts))
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1])) + 1
    rows = [row, np.repeat(row[again], (ends - starts)[again])]
    buckets = [words >> shift, np.full(len(rows[1]), AGAIN, np.uint64)]

    # Code points, with every white-space character as a border, and one border before each text and after the last.
    first_byte = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    points = np.where(in_word[first_byte], points, 32)
    places = np.append(0, np.cumsum(first_byte))[np.append(block.starts, len(data))]
    points = np.insert(points, places, 32).astype(np.uint64)
    row = np.repeat(np.append(texts, len(texts)), np.append(np.diff(places) + 1, 1))
    borders = np.append(0, np.cumsum(points == 32))
    gram = np.zeros(len(points), np.uint64)
    for size in range(1, min(max(SIZES), len(points)) + 1):
        n = len(points) - size + 1
        gram = gram[:n] * _BASE + points[size - 1 :]
        if size in SIZES:
            # All but the outer characters lie in one word.
            own = borders[size - 1 : size - 1 + n] == borders[1 : 1 + n]
            buckets.append((gram * _GOLDEN)[own] >> shift)
            rows.append(row[1 : 1 + n][own])
    return np.concatenate(buckets).astype(np.int32), np.concatenate(rows)


@dataclass
class QualityModel:
    """``weights`` has each bucket's share in the log odds of class 1; ``bias`` is that of a text without words."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        out = []
        for block in text_blocks(texts):
            bucket, row = _features(block)
            n = len(block.starts)
            mean = np.bincount(row, self.weights[bucket], n) / np.maximum(1, np.bincount(row, minlength=n))
            out.append(1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def train(labelled: DataFrame, most_rows: int = 4000, dimensions: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Train on whole texts of ``labelled``, which has ``doc_id``, ``text`` and ``label`` (0 or 1).

    Takes at most ``most_rows`` rows, those with the least hash of their id.
    Executors count the features, so that the driver holds at most one number
    per bucket for each of these rows. Classes weigh alike. Without rows of
    both classes every score is 0.5.
    """
    known = labelled.where("label is not null and doc_id is not null")
    # Ids are chosen first, so that no text is sorted or sent to one task for this.
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi")

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            labels, found, counts = part.column(1), [], []
            for block in text_blocks(part.column(0)):
                bucket, row = _features(block)
                both, n = np.unique(row.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
                cuts = np.searchsorted(both >> BUCKET_BITS, np.arange(1, len(block.starts)))
                found += np.split((both & (1 << BUCKET_BITS) - 1).astype(np.int32), cuts)
                counts += [(c / max(1, c.sum())).astype(np.float32) for c in np.split(n, cuts)]
            yield pa.RecordBatch.from_arrays([labels.cast(pa.int32()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))], ["label", "bucket", "share"])

    rows = sample.select("text", "label").mapInArrow(counted, "label int, bucket array<int>, share array<float>").toArrow()
    label = rows["label"].to_numpy()
    buckets = [x.values.to_numpy() for x in rows["bucket"]]
    shares = [x.values.to_numpy() for x in rows["share"]]
    totals = np.bincount(label, minlength=2)
    if not totals[0] or not totals[1]:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    weigh = len(label) / (2 * totals)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(label)):
            b, s = buckets[k], shares[k]
            mean = s @ vectors[b] if len(b) else np.zeros(dimensions, np.float32)
            odds = mean @ output + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[label[k]] -= 1
            error *= step * min(3.0, weigh[label[k]])
            if len(b):
                # Shares are small where a text has many features, so a bucket moves in proportion to its share.
                vectors[b] -= (s / s.max())[:, None] * (output @ error)[None, :]
            output -= np.outer(mean, error)
            bias -= 0.1 * error
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for class 1), from the whole text of each row; null is empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sent.value.scores(part.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
