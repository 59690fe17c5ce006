"""Linear text scorer over hashed features, trained from soft labels in one pass.

Features are word-level and hashed into a fixed number of columns, so the model
has a fixed size. Every task sums, per column, the label weights of the texts
that hold it; Spark adds the sums, and their logarithms are the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.bytes import NOT_SPACE, Words, lowered, text_slices

COLUMNS = 1 << 14
#: Words that count fully as evidence; longer texts are no surer than that many words make them.
EVIDENCE = 40

Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _shapes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[48:58], table[65:91], table[97:123], table[128:] = 48, 65, 97, 97
    return table


SHAPES = _shapes()


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, words per row): one feature per lower-case word."""
    data = lowered(data)
    words = Words(data, bounds, NOT_SPACE)
    count = np.diff(words.first)
    return np.repeat(np.arange(len(count)), count), (words.hashes(data) >> np.uint64(50)).astype(np.int64), count


def shape_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, words per row): how each word is written, and whether it repeats the word before.

    Letters, capitals and digits are alike among themselves; marks stay what they are.
    """
    words = Words(data, bounds, NOT_SPACE)
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), count)
    column = (words.hashes(SHAPES[data]) >> np.uint64(50)).astype(np.int64)
    same = words.hashes(data)
    repeats = np.flatnonzero((same[1:] == same[:-1]) & (row[1:] == row[:-1])) + 1
    column[repeats] = 0
    return row, column, count


def fit(
    texts: DataFrame,
    features: Features,
    classes: int,
    smoothing: float = 5.0,
    label: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Weights (classes + 1 rows): log shares of every column in each class, then the log priors.

    ``texts`` has text and ``weights``, an array with the text's share in each class;
    or ``label`` gives these shares from the texts themselves, in the same pass.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes, COLUMNS + 1))
        for part, data, bounds in text_slices(batches, "text"):
            if label is None:
                share = part.column("weights").flatten().to_numpy(zero_copy_only=False).reshape(-1, classes)
            else:
                share = label(data, bounds)
            row, column, count = features(data, bounds)
            for k in range(classes):
                each = share[:, k] / np.maximum(count, EVIDENCE)
                total[k, :COLUMNS] += np.bincount(column, each[row], COLUMNS)
                total[k, COLUMNS] += share[:, k].sum()
        used = np.flatnonzero(total.any(axis=0))
        if len(used):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(total[:, used].T.ravel()), classes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), lists.cast(pa.list_(pa.float64()))], ["column", "sums"]
            )

    rows = (
        texts.select("text", *([F.col("weights").cast("array<double>").alias("weights")] if label is None else []))
        .mapInArrow(sums, "column bigint, sums array<double>")
        .groupBy("column")
        .agg(*[F.sum(F.element_at("sums", k + 1)).alias(f"k{k}") for k in range(classes)])
        .collect()
    )
    total = np.zeros((classes, COLUMNS + 1))
    for column, *values in rows:
        total[:, column] = values
    counts = total[:, :COLUMNS] + smoothing / COLUMNS
    prior = np.log(total[:, COLUMNS] + 1)
    return np.vstack([np.log(counts / counts.sum(axis=1, keepdims=True)), np.resize(prior, COLUMNS)])


def log_scores(weights: np.ndarray, features: Features, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood plus prior of every text and class, and the texts' numbers of words."""
    row, column, count = features(data, bounds)
    classes, rows = len(weights) - 1, len(count)
    scale = np.minimum(count, EVIDENCE) / np.maximum(count, 1)
    found = [np.bincount(row, weights[k][column], rows) * scale + weights[-1, k] for k in range(classes)]
    return np.stack(found, axis=1), count


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
