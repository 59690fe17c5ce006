"""Quality classifier trained without labelled texts.

Several rough rules judge a text from how it is written, each good or bad by its
own measure; each may abstain. Expectation-maximisation over their votes estimates
how often each rule is right on good and on bad texts, and so how likely a text is
bad given all votes: a rule that the others contradict loses weight. These likelihoods then train a
linear scorer over hashed features, which also judges texts on which the rules
are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm import bayes
from gridspark.llm.bytes import NOT_SPACE, Words, text_slices

#: Rules by measure: the most that a rule calls good, and the least that it calls bad.
RULES = {
    "capitals": (0.12, 0.30),
    "marks": (0.06, 0.12),
    "repeats": (0.03, 0.20),
    "tables": (0.01, 0.08),
    "runs": (0.02, 0.15),
    "known": (0.35, 0.42),
}
#: Words of a stretch, within which known words are counted; a whole text repeats more the longer it is.
STRETCH = 200
ROUNDS = 100
#: Shares of right votes on good and on bad texts from which the estimate starts; a rule sees few kinds of bad texts.
START_ACCURACY = (0.98, 0.3)
START_BAD = 0.1
#: Probability of a bad text from which it is rejected.
LEAST_BAD = 0.5


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The rules' measures of every text.

    Shares of capitals, marks, words equal to the one before, table bars, runs of
    marks, and words already used in their stretch of 200 words.
    """
    edge = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
    capital = (data >= 65) & (data <= 90)
    letter = capital | (data >= 97) & (data <= 122) | (data >= 128)
    mark = (data > 32) & ~letter & ((data < 48) | (data > 57)) & (data != 44) & (data != 46)
    twice = np.zeros(len(data), bool)
    twice[1:] = mark[1:] & (data[1:] == data[:-1])
    words = Words(data, bounds, NOT_SPACE)
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), count)
    same = words.hashes(data)
    again = np.flatnonzero((same[1:] == same[:-1]) & (row[1:] == row[:-1])) + 1
    place = np.arange(len(row)) - words.first[row]
    stretch = np.cumsum(place % STRETCH == 0).astype(np.uint64)
    in_stretch = same + stretch * np.uint64(0x9E3779B97F4A7C15)
    new = np.bincount(row[np.unique(in_stretch, return_index=True)[1]], minlength=len(count))
    letters, size, some = np.maximum(edge(letter), 1), np.maximum(np.diff(bounds), 1), np.maximum(count, 1)
    return np.stack(
        [
            edge(capital) / letters,
            edge(mark) / size,
            np.bincount(row[again], minlength=len(count)) / some,
            edge(data == 124) / some,
            edge(twice) / some,
            (count - new) / some,
        ],
        axis=1,
    )


def votes(values: np.ndarray) -> np.ndarray:
    """Vote of every rule on its own measure: 0 abstains, 1 good, 2 bad."""
    good, bad = (np.array([r[i] for r in RULES.values()]) for i in (0, 1))
    return np.where(values >= bad, 2, np.where(values <= good, 1, 0)).astype(np.int64)


def estimate(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Share of right votes of every rule on good (first row) and bad texts, and the share of bad texts.

    Found by expectation-maximisation over the votes of all texts. Abstaining says nothing.
    """
    start = np.repeat(np.array(START_ACCURACY)[:, None], patterns.shape[1], axis=1)
    accuracy, bad = start, START_BAD
    for _ in range(ROUNDS):
        likely = posterior(patterns, accuracy, bad).T * counts
        right = np.stack([likely[0] @ (patterns == 1), likely[1] @ (patterns == 2)])
        accuracy = np.clip((right + start) / (likely @ (patterns > 0) + 1), 0.01, 0.999)
        bad = float(np.clip(likely[1].sum() / max(counts.sum(), 1), 0.001, 0.999))
    return accuracy, bad


def posterior(patterns: np.ndarray, accuracy: np.ndarray, bad: float) -> np.ndarray:
    """Likelihood of good and bad for every row of votes."""
    right, wrong = np.log(accuracy), np.log(1 - accuracy)
    says_good, says_bad = patterns == 1, patterns == 2
    good = says_good @ right[0] + says_bad @ wrong[0] + np.log(1 - bad)
    return bayes.softmax(np.column_stack([good, says_bad @ right[1] + says_good @ wrong[1] + np.log(bad)]))


def train(texts: DataFrame) -> np.ndarray:
    """Weights of the scorer, fitted on all texts of the column ``text`` through the rules' votes."""
    places = 3 ** np.arange(len(RULES))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(places), np.int64)
        for _, data, bounds in text_slices(batches, "text"):
            total += np.bincount(votes(measures(data, bounds)) @ places, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pattern", "n"])

    rows = texts.mapInArrow(voted, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n")).collect()
    patterns = np.array([r[0] for r in rows], np.int64)[:, None] // places % 3
    accuracy, bad = estimate(patterns, np.array([r[1] for r in rows], float))

    def label(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        given = votes(measures(data, bounds))
        return posterior(given, accuracy, bad) * given.any(axis=1)[:, None]

    return bayes.fit(texts, bayes.shape_features, 2, label=label)


def badness(weights: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of a bad text; 0 for texts without words."""
    scores, count = bayes.log_scores(weights, bayes.shape_features, data, bounds)
    return np.where(count > 0, bayes.softmax(scores)[:, 1], 0.0)


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_bad: float = LEAST_BAD
) -> DataFrame:
    """Verdict on every text; one row per input row.

    Returns the id, ``bad`` (probability of a bad text by the trained scorer) and
    ``keep``, false where that reaches ``least_bad``. A null text counts as empty.
    Texts without words show nothing bad and are kept.
    """
    texts = docs.select(F.col(id_column).alias(id_column), F.col(text_column).alias("text"))
    weights = train(texts.select("text"))
    kind = texts.schema[0].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches, "text"):
            bad = badness(weights, data, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(bad), pa.array(bad < least_bad)], [id_column, "bad", "keep"]
            )

    return texts.mapInArrow(scored, f"`{id_column}` {kind}, bad double, keep boolean")


def good_texts(docs: DataFrame, text_column: str = "text", least_bad: float = LEAST_BAD) -> DataFrame:
    """The input rows, all columns included, whose text ``judge_quality`` keeps."""
    weights = train(docs.select(F.col(text_column).alias("text")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches, text_column):
            yield part.filter(pa.array(badness(weights, data, bounds) < least_bad))

    return docs.mapInArrow(kept, docs.schema)
