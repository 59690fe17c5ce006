"""Mixing a corpus to target weights of domains.

Texts belong to domains softly: a classifier trained on labelled texts predicts
each text's share in every domain. Rates say how often a text is to be used;
they are nonnegative and fitted by projected Newton steps, so that the domains'
expected numbers of words meet their targets. A rate follows from the text's
shares and all earlier steps, so that a step only sums a handful of totals in
Spark. Targets that no mix of the texts can meet are logged with what was reached.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm import bayes
from gridspark.llm.bytes import text_slices
from gridspark.session import materialize

log = logging.getLogger(__name__)

STEPS = 40
#: Relative distance from the targets at which fitting ends.
CLOSE = 1e-4


def memberships(docs: DataFrame, labelled: DataFrame, domains: list[str], id_column: str = "doc_id") -> DataFrame:
    """Words and domain shares of every text, by a classifier trained on ``labelled`` (text, domain)."""
    one_hot = F.array(*[(F.col("domain") == d).cast("double") for d in domains])
    weights = bayes.fit(
        labelled.where(F.col("domain").isin(domains)).select("text", one_hot.alias("weights")),
        bayes.word_features,
        len(domains),
    )
    docs = docs.select(id_column, "text")
    kind = docs.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches, "text"):
            scores, count = bayes.log_scores(weights, bayes.word_features, data, bounds)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bayes.softmax(scores).ravel()), len(domains))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(count, pa.int64()), lists.cast(pa.list_(pa.float64()))],
                [id_column, "n_words", "shares"],
            )

    return docs.mapInArrow(run, f"`{id_column}` {kind}, n_words bigint, shares array<double>")


def _rates(shares: np.ndarray, steps: list[np.ndarray], least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Rate of every text after the steps, and whether the last step left it between the bounds."""
    rates, free = np.full(len(shares), min(max(1.0, least), most)), np.ones(len(shares), bool)
    for step in steps:
        rates = rates - shares @ step
        free = (rates > least) & (rates < most)
        rates = np.clip(rates, least, most)
    return rates, free


def _matrix(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch.column("shares").flatten().to_numpy(zero_copy_only=False).reshape(-1, domains)


def mix(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    least_rate: float = 0.0,
    most_rate: float = np.inf,
    id_column: str = "doc_id",
) -> DataFrame:
    """Rate of every text such that the domains' expected words have the target weights.

    ``labelled`` has text and domain; ``targets`` maps domains to weights, which
    are scaled to sum to one. With ``least_rate`` 0 the mix has as many words as
    the corpus; above 0 it has as many as it needs to hold every text at that
    rate. Rates have no upper bound unless ``most_rate`` sets one. A domain of
    which no text has the target share cannot reach it; the others then share
    the mix. Targets that are missed are logged. Returns one row per input row: the id, ``n_words``, ``shares`` (in the
    order of ``targets``), ``rate`` and ``copies``: the rate rounded up or down
    at random, seeded by the id, so that it is right on average. Texts without
    words have the labelled texts' overall shares. Without labelled texts all
    shares are equal.
    """
    domains, k = list(targets), len(targets)
    goal = np.array([targets[d] for d in domains], float)
    goal /= goal.sum()
    members = materialize(memberships(docs, labelled, domains, id_column))

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Words of every domain at the present rates, and products of the shares over the texts free to move."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k + 1, k))
            for batch in batches:
                shares, words = _matrix(batch, k), batch.column("n_words").to_numpy()
                rates, free = _rates(shares, steps, least_rate, most_rate)
                total += np.vstack([rates * words @ shares, (shares * (words * free)[:, None]).T @ shares])
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in total.ravel()], names)

        names = [f"t{i}" for i in range(k * (k + 1))]
        summed = members.mapInArrow(run, ", ".join(f"{n} double" for n in names)).agg(*[F.sum(n) for n in names])
        total = np.array([v or 0.0 for v in summed.first()]).reshape(k + 1, k)
        return total[0], total[1:]

    most_shares = [F.max(F.element_at("shares", i + 1)) for i in range(k)]
    size, *highest = [v or 0.0 for v in members.where("n_words > 0").agg(F.sum("n_words"), *most_shares).first()]
    within = (np.array(highest) >= goal) & ((goal > 0) | (least_rate == 0))
    wanted = goal * within / max((goal * within).sum(), 1e-9)
    steps: list[np.ndarray] = []
    tried = []
    for _ in range(STEPS + 1):
        reached, spread = totals(steps)
        if least_rate > 0:
            size = (reached[wanted > 0] / wanted[wanted > 0]).max(initial=0.0)
        missing = (reached - size * wanted) * within
        tried.append((np.abs(missing).max(), len(steps), reached))
        if tried[-1][0] <= CLOSE * max(size, 1):
            break
        steps.append(np.linalg.pinv(spread * np.outer(within, within), rcond=1e-9) @ missing)
    _, used, reached = min(tried, key=lambda t: t[:2]) if len(steps) > STEPS else tried[-1]
    met = len(steps) <= STEPS and within.all()
    steps = steps[:used]
    if size > 0 and not met:
        shown = (f"{d} {r:.4f} of {g:.4f}" for d, r, g in zip(domains, reached / max(reached.sum(), 1e-9), goal))
        log.warning("the mix misses its targets; shares of words reached: %s", ", ".join(shown))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = pa.array(_rates(_matrix(batch, k), steps, least_rate, most_rate)[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, rates], [*batch.schema.names, "rate"])

    kind = members.schema[0].dataType.simpleString()
    result = members.mapInArrow(rated, f"`{id_column}` {kind}, n_words bigint, shares array<double>, rate double")
    draw = F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) / float(1 << 20)
    return result.withColumn("copies", F.floor(F.round(F.col("rate"), 9) + draw).cast("int"))
