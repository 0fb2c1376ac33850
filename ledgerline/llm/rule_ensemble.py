"""A text quality classifier made of weighted rules.

Shallow boosted trees over text statistics propose conditions that separate good
from bad texts.  Every path from a root is a conjunctive rule; a logistic model
with an L1 penalty gives most rules no weight, and the rest become one Spark
column expression, so scoring a corpus is a projection.

The model is fitted on a sample of labelled rows with a documented bound; the
statistics of every document are measured and scored.  Null texts count as
empty.  Without labels of both kinds every score is the smoothed share of good
labels.  Labels that are null play no part, and the lowest of repeated ones counts.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import measured
from ledgerline.llm.storage import checkpointed

#: The statistics that rules may test, from the measurements of a text.
STATISTICS = {
    "words": "double(n_words)",
    "letters_in_word": "word_chars / greatest(n_words, 1)",
    "symbols_in_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_in_line": "n_words / greatest(n_lines, 1)",
    "capitals": "n_upper / greatest(n_letters, 1)",
    "plain_letters": "n_letters / greatest(word_chars, 1)",
}

#: Labelled rows that a fit uses at most: the first by a hash of the id.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, LEAST_LEAF = 40, 3, 64, 4
PENALTY, STEPS = 2e-3, 600
GOOD_SCORE = 0.7

#: One condition: a statistic's place in STATISTICS, whether it must exceed the bound, and the bound.
Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; the score is the logistic function of the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        """The score over columns named like STATISTICS."""
        names = list(STATISTICS)
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            holds = F.lit(True)
            for at, above, bound in conditions:
                holds = holds & ((F.col(names[at]) > bound) if above else (F.col(names[at]) <= bound))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(x: np.ndarray, conditions: tuple[Condition, ...]) -> np.ndarray:
    held = np.ones(len(x), bool)
    for at, above, bound in conditions:
        held &= (x[:, at] > bound) == above
    return held


def _grow(x: np.ndarray, residual: np.ndarray, bounds: list[np.ndarray], columns: np.ndarray, path: tuple[Condition, ...], rows: np.ndarray, out: list) -> None:
    """Splits ``rows`` where the squared error of the residual falls most, and lists every path."""
    best = (1e-9, None)
    total, n = residual[rows].sum(), len(rows)
    if len(path) < DEPTH:
        for at in columns:
            place = np.searchsorted(bounds[at], x[rows, at])  # the bounds below the value
            count = np.cumsum(np.bincount(place, minlength=len(bounds[at]) + 1))[:-1]
            part = np.cumsum(np.bincount(place, residual[rows], len(bounds[at]) + 1))[:-1]
            fair = (count >= LEAST_LEAF) & (n - count >= LEAST_LEAF)
            gain = np.where(fair, part**2 / np.maximum(count, 1) + (total - part) ** 2 / np.maximum(n - count, 1) - total**2 / n, 0)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (int(at), float(bounds[at][gain.argmax()])))
    if path:
        out.append((path, rows, total / n, best[1] is None))
    if best[1] is None:
        return
    at, bound = best[1]
    above = x[rows, at] > bound
    _grow(x, residual, bounds, columns, (*path, (at, False, bound)), rows[~above], out)
    _grow(x, residual, bounds, columns, (*path, (at, True, bound)), rows[above], out)


def propose_rules(x: np.ndarray, y: np.ndarray, seed: int = 1) -> list[tuple[Condition, ...]]:
    """The distinct paths of boosted trees, each grown on most of the rows and half of the statistics."""
    random = np.random.default_rng(seed)
    bounds = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    score, rules = np.zeros(len(y)), {}
    for _ in range(TREES):
        paths: list = []
        residual = y - 1 / (1 + np.exp(-score))
        rows = np.flatnonzero(random.random(len(y)) < 0.8)
        if len(rows):
            _grow(x, residual, bounds, np.sort(random.permutation(x.shape[1])[: (x.shape[1] + 1) // 2]), (), rows, paths)
        for path, _, mean, leaf in paths:
            rules[tuple(sorted(path))] = None
            if leaf:
                score += 2 * mean * _holds(x, path)
    return list(rules)


def fit_weights(held: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Logistic weights of 0/1 columns under an L1 penalty, by accelerated proximal gradient steps."""
    share = held.mean(axis=0)
    scale = np.maximum(np.sqrt(share * (1 - share)), 0.02)
    z = (held - share) / scale
    rate = 4 / (np.linalg.norm(z, 2) ** 2 / len(y) + 1)
    weights = ahead = np.zeros(z.shape[1])
    intercept = intercept_ahead = float(np.log(y.mean() / (1 - y.mean())))
    for step in range(STEPS):
        error = 1 / (1 + np.exp(-(z @ ahead + intercept_ahead))) - y
        new = ahead - rate * (z.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * PENALTY, 0)
        new_intercept = intercept_ahead - rate * error.mean()
        momentum = step / (step + 3)
        ahead, intercept_ahead = new + momentum * (new - weights), new_intercept + momentum * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    weights = weights / scale
    return float(intercept - weights @ share), weights


def fit(x: np.ndarray, y: np.ndarray) -> RuleModel:
    """A model of ``y`` (0 or 1) from one row of statistics for each text."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleModel(float(np.log(share / (1 - share))), ())
    rules = propose_rules(x, y)
    if not rules:
        return RuleModel(float(np.log(y.mean() / (1 - y.mean()))), ())
    intercept, weights = fit_weights(np.stack([_holds(x, r) for r in rules], axis=1).astype(float), y)
    return RuleModel(intercept, tuple((float(w), r) for w, r in zip(weights, rules, strict=True) if w))


def statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document's id, as ``doc_id``, and its statistics."""
    return measured(docs, id_column).select("doc_id", *[F.expr(e).alias(n) for n, e in STATISTICS.items()])


def held_out() -> Column:
    """Whether a document's label must not be learned from: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 4 == 2


def fit_labels(stats: DataFrame, labels: DataFrame) -> RuleModel:
    """Fits the rules on statistics whose documents have a label and are not held out."""
    quality = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stats.filter(~held_out()).join(quality, "doc_id").orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(SAMPLE_ROWS)
    found = rows.select(*STATISTICS, F.col("quality").cast("double")).toPandas().to_numpy(dtype=float)
    return fit(found[:, :-1], found[:, -1])


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score well, with all their columns.

    All of them, with a warning, if the labels of these documents cannot tell good from
    bad: when there are none, for instance, or only labels of one kind.
    """
    model = fit_labels(statistics(docs.join(F.broadcast(_sampled(labels, docs)), "doc_id", "left_semi")), labels)
    if not model.rules:
        warnings.warn("the labels do not tell good documents from bad ones; all are kept", stacklevel=2)
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    return statistics(rows, "row").filter(model.score() >= GOOD_SCORE).select("doc_id.*")


def _sampled(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids of a bounded sample of the labels that ``docs`` has documents for."""
    usable = labels.filter("quality IS NOT NULL").select("doc_id").filter(~held_out()).distinct()
    return usable.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    stats = checkpointed(statistics(spark.read.parquet(f"{data_dir}/documents.parquet")))
    model = fit_labels(stats, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = stats.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
