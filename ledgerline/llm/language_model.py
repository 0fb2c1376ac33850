"""A small gated recurrent language model that scores whole documents.

Counts of all training tokens are gathered with Spark and grow with the corpus.
The most frequent words are in classes of equal size; all other tokens are one
more class.  The network predicts the class and, in a class of frequent words,
the word; in the last class a token has its smoothed share of the counts.  So
every token, seen or not, has a probability, and these sum to one.

The network is fitted by truncated backpropagation on all training documents from
end to end.  They are dealt over a few rounds.  In each, every task learns from its
own documents, starting from the same weights, and Spark averages the weights that
tasks end with.  So the number of updates grows with the corpus.  Scoring carries the
state of a document from window to window up to its end.

Counts of the COMMON most frequent tokens go to every task.  Rarer tokens are
joined with their counts.  Null texts count as empty and hold only the end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.near_duplicates import text_node
from ledgerline.llm.storage import checkpointed
from ledgerline.llm.text_arrays import Texts, ragged, slices

HIDDEN, CLASS_SIZE, CLASSES = 16, 32, 30
WORDS = CLASS_SIZE * CLASSES
#: Tokens whose counts every task has, at most.
COMMON = 100_000
WINDOW, RATE = 32, 0.01
#: How often the weights of all tasks are averaged; each document is learned from in one of the rounds.
ROUNDS = 4
#: Updates that a task makes in a round at least; a task with few texts reads them several times.
UPDATES = 125
#: Parts of its texts that a task reads side by side.
FEWEST_LANES, MOST_LANES = 64, 256
#: Tokens that a task has over all rounds at least, if it can, and those that it holds at a time.
TASK_TOKENS, HELD_TOKENS = 1 << 21, 1 << 22
#: Weights in a row when those of all tasks are averaged.
BLOCK = 4096
SMOOTHING = 0.1
#: Bytes of text that are scored together; many documents side by side keep the steps wide.
SCORED_BYTES = 12 << 20
#: Distinct tokens that a task counts before it passes them on.
COUNTED_TOKENS = 1_000_000

#: The hash that stands for the end of a text.
END = np.uint64(1)


def lower_cased(batch: pa.RecordBatch) -> Texts:
    """The texts with A to Z in lower case."""
    texts = Texts(batch.column("text"))
    texts.data = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data).astype(np.uint8)
    return texts


def _merged(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["token", "n"])

    hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in slices(batches):
        found = np.append(lower_cased(batch).word_hashes(), np.full(batch.num_rows, END))
        own, n = _merged(found, np.ones(len(found), np.int64))
        hashes, counts = _merged(np.append(hashes, own), np.append(counts, n))
        if len(hashes) > COUNTED_TOKENS:
            yield made(hashes, counts)
            hashes, counts = hashes[:0], counts[:0]
    yield made(hashes, counts)


@dataclass
class Counts:
    """The corpus as every task knows it: common tokens sorted by hash, and totals."""

    tokens: np.ndarray
    counts: np.ndarray
    #: Each common token's place among the frequent words, WORDS for all others.
    words: np.ndarray
    n_tokens: int
    n_distinct: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and count of each token; the count is -1 if the token is not common."""
        at = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
        known = self.tokens[at] == hashes
        return np.where(known, self.words[at], WORDS), np.where(known, self.counts[at], -1)

    @property
    def rest_total(self) -> float:
        """What the smoothed counts of all tokens that are no frequent words add up to, one unseen token included."""
        frequent = self.words < WORDS
        return self.n_tokens - self.counts[frequent].sum() + SMOOTHING * (self.n_distinct - frequent.sum() + 1)


def count_tokens(docs: DataFrame) -> tuple[DataFrame, Counts]:
    """The count of every token of ``docs``, as a table and with what tasks need of it."""
    table = checkpointed(docs.select("text").mapInArrow(_counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    totals = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = table.orderBy(F.desc("n"), "token").limit(COMMON).toPandas()
    hashes, counts = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if not len(hashes):
        hashes, counts = np.array([END]), np.zeros(1, np.int64)
    words = np.minimum(np.arange(len(hashes)), WORDS)
    order = np.argsort(hashes)
    return table, Counts(hashes[order], counts[order], words[order], int(totals[0]), int(totals[1]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


class Descent:
    """Gradient descent with a step size of its own for each weight, from running means of gradients and their squares."""

    def __init__(self, rate: float):
        self.rate, self.turn = rate, 0
        self.means: dict[str, np.ndarray] = {}
        self.squares: dict[str, np.ndarray] = {}

    def update(self, weights: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in grads.items():
            mean, square = self.means.setdefault(k, np.zeros_like(g)), self.squares.setdefault(k, np.zeros_like(g))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            weights[k] -= (self.rate * (mean / (1 - 0.9**self.turn)) / (np.sqrt(square / (1 - 0.99**self.turn)) + 1e-8)).astype(np.float32)


class Network:
    """A gated recurrent unit with an output factored into word classes."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "inputs": start(WORDS + 1, 3 * HIDDEN),  # update gate, reset gate, candidate
            "states": start(HIDDEN, 3 * HIDDEN),
            "classes": start(HIDDEN, CLASSES + 1),
            "class_bias": np.zeros(CLASSES + 1, np.float32),
            "words": start(CLASSES, HIDDEN, CLASS_SIZE),
            "word_bias": np.zeros((CLASSES, CLASS_SIZE), np.float32),
        }

    def set_weights(self, flat: np.ndarray) -> None:
        """Takes all weights from one array, in their order."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {k: part.reshape(w.shape).copy() for (k, w), part in zip(self.weights.items(), np.split(flat, ends[:-1]), strict=True)}

    def step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state of each document, and what backpropagation needs."""
        x, s = self.weights["inputs"][word], state @ self.weights["states"]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate = np.tanh(x[:, 2 * HIDDEN :] + reset * s[:, 2 * HIDDEN :])
        return candidate + update * (state - candidate), (word, state, update, reset, candidate, s[:, 2 * HIDDEN :])

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target word, or of the last class for WORDS."""
        classes = targets // CLASS_SIZE
        out = _log_softmax(states @ self.weights["classes"] + self.weights["class_bias"])[np.arange(len(targets)), classes]
        order = np.argsort(classes.astype(np.int8), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if a < b:
                rows = order[a:b]
                out[rows] += _log_softmax(states[rows] @ self.weights["words"][c] + self.weights["word_bias"][c])[np.arange(b - a), targets[rows] % CLASS_SIZE]
        return out

    def gradients(self, words: np.ndarray, targets: np.ndarray, state: np.ndarray, begins: np.ndarray | None = None) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window (steps by lanes), and the state after it.

        The state is cleared where ``begins`` is set.  Targets below zero do not count.
        """
        w = self.weights
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        states, saved = [], []
        for i, word in enumerate(words):
            if begins is not None:
                state = state * ~begins[i][:, None]
            state, step = self.step(word, state)
            states.append(state)
            saved.append(step)
        h, t = np.concatenate(states), targets.ravel()
        rows, classes = np.arange(len(t)), t // CLASS_SIZE
        error = np.exp(_log_softmax(h @ w["classes"] + w["class_bias"]))
        error[rows, classes] -= 1
        error[t < 0] = 0
        grads["classes"], grads["class_bias"] = h.T @ error, error.sum(axis=0)
        back = error @ w["classes"].T
        order = np.argsort(classes.astype(np.int8), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if a < b:
                own = order[a:b]
                error = np.exp(_log_softmax(h[own] @ w["words"][c] + w["word_bias"][c]))
                error[np.arange(len(own)), t[own] % CLASS_SIZE] -= 1
                grads["words"][c], grads["word_bias"][c] = h[own].T @ error, error.sum(axis=0)
                back[own] += error @ w["words"][c].T
        back = back.reshape(len(words), -1, HIDDEN)
        later, to_inputs = np.zeros_like(state), [None] * len(words)
        for i in range(len(words) - 1, -1, -1):
            _, before, update, reset, candidate, inner = saved[i]
            d = back[i] + later
            d_candidate = d * (1 - update) * (1 - candidate**2)
            d_update = d * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * inner * reset * (1 - reset)
            d_states = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            to_inputs[i] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            grads["states"] += before.T @ d_states
            later = d * update + d_states @ w["states"].T
            if begins is not None:
                later *= ~begins[i][:, None]
        order = np.argsort(words.ravel().astype(np.int16), kind="stable")
        found, first = np.unique(words.ravel()[order], return_index=True)
        grads["inputs"][found] = np.add.reduceat(np.concatenate(to_inputs)[order], first)
        return {k: g / max(1, (t >= 0).sum()) for k, g in grads.items()}, state

    def fit(self, words: np.ndarray, sizes: np.ndarray, end: int, descent: Descent) -> None:
        """Learns once from every token of the documents, given as words with their ends and as numbers of words.

        The documents stand one after the other in lanes of equal length that are read side by side.
        A lane that begins inside a document first reads the window before, for its state.
        """
        order = np.random.default_rng(descent.turn).permutation(len(sizes))
        stream = ragged(words, (np.cumsum(sizes) - sizes)[order], sizes[order])
        first = np.zeros(len(stream), bool)
        first[np.cumsum(sizes[order]) - sizes[order]] = True
        before = np.where(first, end, np.append(end, stream[:-1]))
        lanes = min(max(len(stream) // (UPDATES * WINDOW), FEWEST_LANES), MOST_LANES, -(-len(stream) // WINDOW))
        length = -(-len(stream) // lanes)
        starts = np.arange(0, len(stream), length)
        state = np.zeros((len(starts), HIDDEN), np.float32)
        for i in range(-WINDOW, 0):
            at = np.maximum(starts + i, 0)
            state, _ = self.step(before[at], state * ~first[at][:, None])
        for i in range(0, length, WINDOW):
            steps = np.arange(i, min(i + WINDOW, length))[:, None]
            at = np.minimum(starts + steps, len(stream) - 1)
            targets = np.where(starts + steps < len(stream), stream[at], -1)
            grads, state = self.gradients(before[at], targets, state, first[at])
            descent.update(self.weights, grads)

    def score(self, words: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of each whole document, with its state carried from window to window."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")  # documents still running are always the first
        lengths, starts = lengths[order], offsets[:-1][order]
        total, state = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
        last, at = np.full(len(order), end), 0
        while len(lengths) and at < lengths[0]:
            states, targets, owners = [], [], []
            size = 0
            while at < lengths[0] and size < 1 << 15:  # tokens whose outputs are computed together
                n = int(np.searchsorted(-lengths, -at, side="left"))  # documents longer than `at`
                state[:n], _ = self.step(last[:n], state[:n])
                last[:n] = words[starts[:n] + at]
                states.append(state[:n].copy())
                targets.append(last[:n].copy())
                owners.append(np.arange(n))
                size += n
                at += 1
            total += np.bincount(np.concatenate(owners), self.log_probabilities(np.concatenate(states), np.concatenate(targets)), len(total))
        out = np.empty(len(order))
        out[order] = total
        return out


def _word_stream(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all documents, each with its end, and each document's bounds."""
    texts = lower_cased(batch)
    return np.insert(texts.word_hashes(), texts.word_offsets[1:], END), texts.word_offsets + np.arange(len(texts.word_offsets))


def _dealt_words(docs: DataFrame, counts: Counts) -> DataFrame:
    """All documents as words with their ends, many to a row, dealt over the rounds."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in slices(batches):
            hashes, offsets = _word_stream(batch)
            words, sizes = counts.look_up(hashes)[0].astype(np.int16), np.diff(offsets)
            turns = (seen + np.arange(len(sizes))) % ROUNDS
            seen += len(sizes)
            own = [np.flatnonzero(turns == turn) for turn in range(ROUNDS)]
            columns = [
                pa.array(range(ROUNDS), pa.int32()),
                pa.array([ragged(words, offsets[:-1][rows], sizes[rows]).tobytes() for rows in own], pa.binary()),
                pa.array([sizes[rows].astype(np.int64).tobytes() for rows in own], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["turn", "words", "sizes"])

    return checkpointed(docs.select("text").mapInArrow(dealt, "turn int, words binary, sizes binary"))


def _mean_block(rows: pa.Table) -> pa.Table:
    """The mean of one block of weights over all tasks, each counted by its tokens."""
    rows = rows.sort_by("task")
    tokens = rows["tokens"].to_numpy()
    total = sum(n * np.frombuffer(part.as_py(), np.float32).astype(float) for n, part in zip(tokens, rows["part"], strict=True))
    return pa.table({"block": rows["block"][:1], "part": pa.array([(total / tokens.sum()).astype(np.float32).tobytes()], pa.binary())})


def fit_network(docs: DataFrame, counts: Counts) -> Network:
    """Learns from all documents, wherever they lie."""
    network, end = Network(), int(counts.look_up(np.array([END]))[0][0])
    dealt = _dealt_words(docs, counts)
    for turn in range(ROUNDS):
        rate = RATE * (1 - turn / ROUNDS)

        def fitted(batches: Iterator[pa.RecordBatch], network: Network = network, rate: float = rate) -> Iterator[pa.RecordBatch]:
            descent, words, sizes, held, tokens = Descent(rate), [], [], 0, 0
            for batch in batches:
                for w, s in zip(batch.column("words"), batch.column("sizes"), strict=True):
                    words.append(np.frombuffer(w.as_py(), np.int16))
                    sizes.append(np.frombuffer(s.as_py(), np.int64))
                    held, tokens = held + len(words[-1]), tokens + len(words[-1])
                    if held >= HELD_TOKENS:
                        network.fit(np.concatenate(words), np.concatenate(sizes), end, descent)
                        words, sizes, held = [], [], 0
            while held:
                network.fit(np.concatenate(words), np.concatenate(sizes), end, descent)
                if descent.turn >= UPDATES:
                    break
            if tokens:
                flat = np.concatenate([w.ravel() for w in network.weights.values()])
                parts = [flat[i : i + BLOCK].tobytes() for i in range(0, len(flat), BLOCK)]
                task = TaskContext.get().partitionId()
                columns = [pa.array(range(len(parts)), pa.int32()), pa.array([task] * len(parts), pa.int32()), pa.array([tokens] * len(parts), pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "task", "tokens", "part"])

        own = dealt.filter(F.col("turn") == turn).select("words", "sizes").coalesce(max(1, counts.n_tokens // TASK_TOKENS))
        blocks = own.mapInArrow(fitted, "block int, task int, tokens long, part binary").groupBy("block").applyInArrow(_mean_block, "block int, part binary").collect()
        if blocks:
            network = Network()
            network.set_weights(np.concatenate([np.frombuffer(b["part"], np.float32) for b in sorted(blocks, key=lambda b: b["block"])]))
    return network


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probabilities of every whole document under the model and under smoothed token counts.

    ``docs`` has doc_id and text; ``learned`` marks the rows to learn from.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), learned.alias("learned"))
    table, counts = count_tokens(rows.filter("learned"))
    network = fit_network(rows.filter("learned"), counts)
    end = int(counts.look_up(np.array([END]))[0][0])
    base_total = counts.n_tokens + SMOOTHING * (counts.n_distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SCORED_BYTES):
            words, known, rare, logs, sizes = [], [], [], [], []
            for part in slices([batch]):
                hashes, offsets = _word_stream(part)
                word, count = counts.look_up(hashes)
                common = count >= 0
                log = np.where(common, np.log10(np.maximum(count, 0) + SMOOTHING), 0)
                both = np.stack([log, np.where(word == WORDS, log, 0), count > 0], axis=1)
                logs.append(np.add.reduceat(both, offsets[:-1]))
                place = np.flatnonzero(~common)
                rare.append(hashes[place])
                known.append(np.diff(np.searchsorted(place, offsets)))
                words.append(word.astype(np.int16))
                sizes.append(np.diff(offsets))
            sizes, known, logs = np.concatenate(sizes), np.concatenate(known), np.concatenate(logs)
            words = np.concatenate(words)
            offsets = np.append(0, np.cumsum(sizes))
            n_rest = np.add.reduceat((words == WORDS).astype(np.int64), offsets[:-1])
            neural = network.score(words, offsets, end) / np.log(10)
            columns = [
                pa.array(sizes), pa.array(logs[:, 2].astype(np.int64)), pa.array(logs[:, 0] - sizes * np.log10(base_total)),
                pa.array(neural + logs[:, 1] - n_rest * np.log10(counts.rest_total)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(known)), pa.int32()), pa.array(np.concatenate(rare).view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), *columns], names=["doc_id", "node", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc_id", text_node().alias("node"), "text").mapInArrow(scored, f"doc_id {kind}, node long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    found = checkpointed(found)
    # Rare tokens add the same amount to both scores; all copies of a text share it.
    rare = found.groupBy("node").agg(F.first("rare").alias("rare")).select("node", F.explode("rare").alias("token")).groupBy("node", "token").count()
    rare = rare.join(table, "token", "left").groupBy("node").agg(
        F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("count")).otherwise(0)).alias("rare_known"),
    )
    more = F.coalesce("rare_score", F.lit(0.0))
    return found.drop("rare").join(rare, "node", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(counts.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def held_out() -> Column:
    """Whether a document must not be learned from: a fixed tenth of the ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 10 == 0


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, with the model learned from nine tenths of them."""
    scores = score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
