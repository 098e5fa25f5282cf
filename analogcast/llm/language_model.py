"""A gated recurrent language model in numpy that scores complete documents.

The output softmax is factored by classes: from everything read so far, the
network predicts the class of the next word, then the word among those of its
class. The most frequent words have vectors of their own for both, and the top
few are classes of their own. Less frequent words are seen often enough to learn
when their class comes, not which of them: they share a class and its
probability by their counts. Spark counts the words, trains copies of the network
on all partitions and averages them, and scores every document with its state
carried from window to window.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from analogcast.llm.common import add_columns, as_bytes, chunks, saved, tidy

END = b"\n"  # closes every text; no word can hold it
HEAD = 200_000  # frequent words that every task knows; the others are looked up by a join
MODELLED = 1024  # most frequent words, which have vectors of their own
SINGLE, GROUPS, BINS = 32, 16, 15  # classes of one such word, of several, and of less frequent words
CLASSES = SINGLE + GROUPS + BINS + 1
UNITS = MODELLED + BINS + 1  # what the network reads: a modelled word, or the class of another
HIDDEN = 24
LANES, WINDOW, RATE = 512, 20, 0.01
MIN_STEPS = 50  # a short stream is read in fewer lanes, so that the network still learns
SMOOTH = 0.1
CHUNK = 6_000_000


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words between white space, then the end."""
    return [*text.lower().split(), END]


def softmax(states: np.ndarray, weights: np.ndarray, bias: np.ndarray,
            chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each row's chosen output; to ``learn``, also the probabilities of all."""
    out = states @ weights.T
    out += bias
    picked = out[np.arange(len(out)), chosen]
    np.exp(out, out=out)  # states lie between -1 and 1, so this stays finite
    total = out @ np.ones(len(bias), np.float32)
    return picked - np.log(total), np.divide(out, total[:, None], out=out) if learn else None


class Network:
    """GRU over units; ``weights`` is one flat vector, so that copies can be averaged.

    ``classes`` gives the class of each unit. The words of group ``i`` are the units
    from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    SHAPES = {"x": (UNITS, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "o": (CLASSES, HIDDEN), "w": (MODELLED, HIDDEN),
              "b": (CLASSES,), "c": (MODELLED,)}

    def __init__(self, weights: np.ndarray, classes: np.ndarray, bounds: np.ndarray):
        self.weights = weights.astype(np.float32)
        self.classes, self.bounds = classes.astype(np.uint8), bounds
        self.parts, self.grads = {}, {}
        self.grad = np.zeros_like(self.weights)
        at = 0
        for name, shape in self.SHAPES.items():
            n = int(np.prod(shape))
            self.parts[name] = self.weights[at:at + n].reshape(shape)
            self.grads[name] = self.grad[at:at + n].reshape(shape)
            at += n
        self.moments = np.zeros((2, at), np.float32)
        self.steps = 0

    @classmethod
    def initial(cls, class_counts: np.ndarray, word_counts: np.ndarray, seed: int = 1) -> np.ndarray:
        """Small random weights, and output biases that give the frequencies of classes and words."""
        random = np.random.default_rng(seed)
        sizes = [int(np.prod(s)) for s in cls.SHAPES.values()]
        weights = random.normal(0, 0.1, sum(sizes)).astype(np.float32)
        biases = weights[-CLASSES - MODELLED:]
        biases[:CLASSES] = np.log((class_counts + SMOOTH) / (class_counts + SMOOTH).sum())
        biases[CLASSES:] = 0
        biases[CLASSES:CLASSES + len(word_counts)] = np.log((word_counts + SMOOTH) / word_counts.max(initial=1))
        return weights

    def read(self, inputs: np.ndarray, state: np.ndarray, closing: int) -> tuple[np.ndarray, list]:
        """States after each step of a window (steps x lanes); a text's first step starts afresh."""
        u, states, memory = self.parts["u"], [], []
        given = self.parts["x"][inputs]
        fresh = (inputs != closing)[:, :, None].astype(np.float32)
        for x, keep in zip(given, fresh):
            before = state * keep
            h = before @ u
            gates = x[:, :2 * HIDDEN] + h[:, :2 * HIDDEN]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * h[:, 2 * HIDDEN:])
            state = new + z * (before - new)
            states.append(state)
            memory.append((before, keep, z, r, new, h[:, 2 * HIDDEN:]))
        return np.stack(states), memory

    def predict(self, states: np.ndarray, targets: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target after its state: of its class, then of the word in it.

        To ``learn``, also sets the gradients of both outputs and returns that of the states.
        """
        g, p, classes = self.grads, self.parts, self.classes[targets]
        found, error = softmax(states, p["o"], p["b"], classes, learn)
        back = None
        if learn:
            error[np.arange(len(error)), classes] -= 1
            error /= len(states)
            g["o"][:], g["b"][:], back = error.T @ states, error.sum(0), error @ p["o"]
            g["w"][:] = g["c"][:] = 0
        order = np.argsort(classes, kind="stable")
        edges = np.searchsorted(classes[order], np.arange(SINGLE, SINGLE + GROUPS + 1))
        for i in range(GROUPS):
            rows = order[edges[i]:edges[i + 1]]
            if not len(rows):
                continue
            words, chosen, here = slice(self.bounds[i], self.bounds[i + 1]), targets[rows] - self.bounds[i], states[rows]
            inside, error = softmax(here, p["w"][words], p["c"][words], chosen, learn)
            found[rows] += inside
            if learn:
                error[np.arange(len(error)), chosen] -= 1
                error /= len(states)
                g["w"][words], g["c"][words] = error.T @ here, error.sum(0)
                back[rows] += error @ p["w"][words]
        return found, back

    def learn(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray, closing: int) -> np.ndarray:
        """One step of truncated backpropagation through a window; returns the state after it."""
        states, memory = self.read(inputs, state, closing)
        g, p = self.grads, self.parts
        _, back = self.predict(states.reshape(-1, HIDDEN), targets.ravel(), learn=True)
        back = back.reshape(states.shape)
        g["u"][:] = 0
        later, given = np.zeros_like(state), np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        for i in range(len(inputs) - 1, -1, -1):
            before, keep, z, r, new, h = memory[i]
            d = back[i] + later
            d_new = d * (1 - z) * (1 - new * new)
            d_z = d * (before - new) * z * (1 - z)
            d_r = d_new * h * r * (1 - r)
            given[i] = np.concatenate([d_z, d_r, d_new], 1)
            through = np.concatenate([d_z, d_r, d_new * r], 1)
            g["u"] += before.T @ through
            later = (d * z + through @ p["u"].T) * keep
        ids, flat = inputs.ravel(), given.reshape(-1, 3 * HIDDEN)
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(ids[order]) > 0])
        g["x"][:] = 0
        g["x"][ids[order[first]]] = np.add.reduceat(flat[order], first)
        self._step()
        return states[-1]

    def _step(self) -> None:
        """Adam."""
        self.steps += 1
        first, second = self.moments
        first += 0.1 * (self.grad - first)
        second += 0.001 * (self.grad ** 2 - second)
        self.weights -= (RATE / (1 - 0.9 ** self.steps) * first
                         / (np.sqrt(second / (1 - 0.999 ** self.steps)) + 1e-8))


class Vocabulary:
    """Units, classes and probabilities of the frequent words, from their counts in order of frequency."""

    def __init__(self, words: list[bytes], counts: np.ndarray, total: int, distinct: int):
        if END in words:  # always a unit of its own, since it tells where texts begin
            at = words.index(END)
            words = [END, *words[:at], *words[at + 1:]]
            counts = np.r_[counts[at], counts[:at], counts[at + 1:]]
        self.index = {w: i for i, w in enumerate(words)}
        self.closing = 0 if words else UNITS - 1

        def parts(rest: np.ndarray, n: int) -> np.ndarray:
            """``n`` parts of similar total, by position."""
            return (np.cumsum(rest) - rest) * n // max(1, rest.sum())
        grouped = SINGLE + parts(counts[SINGLE:MODELLED], GROUPS)
        self.units = np.r_[np.arange(min(MODELLED, len(words))), MODELLED + parts(counts[MODELLED:], BINS),
                           UNITS - 1].astype(np.int64)
        self.unit_classes = np.r_[np.arange(SINGLE), grouped, np.full(MODELLED - SINGLE - len(grouped), SINGLE + GROUPS - 1),
                                  np.arange(SINGLE + GROUPS, CLASSES)].astype(np.int64)
        self.bounds = SINGLE + np.searchsorted(grouped, np.arange(SINGLE, SINGLE + GROUPS + 1))
        classes = self.unit_classes[self.units[:-1]]
        self.rare_total, self.rare_distinct = total - int(counts.sum()), distinct - len(words)
        self.class_counts = np.bincount(classes, counts, CLASSES)
        self.class_counts[-1] = self.rare_total
        self.word_counts = counts[:MODELLED]
        members = np.bincount(classes, minlength=CLASSES)
        smoothed = counts + SMOOTH
        inside = np.log10(smoothed / (self.class_counts + SMOOTH * members)[classes])
        inside[:MODELLED] = 0  # the network tells these apart
        # Rare words add their own share later, so they stand for zero here.
        self.in_class = np.r_[inside, 0]
        self.base = np.r_[np.log10(smoothed / (total + SMOOTH * (distinct + 1))), 0]

    def network(self, weights: np.ndarray) -> Network:
        return Network(weights, self.unit_classes, self.bounds)

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Places in the list of frequent words; rare words share the last."""
        find, rare = self.index.get, len(self.index)
        return np.array([find(w, rare) for w in words], np.int64)


def train_here(network: Network, units: np.ndarray, closing: int) -> None:
    """Read a stream of closed texts once, in parallel lanes with states carried along."""
    lanes = min(LANES, len(units) // (WINDOW * MIN_STEPS) + 1)
    length = (len(units) - 1) // lanes
    if not length:
        return
    before = np.r_[closing, units[:-1]]
    inputs, targets = (x[:lanes * length].reshape(lanes, length).T for x in (before, units))
    state = np.zeros((lanes, HIDDEN), np.float32)
    for at in range(0, length, WINDOW):
        state = network.learn(inputs[at:at + WINDOW], targets[at:at + WINDOW], state, closing)


def score_units(network: Network, texts: list[np.ndarray], closing: int) -> list[float]:
    """Log10 probability of every complete text's units.

    Texts are queued in lanes of similar length and read window by window, with
    each lane's state carried over. Fewer lanes have longer windows.
    """
    lanes: list[list[int]] = [[] for _ in range(min(LANES, len(texts) // 4 + 1))]
    queue = [(0, i) for i in range(len(lanes))]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = queue[0]
        lanes[lane].append(i)
        heapq.heapreplace(queue, (length + len(texts[i]), lane))
    lengths, order = map(np.array, zip(*sorted(queue, reverse=True)))
    lanes = [lanes[i] for i in order if lanes[i]]
    grid = np.full((int(lengths[0]) + 1, len(lanes)), closing, np.int64)
    for j, lane in enumerate(lanes):
        grid[1:lengths[j] + 1, j] = np.concatenate([texts[i] for i in lane])
    found = np.empty((len(grid) - 1, len(lanes)))
    state = np.zeros((len(lanes), HIDDEN), np.float32)
    at = 0
    while at < len(found):
        on = int((lengths > at).sum())  # longer lanes come first, so finished ones drop off
        window = max(WINDOW, WINDOW * LANES // 2 // on)
        targets = grid[at + 1:at + window + 1, :on]
        states, _ = network.read(grid[at:at + len(targets), :on], state[:on], closing)
        state = states[-1]
        found[at:at + len(targets), :on] = network.predict(states.reshape(-1, HIDDEN), targets.ravel())[0].reshape(targets.shape)
        at += len(targets)
    out = [0.0] * len(texts)
    for j, lane in enumerate(lanes):
        at = 0
        for i in lane:
            out[i] = float(found[at:at + len(texts[i]), j].sum()) / np.log(10)
            at += len(texts[i])
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", CHUNK):
        counts: Counter[bytes] = Counter()
        for text in as_bytes(batch.column("text")):
            counts.update(tokens(text))
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())],
                                         names=["word", "n"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold weight vectors of some tasks into one, weighted by the tokens behind each."""
    total, weight = 0.0, 0
    for batch in batches:
        for n, w in zip(batch.column("n").to_pylist(), batch.column("weights").to_pylist()):
            total, weight = total + n * np.frombuffer(w, "<f4").astype(np.float64), weight + n
    if weight:
        yield pa.RecordBatch.from_arrays([pa.array([weight], pa.int64()),
                                          pa.array([(total / weight).astype("<f4").tobytes()], pa.binary())],
                                         names=["n", "weights"])


def train(texts: DataFrame, slices: Column, vocabulary: Vocabulary) -> np.ndarray:
    """Train on every row of ``texts`` once, in two rounds with averaged weights after each.

    ``slices`` deals the rows 0 to 7; the first round reads slice 0.
    """
    weights = Network.initial(vocabulary.class_counts, vocabulary.word_counts)
    for part in (texts.where(slices == 0), texts.where(slices != 0)):
        def run(batches: Iterator[pa.RecordBatch], start=weights) -> Iterator[pa.RecordBatch]:
            network, n = vocabulary.network(start), 0
            for batch in chunks(batches, "text", CHUNK):
                words = [w for t in as_bytes(batch.column("text")) for w in tokens(t)]
                train_here(network, vocabulary.units[vocabulary.ids(words)], vocabulary.closing)
                n += len(words)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n], pa.int64()), pa.array([network.weights.tobytes()], pa.binary())],
                    names=["n", "weights"])
        schema = "n long, weights binary"
        folded = part.select("text").mapInArrow(tidy(run), schema).repartition(16).mapInArrow(_average, schema)
        rows = [(r["n"], np.frombuffer(bytes(r["weights"]), "<f4")) for r in folded.collect()]
        if rows:
            weights = np.average([w for _, w in rows], 0, [n for n, _ in rows])
    return weights


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head: int = HEAD) -> DataFrame:
    """Train a model on nine tenths of the documents and score all of them.

    Documents whose id, as text, has a CRC-32 divisible by ten are held out.
    Returns all columns but the text, with ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by
    word frequencies alone) and ``score`` (by the model), both log10.

    Every text ends with a closing token, so null and empty texts have one.
    Rows without an id count as having an empty one. Repeated rows are scored
    each; an empty table gives an empty result. Columns of ``docs`` named like a
    new one are replaced. Words are told apart by 64-bit hashes where they are
    rare.
    """
    names = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*names)
    crc = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    learned = docs.where(crc % 10 != 0).select(F.col(text_col).alias("text"), crc.alias("crc"))
    counts = saved(learned.select("text").mapInArrow(tidy(_count_words), "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(head).toArrow()
    vocabulary = Vocabulary(frequent["word"].to_pylist(), frequent["n"].to_numpy(), total, distinct)
    network_weights = train(learned, F.floor(F.col("crc") / 10) % 8, vocabulary)

    def make():
        network, rare = vocabulary.network(network_weights), len(vocabulary.index)

        def compute(batch: pa.RecordBatch) -> dict[str, object]:
            words = [tokens(t) for t in as_bytes(batch.column(text_col))]
            ids = [vocabulary.ids(w) for w in words]
            scores = score_units(network, [vocabulary.units[i] for i in ids], vocabulary.closing)
            return {"n_tokens": [len(w) for w in words],
                    "_known": [int((i < rare).sum()) for i in ids],
                    "_base": [float(vocabulary.base[i].sum()) for i in ids],
                    "_score": [s + float(vocabulary.in_class[i].sum()) for s, i in zip(scores, ids)],
                    "_rare": [np.array([xxhash.xxh64_intdigest(w[j], 42) for j in np.flatnonzero(i == rare)],
                                       np.uint64).view(np.int64) for w, i in zip(words, ids)]}
        return compute

    columns = {"n_tokens": "long", "_known": "long", "_base": "double", "_score": "double", "_rare": "array<long>"}
    scored = saved(add_columns(docs, text_col, columns, make, keep_text=False, chunk_bytes=CHUNK)
                   .withColumn("_row", F.monotonically_increasing_id()), "scores")
    looked_up = (scored.select("_row", F.explode("_rare").alias("hash"))
                 .join(counts.select(F.xxhash64("word").alias("hash"), "n"), "hash", "left")
                 .select("_row", F.coalesce("n", F.lit(0)).alias("n")))
    rare = looked_up.groupBy("_row").agg(
        F.count("*").alias("_rares"), F.sum((F.col("n") > 0).cast("long")).alias("_seen"),
        F.sum(F.log10(F.col("n") + SMOOTH)).alias("_logs"))

    def share(amount: int, kinds: int) -> Column:
        """Sum of the rare words' logarithms over a total that leaves room for unseen ones."""
        each = float(np.log10(amount + SMOOTH * (kinds + 1)))
        return F.coalesce(F.col("_logs") - F.col("_rares") * F.lit(each), F.lit(0.0))
    kept = [c for c in docs.columns if c != text_col]
    return (scored.join(rare, "_row", "left")
            .select(*kept, (F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 10 == 0).alias("held_out"),
                    "n_tokens", (F.col("_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("_base") + share(total, distinct)).alias("base_score"),
                    (F.col("_score") + share(vocabulary.rare_total, vocabulary.rare_distinct)).alias("score")))
