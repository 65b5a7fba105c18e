"""Log-likelihood of documents under a gated recurrent language model trained on the corpus.

The vocabulary is the most frequent words, and grows with the corpus: it has room for every word
that occurs often enough to be learned.  The next word is found by a row of choices between more
and less frequent words, each halving what is left, so its cost grows only with the logarithm of
the vocabulary.  All other words share one place, in which the smoothed counts of the corpus
decide, so the probabilities of all words add up to one.

Each core trains on its own documents, with back-propagation cut to windows of some
words and the state carried from window to window; the parameters are then averaged.  A short
first round gives all cores a common start.  Every training document is used once.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import whole_text
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SMALLEST_VOCABULARY = 480               # larger ones are this times a square number
LEARNED_TIMES = 100                     # words that occur so often are always in the vocabulary
HIDDEN = 16
STREAMS, WINDOW = 512, 12               # texts read side by side, and words between updates;
                                        # windows get longer when only a few long texts are left
LEARNING_RATE = 0.1                     # of each row of parameters, over the root of its squared slopes so far
SLICE = 4096                            # parameters in one row when models are averaged
ROWS_OUT = 500                          # scored texts handed on at once, with the lists of their rare words
COMMON_WORDS = 200_000                  # counts sent to all executors; rarer words are joined
_END = b""                              # ends each text; words are never empty
_SIZE = SMALLEST_VOCABULARY


def _shapes(size: int) -> dict[str, tuple[int, ...]]:
    return {"embed": (size + 1, 3 * HIDDEN), "recur": (HIDDEN, 3 * HIDDEN), "choice": (size + 1, HIDDEN + 1)}


def _n_parameters(size: int) -> int:
    return sum(int(np.prod(s)) for s in _shapes(size).values())


_N_PARAMETERS = _n_parameters(_SIZE)


@lru_cache(2)
def _choices(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices that lead to each of ``size`` words, the most frequent first, and the others.

    Choice ``k`` is between the words below number ``k`` and those from ``k`` on.  Returns the next
    choice after either answer (0: only one word is left), and the first word and the end of the
    range that each choice divides.  The choice ``size`` comes first: it sets the other words
    apart.  Then the ranges are cut in the middle of their logarithms, which halves the
    occurrences where these fall with the rank.
    """
    after, low, high = np.zeros((2, size + 1), np.int32), np.zeros(size + 1, np.int64), np.full(size + 1, size + 1)
    lows, highs, parents, sides = np.array([0]), np.array([size]), np.array([size]), np.array([0])
    while len(lows):
        cut = np.clip(np.sqrt((lows + 1.0) * (highs + 1.0)).astype(np.int64) - 1, lows + 1, highs - 1)
        after[sides, parents], low[cut], high[cut] = cut, lows, highs
        lows, highs, parents = np.append(lows, cut), np.append(cut, highs), np.append(cut, cut)
        sides = np.repeat([0, 1], len(cut))
        more = highs - lows > 1
        lows, highs, parents, sides = lows[more], highs[more], parents[more], sides[more]
    return after, low, high


def tokens(text: str) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased, then the end mark.  Splits on ASCII white space."""
    return text.encode("utf-8", "replace").lower().split() + [_END]


def _parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    size = (len(flat) - _n_parameters(0)) // (_n_parameters(1) - _n_parameters(0))
    for name, shape in _shapes(size).items():
        out[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return out


def first_parameters(counts: np.ndarray, rest: int, size: int = _SIZE) -> np.ndarray:
    """Small random weights, with biases that give each word its share of the corpus."""
    flat = np.random.default_rng(6).standard_normal(_n_parameters(size), np.float32) * np.float32(0.1)
    filled = np.full(size + 1, 0.01)
    filled[:len(counts)] += counts
    filled[size] += rest
    _, low, high = _choices(size)
    before, cut = np.append(0, np.cumsum(filled)), np.arange(1, size + 1)
    _parts(flat)["choice"][1:, -1] = np.log((before[high[1:]] - before[cut]) / (before[cut] - before[low[1:]]))
    return flat


def pack(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay whole texts one after another into parallel streams of about one length.

    Returns the word numbers (steps x streams, longest stream first, -1 where a stream has ended),
    whether a text starts there, and the stream and first step of each text.
    """
    n_streams = min(STREAMS, len(texts))
    heap = [(0, k) for k in range(n_streams)]
    stream, first = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        first[i], stream[i] = heapq.heappop(heap)
        heapq.heappush(heap, (first[i] + len(texts[i]), int(stream[i])))
    longest_first = np.argsort([-end for end, _ in sorted(heap, key=lambda s: s[1])], kind="stable")
    stream = np.argsort(longest_first)[stream]
    grid = np.full((max(end for end, _ in heap), n_streams), -1, dtype=np.int32)
    starts = np.zeros(grid.shape, dtype=bool)
    for i, text in enumerate(texts):
        grid[first[i]:first[i] + len(text), stream[i]] = text
        starts[first[i], stream[i]] = True
    return grid, starts, stream, first


def windows(grid: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Steps and streams of each window: only streams that have not ended are read on."""
    at = 0
    while at < len(grid):
        live = int((grid[at] >= 0).sum())
        steps = max(WINDOW, STREAMS * WINDOW // live)
        yield slice(at, at + steps), slice(0, live)
        at += steps


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _sums(weights: np.ndarray, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Weighted sums of the groups of ``rows`` that begin at ``firsts``."""
    if len(firsts) * 30 > len(rows):
        return np.add.reduceat(weights[:, None] * rows, firsts, axis=0)
    return np.stack([w @ r for w, r in zip(np.split(weights, firsts[1:]), np.split(rows, firsts[1:]))])


def _choose(choice: np.ndarray, h: np.ndarray, target: np.ndarray, gradients: dict | None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the words ``target``, in ascending order, from the states ``h``.

    With ``gradients``, those of ``choice`` are added to it, and those of ``h`` returned too.
    """
    after, _, _ = _choices(len(choice) - 1)
    logs, dh = np.zeros(len(h)), np.zeros_like(h)
    at, k, log, back, n = np.arange(len(h)), np.full(len(h), len(choice) - 1, np.int32), logs, dh, len(h)
    while len(at):
        weights, higher = choice.take(k, 0), target >= k
        x = np.einsum("ij,ij->i", h, weights)
        log = log - np.log(1 + np.exp(np.where(higher, -x, x)))
        if gradients is not None:
            slope = ((_sigmoid(x) - higher) / n).astype(h.dtype)
            # The words are in order, so those that face the same choice stand together.
            firsts = np.flatnonzero(np.diff(k, prepend=-1))
            gradients["choice"][k[firsts]] += _sums(slope, h, firsts)
            weights *= slope[:, None]
            back = back + weights
        k = after[higher.astype(np.int8), k]
        done, more = np.flatnonzero(k == 0), np.flatnonzero(k)
        if len(done):
            logs[at[done]] = log[done]
            if gradients is not None:
                dh[at[done]], back = back.take(done, 0), back.take(more, 0)
            at, k, log, h, target = at[more], k[more], log[more], h.take(more, 0), target[more]
    return logs, dh


def _faced(size: int, words: np.ndarray) -> np.ndarray:
    """All choices, each once, that lead to any of ``words``."""
    after, _, _ = _choices(size)
    words = np.unique(words[words >= 0])
    faced, k = [], np.full(len(words), size)
    while len(k):
        faced.append(k[np.flatnonzero(np.diff(k, prepend=-1))])
        k = after[(words >= k).astype(np.int8), k]
        words, k = words[k > 0], k[k > 0]
    return np.concatenate(faced)


def window_pass(p: dict[str, np.ndarray], words: np.ndarray, starts: np.ndarray, before: np.ndarray, state: np.ndarray,
                gradients: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Read a window: natural log-probabilities of ``words`` (0 where -1), and the state after it.

    ``before`` holds the word before each word (the end mark at a start).  With ``gradients``,
    those of the mean log loss are added to it, through the window only.
    """
    steps, streams = words.shape
    hidden, gates, previous = np.empty((steps, streams, HIDDEN), np.float32), [], []
    inputs = p["embed"][before]
    for t in range(steps):
        state = state * ~starts[t][:, None]
        previous.append(state)
        recur = state @ p["recur"]
        zr = _sigmoid(inputs[t, :, :2 * HIDDEN] + recur[:, :2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN:] + r * recur[:, 2 * HIDDEN:])
        gates.append((z, r, new, recur[:, 2 * HIDDEN:]))
        state = state + z * (new - state)
        hidden[t] = state
    real = np.flatnonzero(words.ravel() >= 0)
    real = real[np.argsort(words.ravel()[real], kind="stable")]
    h = np.hstack([hidden.reshape(-1, HIDDEN)[real], np.ones((len(real), 1), np.float32)])
    logs, dh = _choose(p["choice"], h, words.ravel()[real], gradients)
    out = np.zeros(words.size)
    out[real] = logs
    if gradients is not None:
        _back(p, starts, before, previous, gates, real, dh, gradients)
    return out.reshape(words.shape), state


def _back(p: dict, starts: np.ndarray, before: np.ndarray, previous: list, gates: list, real: np.ndarray, dh: np.ndarray,
          gradients: dict) -> None:
    """Propagate the hidden states' gradients ``dh`` back through the steps of one window."""
    steps, streams = starts.shape
    outer = np.zeros((steps * streams, HIDDEN), np.float32)
    outer[real] = dh[:, :HIDDEN]
    outer, carried = outer.reshape(steps, streams, HIDDEN), np.zeros((streams, HIDDEN), np.float32)
    inputs = np.empty((steps, streams, 3 * HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        (z, r, new, recur), last = gates[t], previous[t]
        d = outer[t] + carried
        dnew = d * z * (1 - new * new)
        dz, dr = d * (new - last) * z * (1 - z), dnew * recur * r * (1 - r)
        into = np.hstack([dz, dr, dnew * r])
        gradients["recur"] += last.T @ into
        carried = (d * (1 - z) + into @ p["recur"].T) * ~starts[t][:, None]
        inputs[t] = np.hstack([dz, dr, dnew])
    flat, at = inputs.reshape(-1, 3 * HIDDEN), before.ravel()
    order = np.argsort(at, kind="stable")
    firsts = np.flatnonzero(np.diff(at[order], prepend=-1))
    gradients["embed"][at[order][firsts]] += np.add.reduceat(flat[order], firsts, axis=0)


def _numbers(text: list[bytes], vocabulary: dict[bytes, int], other: int) -> np.ndarray:
    """Number of each word, ``other`` for those outside the vocabulary."""
    return np.fromiter(map(vocabulary.get, text, repeat(other)), np.int32, len(text))


def _before(grid: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Input of each step: the word before, or the end mark where a text starts."""
    shifted = np.vstack([np.full((1, grid.shape[1]), end, np.int32), grid[:-1]])
    return np.where(starts | (shifted < 0), end, shifted)


def _trainer(shared: Broadcast) -> Callable:
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, start = shared.value
        vocabulary, flat = {w: k for k, w in enumerate(words)}, start.copy()        # changed in place
        p, end = _parts(flat), vocabulary[_END]
        slope, square = _parts(np.zeros_like(flat)), {name: np.zeros((len(x), 1), np.float32) for name, x in p.items()}
        seen = 0
        for batch in batches:
            if not len(batch):
                continue
            grid, starts, _, _ = pack([_numbers(tokens(t), vocabulary, len(p["embed"]) - 1) for t in batch["text"]])
            before, state = _before(grid, starts, end), np.zeros((grid.shape[1], HIDDEN), np.float32)
            for w in windows(grid):
                _, state = window_pass(p, grid[w], starts[w], before[w], state[w[1]], slope)
                # Nearly all parameters belong to single words or choices: only those in the window change.
                for name, at in (("embed", np.unique(before[w])), ("choice", _faced(len(p["choice"]) - 1, grid[w])), ("recur", np.arange(HIDDEN))):
                    g = slope[name].take(at, 0)
                    square[name][at] = v = square[name].take(at, 0) + np.einsum("ij,ij->i", g, g)[:, None] / g.shape[1]
                    p[name][at] -= LEARNING_RATE * g / (np.sqrt(v) + 1e-7)
                    slope[name][at] = 0
            seen += int((grid >= 0).sum())
        if seen:
            pieces = [flat[at:at + SLICE].tobytes() for at in range(0, len(flat), SLICE)]
            yield pd.DataFrame({"slice": range(len(pieces)), "weight": float(seen), "flat": pieces})

    return train


def trained_models(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """The parameters after training on ``texts``, in slices: one model for each core.

    Models are as large as the vocabulary, so one for each partition would fill the disks with
    many times the room of the texts.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.select("text").coalesce(cores).mapInPandas(_trainer(shared), "slice int, weight double, flat binary")


def _average(models: DataFrame, otherwise: np.ndarray) -> np.ndarray:
    """Mean of the models' parameters by their words, worked out slice by slice on the executors."""
    def mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, totals = Counter(), {}
        for batch in batches:
            for k, weight, flat in zip(batch["slice"], batch["weight"], batch["flat"]):
                weights[k] += weight
                totals[k] = totals.get(k, 0) + weight * np.frombuffer(flat, np.float32).astype(np.float64)
        yield pd.DataFrame({"slice": list(totals), "weight": [weights[k] for k in totals],
                            "flat": [(total / weights[k]).astype(np.float32).tobytes() for k, total in totals.items()]})

    rows = models.repartition("slice").mapInPandas(mean, models.schema).select("slice", "flat").toArrow().sort_by("slice")
    return np.frombuffer(b"".join(rows["flat"].to_pylist()), np.float32) if len(rows) else otherwise


def learned_from(doc_id: Column) -> Column:
    """True for the documents that the model may learn from; a fifth is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 != 1


def word_counts(texts: DataFrame) -> DataFrame:
    """Number of occurrences of each token in the column ``text``: ``word`` (binary) and ``n``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(chain.from_iterable(map(tokens, batch["text"])))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, kinds: np.ndarray, n_words: int, at_most: int) -> tuple[list[bytes], np.ndarray]:
    """The end mark, then words of ``counts`` by falling number: at least ``n_words``, if there are as many.

    Their numbers are returned too.  Up to ``at_most`` are taken as far as words of the same number stay together.  ``kinds`` has the
    numbers that occur, falling, and how many words have each.  It shows where to cut, so only the
    words that are taken leave the executors.
    """
    taken = np.cumsum(kinds[:, 1])
    cut = int(np.searchsorted(taken, at_most, side="right"))
    least = int(kinds[cut, 0]) if cut < len(kinds) else 0
    missing = n_words - (int(taken[cut - 1]) if cut else 0)
    is_end = F.col("word") == F.lit(_END)
    rows = [counts.where((F.col("n") > least) | is_end).toArrow()]
    if least and missing > 0:
        rows.append(counts.where((F.col("n") == least) & ~is_end).orderBy("word").limit(missing).toArrow())
    rows = pa.concat_tables(rows).sort_by([("n", "descending"), ("word", "ascending")])
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    end = words.index(_END) if words else 0
    return [_END, *words[:end], *words[end + 1:]], np.concatenate([n[end:end + 1] if words else [0], n[:end], n[end + 1:]])


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (unigram) and ``score`` (recurrent model), both log10.

    Null texts count as empty: one end mark.  Rows with a null id are learned from like others.
    Without any document to learn from, all words are equally unknown.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(docs[id_column].alias("doc_id"), whole_text(docs[text_column]).alias("text"))
    learned = texts.filter(learned_from(F.col("doc_id")))
    counts = word_counts(learned).checkpoint()
    kinds = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toArrow().sort_by([("n", "descending")])
    kinds = np.stack([kinds["n"].to_numpy(), kinds["words"].to_numpy()], axis=1)
    n_all, n_distinct, n_often = int(kinds.prod(axis=1).sum()), int(kinds[:, 1].sum()), int(kinds[kinds[:, 0] >= LEARNED_TIMES, 1].sum())
    scale = max(1, int(np.ceil(np.sqrt(n_often / _SIZE))))
    size = _SIZE * scale ** 2
    at_most = max(COMMON_WORDS, size if scale > 1 else 0)
    words, n = most_frequent(counts, kinds, min(size, at_most), at_most)
    vocabulary, rest = words[:size], n_all - int(n[:size].sum())    # and the occurrences outside it
    flat = first_parameters(n[:size], rest, size)
    early = F.pmod(F.xxhash64("text"), F.lit(20)) == 0
    for part in (early, ~early):
        shared = spark.sparkContext.broadcast((vocabulary, flat))
        flat = _average(trained_models(learned.filter(part), shared), flat)
        shared.destroy()

    norms = (np.log10(n_all + 0.5 * (n_distinct + 1)), np.log10(rest + 0.5 * (n_distinct - len(vocabulary) + 1) + 1e-9))
    shared = spark.sparkContext.broadcast((vocabulary, (words[size:], n), flat))
    scored = texts.withColumn("held_out", ~learned_from(F.col("doc_id"))).withColumn(
        "row", F.md5(F.concat_ws("\u001f", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text")))
    schema = ("doc_id long, held_out boolean, row string, n_tokens long, n_known long, n_other long, base double, "
              "model double, rare array<struct<word:binary,times:int>>")
    first = scored.mapInPandas(_scorer(shared), schema).checkpoint()
    tail = (first.dropDuplicates(["row"]).select("row", F.explode("rare").alias("r")).join(counts, F.col("r.word") == F.col("word"), "left")
            .groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("r.times"))).alias("known"),
                                F.sum(F.col("r.times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs")))
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return first.drop("rare").join(tail, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * F.lit(float(norms[0]))).alias("base_score"),
        (F.col("model") + logs - F.col("n_other") * F.lit(float(norms[1]))).alias("score"))


def _scorer(shared: Broadcast) -> Callable:
    """Scores without the rare words' counts, and the list of these words, for each text."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, (more, n), flat = shared.value
        p, end, known = _parts(flat), 0, {w: k for k, w in enumerate(chain(vocabulary, more))}
        other, logs = len(p["embed"]) - 1, np.append(np.log10(n + 0.5), 0)
        for batch in batches:
            if not len(batch):
                continue
            places, rare = [], []
            for text in map(tokens, batch["text"]):         # not kept: split texts take many times their room
                places.append(_numbers(text, known, len(n)))
                rare.append(Counter(compress(text, (places[-1] == len(n)).tolist())))
            numbers = [np.where(k < len(vocabulary), k, other) for k in places]
            grid, starts, stream, first = pack(numbers)
            before, state, chances = _before(grid, starts, end), np.zeros((grid.shape[1], HIDDEN), np.float32), np.zeros(grid.shape, np.float32)
            for w in windows(grid):
                chances[w], state = window_pass(p, grid[w], starts[w], before[w], state[w[1]])
            columns = ["n_tokens", "n_known", "n_other", "base", "model", "rare"]
            for at in range(0, len(places), ROWS_OUT):
                rows = []
                for i, place in enumerate(places[at:at + ROWS_OUT], at):
                    found, outside = logs[place], numbers[i] == other
                    model = chances[first[i]:first[i] + len(place), stream[i]].sum(dtype=np.float64) / np.log(10)
                    rows.append((len(place), int((place < len(n)).sum()), int(outside.sum()), float(found.sum()),
                                 float(model + found[outside].sum()), [{"word": w, "times": k} for w, k in rare[i].items()]))
                ids = batch[["doc_id", "held_out", "row"]].iloc[at:at + ROWS_OUT].reset_index(drop=True)
                yield pd.concat([ids, pd.DataFrame(rows, columns=columns)], axis=1)

    return score


def document_log_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and recurrent log-likelihood of every document."""
    return score_documents(read_table(spark, root, "documents").select("doc_id", "text"))
