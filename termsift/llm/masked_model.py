"""Fluency of documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side.  The sum of its log
probabilities over all words of a document is the document's pseudo-likelihood.

Every word of the corpus is counted, in a table that grows with the corpus.  The most frequent
words have a place of their own in the network; every other word shares one with the words whose
neighbours are most like its own.  Places lie in groups of similar words.  The network predicts
the group and then the place in the group, and the counts give the probability of the word in its
place.  Training goes over all documents twice and masks every word once.  Each task trains a copy
of the network on what it reads, and the copies are averaged by the number of words they saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.rows import id_and_text, slices
from termsift.session import stored

FREQUENT = 512                    # words with a place of their own
GROUPS = 32
IN_GROUP = 2 * FREQUENT // GROUPS  # each frequent word has a second place, for the words like it
PLACES = GROUPS * IN_GROUP
EDGE = PLACES                     # place of what lies outside a document
SIDES = (-2, -1, 1, 2)
HIDDEN = 24
ROUNDS = 2
STEP, BATCH = 0.02, 2048
KEPT_WORDS = 400_000
PACK = 1 << 20                    # words that are looked up together
NEIGHBOURS = FREQUENT + 2         # the frequent words, any other word, and the edge of a document
AXES = 8                          # numbers that describe the neighbours of a word


class HashedWords(dict):
    """64-bit hash of each lower-case word, as bytes."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = made = xxhash.xxh64_intdigest(word.strip(".,;:!?()\"'") or word).to_bytes(8, "little")
        return made


WORDS = HashedWords()


def packs(docs: DataFrame) -> DataFrame:
    """``(doc_ids, lengths, at, words, n)``: documents together, about ``PACK`` words a row.

    ``words`` are the different words of the row in ascending order and ``n`` their occurrences;
    ``at`` gives the index in ``words`` of each white-space separated word, 32 bits each.
    """
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("at", pa.binary()),
                        ("words", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])

    def packed(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        words, at, n = np.unique(np.frombuffer(b"".join(texts), "<i8"), return_inverse=True, return_counts=True)
        row = [ids, [len(text) // 8 for text in texts], at.astype("<i4").tobytes(), words, n]
        return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                texts.append(b"".join(map(WORDS.__getitem__, (text or "").lower().split())))
                size += len(texts[-1]) // 8
                if size >= PACK:
                    yield packed(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield packed(ids, texts)

    return id_and_text(docs).mapInArrow(run, "doc_ids array<long>, lengths array<int>, at binary, words array<long>, n array<long>")


def frequent_words(packed: DataFrame) -> np.ndarray:
    """The most frequent words of the corpus, at most ``FREQUENT``."""
    each = packed.select(F.explode(F.arrays_zip("words", "n")).alias("w")).select("w.words", "w.n")
    top = each.groupBy("words").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "words").limit(FREQUENT)
    return np.array([row["words"] for row in top.collect()], dtype=np.int64)


def numbered(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per pack: its words and their counts, the index of each occurrence, and the numbers of the
    word itself and of those on its left and right, as ``NEIGHBOURS`` lists them."""
    order = np.argsort(frequent)
    for batch in batches:
        for i in range(batch.num_rows):
            words, n = (batch.column(name)[i].values.to_numpy() for name in ("words", "n"))
            at = np.frombuffer(batch.column("at")[i].as_buffer(), "<i4")
            if not len(at):
                continue
            number = np.full(len(words), FREQUENT)
            found = np.minimum(np.searchsorted(words, frequent[order]), len(words) - 1)
            here = words[found] == frequent[order]
            number[found[here]] = order[here]
            own = number[at]
            ends = np.cumsum(batch.column("lengths")[i].values.to_numpy())
            left, right = np.roll(own, 1), np.roll(own, -1)
            left[np.concatenate([[0], ends[ends < len(at)]])] = FREQUENT + 1
            right[ends[ends > 0] - 1] = FREQUENT + 1
            yield words, n, at, own, left, right


def neighbour_axes(packed: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each neighbour, left or right, adds to the description of a word, and the descriptions
    of the frequent words: a correspondence analysis of frequent words and their neighbours."""
    wide = 2 * NEIGHBOURS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENT * wide, dtype=np.int64)
        for _, _, _, own, left, right in numbered(batches, frequent):
            known = own < FREQUENT
            for side in (left, NEIGHBOURS + right):
                total += np.bincount((own * wide + side)[known], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["cell", "n"])

    cells = packed.select("words", "n", "at", "lengths").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(FREQUENT * wide)
    table[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    table = table.reshape(FREQUENT, wide) / max(table.sum(), 1)
    rows, columns = table.sum(axis=1, keepdims=True), table.sum(axis=0, keepdims=True)
    scale = np.sqrt(np.maximum(columns, 1e-9))
    _, _, axes = np.linalg.svd((table - rows * columns) / np.sqrt(np.maximum(rows, 1e-9)) / scale, full_matrices=False)
    adds = (axes[:AXES] / scale).T
    return adds, table @ adds / np.maximum(rows, 1e-9)


def own_places(described: np.ndarray) -> np.ndarray:
    """Place of each frequent word.  Halving along the longest axis puts similar words in a group."""
    parts = [np.arange(FREQUENT)]
    while len(parts) < GROUPS:
        halves = []
        for part in parts:
            centred = described[part] - described[part].mean(axis=0)
            order = part[np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0], kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        parts = halves
    places = np.empty(FREQUENT, dtype=np.int64)
    places[np.concatenate(parts)] = np.arange(0, PLACES, 2)
    return places


def vocabulary(packed: DataFrame) -> DataFrame:
    """``(word, n, place)`` of every word of the corpus."""
    frequent = frequent_words(packed)
    adds, described = neighbour_axes(packed, frequent)
    places = own_places(described)
    axes = [f"a{i}" for i in range(AXES)]
    length = lambda rows: np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    models = (described / length(described)).T

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, n, at, _, left, right in numbered(batches, frequent):
            sums = [np.bincount(at, adds[left, i] + adds[NEIGHBOURS + right, i], len(words)).astype(np.float32) for i in range(AXES)]
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), *map(pa.array, sums)], ["word", "n", *axes])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(frequent)
        for batch in batches:
            words = batch.column("word").to_numpy()
            rows = np.stack([batch.column(a).to_numpy() for a in axes], axis=1)
            place = places[np.argmax(rows @ models, axis=1)] + 1
            if len(words):
                found = np.minimum(np.searchsorted(frequent[order], words), len(frequent) - 1)
                here = frequent[order][found] == words
                place[here] = places[order[found[here]]]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(place, pa.int32())], ["word", "n", "place"])

    each = packed.select("words", "n", "at", "lengths").mapInArrow(describe, ", ".join(["word long", "n long", *(f"{a} float" for a in axes)]))
    summed = each.groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(a).alias(a) for a in axes))
    return summed.mapInArrow(settle, "word long, n long, place int")


def placed(packed: DataFrame, known: DataFrame, totals: np.ndarray) -> DataFrame:
    """``(doc_id, words, within)``: the places of the words of each document, 16 bits each, and the
    summed log-probabilities of its words in their places."""
    schema = pa.schema([("doc_id", pa.int64()), ("words", pa.binary()), ("within", pa.float64())])

    def look_up(pack: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("word").to_numpy())  # the order of the pack's own words
        place, n = (found.column(name).to_numpy()[order] for name in ("place", "n"))
        logs, place = np.log(n / totals[place]), place.astype("<u2")
        ids, words, within = [], [], []
        for row in range(pack.num_rows):
            at = np.frombuffer(pack.column("at")[row].as_buffer(), "<i4")
            ends = np.cumsum(pack.column("lengths")[row].values.to_numpy())
            ids += pack.column("doc_ids")[row].as_py()
            for start, end in zip([0, *ends[:-1]], ends):
                words.append(place[at[start:end]].tobytes())
                within.append(float(logs[at[start:end]].sum()))
        return pa.table([pa.array(ids, pa.int64()), pa.array(words, pa.binary()), pa.array(within, pa.float64())], schema=schema)

    found = packed.select(F.col("pack").alias("of"), F.explode("words").alias("word")).join(known, "word").select("of", "word", "n", "place")
    return packed.select("pack", "doc_ids", "lengths", "at").groupBy("pack").cogroup(found.groupBy("of")).applyInArrow(
        look_up, "doc_id long, words binary, within double")


def parts(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the weights: of the places on each side, of groups and of places in each group.
    The last row of the latter two is the bias."""
    a = len(SIDES) * (PLACES + 1) * HIDDEN
    b = a + (HIDDEN + 1) * GROUPS
    return [weights[:a].reshape(len(SIDES), PLACES + 1, HIDDEN), weights[a:b].reshape(HIDDEN + 1, GROUPS),
            weights[b:].reshape(GROUPS, HIDDEN + 1, IN_GROUP)]


def initial(totals: np.ndarray) -> np.ndarray:
    """Starting weights: small fixed random numbers, and the frequencies of groups and places as bias."""
    size = len(SIDES) * (PLACES + 1) * HIDDEN + (HIDDEN + 1) * (GROUPS + PLACES)
    weights = np.random.default_rng(7).normal(0, 0.1, size).astype(np.float32)
    _, groups, places = parts(weights)
    smooth = totals.reshape(GROUPS, IN_GROUP) + 1.0
    groups[-1] = np.log(smooth.sum(axis=1) / smooth.sum())
    places[:, -1] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return weights


def surroundings(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Place of every word of some documents, and the places on its sides."""
    gap = np.full(2, EDGE, dtype=np.uint16)
    row = np.concatenate([gap, *(part for text in texts for part in (text, gap))])
    at = np.flatnonzero(row != EDGE)
    return row[at], np.stack([row[at + side] for side in SIDES])


def masked(lengths: list[int], turn: int) -> np.ndarray:
    """Which words of some documents round ``turn`` masks; each word is masked in one round."""
    return np.concatenate([np.arange(n) % ROUNDS == turn for n in lengths])


def log_shares(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


def predict(weights: np.ndarray, target: np.ndarray, around: np.ndarray) -> tuple:
    """Hidden layer, log-probabilities of all groups and of the places in the target's group, and
    the rows of each group.  ``target`` must be in ascending order."""
    inputs, groups, places = parts(weights)
    hidden = np.ones((len(target), HIDDEN + 1), dtype=np.float32)
    hidden[:, :-1] = np.tanh(sum(inputs[i][side] for i, side in enumerate(around)))
    bounds = np.searchsorted(target, np.arange(0, PLACES + 1, IN_GROUP))
    rows = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
    inside = np.empty((len(target), IN_GROUP), dtype=np.float32)
    for g, part in rows:
        inside[part] = hidden[part] @ places[g]
    return hidden, log_shares(hidden @ groups), log_shares(inside), rows


def learn(weights: np.ndarray, squares: np.ndarray, target: np.ndarray, around: np.ndarray) -> None:
    """One gradient step in place; ``squares`` scales the steps by the gradients so far (Adagrad)."""
    order = np.argsort(target, kind="stable")
    target, around = target[order], around[:, order]
    hidden, of_group, of_place, rows = predict(weights, target, around)
    each = np.arange(len(target))
    for logs, right in ((of_group, target // IN_GROUP), (of_place, target % IN_GROUP)):
        np.exp(logs, out=logs)
        logs[each, right] -= 1
        logs /= len(target)
    inputs, groups, places = parts(weights)
    input_squares, group_squares, place_squares = parts(squares)

    def move(values: np.ndarray, seen: np.ndarray, at, gradient: np.ndarray) -> None:
        seen[at] += gradient ** 2
        values[at] -= STEP * gradient / (np.sqrt(seen[at]) + 1e-6)

    back = of_group @ groups.T
    for g, part in rows:
        back[part] += of_place[part] @ places[g].T
        move(places, place_squares, g, hidden[part].T @ of_place[part])
    move(groups, group_squares, slice(None), hidden.T @ of_group)
    back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
    for i, side in enumerate(around):
        order = np.argsort(side, kind="stable")
        met, starts = np.unique(side[order], return_index=True)
        move(inputs[i], input_squares[i], met, np.add.reduceat(back[order], starts, axis=0))


def train(words: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Weights after ``ROUNDS`` passes over all documents; each masks other words."""
    context = words.sparkSession.sparkContext
    for turn in range(ROUNDS):
        sent = context.broadcast(weights)  # about 500 KB, whatever the corpus

        def fit(batches: Iterator[pa.RecordBatch], turn: int = turn, sent=sent) -> Iterator[pa.RecordBatch]:
            own, squares, seen = sent.value.copy(), np.full_like(sent.value, 1e-8), 0
            target, around = np.empty(0, np.uint16), np.empty((len(SIDES), 0), np.uint16)
            for rows in small_batches(batches):
                texts = [np.frombuffer(row["words"], "<u2") for row in rows]
                t, a = surroundings(texts)
                chosen = masked([len(text) for text in texts], turn)
                target, around = np.concatenate([target, t[chosen]]), np.concatenate([around, a[:, chosen]], axis=1)
                whole = len(target) - len(target) % BATCH
                for i in range(0, whole, BATCH):
                    learn(own, squares, target[i:i + BATCH], around[:, i:i + BATCH])
                seen, target, around = seen + whole, target[whole:], around[:, whole:]
            if len(target):
                learn(own, squares, target, around)
                seen += len(target)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([own], pa.list_(pa.float32()))], ["seen", "weights"])

        copies = words.select("words").mapInArrow(fit, "seen long, weights array<float>")
        mean = copies.select("seen", F.posexplode("weights").alias("i", "w")).groupBy("i").agg(
            (F.sum(F.col("w") * F.col("seen").cast("double")) / F.sum("seen")).alias("w")).toArrow()
        weights = weights.copy()
        weights[mean.column("i").to_numpy()] = mean.column("w").to_numpy()
    return weights


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 1 << 15) -> Iterator[list[dict]]:
    """Rows of about ``most`` words at a time."""
    for batch in slices(batches):
        held, size = [], 0
        for row in batch.to_pylist():
            held.append(row)
            size += len(row["words"]) // 2
            if size >= most:
                yield held
                held, size = [], 0
        if held:
            yield held


def score(words: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, per_word)`` of each row of ``words``."""
    sent = words.sparkSession.sparkContext.broadcast(weights)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_likelihood", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            texts = [np.frombuffer(row["words"], "<u2") for row in rows]
            lengths = np.array([len(t) for t in texts])
            target, around = surroundings(texts)
            order, logs = np.argsort(target, kind="stable"), np.empty(len(target))
            for i in range(0, len(target), 4 * BATCH):
                part = order[i:i + 4 * BATCH]
                _, of_group, of_place, _ = predict(sent.value, target[part], around[:, part])
                each = np.arange(len(part))
                logs[part] = of_group[each, target[part] // IN_GROUP] + of_place[each, target[part] % IN_GROUP]
            sums = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[np.concatenate([[0], np.cumsum(lengths)])])
            sums += [row["within"] for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array([row["doc_id"] for row in rows], pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums)], schema=schema)

    return words.mapInArrow(run, "doc_id long, n_words long, log_likelihood double").withColumn(
        "per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def fluency(docs: DataFrame) -> DataFrame:
    """Trains on ``docs`` and scores each row: ``(doc_id, n_words, log_likelihood, per_word)``.

    ``log_likelihood`` sums the log-probability of every word given its neighbours, and
    ``per_word`` is its mean.  A null or blank text has no words, a sum of 0 and a null mean.
    Repeated rows count as often as they occur and get equal scores.
    """
    packed = stored(packs(docs).withColumn("pack", F.monotonically_increasing_id()), "word-packs")
    known = stored(vocabulary(packed), "vocabulary")
    totals = np.zeros(PLACES)
    for row in known.groupBy("place").agg(F.sum("n").alias("n")).collect():  # at most PLACES rows
        totals[row["place"]] = row["n"]
    words = stored(placed(packed, known, totals), "word-places")
    return score(words, train(words, initial(totals)))
