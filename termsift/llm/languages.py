"""Languages of documents as mixtures, found by expectation-maximisation.

Each language has a distribution of character trigrams, learned from labelled documents.  A
document is taken as a mixture of languages: EM estimates the share of each from the
likelihoods of the document's trigrams.  Sets of one, two and more languages are compared by
likelihood less a penalty per language, so a few foreign words don't add one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.rows import per_batch

BUCKETS = 1 << 16
NO_LANGUAGE = "und"
TURNS = 12


def fold_table() -> np.ndarray:
    """Lower-case letter of each code point of the basic plane, 0 for what is no letter."""
    chars = [chr(c) for c in range(0x10000)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], dtype=np.uint32)


FOLD = fold_table()


def trigrams(text: str | None) -> np.ndarray:
    """Hashed trigrams of the letters of a text; other characters count as one space each, and
    trigrams around spaces alone are left out.  Empty where the text has no letter."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4")
    letters = FOLD[np.minimum(points, 0xFFFF)]
    high = points > 0xFFFF
    if high.any():
        letters = np.where(high, [ord(c) if c.isalpha() else 0 for c in text], letters).astype(np.uint32)
    if not letters.any():
        return np.empty(0, dtype=np.int64)
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    hashed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return hashed[b != 0].astype(np.int64)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id's digits is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, per_language: int = 4000) -> dict[str, np.ndarray]:
    """Log-probabilities of trigrams by language, from ``docs (doc_id, text, lang)``.

    Reads labelled documents that are not held out: about ``per_language`` of each language,
    chosen by a hash of the id, or all where there are fewer.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.col("lang") != NO_LANGUAGE) & ~held_out(F.col("doc_id")))
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(1 << 20)) / float(1 << 20)
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int32()), ("n", pa.int64())])

    def count(rows: dict[str, list]) -> dict[str, list]:
        total: dict[str, np.ndarray] = {}
        for lang, text in zip(rows["lang"], rows["text"]):
            total[lang] = total.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        found = [(lang, g, n) for lang, counts in total.items() for g in np.flatnonzero(counts).tolist() for n in (int(counts[g]),)]
        return {"lang": [f[0] for f in found], "gram": [f[1] for f in found], "n": [f[2] for f in found]}

    counted = labelled.where(draw < share[F.col("lang")]).select("lang", "text").mapInArrow(
        per_batch(count, schema), "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = {lang: np.full(BUCKETS, 0.5) for lang in sorted(sizes)}
    for row in counted.toLocalIterator():  # at most BUCKETS rows per language
        table[row["lang"]][row["gram"]] += row["n"]
    return {lang: np.log(counts / counts.sum()).astype(np.float32) for lang, counts in table.items()}


def shares(counts: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Share of each language (rows of ``likelihood``) and the log-likelihood, by EM."""
    share = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(TURNS):
        joint = share[:, None] * likelihood
        share = (joint / joint.sum(axis=0)) @ counts / counts.sum()
    return share, float(counts @ np.log(share @ likelihood))


def mixture(text: str | None, names: list[str], table: np.ndarray, penalty: float = 0.02) -> list[tuple[str, float]]:
    """Languages of a text and their shares, largest first; none where it has no letter.

    A further language must raise the mean log-likelihood of a trigram by ``penalty`` and by
    what the Bayesian information criterion asks for a parameter.
    """
    grams = trigrams(text)
    if not len(grams) or not names:
        return []
    counts = np.bincount(grams, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    counts, logs = counts[found].astype(np.float64), table[:, found].astype(np.float64)
    top = logs.max(axis=0)
    likelihood = np.exp(logs - top)
    cost = max(penalty * len(grams), 0.5 * np.log(len(grams)))
    order = np.argsort(-shares(counts, likelihood)[0], kind="stable")
    one = logs @ counts
    best = int(np.argmax(one))
    chosen, score = ([best], np.ones(1)), float(one[best] - top @ counts) - cost
    for size in range(2, len(names) + 1):
        share, fit = shares(counts, likelihood[order[:size]])
        if fit - size * cost <= score:
            break
        chosen, score = (order[:size], share), fit - size * cost
    return sorted(((names[i], float(s)) for i, s in zip(*chosen)), key=lambda x: (-x[1], x[0]))


def identify(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``languages``, ``lang_pred`` and ``score`` added (or replaced).

    ``languages`` lists ``(lang, share)``, largest share first.  ``lang_pred`` is the first, or
    ``und`` for a text that is null or has no letter, and for every text if nothing was learned.
    ``score`` is the share of ``lang_pred``, 0 for ``und``.  Only the text is looked at.
    """
    names = list(model)
    table = np.stack(list(model.values())) if names else np.empty((0, BUCKETS))
    sent = docs.sparkSession.sparkContext.broadcast(table)  # 256 KB per language

    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def languages(texts: pa.Array) -> pa.Array:
        return pa.array([[{"lang": lang, "share": share} for lang, share in mixture(text.as_py(), names, sent.value)]
                         for text in texts], kind)

    first = F.try_element_at("languages", F.lit(1))
    return (docs.withColumn("languages", languages(F.col("text").cast("string")))
            .withColumn("lang_pred", F.coalesce(first["lang"], F.lit(NO_LANGUAGE)))
            .withColumn("score", F.coalesce(first["share"], F.lit(0.0))))
