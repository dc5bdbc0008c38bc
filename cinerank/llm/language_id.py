"""Language identification with string kernels.

Two texts are alike by the character n-grams of one to four signs that both
hold, whatever their number (a blended-spectrum presence kernel, normalised by
the texts' own counts). A bounded set of landmark texts spans the kernel's space
(Nystrom), and a ridge regression in it learns one language against the rest.
As the kernel is linear in n-gram presence, the landmarks' part folds into one
matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks

UNKNOWN = "und"
ORDERS = 4
SLOTS = 1 << 16  # n-grams share slots by hash
CHUNK = 1 << 20
TOGETHER = 16  # texts scored by one matrix product; each takes a row as wide as all slots


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` (n-gram slots x languages) and ``bias`` give a score per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def ngram_presence(text: str) -> np.ndarray:
    """Which n-gram slots the whole text fills. Letters are taken in lower case; each
    run of signs that are no letters counts as one blank."""
    present = np.zeros(SLOTS, bool)
    words = "".join([c if c.isalpha() else " " for c in text.lower()]) if not text.isascii() else (
        text.lower().translate(_ASCII_BLANKS))
    codes = np.frombuffer((" " + " ".join(words.split()) + " ").encode("utf-32-le"), np.uint32)
    for first in range(0, len(codes), CHUNK):
        part = codes[first:first + CHUNK + ORDERS - 1]
        mixed = np.zeros(len(part), np.uint32)
        for n in range(ORDERS):
            mixed = mixed[:len(part) - n] * np.uint32(0x9E3779B1) + part[n:] + np.uint32(n + 1)
            present[(mixed * np.uint32(0x85EBCA6B)) >> np.uint32(16)] = True
            mixed = mixed[:-1]
            if not len(mixed):
                break
    return present


_ASCII_BLANKS = {i: " " for i in range(128) if not chr(i).isalpha()}


def _unit(presence: np.ndarray) -> np.ndarray:
    return presence.astype(np.float32) / np.sqrt(presence.sum(axis=-1, keepdims=True), dtype=np.float32)


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 200,
                  ridge: float = 0.1) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on labelled texts.

    Texts should come in random order: the first ``landmarks`` of them, taken in
    turn from each language, span the kernel's space.
    """
    names = sorted(set(languages))
    of = np.array([names.index(x) for x in languages])
    turn = np.array([np.sum(of[:i] == k) for i, k in enumerate(of)])
    chosen = np.argsort(turn, kind="stable")[:landmarks]
    marks = _unit(np.stack([ngram_presence(texts[i]) for i in chosen]))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = np.stack([_unit(ngram_presence(t)) @ marks.T for t in texts]) @ root
    wanted = np.where(of[:, None] == np.arange(len(names)), 1.0, -1.0)
    share = 1 / np.bincount(of)[of]  # languages weigh the same, however many texts they have
    share *= len(of) / share.sum()
    with_bias = np.column_stack([mapped, np.ones(len(of))])
    penalty = ridge * np.eye(with_bias.shape[1])
    penalty[-1, -1] = 0
    solved = np.linalg.solve(with_bias.T @ (with_bias * share[:, None]) + penalty,
                             with_bias.T @ (wanted * share[:, None]))
    return LanguageModel(names, (marks.T @ (root @ solved[:-1])).astype(np.float32), solved[-1])


def train(labelled: DataFrame, per_language: int = 300, landmarks: int = 200) -> LanguageModel:
    """Fit on at most ``per_language`` different texts of each language, drawn by a hash of the text.

    ``labelled`` has ``text`` and ``lang``. Rows without either teach nothing, and
    copies of a text count once.
    """
    known = labelled.where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    # Only the lowest hashes can be drawn. Four times the wanted share leaves enough of
    # them, and the window of a common language stays small, however many texts it has.
    different = known.select("lang", F.xxhash64("text").alias("_hash")).distinct()
    counts = different.groupBy("lang").agg(F.count("*").alias("_texts"))
    share = (F.xxhash64("text") / F.lit(2.0 ** 63) + 1) / 2
    low = (known.select("lang", "text").join(F.broadcast(counts), "lang")  # one row per language
           .where(share <= 4 * per_language / F.col("_texts")).select("text", "lang").distinct())
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = (low.withColumn("_place", F.row_number().over(drawn))
            .where(F.col("_place") <= per_language)
            .orderBy(F.xxhash64("text"), "lang").select("text", "lang").collect())
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS, 1), np.float32), np.zeros(1))
    return fit_languages([r.text for r in rows], [r.lang for r in rows], landmarks)


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct<lang: string, score: double>`` of a text column.

    The score is the best language's share when scores are taken as odds, from 0
    to 1. A null text, or one without a letter, is ``und`` with score 0.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for first in range(0, len(batch), TOGETHER):
                texts = [t or "" for t in batch[first:first + TOGETHER].to_pylist()]
                lettered = np.array([any(map(str.isalpha, t)) for t in texts])
                presence = np.stack([ngram_presence(t) for t in texts])
                raw = _unit(presence) @ model.weights + model.bias
                odds = np.exp(4 * (raw - raw.max(axis=1, keepdims=True)))
                best = raw.argmax(axis=1)
                share = odds.max(axis=1) / odds.sum(axis=1)
                names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores += np.where(lettered, share, 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["lang", "score"])

    return classify(text)


def has_letters(text: Column) -> Column:
    """Whether a text can have a language at all; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, which training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every whole text, learnt from labelled documents that are not held out."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict(F.col("text"), model).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"),
                    F.col("_found.score").alias("score")))


ship_with_tasks(__name__)
