"""Token counts of whole texts for a published byte-level BPE vocabulary.

New pieces of a batch are held as one flat array of symbols. In every step each
piece merges its pair of lowest rank, all pieces at the same time, until none
has a pair left; the symbols that remain are counted. Counts of pieces already
seen in the task are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.llm.byte_bpe import PIECES_KEPT
from cinerank.llm.pair_merging import PairMerger, tokenizer_file
from cinerank.llm.pretokens import Splitter, class_runs, in_portions

VOCABULARY_FILE = "byte_bpe_50k.json"

class PieceCounts(dict):
    """Piece -> number of its tokens, filled for all new pieces of a batch together."""

    def __init__(self, merger: PairMerger):
        self.merger = merger

    def learn(self, pieces: list[str]) -> None:
        new = list(filterfalse(self.__contains__, set(pieces)))
        self.update(zip(new, self.merger.merge([p.encode() for p in new])[1].tolist()))


def count_tokens(text: Column, vocabulary_file: str | None = None) -> Column:
    """Number of tokens of a text column (long).

    A null text counts as an empty one, with no tokens. A special string of the
    vocabulary inside a text counts as one token, as the tokenizer's own default
    has it. Nothing is added, cut or padded.
    """
    path = vocabulary_file or tokenizer_file(VOCABULARY_FILE)
    runs = class_runs()

    @F.arrow_udf("long")
    def count_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger, special = PairMerger.from_json(path)
        splitter = Splitter(runs)
        known = PieceCounts(merger)
        for batch in batches:
            for texts in in_portions(t.as_py() or "" for t in batch):
                extra = np.zeros(len(texts), np.int64)
                parts, owner = texts, np.arange(len(texts))
                if any(s in t for s in special for t in texts):
                    split = [_without(special, t) for t in texts]
                    extra = np.array([len(x) - 1 for x in split])
                    parts, owner = [p for x in split for p in x], np.repeat(owner, extra + 1)
                if len(known) > PIECES_KEPT:
                    known = PieceCounts(merger)
                pieces, per_part = splitter.pieces(parts)
                known.learn(pieces)
                sums = np.concatenate(([0], np.cumsum(
                    np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces)))))
                ends = np.cumsum(per_part)
                np.add.at(extra, owner, sums[ends] - sums[ends - per_part])
                yield pa.array(extra)

    return count_texts(text)


def _without(special: list[str], text: str) -> list[str]:
    """The parts of a text between special strings; the longest string wins where several begin."""
    parts = [text]
    for string in sorted(special, key=len, reverse=True):
        parts = [p for part in parts for p in part.split(string)]
    return parts


def document_token_counts(docs: DataFrame, limit: int = 1024,
                          vocabulary_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                          .alias("n_bytes"),
                          count_tokens(F.col("text"), vocabulary_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


ship_with_tasks(__name__)
