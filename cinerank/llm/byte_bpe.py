"""Byte-level BPE encoding and decoding with a published rank file.

Texts are cut into pieces by array operations (``pretokens``); each distinct
piece is merged once per task and then looked up. Encoding keeps the byte
offset at which every id ends, so a range of ids can be traced back to the text
it came from. Decoding turns ids into bytes again.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.llm.pair_merging import PairMerger, read_ranks, tokenizer_file
from cinerank.llm.pretokens import Splitter, class_runs, in_portions

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_KEPT = 400_000  # a task forgets merged pieces beyond this many and merges them again


class PieceIds(dict):
    """Piece -> its number. The ids of all pieces lie one after another in ``ids``."""

    def __init__(self, ranks: dict[bytes, int], merger: PairMerger):
        self.ranks, self.merger = ranks, merger
        self.ids, self.first = array("q"), array("q", [0])

    def learn(self, pieces: list[str]) -> None:
        """Merge the pieces not seen before. One that is itself a token is left whole."""
        new = list(filterfalse(self.__contains__, set(pieces)))
        if not new:
            return
        as_bytes = [p.encode() for p in new]
        whole = np.array([self.ranks.get(p, -1) for p in as_bytes])
        ids, counts = self.merger.merge([p for p, rank in zip(as_bytes, whole) if rank < 0])
        lengths = np.ones(len(new), np.int64)
        lengths[whole < 0] = counts
        merged = np.repeat(whole < 0, lengths)
        flat = np.empty(len(merged), np.int64)
        flat[merged], flat[~merged] = ids, whole[whole >= 0]
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.first.frombytes((np.cumsum(lengths) + len(self.ids)).tobytes())
        self.ids.frombytes(flat.tobytes())


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


class Decoder:
    """The bytes of all tokens in one array, so that lists of ids are decoded by array operations."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for value, rank in ranks.items():
            tokens[rank] = value
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.widths = np.array([len(token) for token in tokens])
        self.first = np.cumsum(self.widths) - self.widths

    def texts(self, lists: pa.Array) -> Iterator[bytes]:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ids, done = lists.flatten().to_numpy(), 0
        for size in sizes.tolist():
            own = ids[done:done + size]
            done += size
            ends = np.cumsum(self.widths[own])
            at = np.repeat(self.first[own] - ends + self.widths[own], self.widths[own])
            yield self.flat[at + np.arange(len(at))].tobytes()


def encode(text: Column, ranks_file: str | None = None, decoded: bool = False) -> Column:
    """``struct<ids: array<int>, ends: array<int>>`` of a text column.

    ``ends`` holds the byte offset in the UTF-8 text after each id. A null text
    counts as an empty one, and an empty text has no ids. Strings that look like
    special tokens are ordinary text. With ``decoded``, the ids are decoded again in the same
    process, and a field ``decoded_sha256`` holds the digest of these bytes.
    """
    path = ranks_file or tokenizer_file(RANKS_FILE)
    runs = class_runs()

    @F.arrow_udf("struct<ids:array<int>,ends:array<int>" + (",decoded_sha256:string>" if decoded else ">"))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter, ranks = Splitter(runs), read_ranks(path)
        widths = np.zeros(max(ranks.values()) + 1, np.int64)
        widths[list(ranks.values())] = [len(token) for token in ranks]
        merger = PairMerger.from_ranks(ranks)
        known = PieceIds(ranks, merger)
        decoder = Decoder(ranks) if decoded else None
        for batch in batches:
            for texts in in_portions(t.as_py() or "" for t in batch):
                if len(known) > PIECES_KEPT:
                    known = PieceIds(ranks, merger)
                pieces, per_text = splitter.pieces(texts)
                known.learn(pieces)
                numbers = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
                first = np.frombuffer(known.first, np.int64)
                begins, counts = first[numbers], first[numbers + 1] - first[numbers]
                total = np.concatenate(([0], np.cumsum(counts)))
                ids = np.frombuffer(known.ids, np.int64)[
                    np.arange(total[-1]) + np.repeat(begins - total[:-1], counts)]
                del first  # the arrays can't grow while they are looked at
                text_ends = np.concatenate(([0], total[np.cumsum(per_text)]))
                per_text = np.diff(text_ends)
                ends = np.concatenate(([0], np.cumsum(widths[ids])))
                ends = ends[1:] - np.repeat(ends[text_ends[:-1]], per_text)
                found = {"ids": _lists(ids, per_text), "ends": _lists(ends, per_text)}
                if decoded:
                    found["decoded_sha256"] = pa.array(
                        [hashlib.sha256(own).hexdigest() for own in decoder.texts(found["ids"])], pa.string())
                yield pa.StructArray.from_arrays(list(found.values()), list(found))

    return encode_texts(text)


def decode(ids: Column, ranks_file: str | None = None) -> Column:
    """The bytes that a column of ids stands for; a null or empty list gives no bytes."""
    path = ranks_file or tokenizer_file(RANKS_FILE)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(read_ranks(path))
        for batch in batches:
            yield pa.array(decoder.texts(batch), pa.binary())

    return decode_ids(ids)


def encode_documents(docs: DataFrame, ranks_file: str | None = None,
                     text: str = "text") -> DataFrame:
    """Add the ids of every whole text, and where each ends, as columns ``ids`` and ``ends``."""
    return (docs.withColumn("_encoded", encode(F.col(text), ranks_file))
            .withColumns({"ids": F.col("_encoded.ids"), "ends": F.col("_encoded.ends")})
            .drop("_encoded"))


def round_trip_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Per document the number of its tokens, a digest of their ids and one of the decoded bytes.

    ``ids_sha256`` is over the decimal ids joined by commas. The decoded digest
    equals that of the UTF-8 text whenever the round trip is exact.
    """
    encoded = docs.select("doc_id", encode(F.col("text"), ranks_file, decoded=True).alias("e"))
    return encoded.select(
        "doc_id", F.size("e.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("e.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.col("e.decoded_sha256").alias("decoded_sha256"))


ship_with_tasks(__name__)
