"""Conversations as token sequences with a loss mask.

Each turn is encoded on its own and framed by reserved ids that no text can
produce. Control strings that occur inside a text are escaped first, so the
template can be read back, also as plain text. The loss mask covers the texts of
assistant turns; it is the running sum of steps up and down at their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.llm.byte_bpe import RANKS_FILE, encode
from cinerank.llm.pair_merging import read_ranks, tokenizer_file

# Reserved ids, above those of the vocabulary, and how they read as text.
TURN, TEXT, END = 60_000, 60_001, 60_002
TURN_MARK, TEXT_MARK, END_MARK = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"
SEQUENCE = "struct<ids:array<int>,loss_mask:array<tinyint>>"

# What follows the first sign of control strings in this and other common
# templates: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST]. A word
# joiner after that first sign breaks them.
_JOINER = "⁠"
_CONTROL = r"(?:(?<=<)J(?=⁠*(?:\||/?s>|</?SYS>>))|(?<=\[)J(?=⁠*/?INST\]))"


def escape(text: Column) -> Column:
    """Break control strings. One that a joiner breaks already gets one more, so
    ``unescape`` gives every text back."""
    return F.regexp_replace(text, _CONTROL.replace("J", ""), _JOINER)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL.replace("J", _JOINER), "")


def _assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Splice reserved ids between the segments of each conversation."""
    for batch in batches:
        all_ids, masks = [], []
        for turns in batch.to_pylist():
            parts, steps, size = [], [], 0
            for turn in turns:
                parts += [[TURN], turn["role"], [TEXT], turn["text"], [END]]
                begin = size + len(turn["role"]) + 2
                size = begin + len(turn["text"]) + 1
                if turn["learnt"]:
                    steps += [(begin, 1), (size - 1, -1)]
            change = np.zeros(size, np.int8)
            for at, step in steps:
                change[at] += step
            all_ids.append(np.concatenate(parts).astype(np.int32))
            masks.append(np.cumsum(change, dtype=np.int8))
        yield pa.StructArray.from_arrays(
            [pa.array(all_ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8()))],
            ["ids", "loss_mask"])


def format_conversations(turns: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """One row per conversation: its ``ids``, and a ``loss_mask`` with 0 or 1 for each.

    ``turns`` has conv_id, turn, role and text. Turns stand in order of their
    number, null first. Rows that repeat a number are all kept, in an order that
    reruns repeat. A null role or text is an empty one. Texts are encoded before
    turns meet, so only a conversation's ids are gathered in one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    segments = turns.select("conv_id", F.struct(
        F.col("turn"), encode(escape(role), ranks_file)["ids"].alias("role"),
        encode(escape(text), ranks_file)["ids"].alias("text"),
        (role == LEARNT_ROLE).alias("learnt")).alias("turn"))
    return (segments.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .withColumn("sequence", F.arrow_udf(_assemble, SEQUENCE)("turns"))
            .select("conv_id", "sequence.ids", "sequence.loss_mask"))


def read_turns(ids: Column, loss_mask: Column, ranks_file: str | None = None) -> Column:
    """Turns of a formatted conversation: ``role``, ``text`` and the part of it under the
    mask, ``learnt``, all still escaped."""
    path = ranks_file or tokenizer_file(RANKS_FILE)

    @F.arrow_udf("array<struct<role:string,text:string,learnt:string>>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        token = {rank: value for value, rank in read_ranks(path).items()}

        def decoded(part: np.ndarray) -> str:
            return b"".join(map(token.__getitem__, part.tolist())).decode()

        kind = pa.list_(pa.struct([(c, pa.string()) for c in ("role", "text", "learnt")]))
        for id_lists, masks in batches:
            found = []
            for one, mask in zip(id_lists.to_pylist(), masks.to_pylist()):
                one, mask = np.array(one), np.array(mask, bool)
                begins, texts, ends = (np.flatnonzero(one == mark) for mark in (TURN, TEXT, END))
                found.append([{"role": decoded(one[a + 1:b]), "text": decoded(one[b + 1:c]),
                               "learnt": decoded(one[a:c + 1][mask[a:c + 1]])}
                              for a, b, c in zip(begins, texts, ends)])
            yield pa.array(found, kind)

    return read(ids, loss_mask)


def conversation_digests(turns: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """What formatted conversations hold, read back from their ids and masks.

    ``turns_sha256`` is over role and text of each turn, each followed by a line
    break; ``loss_sha256`` and ``loss_chars`` are over all text under the mask;
    ``formatted_chars`` is the length of the template as text.
    """
    read = (format_conversations(turns, ranks_file)
            .select("conv_id", read_turns(F.col("ids"), F.col("loss_mask"), ranks_file).alias("turns")))
    learnt = F.array_join(F.transform("turns", lambda t: unescape(t["learnt"])), "")
    plain = F.array_join(F.transform("turns", lambda t: F.concat(
        unescape(t["role"]), F.lit("\n"), unescape(t["text"]), F.lit("\n"))), "")
    template = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(TURN_MARK), t["role"], F.lit(TEXT_MARK), t["text"], F.lit(END_MARK))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.char_length(template).cast("long").alias("formatted_chars"))


ship_with_tasks(__name__)
