"""Byte-pair merging of many pieces at once.

All pieces of a batch lie in one flat array of symbols. In every step each piece
merges its pair of lowest rank, all pieces at the same time; only the ranks of
pairs next to a merge are looked up again. A piece is done when none of its
pairs can merge.
"""

from __future__ import annotations

import base64
import json
import os

import numpy as np

from cinerank._shipping import ship_with_tasks

NO_PAIR = np.iinfo(np.int64).max


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a .json vocabulary: the
    byte's own where it is printable, else the next free one from code point 256."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairMerger:
    """``pairs`` holds rows of left id, right id, rank and the id that they merge into."""

    def __init__(self, of_byte: list[int], pairs: np.ndarray):
        left, right, ranks, made = pairs.T
        self.size = max(*of_byte, int(made.max(initial=0))) + 1
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], ranks[order]
        self.of_byte = np.array(of_byte)
        self.made = np.zeros(int(ranks.max(initial=0)) + 1, np.int64)
        self.made[ranks] = made

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> PairMerger:
        """Any two tokens whose joined bytes are a token merge, by that token's rank."""
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank, rank)
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks]
        return cls([ranks[bytes([b])] for b in range(256)], np.array(pairs))

    @classmethod
    def from_json(cls, path: str) -> tuple[PairMerger, list[str]]:
        """The merges that a .json vocabulary lists in rank order, and its special strings."""
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        ids = description["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in description["model"]["merges"])
        pairs = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)]
        return (cls([ids[sign] for sign in byte_signs()], np.array(pairs)),
                [token["content"] for token in description["added_tokens"]])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all non-empty pieces one after another, and how many each has."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        place = np.arange(len(symbols))  # of a symbol's first byte, which orders the result
        piece = np.repeat(np.arange(len(pieces)), lengths)
        ranks = np.full(len(symbols), NO_PAIR)  # of the pair that begins at each symbol
        ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NO_PAIR
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(first, append=len(piece))
            lowest = np.minimum.reduceat(ranks, first)
            open_ = np.repeat(lowest != NO_PAIR, sizes)
            if not open_.all():
                done.append((place[~open_], symbols[~open_], piece[~open_]))
            at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & open_)
            at = self._every_other(at)
            symbols[at] = self.made[ranks[at]]
            ends_piece = piece[np.minimum(at + 2, len(piece) - 1)] != piece[at]
            ends_piece |= at + 2 >= len(piece)
            open_[at + 1] = False
            now_at = (np.cumsum(open_) - 1)[at]
            symbols, place, piece, ranks = symbols[open_], place[open_], piece[open_], ranks[open_]
            ranks[now_at] = NO_PAIR
            right = now_at[~ends_piece]
            ranks[right] = self._ranks(symbols[right], symbols[right + 1])
            left = now_at[now_at > 0] - 1
            left = left[piece[left] == piece[left + 1]]
            ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        if not done:
            return symbols, lengths
        place, symbols, piece = map(np.concatenate, zip(*done))
        return symbols[np.argsort(place)], np.bincount(piece, minlength=len(pieces))

    @staticmethod
    def _every_other(at: np.ndarray) -> np.ndarray:
        """Of pairs that overlap, such as those of three equal letters, the first, third and so on."""
        step = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) == 1, 0, step))
        return at[(step - run) % 2 == 0]


ship_with_tasks(__name__)
