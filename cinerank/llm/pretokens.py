"""Where the pieces of a byte-level BPE begin, found by array operations.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is written here as a small automaton whose input symbols already hold what
follows a character. A symbol is then a function from states to states, the
composition of such functions is associative, and so a prefix scan over
numpy arrays gives the state at every character of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken

from cinerank._shipping import ship_with_tasks

OTHER, LETTER, NUMBER, BLANK, SPACE, END = range(6)

# States: nothing open; inside a run of letters, numbers or other signs; after
# a space that joins the next run; inside white space; inside a contraction.
(CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_BLANKS,
 IN_CONTRACTION) = STATES = range(7)

# Symbols: the three kinds of run, white space before more white space or the
# end, a last space or other blank before a run, the end of a text, and an
# apostrophe, a middle and a last letter that may form a contraction.
(LETTER_SIGN, NUMBER_SIGN, OTHER_SIGN, BLANK_GOES_ON, LAST_SPACE, LAST_BLANK, TEXT_END,
 APOSTROPHE, MIDDLE_LETTER, LAST_LETTER) = SIGNS = range(10)

TEXT_END_CODE = 0x110000


@lru_cache(maxsize=1)
def class_runs() -> tuple[np.ndarray, np.ndarray]:
    """Character classes as runs of code points: first code point and class of each.

    The tokenizer library itself says which code points its pattern takes for
    letters, numbers and white space, so its Unicode version always applies.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.zeros(TEXT_END_CODE + 1, np.uint8)
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks=single_bytes,
                                  special_tokens={})
        found = probe.decode_bytes(probe.encode_ordinary(every)).decode()
        classes[code_points(found)] = kind
    classes[ord(" ")] = SPACE
    classes[TEXT_END_CODE] = END
    first = np.flatnonzero(np.diff(classes, prepend=255))
    return first.astype(np.int32), classes[first]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _next_state(state: int, sign: int) -> int:
    if sign == APOSTROPHE:
        return IN_OTHER if state in (IN_OTHER, AFTER_SPACE) else IN_CONTRACTION
    if state == IN_CONTRACTION and sign in (MIDDLE_LETTER, LAST_LETTER):
        return IN_CONTRACTION if sign == MIDDLE_LETTER else CLOSED
    return {NUMBER_SIGN: IN_NUMBERS, OTHER_SIGN: IN_OTHER, BLANK_GOES_ON: IN_BLANKS,
            LAST_SPACE: AFTER_SPACE, LAST_BLANK: CLOSED, TEXT_END: CLOSED}.get(sign, IN_LETTERS)


def _begins_piece(state: int, sign: int) -> bool:
    if state == IN_CONTRACTION and sign in (MIDDLE_LETTER, LAST_LETTER):
        return False
    joins = {NUMBER_SIGN: (IN_NUMBERS, AFTER_SPACE), BLANK_GOES_ON: (IN_BLANKS,),
             OTHER_SIGN: (IN_OTHER, AFTER_SPACE), APOSTROPHE: (IN_OTHER, AFTER_SPACE),
             LAST_SPACE: (), LAST_BLANK: (), TEXT_END: ()}
    return state not in joins.get(sign, (IN_LETTERS, AFTER_SPACE))


class Splitter:
    """Finds piece boundaries; built once per task from ``class_runs()``."""

    def __init__(self, runs: tuple[np.ndarray, np.ndarray]):
        first, kinds = runs
        self.classes = np.repeat(kinds, np.diff(first, append=TEXT_END_CODE + 1))
        signs = [tuple(_next_state(s, x) for s in STATES) for x in SIGNS]
        functions = [tuple(STATES), *dict.fromkeys(signs)]
        for f in functions:
            for g in signs:
                both = tuple(g[s] for s in f)
                if both not in functions:
                    functions.append(both)
        number = {f: i for i, f in enumerate(functions)}
        self.of_sign = np.array([number[f] for f in signs], np.uint8)
        self.n = len(functions)
        self.then = np.array([[number[tuple(g[s] for s in f)] for g in functions]
                              for f in functions], np.uint8).ravel()
        self.begins = np.array([[_begins_piece(f[CLOSED], x) for x in SIGNS]
                                for f in functions]).ravel()

    def _signs(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.classes[codes]
        following = np.append(kinds[1:], END)
        signs = np.array([OTHER_SIGN, LETTER_SIGN, NUMBER_SIGN, LAST_BLANK, LAST_SPACE, TEXT_END],
                         np.uint8)[kinds]
        blank = (kinds == BLANK) | (kinds == SPACE)
        signs[blank & (following >= BLANK)] = BLANK_GOES_ON
        at = np.flatnonzero(codes[:-2] == ord("'"))
        one, two = codes[at + 1], codes[at + 2]
        short = at[np.isin(one, code_points("stmd"))]
        long = at[(np.isin(one, code_points("rv")) & (two == ord("e")))
                  | ((one == ord("l")) & (two == ord("l")))]
        signs[short], signs[short + 1] = APOSTROPHE, LAST_LETTER
        signs[long], signs[long + 1], signs[long + 2] = APOSTROPHE, MIDDLE_LETTER, LAST_LETTER
        return signs

    def _after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.then[first * np.intp(self.n) + second]

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Composition of all functions up to and including each position."""
        width, n = 64, len(functions)
        if n <= width:
            done = functions.copy()
            for i in range(1, n):
                done[i] = self._after(done[i - 1], done[i])
            return done
        rows = -(-n // width)
        lanes = np.zeros(rows * width, np.uint8)
        lanes[:n] = functions
        lanes = np.ascontiguousarray(lanes.reshape(rows, width).T)
        for i in range(1, width):
            lanes[i] = self._after(lanes[i - 1], lanes[i])
        before = np.zeros(rows, np.uint8)
        before[1:] = self._scan(lanes[-1])[:-1]
        return self._after(before, lanes).T.ravel()[:n]

    def starts(self, codes: np.ndarray) -> np.ndarray:
        """Positions where a piece begins. Each text in ``codes`` ends with
        ``TEXT_END_CODE``, whose own position is among them."""
        signs = self._signs(np.append(codes, [TEXT_END_CODE] * 2).astype(np.uint32))[:-2]
        state = np.zeros(len(signs), np.intp)
        state[1:] = self._scan(self.of_sign[signs])[:-1]
        return np.flatnonzero(self.begins[state * len(SIGNS) + signs])

    def pieces(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """All pieces of the texts in order, and how many each text has."""
        if not texts:
            return [], np.zeros(0, np.int64)
        joined = "\0".join(texts) + "\0"
        codes = code_points(joined).copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        codes[ends] = TEXT_END_CODE
        at = self.starts(codes)
        is_end = np.zeros(len(codes), bool)
        is_end[ends] = True
        real = ~is_end[at]
        stop = np.append(at[1:], len(codes))
        found = [joined[a:b] for a, b in zip(at[real].tolist(), stop[real].tolist())]
        counts = np.diff(np.searchsorted(at[real], ends), prepend=0)
        return found, counts


def in_portions(texts: Iterable[str], most: int = 500_000) -> Iterator[list[str]]:
    """Cut texts into runs of whole texts of about ``most`` characters, to bound memory."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > most:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text) + 1
    if portion:
        yield portion


ship_with_tasks(__name__)
