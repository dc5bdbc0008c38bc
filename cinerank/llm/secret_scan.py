"""Secrets in whole texts, found by one automaton for all rules in one pass over the bytes.

A rule is a fixed word, some connecting signs and a value. All rules together
are compiled by subset construction into one deterministic automaton, which is
then minimised. Matches of a rule are leftmost and do not overlap: while a value
is being read, the rule does not begin anew. A match whose value is too short is
dropped after it has taken its place.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.llm.pretokens import in_portions

LETTERS_DIGITS = string.ascii_letters + string.digits


@dataclass(frozen=True)
class Rule:
    """``words`` (in either case if ``any_case``), then ``joints``, then a value.

    Each joint is a set of signs and one of "1" (exactly one), "?" (at most one)
    and "*" (any number). The value is one or more of ``value`` signs, and a
    match counts if there are at least ``least`` of them.
    """

    kind: str
    words: tuple[str, ...]
    joints: tuple[tuple[str, str], ...]
    value: str
    least: int
    any_case: bool = False


BASE_RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         (("\"'", "?"), (" ", "*"), (":=", "1"), (" ", "*"), ("\"'", "?")),
         LETTERS_DIGITS + "+/_.=-", 8, any_case=True),
    Rule("access", ("AKIA",), (), string.ascii_uppercase + string.digits, 12),
    Rule("hex", ("",), (), string.digits + "abcdef", 32),
)
RULES = (
    *BASE_RULES,
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), (), LETTERS_DIGITS, 36),
    Rule("slack", ("xoxb-", "xoxp-", "xoxa-", "xoxr-"), (), LETTERS_DIGITS + "-", 20),
)


class _Steps:
    """Positions of one rule: letters of its words, then joints, then the value."""

    def __init__(self, rule: Rule):
        self.rule = rule
        self.value = len(rule.joints)
        self.start = self._after_word() if "" in rule.words else frozenset(
            (word, 0) for word in rule.words)

    def _after_word(self) -> frozenset:
        return self._open(0)

    def _open(self, joint: int) -> frozenset:
        """Joints (and the value) that may take the next sign, from ``joint`` on."""
        found = set()
        for i in range(joint, self.value + 1):
            found.add(i)
            if i == self.value or self.rule.joints[i][1] == "1":
                break
        return frozenset(found)

    def step(self, position, sign: str) -> frozenset:
        if isinstance(position, tuple):
            word, read = position
            same = sign == word[read] or (self.rule.any_case and sign.lower() == word[read].lower())
            if not same:
                return frozenset()
            return (frozenset([(word, read + 1)]) if read + 1 < len(word)
                    else self._after_word() | {("read", len(word))})
        if position in ("value", self.value):
            return frozenset(["value"]) if sign in self.rule.value else frozenset()
        signs, often = self.rule.joints[position]
        if sign not in signs:
            return frozenset()
        return self._open(position if often == "*" else position + 1)

    def after(self, positions: frozenset, sign: str) -> frozenset:
        live = [p for p in positions if not (isinstance(p, tuple) and p[0] == "read")]
        reached = frozenset().union(*(self.step(p, sign) for p in live))
        if "value" in reached:
            return frozenset(["value"])
        return reached.union(*(self.step(p, sign) for p in self.start))

    def word_read(self, positions: frozenset) -> int:
        """Length of the word whose last letter was just read, else 0."""
        return max((p[1] for p in positions if isinstance(p, tuple) and p[0] == "read"), default=0)


@dataclass(frozen=True)
class Automaton:
    """``next_state[state, byte]``; per rule and state, whether its value is being
    read and the length of the word that just ended."""

    next_state: np.ndarray
    in_value: np.ndarray
    word_read: np.ndarray


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """Subset construction over all rules together, then minimisation."""
    steps = [_Steps(rule) for rule in rules]
    signs = [chr(b) for b in range(128)] + [""]  # no rule takes a byte beyond ASCII
    states = [tuple(frozenset() for _ in rules)]
    number, table = {states[0]: 0}, []
    for state in states:
        row = []
        for sign in signs:
            reached = tuple(s.after(p, sign) if sign else frozenset()
                            for s, p in zip(steps, state))
            if reached not in number:
                number[reached] = len(states)
                states.append(reached)
            row.append(number[reached])
        table.append(row)
    table = np.array(table)
    in_value = np.array([["value" in p for p in state] for state in states])
    word_read = np.array([[s.word_read(p) for s, p in zip(steps, state)] for state in states])
    # States are alike if they report the same and lead to states that are alike.
    group = np.unique(np.hstack([in_value, word_read]), axis=0, return_inverse=True)[1].ravel()
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0,
                          return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    member = np.unique(finer, return_index=True)[1]
    ascii_part = finer[table[member]]
    full = np.hstack([ascii_part[:, :128], np.repeat(ascii_part[:, 128:], 128, axis=1)])
    order = np.concatenate(([finer[0]], np.delete(np.arange(len(member)), finer[0])))
    place = np.argsort(order)
    return Automaton(place[full][order], in_value[member][order], word_read[member][order])


class Scanner:
    """Runs the automaton; each row of its table holds the rows that follow, and its own number."""

    def __init__(self, automaton: Automaton, rules: tuple[Rule, ...]):
        self.automaton, self.rules = automaton, rules
        self.rows: list[list] = [[] for _ in automaton.next_state]
        for i, (row, following) in enumerate(zip(self.rows, automaton.next_state.tolist())):
            row.extend(self.rows[j] for j in following)
            row.append(i)

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int, int]]]:
        """Per text: kind, start, end and start of the value, in code points, in order."""
        data = "\n".join(texts).encode() + b"\n"  # no rule reads across a line break
        states = np.fromiter(map(itemgetter(256), accumulate(data, getitem, initial=self.rows[0])),
                             np.int16, len(data) + 1)[1:]
        letters = np.cumsum(np.frombuffer(data, np.int8) >= -64)  # code points up to each byte
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        found: list[list[tuple[str, int, int, int]]] = [[] for _ in texts]
        for k, rule in enumerate(self.rules):
            reading = self.automaton.in_value[:, k][states]
            change = np.flatnonzero(np.diff(reading, prepend=False))
            value, end = change[::2], change[1::2]
            enough = end - value >= rule.least
            value, end = value[enough], end[enough]
            start = value
            if "" not in rule.words and len(value):
                lengths = self.automaton.word_read[:, k][states]
                words = np.flatnonzero(lengths)
                last = words[np.searchsorted(words, value) - 1]
                start = last + 1 - lengths[last]
            at = np.stack([letters[start], letters[end], letters[value]], axis=1) - 1
            for owner, (a, b, v) in zip(np.searchsorted(text_ends, at[:, 0], "right").tolist(),
                                        at.tolist()):
                before = int(text_ends[owner - 1]) if owner else 0
                found[owner].append((rule.kind, a - before, b - before, v - before))
        order = {rule.kind: i for i, rule in enumerate(self.rules)}
        return [sorted(x, key=lambda s: (s[1], order[s[0]])) for x in found]


SPANS = "array<struct<kind:string,start:int,end:int,value:int>>"


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a text column: kind, start, end (exclusive) and start of the
    value, in code points, by start and then in the order of the rules. A null or
    empty text has none."""
    automaton = compile_rules(rules)

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(automaton, rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("value", pa.int32())]))
        for batch in batches:
            for texts in in_portions(t.as_py() or "" for t in batch):
                yield pa.array([[dict(zip(("kind", "start", "end", "value"), span)) for span in found]
                                for found in scanner.spans(texts)], kind)

    return scan(text)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret value in ``text`` by a mask and keep all documents.

    Where values of two rules overlap, one mask covers both. ``n_chars``, if
    there, is counted again for the texts that change.
    """
    spans = F.array_sort(F.transform("_spans", lambda s: F.struct(s["value"], s["end"])))
    # Text so far and where it ends in the original.
    begun = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    joined = F.aggregate(spans, begun, lambda done, s: F.when(
        s["end"] <= done["at"], done).otherwise(F.struct(
            F.when(s["value"] < done["at"], done["text"]).otherwise(F.concat(
                done["text"], F.substring("text", done["at"] + 1, s["value"] - done["at"]),
                F.lit(mask))).alias("text"), s["end"].alias("at"))))
    has_secret = F.size("_spans") > 0
    masked = (docs.withColumn("_spans", find_secrets(F.col("text"), rules))
              .withColumn("_joined", F.when(has_secret, joined))
              .withColumn("text", F.when(has_secret, F.concat(
                  "_joined.text", F.expr("substring(text, _joined.at + 1)"))).otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(
            has_secret, F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, and all spans.

    ``base_sha256`` is a digest of the base spans written ``kind:start:end`` and
    joined by commas; ``spans`` holds all spans written so.
    """
    base = [rule.kind for rule in BASE_RULES]
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(of_kinds(base)), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))


ship_with_tasks(__name__)
