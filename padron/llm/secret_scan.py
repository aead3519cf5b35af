"""Finds secrets with one minimal automaton built from all rules."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Patterns may use ASCII characters, classes, groups, alternatives and
    repeats; matches are the leftmost, longest, non-overlapping ones.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


def either_case(word: str) -> str:
    """A pattern for the word with each letter in either case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else re.escape(c) for c in word)


_NAMES = "|".join([*map(either_case, ("password", "passwd", "secret", "token")), either_case("api") + "_?" + either_case("key")])
ASSIGN = Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{12,}")
HEX = Rule("hex", r"[0-9a-f]{32,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
REPOSITORY = Rule("repository", r"gh[pousr]_[A-Za-z0-9]+", 0, 40)
WEB_TOKEN = Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, REPOSITORY, WEB_TOKEN)


class _States:
    """A nondeterministic automaton: moves by a set of bytes, and free moves."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items: list, start: int, backwards: bool) -> int:
        """Adds a parsed pattern after ``start``, read backwards if asked; returns its end."""
        for kind, what in reversed(items) if backwards else items:
            if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
                low, high, inner = what
                for _ in range(low):
                    start = self.add(list(inner), start, backwards)
                if high is op.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(list(inner), loop, backwards)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.free[start].append(end)
                        start = self.add(list(inner), start, backwards)
                    self.free[start].append(end)
                    start = end
            elif kind is op.SUBPATTERN:
                start = self.add(list(what[3]), start, backwards)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in what[1]:
                    first = self.state()
                    self.free[start].append(first)
                    self.free[self.add(list(branch), first, backwards)].append(end)
                start = end
            else:
                at, end = self.state(), self.state()
                self.free[start].append(at)
                self.moves[at] = (_bytes(kind, what), end)
                start = end
        return start

    def closed(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _bytes(kind: object, what: object) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {what}
    elif kind is op.IN:
        found = set()
        for part, value in what:
            if part is op.LITERAL:
                found.add(value)
            elif part is op.RANGE:
                found |= set(range(value[0], value[1] + 1))
            elif part is not op.NEGATE:
                raise ValueError(f"unsupported in a class: {part}")
        if what[0][0] is op.NEGATE:
            found = set(range(128)) - found
    else:
        raise ValueError(f"unsupported in a pattern: {kind}")
    if max(found) > 127:
        raise ValueError("patterns may hold ASCII characters only")
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``step[state + byte]`` is the next state; states are multiples of 256.

    State 0 is the first one.  States from ``accepting`` on accept the rules
    that ``accepts`` names; ``dead`` is the state that nothing leaves, if any.
    """

    step: list[int]
    start: int
    accepting: int
    accepts: dict[int, tuple[int, ...]]
    dead: int


def compile_rules(patterns: tuple[str, ...], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One minimal deterministic automaton for all patterns, by subset construction.

    ``anywhere`` lets a match begin at any byte; ``backwards`` reads texts from
    their end, so that an accepting state marks the start of a match.
    """
    nfa = _States()
    root = nfa.state()
    ends = {}
    for rule, pattern in enumerate(patterns):
        first = nfa.state()
        nfa.free[root].append(first)
        ends[nfa.add(list(_parser.parse(pattern)), first, backwards)] = rule
    # Bytes that no pattern tells apart share a column.
    kinds: dict[tuple, list[int]] = {}
    sets = list({m[0] for m in nfa.moves if m})
    for b in range(256):
        kinds.setdefault(tuple(b in s for s in sets), []).append(b)
    columns = list(kinds.values())
    begin = nfa.closed({root})
    number, rows, queue = {begin: 0}, [], [begin]
    for states in queue:
        row = []
        for column in columns:
            reached = {m[1] for s in states if (m := nfa.moves[s]) and column[0] in m[0]}
            after = nfa.closed(reached | ({root} if anywhere else set()))
            if after not in number:
                number[after] = len(queue)
                queue.append(after)
            row.append(number[after])
        rows.append(row)
    accepts = [tuple(sorted({ends[s] for s in states if s in ends})) for states in queue]
    table = np.array(rows)
    # Minimise: split classes until all members move to the same classes.
    kind = np.unique([hash(a) for a in accepts], return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([kind, kind[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == kind.max():
            break
        kind = finer
    one = np.unique(kind, return_index=True)[1]
    order = np.argsort([bool(accepts[i]) for i in one], kind="stable")
    place = np.empty(len(one), int)
    place[order] = np.arange(len(one))
    step = np.zeros((len(one), 256), int)
    for c, column in enumerate(columns):
        step[:, column] = (place[kind[table[one[order], c]]] * 256)[:, None]
    said = {int(p) * 256: accepts[i] for p, i in zip(place, one)}
    still = [s for s in said if not said[s] and (step[s // 256] == s).all()]
    return Automaton(step.ravel().tolist(), int(place[kind[0]]) * 256, 256 * sum(not a for a in said.values()), said, still[0] if still else -1)


class Scanner:
    """Finds all matches of the rules in a text."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        patterns = tuple(r.pattern for r in rules)
        self.starts = compile_rules(patterns, backwards=True, anywhere=True)
        self.ends = [compile_rules((p,)) for p in patterns]
        self.checks = [re.compile(p.encode()) for p in patterns]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, end, rule) of each match, in characters, by start and then rule."""
        data = (text or "").encode("utf-8", "replace")
        step, state, accepting = self.starts.step, self.starts.start, self.starts.accepting
        begun: list[list[int]] = [[] for _ in self.rules]
        at = len(data)
        for byte in reversed(data):
            at -= 1
            state = step[state + byte]
            if state >= accepting:
                for rule in self.starts.accepts[state]:
                    begun[rule].append(at)
        found = []
        for rule, starts in enumerate(begun):
            free = 0
            for start in reversed(starts):
                if start >= free:
                    free = self._end(rule, data, start)
                    match = self.checks[rule].fullmatch(data, start, free)
                    if match and len(match[self.rules[rule].group]) >= self.rules[rule].least:
                        found.append((start, free, rule))
        if found and len(data) != len(text):
            found = [(len(data[:a].decode()), len(data[:b].decode()), rule) for a, b, rule in found]
        return sorted(found, key=lambda x: (x[0], x[2]))

    def _end(self, rule: int, data: bytes, start: int) -> int:
        automaton, end = self.ends[rule], start
        state = automaton.start
        for at in range(start, len(data)):
            state = automaton.step[state + data[at]]
            if state == automaton.dead:
                break
            if state >= automaton.accepting:
                end = at + 1
        return end


@functools.cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per worker process and set of rules."""
    return Scanner(rules)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: the spans of every secret in the whole text.

    A span has ``start`` and ``stop`` in characters (``stop`` exclusive) and
    ``kind``; spans are ordered by start, then by the rules' order.  A null or
    empty text has none; repeated rows and null ids are kept as they are.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan_text = scanner(rules).spans
        span = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64(), "kind": pa.string()}))
        for batch in batches:
            found = [[{"start": a, "stop": b, "kind": rules[r].kind} for a, b, r in scan_text(text.as_py())]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, span)], names=["doc_id", "secrets"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(scan, "doc_id long, secrets array<struct<start:long,stop:long,kind:string>>")


def redact(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; other columns are kept.

    Overlapping secrets are replaced together.  A column ``n_chars``, if there
    is one, is set to the new length of the texts that changed.
    """

    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan_text = scanner(rules).spans
        for column in texts:
            out = []
            for text in column.to_pylist():
                parts, free = [], 0
                for start, stop, _ in scan_text(text):
                    if start >= free:
                        parts += [text[free:start], mark]
                    free = max(free, stop)
                out.append("".join(parts) + text[free:] if parts else text)
            yield pa.array(out, pa.string())

    cleaned = F.arrow_udf(clean, "string")(F.col("text"))
    if "n_chars" not in documents.columns:
        return documents.withColumn("text", cleaned)
    kind = documents.schema["n_chars"].dataType
    both = documents.withColumn("text", F.struct(cleaned.alias("new"), F.col("text").alias("old")))
    length = F.when(F.col("text.new") == F.col("text.old"), F.col("n_chars")).otherwise(F.length("text.new"))
    return both.withColumn("n_chars", F.when(F.col("text.old").isNull(), F.col("n_chars")).otherwise(length).cast(kind)).withColumn(
        "text", F.col("text.new"))
