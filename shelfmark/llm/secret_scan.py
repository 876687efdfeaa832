"""Find credentials in texts: all rules in one automaton, so that each byte is read once.

The patterns of all rules are compiled, read backwards, into one deterministic
automaton by subset construction and then minimised. It runs from the end of the
texts to their beginning and so tells for every byte which rules match from there
on. Only there are matches measured, with an automaton per rule that reads
forwards. The transitions are one array, and many stretches of text run through it
side by side.
"""

from __future__ import annotations

import re._constants as op
import re._parser
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shelfmark.llm.token_counts import even_batches


@dataclass(frozen=True)
class Rule:
    """Secrets of one kind: a ``lead`` such as a name and an equals sign, then a ``value`` of ``least`` characters or more.

    Both are regular expressions of ASCII characters, sets, groups, alternatives and
    repeats. Matches are the leftmost and longest ones that don't overlap; those with
    too short a value are dropped after that.
    """

    kind: str
    value: str
    least: int
    lead: str = ""


RULES = (
    Rule("assign", "[A-Za-z0-9+/_.=-]+", 6, """(?i:password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?"""),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
    # Public formats of keys that carry their own prefix.
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 40),
    Rule("private_key", "-----BEGIN( [A-Z]+)* PRIVATE KEY-----", 27),
    Rule("slack", "xox[abeoprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", 24),
)
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
BETWEEN = 0xFF  # a byte that no UTF-8 text holds
LANES, WARM_UP = 8192, 64


class Pattern:
    """The nondeterministic automaton of regular expressions: state 0 is the start, ``final`` holds each one's end."""

    def __init__(self, patterns: list[str], backwards: bool = False):
        self.free: list[set[int]] = [set()]
        self.moves: list[tuple[frozenset[int], int] | None] = [None]
        self.backwards = backwards
        self.final = [self._sequence(re._parser.parse(p), self._after(0), False) for p in patterns]

    def _after(self, *states: int) -> int:
        """A new state that is reached from others without reading."""
        self.free.append(set())
        self.moves.append(None)
        for state in states:
            self.free[state].add(len(self.free) - 1)
        return len(self.free) - 1

    def _sequence(self, parts, at: int, either_case: bool) -> int:
        for kind, of in reversed(parts) if self.backwards else parts:
            at = self._part(kind, of, at, either_case)
        return at

    def _part(self, kind, of, at: int, either_case: bool) -> int:
        if kind is op.SUBPATTERN:
            return self._sequence(of[3], at, either_case or bool(of[1] & re.IGNORECASE))
        if kind is op.BRANCH:
            return self._after(*[self._sequence(x, self._after(at), either_case) for x in of[1]])
        if kind is op.MAX_REPEAT:
            least, most, parts = of
            for _ in range(least):
                at = self._sequence(parts, at, either_case)
            if most is op.MAXREPEAT:
                again = self._after(at)
                self.free[self._sequence(parts, self._after(again), either_case)].add(again)
                return self._after(again)
            ends = [at]
            for _ in range(most - least):
                ends.append(self._sequence(parts, self._after(ends[-1]), either_case))
            return self._after(*ends)
        chars: set[int] = set()
        for what, value in of if kind is op.IN else [(kind, of)]:
            if what not in (op.LITERAL, op.RANGE):
                raise ValueError(f"a rule cannot use {what}")
            chars.update([value] if what is op.LITERAL else range(value[0], value[1] + 1))
        if max(chars) > 127:
            raise ValueError("a rule can only use ASCII characters")
        if either_case:
            chars |= {ord(y) for x in map(chr, chars) for y in (x.lower(), x.upper())}
        at, end = self._after(at), self._after()
        self.moves[at] = (frozenset(chars), end)
        return end

    def reached(self, states: set[int]) -> frozenset[int]:
        """``states`` and all that can be reached from them without reading."""
        found, left = set(states), list(states)
        while left:
            for state in self.free[left.pop()] - found:
                found.add(state)
                left.append(state)
        return frozenset(found)


class Automaton:
    """A minimal deterministic automaton; ``anywhere`` lets matches begin at every byte.

    ``table[state + byte]`` is the next state; states are multiples of 256. ``accepts[state >> 8]`` has a bit for every pattern that has matched; such
    states come last, from ``first_final`` on.
    """

    def __init__(self, patterns: list[str], backwards: bool = False, anywhere: bool = False):
        nfa = Pattern(patterns, backwards)
        sets = {move[0] for move in nfa.moves if move}
        alike: dict[tuple, list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in chars for chars in sets), []).append(byte)
        start = nfa.reached({0})
        number, todo, rows, accepts = {start: 0}, [start], [], []
        for states in todo:
            accepts.append(sum(1 << i for i, end in enumerate(nfa.final) if end in states))
            row = np.zeros(256, np.int64)
            moves = [nfa.moves[s] for s in states if nfa.moves[s]]
            for own in alike.values():
                after = nfa.reached({end for chars, end in moves if own[0] in chars}) | (start if anywhere else frozenset())
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row[own] = number[after]
            rows.append(row)
        self._minimise(np.array(rows), np.array(accepts))

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Split groups of states until all of a group go to the same groups on every byte."""
        group, groups = np.unique(accepts, return_inverse=True)[1], 0
        while groups != (groups := group.max() + 1):
            group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        one = np.unique(group, return_index=True)[1]
        order = sorted(range(groups), key=lambda g: accepts[one[g]] > 0)
        place = np.argsort(order)
        one = one[order]
        self.start = int(place[group[0]]) * 256
        self.table = (place[group[table[one]]] * 256).astype(np.int32).ravel()
        self.accepts = accepts[one]
        self.first_final = int((self.accepts == 0).sum()) * 256
        self.dead = {int(s) * 256 for s in range(groups) if not self.accepts[s] and (self.table[s * 256 : s * 256 + 256] == s * 256).all()}

    def longest(self, text: bytes, start: int) -> int:
        """Where the longest match from ``start`` on ends; -1 without one."""
        state, table = self.start, self.table
        end = start if state >= self.first_final else -1
        for at in range(start, len(text)):
            state = table[state + text[at]]
            if state >= self.first_final:
                end = at + 1
            elif int(state) in self.dead:
                break
        return end

    def backwards(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places, ascending, from which patterns match, and the bits of these patterns.

        The text is cut into lanes that are read side by side. Each lane starts from
        the state that the bytes just behind it suggest; where its neighbour ends in another
        one, it is read again from there.
        """
        lanes = max(1, min(LANES, len(text) // (4 * WARM_UP)))
        width = -(-len(text) // lanes)
        padded = np.full(lanes * width, BETWEEN, np.uint8)
        padded[: len(text)] = text
        columns = np.ascontiguousarray(padded.reshape(lanes, width).T)
        entry = np.full(lanes, self.start, np.int32)
        if lanes > 1:
            entry[:-1] = self._read(columns[:WARM_UP, 1:], entry[1:])[0]
        left, places, bits = np.zeros(lanes, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        again = np.arange(lanes)
        while len(again):
            left[again], rows, cols, found = self._read(columns[:, again] if len(again) < lanes else columns, entry[again])
            kept = ~np.isin(places // width, again)
            places = np.concatenate([places[kept], again[cols] * width + rows])
            bits = np.concatenate([bits[kept], found])
            behind = np.append(left[1:], entry[-1:])
            again, entry = np.flatnonzero(behind != entry), behind
        order = np.argsort(places)
        return places[order], bits[order]

    def _read(self, columns: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Read columns from the last to the first; return the states left, and row, lane and bits of all matches."""
        state, at = state.copy(), np.empty(len(state), np.int32)
        rows, lanes, bits = [], [], []
        for row in range(len(columns) - 1, -1, -1):
            np.add(state, columns[row], out=at)
            self.table.take(at, out=state, mode="clip")
            if state.max() >= self.first_final:
                found = np.flatnonzero(state >= self.first_final)
                rows.append(np.full(len(found), row))
                lanes.append(found)
                bits.append(self.accepts[state[found] >> 8])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return state, join(rows), join(lanes), join(bits)


class Scanner:
    """Finds the secrets of all rules in many texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.all = Automaton([r.lead + r.value for r in rules], backwards=True, anywhere=True)
        self.whole = [Automaton([r.lead + r.value]) for r in rules]
        self.lead = [Automaton([r.lead]) for r in rules]

    def spans(self, texts: list[bytes | None]) -> list[list[dict]]:
        """Kind, start and end (in code points) of each text's secrets, by start and then in the order of the rules."""
        ends = np.cumsum([len(t or b"") + 1 for t in texts])
        places, bits = self.all.backwards(np.frombuffer(bytes([BETWEEN]).join(t or b"" for t in texts), np.uint8))
        owner = np.searchsorted(ends, places, side="right")
        found: list[list[dict]] = [[] for _ in texts]
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for own, marks in zip(np.split(places, cuts), np.split(bits, cuts)):
            if len(own):
                doc = int(np.searchsorted(ends, own[0], side="right"))
                text = texts[doc]
                found[doc] = self._measured(text, own - (int(ends[doc]) - len(text) - 1), marks)
        return found

    def _measured(self, text: bytes, starts: np.ndarray, marks: np.ndarray) -> list[dict]:
        spans = []
        for i, rule in enumerate(self.rules):
            free = 0
            for start in starts[marks >> i & 1 == 1].tolist():
                if start >= free:
                    free = self.whole[i].longest(text, start)
                    if free - self.lead[i].longest(text, start) >= rule.least:
                        spans.append((start, i, free))
        if not spans:
            return []
        chars = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)  # of each byte, the code points up to it
        return [{"kind": self.rules[i].kind, "start": int(chars[a]) - 1, "end": int(chars[b - 1])} for a, i, b in sorted(spans)]


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The compiled rules of this Python process."""
    return Scanner(rules)


def find_secrets(text, rules: tuple[Rule, ...] = RULES):
    """A column with the secrets in a column of texts: an array of ``kind``, ``start`` and ``end``.

    Places count code points from 0, the end is exclusive. Spans of one kind never
    overlap, those of different kinds may. Null and empty texts have none.
    """

    def spans(texts: pa.Array) -> pa.Array:
        found = [s for part in even_batches(texts) for s in scanner(rules).spans(part.cast(pa.binary()).to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return arrow_udf(spans, SPANS)(text)
