"""Judging URLs with wildcard rules, all simulated at once by a bit-parallel automaton.

Every rule becomes a chain of states, one bit each, packed side by side into 64-bit
words. A step of a chain accepts one character or any of a set. Reading one character moves all chains of all rules with a shift, an AND with
the character's mask and an OR with the states that a wildcard lets stay (Shift-And).
Tasks run it over many URLs together, one array row per URL; long URLs go in small groups.

Defined results: a null URL, or one without ``://``, has an empty host and path, which
no host rule fits; very long URLs are read whole; repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands before the host, between host and path, and at the end; larger than any code point, so no URL contains it.
BREAK = 0x110000
#: A run of any characters, and one that stays inside the host.
ANY, IN_HOST = -1, -2

#: Numbers of characters that URLs matched together may hold, with the filling after their ends.
CELLS = 4_000_000
#: What may stand beside a word: the ends of host and path, and ASCII signs.
EDGE = frozenset({BREAK, *(c for c in range(128) if not chr(c).isalnum())})

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: URLs that no host rule fits are blocked when they match one of these, unless the caller names others.
SPAM_GLOBS = ("*^casino^*", "*^cheap^*", "*^pills^*", "*^porn^*", "*^replica^*", "*^spam^*", "*^viagra^*", "*/cgi-bin/*", "*/wp-admin/*")

#: The steps of a chain: a character, a set of characters, ``ANY`` or ``IN_HOST``.
Pattern = list[int | frozenset[int]]


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def patterns(self) -> list[Pattern]:
        tail = [*map(ord, self.host), BREAK, *map(ord, self.path), ANY]
        return [[BREAK, *tail], [BREAK, IN_HOST, ord("."), *tail]]


def glob_pattern(glob: str) -> Pattern:
    """A glob over host and path together, in upper and lower case alike.

    ``*`` stands for any run of characters, ``^`` for one sign or an end of host or path.
    """
    marks = {"*": ANY, "^": EDGE}

    def steps(part: str) -> Pattern:
        return [marks[c] if c in marks else frozenset(map(ord, {c, c.lower(), c.upper()} if c.isascii() else c)) for c in part]

    host, slash, path = glob.partition("/")
    between = [] if not slash or host.endswith("*") else [BREAK]
    start = [] if glob.startswith(("*", "^")) else [BREAK]
    end = [] if glob.endswith(("*", "^")) else [BREAK]
    return [*start, *steps(host), *between, *steps(slash + path), *end]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path, without query and fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def accepted(step: int | frozenset[int]) -> list[int]:
    """The characters that one step of a chain takes."""
    return sorted(step) if isinstance(step, frozenset) else [step] if step >= 0 else []


class GlobAutomaton:
    """Matches many URLs against many patterns."""

    def __init__(self, patterns: list[Pattern]):
        literals = [sum(c not in (ANY, IN_HOST) for c in p) for p in patterns]
        starts = [0, *accumulate(n + 1 for n in literals)]
        self.words = starts[-1] // 64 + 1
        self.alphabet = np.array(sorted({c for p in patterns for step in p for c in accepted(step)} | {BREAK}), dtype=np.int64)
        #: Rows: each character of the alphabet, any other character, and the filling after a URL's end.
        size = len(self.alphabet) + 2
        self.step = np.zeros((size, self.words), dtype=np.uint64)
        self.stay = np.zeros((size, self.words), dtype=np.uint64)
        self.stay[-1] = np.uint64(0xFFFFFFFFFFFFFFFF)
        self.first = np.zeros(self.words, dtype=np.uint64)
        self.last = []
        inside = self.alphabet != BREAK
        for pattern, start in zip(patterns, starts):
            state = start
            self.first[state // 64] |= self._bit(state)
            for code in pattern:
                if code in (ANY, IN_HOST):
                    rows = np.append(inside | (code == ANY), True)
                    self.stay[:-1][rows, state // 64] |= self._bit(state)
                else:
                    state += 1
                    self.step[np.searchsorted(self.alphabet, accepted(code)), state // 64] |= self._bit(state)
            self.last.append(state)

    @staticmethod
    def _bit(state: int) -> np.uint64:
        return np.uint64(1 << (state % 64))

    def match(self, texts: list[np.ndarray]) -> np.ndarray:
        """Whether each pattern matches each whole text of codes: texts by patterns."""
        out = np.zeros((len(texts), len(self.last)), dtype=bool)
        part: list[int] = []
        for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
            if part and (len(part) == 1024 or (len(part) + 1) * len(texts[i]) > CELLS):
                out[part] = self._match([texts[j] for j in part])
                part = []
            part.append(i)
        if part:
            out[part] = self._match([texts[j] for j in part])
        return out

    def _match(self, texts: list[np.ndarray]) -> np.ndarray:
        end = len(self.alphabet) + 1
        cells = np.full((max(map(len, texts)), len(texts)), end, dtype=np.int32)
        for column, codes in enumerate(texts):
            at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
            cells[: len(codes), column] = np.where(self.alphabet[at] == codes, at, end - 1)
        states = np.repeat(self.first[None, :], len(texts), axis=0)
        for row in cells:
            moved = states << np.uint64(1)
            moved[:, 1:] |= states[:, :-1] >> np.uint64(63)
            states = (moved & self.step[row]) | (states & self.stay[row])
        return np.stack([(states[:, s // 64] & self._bit(s)) != 0 for s in self.last], axis=1)


def judge(urls: list[str | None], rules: tuple[HostRule, ...], globs: tuple[str, ...]) -> pd.DataFrame:
    """Host, path, deciding rule and verdict of each URL."""
    parts = [split_url(u) for u in urls]
    out = pd.DataFrame(parts, columns=["host", "path"], dtype=object)
    codes = [np.array([BREAK, *map(ord, h), BREAK, *map(ord, p), BREAK], dtype=np.int64) for h, p in parts]
    automaton = GlobAutomaton([p for r in rules for p in r.patterns()] + [glob_pattern(g) for g in globs])
    hits = automaton.match(codes) if codes else np.zeros((0, len(automaton.last)), dtype=bool)
    blocked = hits[:, 2 * len(rules) :].any(axis=1)
    rule = np.full(len(urls), None, dtype=object)
    verdict = np.where(blocked, "block", "allow").astype(object)
    for at, r in sorted(enumerate(rules), key=lambda x: len(x[1].name)):  # the longest is set last and wins
        fits = hits[:, 2 * at] | hits[:, 2 * at + 1]
        rule[fits], verdict[fits] = r.name, r.verdict
    out["rule"], out["verdict"] = rule, verdict
    return out


def judge_urls(url: Column, rules: tuple[HostRule, ...], globs: tuple[str, ...] = SPAM_GLOBS) -> Column:
    """A struct of ``host``, ``path``, ``rule`` (null where none fits) and ``verdict`` (allow or block).

    The longest fitting rule decides. Where none fits, a URL that matches a glob is blocked.
    """

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        return judge(urls.tolist(), rules, globs)

    return judged(url)
