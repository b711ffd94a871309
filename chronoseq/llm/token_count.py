"""Token counts by compiled finite-state transducers, without building the tokens.

Two transducers follow the byte-level BPE definition in a vocabulary file:

* the **splitter** reads character classes and marks where the words of the split pattern begin.
  It has eleven states, so a chunk of text is a map from entry state to exit state. The maps of all
  chunks are computed side by side, composed by a parallel prefix scan, and then every chunk is read
  once more from its true entry state;
* the **merger** reads the bytes of a word. Each transition is annotated with the number of tokens
  by which the count of the text read so far changes. States are compiled when first reached. A
  state holds, for each vocabulary entry that may still be in progress, the token before it.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes. The apostrophe, s, t, m, d, r, v, l and e matter to the split pattern's contractions.
LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, ONE, TWO, ELL, E, END = range(11)
# Splitter states: what the text read so far ends in.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_SPACE, MORE_SPACE, ONE_BLANK, MORE_BLANK, QUOTED, QUOTED_TWO, QUOTED_ELL = range(11)
CHUNK = 256
KNOWN_WORDS = 700_000
KNOWN_STATES = 200_000


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks by state and class. Mark 1: a word begins here; 2: one began a character earlier."""
    step, mark = np.zeros((11, 11), np.uint8), np.zeros((11, 11), np.uint8)
    plain = {LETTER: IN_LETTERS, ONE: IN_LETTERS, TWO: IN_LETTERS, ELL: IN_LETTERS, E: IN_LETTERS,
             NUMBER: IN_NUMBERS, OTHER: IN_OTHER, QUOTE: QUOTED, SPACE: ONE_SPACE, BLANK: ONE_BLANK, END: FRESH}
    for state in range(11):
        for c in range(11):
            to, m = plain[c], 1
            blank, letter = c in (SPACE, BLANK), plain[c] == IN_LETTERS
            if state in (ONE_SPACE, MORE_SPACE, ONE_BLANK, MORE_BLANK):
                if blank:
                    to, m = (MORE_SPACE if c == SPACE else MORE_BLANK), 0
                elif c != END:
                    joined = state in (ONE_SPACE, MORE_SPACE)  # one space goes to the word after it
                    m = (0 if joined else 1) + (2 if state in (MORE_SPACE, MORE_BLANK) else 0)
                    to = IN_OTHER if joined and c == QUOTE else to
            elif state == IN_LETTERS and letter or state == IN_NUMBERS and c == NUMBER:
                m = 0
            elif state in (IN_OTHER, QUOTED) and c in (OTHER, QUOTE):
                to, m = IN_OTHER, 0
            elif state == QUOTED and c == ONE:
                to, m = FRESH, 0
            elif state == QUOTED and c == TWO:
                to, m = QUOTED_TWO, 0
            elif state == QUOTED and c == ELL:
                to, m = QUOTED_ELL, 0
            elif state == QUOTED_TWO and c == E or state == QUOTED_ELL and c == ELL:
                to, m = FRESH, 0
            elif state in (QUOTED_TWO, QUOTED_ELL):  # no contraction: the quote stood alone
                m = 2 if letter else 3
            step[state, c], mark[state, c] = to, m
    return step, mark


STEP, MARK = _splitter()


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which words begin. ``classes`` ends with END, which is a word of its own."""
    n = len(classes)
    rows = -(-n // CHUNK)
    grid = np.full(rows * CHUNK, END, np.uint8)
    grid[:n] = classes
    grid = np.ascontiguousarray(grid.reshape(rows, CHUNK).T)
    maps = np.tile(np.arange(11, dtype=np.uint8), (rows, 1))
    flat = STEP.ravel()
    for column in grid:
        maps = flat[maps * np.uint8(11) + column[:, None]]
    shift = 1
    while shift < rows:  # prefix scan: maps[i] takes the state before the text to that after chunk i
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift], axis=1)
        shift *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    marks, flat_marks = np.empty_like(grid), MARK.ravel()
    for i, column in enumerate(grid):
        at = state * np.uint8(11) + column
        marks[i], state = flat_marks[at], flat[at]
    marks = marks.T.ravel()[:n]
    begins = (marks & 1).astype(bool)
    begins[:-1] |= marks[1:] > 1
    return np.flatnonzero(begins)


class TokenCounter:
    """Counts the tokens of texts for a byte-level BPE vocabulary file with the standard split pattern."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies can be compiled")
        split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.split = split
        self.special = [t["content"] for t in spec["added_tokens"]]
        letters = self._byte_letters()
        as_bytes = lambda s: bytes(letters[c] for c in s)
        self.tokens = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.begun = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.classes = np.full(0x110000, 255, np.uint8)
        self.classes[ord(" ")] = SPACE
        for chars, kind in (("'", QUOTE), ("stmd", ONE), ("rv", TWO), ("l", ELL), ("e", E)):
            for c in chars:
                self.classes[ord(c)] = kind
        self.joins = lru_cache(1 << 20)(self._joins)
        self.words: dict[bytes, int] = {}
        self._restart()

    @staticmethod
    def _byte_letters() -> dict[str, int]:
        """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def _class_of(self, c: str) -> int:
        """The class that the library's own splitter gives a character, so that both follow one Unicode version."""
        begins = tuple(a for _, (a, _) in self.split(f"a{c}1{c}!"))
        return {(0, 2, 3, 4): LETTER, (0, 1, 4): NUMBER, (0, 1, 2, 3): OTHER}.get(begins, BLANK)

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _joins(self, a: bytes, b: bytes) -> bool:
        """Whether token ``b`` may stand after token ``a``."""
        return self._merged(a + b) == [a, b]

    def _restart(self) -> None:
        start = ((b"", b"", 0),)
        self.state_of, self.states, self.next = {start: 0}, [start], [{}]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for one byte: next state and change of the count.

        A state lists (bytes in progress, token before them, tokens counted since then). Exactly one
        entry completes a token that may follow the one before it: merges leave no other choice.
        """
        grown = [(part + bytes([byte]), before, since) for part, before, since in self.states[state]]
        token, change = next((part, 1 - since) for part, before, since in grown
                             if part in self.tokens and (not before or self.joins(before, part)))
        key = tuple((p, before, since + change) for p, before, since in grown if p in self.begun) + ((b"", token, 0),)
        if key not in self.state_of:
            self.state_of[key] = len(self.states)
            self.states.append(key)
            self.next.append({})
        self.next[state][byte] = out = self.state_of[key], change
        return out

    def count_word(self, word: bytes) -> int:
        if len(self.states) > KNOWN_STATES:
            self._restart()
        state = total = 0
        for byte in word:
            state, change = self.next[state].get(byte) or self._compile(state, byte)
            total += change
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. Texts are read as one stream with an end mark after each part."""
        parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = [text]
            for special in self.special:  # a special string in a text is one token, as the library has it
                pieces = [q for p in pieces for q in p.split(special)]
            extra[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        if not parts:
            return extra
        joined = "\0".join(parts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = self.classes[points]
        for c in np.unique(points[classes == 255]).tolist():
            self.classes[c] = self._class_of(chr(c))
        classes = self.classes[points]
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        classes[ends] = END
        starts = word_starts(classes)
        width = np.where(points < 0x80, 1, np.where(points < 0x800, 2, np.where(points < 0x10000, 3, 4)))
        at = np.concatenate([[0], np.cumsum(width)])[np.append(starts, len(points))].tolist()
        data, known = joined.encode("utf-8", "surrogatepass"), self.words
        words = [data[a:b] for a, b in zip(at, at[1:])]
        if new := set(words).difference(known):
            if len(known) + len(new) > KNOWN_WORDS:
                known.clear()
                new = set(words)
            for w in new:
                known[w] = self.count_word(w)
        sums = np.concatenate([[0], np.cumsum([known[w] for w in words])])
        last = np.searchsorted(starts, ends)  # each end mark is a word of its own, of one token
        first = np.concatenate([[0], last[:-1] + 1])
        np.add.at(extra, owner, sums[last] - sums[first])
        return extra


_COUNTERS: dict[str, TokenCounter] = {}
#: Characters that one pass reads together.
PASS_CHARS = 1 << 20


def counts(texts, path: str) -> np.ndarray:
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    out, waiting, size = [], [], 0
    for t in texts:
        waiting.append(t or "")
        size += len(waiting[-1])
        if size >= PASS_CHARS:
            out.append(_COUNTERS[path].count(waiting))
            waiting, size = [], 0
    out.append(_COUNTERS[path].count(waiting))
    return np.concatenate(out)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text; NULL counts as empty. Equal texts get equal counts."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counts(texts, tokenizer_path))

    return count.asNondeterministic()(text)
