"""Wildcard rules over URLs, matched all at once by a bit-parallel automaton.

Every rule is compiled to one run of bits in a vector of 64-bit words; a bit says that so much of
the rule matches the text read so far. Reading a byte shifts all bits at once (Shift-And), so the
cost per byte depends on the number of words and not on the rules that match. URLs are read in
step with each other, one byte of each at a time.

Rules are read against ``.host/path``: ``*`` stands for any run of characters without ``/`` and
``**`` for any run at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Host and path rules: a rule fits its host and all subdomains where the path starts with the rule's.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
              "net/es/": "block", "net/fr/": "block"}
#: Wildcard rules for URLs that no site rule fits: for hosts followed by a path, and for hosts alone.
GLOB_RULES = ("*casino*/**", "*free-bets*/**", "*cheap-pills*/**", "*casino*", "*free-bets*", "*cheap-pills*")
#: URLs whose automaton runs side by side.
LANES = 4096


class UrlAutomaton:
    def __init__(self, patterns: list[str]):
        loops, symbols = [], []  # one entry per bit
        self.accept = []
        for pattern in patterns:
            loops.append("")
            symbols.append(None)
            i, raw = 0, pattern.encode()
            while i < len(raw):
                if raw[i:i + 2] == b"**":
                    loops[-1], i = "**", i + 2
                elif raw[i:i + 1] == b"*":
                    loops[-1], i = loops[-1] or "*", i + 1
                else:
                    loops.append("")
                    symbols.append(raw[i])
                    i += 1
            self.accept.append(len(loops) - 1)
        starts = [i for i, s in enumerate(symbols) if s is None]
        self.words = -(-len(loops) // 64) or 1
        self.start = self._bits(starts)
        self.fixed = self._bits([i for i in self.accept if loops[i] == "**"])
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        anywhere = self._bits([i for i, x in enumerate(loops) if x == "**"])
        in_host = self._bits([i for i, x in enumerate(loops) if x])
        for byte in range(256):
            self.enter[byte] = self._bits([i for i, s in enumerate(symbols) if s == byte])
            self.stay[byte] = anywhere if byte == ord("/") else in_host

    def _bits(self, at: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for i in at:
            out[i // 64] |= np.uint64(1 << i % 64)
        return out

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A boolean row per text with a column per pattern."""
        final = np.tile(self.start, (len(texts), 1))
        lengths = np.array([len(t) for t in texts])
        for first in range(0, len(texts), LANES):
            lanes = np.arange(first, min(first + LANES, len(texts)))
            lanes = lanes[np.argsort(-lengths[lanes], kind="stable")]
            data = np.frombuffer(b"".join(texts[i] for i in lanes), np.uint8)
            begin = np.concatenate([[0], np.cumsum(lengths[lanes])])[:-1]
            state, at = final[lanes], 0
            while len(lanes):
                going = lengths[lanes] > at
                if at % 16 == 0:  # rules that can no longer change leave the URL decided
                    going &= ((state & ~self.fixed) != 0).any(axis=1)
                if not going.all():
                    final[lanes[~going]] = state[~going]
                    lanes, begin, state = lanes[going], begin[going], state[going]
                    if not len(lanes):
                        break
                byte = data[begin + at]
                moved = state << np.uint64(1)
                moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
                state = (moved & self.enter[byte]) | (state & self.stay[byte])
                at += 1
        at = np.array(self.accept)
        return (final[:, at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1


def judge_urls(pages: DataFrame, site_rules: dict[str, str] | None = None, glob_rules=GLOB_RULES, *,
               url_col: str = "url") -> DataFrame:
    """Add host, path, the longest fitting site rule (or NULL) and the verdict, allow or block.

    Where no site rule fits, the URL is blocked if a wildcard rule matches it, else allowed. The host
    is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; the
    path follows up to ``?``, ``#`` or the end. A NULL URL, or one without ``://``, has an empty host and
    path. Among fitting rules of equal length the first by name wins. Every row is kept, and input
    columns named like an added one are replaced.
    """
    site_rules = SITE_RULES if site_rules is None else site_rules
    ordered = sorted(site_rules, key=lambda r: (-len(r), r))
    patterns = [f"*.{r}**" for r in ordered] + list(glob_rules)

    def judge(texts: pd.Series) -> pd.DataFrame:
        hits = UrlAutomaton(patterns).match([t.encode("utf-8", "surrogatepass") for t in texts])
        site, other = hits[:, :len(ordered)], hits[:, len(ordered):].any(axis=1)
        first = np.where(site.any(axis=1), site.argmax(axis=1) if len(ordered) else 0, -1)
        return pd.DataFrame({
            "rule": pd.Series([ordered[i] if i >= 0 else None for i in first], dtype=object),
            "verdict": [site_rules[ordered[i]] if i >= 0 else "block" if o else "allow" for i, o in zip(first, other)]})

    url = F.coalesce(F.col(url_col), F.lit(""))
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    parts = pages.withColumns({"host": host, "path": path})
    verdict = F.pandas_udf(judge, "rule string, verdict string").asNondeterministic()(F.concat(F.lit("."), "host", "path"))
    return (parts.withColumn("rule", verdict)
            .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")}))

