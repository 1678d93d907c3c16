"""URL filter: wildcard rules simulated all at once by a bit-parallel automaton.

Every glob becomes a row of states, one bit each, packed into 64-bit words
(Shift-And with self-loops for wildcards). One pass over the characters of a
batch of URLs advances all patterns of all URLs together.

``*`` stands for any characters except ``/``, ``**`` for any characters.
Patterns match the whole canonical URL: host and path, without scheme, query
and fragment. The shuffle-free scan touches each URL once, whatever the
number of rules.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskfleet.llm.common import lower_ascii

#: (verdict, host and path): fits the host and its subdomains; longest wins.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Hosts to block where no site rule fits.
BLOCKED_GLOBS = ("*casino**", "*cheap-pills**", "*spam-farm**")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class GlobSet:
    """Globs packed into multiword masks."""

    def __init__(self, globs: list[str]):
        literals: list[tuple[int, int]] = []  # (state, byte that leads to it)
        loops: list[tuple[int, bool]] = []  # (state, also on a slash)
        begins, self.finals, state = [], [], 0
        for glob in globs:
            begins.append(state)
            rest = glob.encode()
            while rest:
                if rest[:1] == b"*":
                    loops.append((state, rest[:2] == b"**"))
                    rest = rest[2:] if rest[:2] == b"**" else rest[1:]
                else:
                    state += 1
                    literals.append((state, rest[0]))
                    rest = rest[1:]
            self.finals.append(state)
            state += 1
        width = max(1, -(-state // 64))
        self.step = np.zeros((256, width), dtype=np.uint64)
        self.loop = np.zeros((256, width), dtype=np.uint64)
        self.begin = np.zeros(width, dtype=np.uint64)
        for at, byte in literals:
            self.step[byte, at // 64] |= np.uint64(1 << at % 64)
        for at, slash in loops:
            kept = self.loop[ord("/"), at // 64]
            self.loop[:, at // 64] |= np.uint64(1 << at % 64)
            if not slash:
                self.loop[ord("/"), at // 64] = kept
        for at in begins:
            self.begin[at // 64] |= np.uint64(1 << at % 64)

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """Boolean matrix: does url i match glob j?"""
        lengths = np.fromiter(map(len, urls), dtype=np.int64, count=len(urls))
        order = np.argsort(-lengths, kind="stable")
        at = (np.cumsum(lengths) - lengths)[order]
        text = np.frombuffer(b"".join(urls), dtype=np.uint8)
        states = np.tile(self.begin, (len(urls), 1))
        # URLs still running after k characters are a prefix of the order.
        running = len(urls) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        for k, n in enumerate(running):
            byte, now = text[at[:n] + k], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.step[byte]) | (now & self.loop[byte])
        out = np.empty((len(urls), len(self.finals)), dtype=bool)
        for j, final in enumerate(self.finals):
            out[order, j] = (states[:, final // 64] >> np.uint64(final % 64)) & np.uint64(1) != 0
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, _URL, 1)), F.regexp_extract(url, _URL, 2)


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    site_rules: tuple[tuple[str, str], ...] = SITE_RULES,
    blocked_globs: tuple[str, ...] = BLOCKED_GLOBS,
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fitting site rule decides. Without one, ``rule`` is null and
    the verdict is ``block`` where a blocked glob matches, else ``allow``;
    null and malformed URLs have an empty host and path and are allowed, so
    later steps see them. Columns of those four names are replaced; repeated
    rows are judged alike.
    """
    ranked = sorted(site_rules, key=lambda r: (-len(r[1]), r[1]))
    globs = [g for _, rule in ranked for g in (f"{rule}**", f"*.{rule}**")]
    automaton = GlobSet(globs + list(blocked_globs))
    n = len(ranked)

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = automaton.matches([u.encode() for u in host + path])
        by_rule = found[:, : 2 * n].reshape(-1, n, 2).any(axis=2)
        none = ~by_rule.any(axis=1)
        best = np.where(none, n, by_rule.argmax(axis=1) if n else n)
        blocked = found[:, 2 * n :].any(axis=1)
        names = np.array([rule for _, rule in ranked] + [None], dtype=object)
        verdicts = np.array([verdict for verdict, _ in ranked] + ["allow"], dtype=object)
        return pd.DataFrame(
            {"rule": names[best], "verdict": np.where(none & blocked, "block", verdicts[best])}
        )

    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))
    out = parts.withColumn("_judged", judged("host", "path"))
    return out.select(*[F.col(f"`{c}`") for c in parts.columns], "_judged.rule", "_judged.verdict")
