"""URL filtering with site rules and wildcard patterns, matched all at once.

Every pattern is a glob over the canonical form ``.host#path``.  The globs are packed side by
side into 64-bit words, one bit for each position in a pattern, and one pass over the bytes of
an address advances all of them: a byte shifts each bit to the next position if that position
accepts the byte, and positions before a ``*`` keep their bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Site rules as (verdict, host and path start); the longest rule that fits decides.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Addresses without a site rule are blocked when one of these fits.
BLOCK_GLOBS = ("*casino*#*", "*free-bets*#*", "*pills*#*", "*porn*#*", "*spam-*#*", "*.ads.*#*", "*.ads-*#*",
               "*.tracker.*#*", "*#*/wp-login.php*", "*#*.exe", "*#*.zip", "*#*.apk")

_BLOCK_ROWS = 8192


class GlobSet:
    """Globs (``*``: any run of bytes, else the byte itself) matched simultaneously."""

    def __init__(self, globs: list[str] | tuple[str, ...]):
        accepts: list[int] = []     # byte that leads to a position; -1 at each glob's start
        sticky: list[bool] = []     # a '*' follows the position
        self._ends = []
        starts = []
        for glob in globs:
            starts.append(len(accepts))
            accepts.append(-1)
            sticky.append(False)
            for byte in glob.encode():
                if byte == ord("*"):
                    sticky[-1] = True
                else:
                    accepts.append(byte)
                    sticky.append(False)
            self._ends.append(len(accepts) - 1)
        self._n_words = max(1, -(-len(accepts) // 64))
        self._start = self._pack(starts)
        self._sticky = self._pack([i for i, s in enumerate(sticky) if s])
        self._bytes = np.stack([self._pack([i for i, a in enumerate(accepts) if a == b]) for b in range(256)])

    def _pack(self, bits: list[int]) -> np.ndarray:
        words = np.zeros(self._n_words, dtype=np.uint64)
        for bit in bits:
            words[bit // 64] |= np.uint64(1 << (bit % 64))
        return words

    def matches(self, texts: list[str]) -> np.ndarray:
        """Boolean matrix: which text (row) fits which glob (column)."""
        out = np.zeros((len(texts), len(self._ends)), dtype=bool)
        for first in range(0, len(texts), _BLOCK_ROWS):
            self._match_block([t.encode() for t in texts[first:first + _BLOCK_ROWS]], out[first:first + _BLOCK_ROWS])
        return out

    def _match_block(self, texts: list[bytes], out: np.ndarray) -> None:
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        flat = np.frombuffer(b"".join(texts), dtype=np.uint8)
        order = np.argsort(-lengths, kind="stable")     # longest first: those still read are a prefix
        lengths, offsets = lengths[order], offsets[order]
        state = np.tile(self._start, (len(texts), 1))
        live = len(texts)
        for at in range(int(lengths[0]) if len(texts) else 0):
            while lengths[live - 1] <= at:
                live -= 1
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self._bytes[flat[offsets[:live] + at]]) | (now & self._sticky)
        for k, end in enumerate(self._ends):
            out[order, k] = (state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty when it is null or has no ``://``."""
    whole, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(whole, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(whole, pattern, 2)


def _site_glob(rule: str) -> str:
    host, _, path = rule.partition("/")
    return f"*.{host}#/{path}*"


def _judge(rules: tuple[tuple[str, str], ...], block_globs: tuple[str, ...]) -> Callable:
    globs = GlobSet([_site_glob(rule) for _, rule in rules] + list(block_globs))
    by_length = sorted(range(len(rules)), key=lambda k: len(rules[k][1]))

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for addresses in batches:
            fits = globs.matches(addresses.tolist())
            rule = np.full(len(addresses), None, dtype=object)
            verdict = np.where(fits[:, len(rules):].any(axis=1), "block", "allow").astype(object)
            for k in by_length:     # longer rules overwrite shorter ones
                verdict[fits[:, k]], rule[fits[:, k]] = rules[k]
            yield pd.DataFrame({"rule": rule, "verdict": verdict})

    return judge


def filter_urls(pages: DataFrame, url_column: str = "url", rules: tuple[tuple[str, str], ...] = SITE_RULES,
                block_globs: tuple[str, ...] = BLOCK_GLOBS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    A site rule such as ``example.net/en/`` fits its host and all subdomains where the path
    starts with the rule's; the longest fitting rule decides and is named in ``rule``.  Other
    addresses have a null ``rule`` and are blocked when a glob of ``block_globs`` fits.  Null
    and malformed addresses have an empty host and path and are allowed.  Existing columns of
    the four names are replaced; repeated rows each keep their row.
    """
    host, path = url_parts(pages[url_column])
    judge = F.pandas_udf(_judge(tuple(rules), tuple(block_globs)), "rule string, verdict string")
    return (pages.withColumns({"host": host, "path": path})
            .withColumn("verdict", judge(F.concat(F.lit("."), F.col("host"), F.lit("#"), F.col("path"))))
            .withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")}))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
