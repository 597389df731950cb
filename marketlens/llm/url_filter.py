"""Judging URLs by glob rules, all of which are matched at once by a bit-parallel automaton.

Every rule is a run of bits in a row of machine words. Reading a character shifts all runs by one place and keeps the
places whose next item accepts the character (Shift-And); a wildcard holds its place. One pass over a URL thus gives
every rule that fits it, however many rules there are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from marketlens.llm.batches import slices

ONE = np.uint64(1)


class GlobSet:
    """Glob patterns packed into bit masks. ``*`` is any run without a slash, ``**`` any run, ``?`` one character."""

    def __init__(self, patterns: Sequence[str]):
        items: list[tuple[int | None, bool, bool]] = []  # byte (None: any character), then whether * or ** follows
        self.starts, self.ends = [], []
        for pattern in patterns:
            self.starts.append(len(items))
            items.append((-1, False, False))
            raw = pattern.encode()
            at = 0
            while at < len(raw):
                if raw[at:at + 1] == b"*":
                    stars = len(raw[at:]) - len(raw[at:].lstrip(b"*"))
                    byte, star, stars2 = items[-1]
                    items[-1] = (byte, True, stars2 or stars > 1)
                    at += stars
                else:
                    items.append((None if raw[at:at + 1] == b"?" else raw[at], False, False))
                    at += 1
            self.ends.append(len(items) - 1)
        self.width = max(1, -(-len(items) // 64))
        self.moves = np.zeros((256, self.width), dtype=np.uint64)
        self.holds = np.zeros((256, self.width), dtype=np.uint64)
        for place, (byte, star, anything) in enumerate(items):
            word, bit = divmod(place, 64)
            bit = ONE << np.uint64(bit)
            if byte is None:  # the first byte of a character moves on, those that continue it hold the place
                self.moves[:128, word] |= bit
                self.moves[192:, word] |= bit
                self.holds[128:192, word] |= bit
            elif byte >= 0:
                self.moves[byte, word] |= bit
            if star:
                self.holds[:, word] |= bit
                if not anything:
                    self.holds[ord("/"), word] &= ~bit
        self.first = np.zeros(self.width, dtype=np.uint64)
        for place in self.starts:
            self.first[place // 64] |= ONE << np.uint64(place % 64)

    def matches(self, texts: Sequence[bytes]) -> list[list[int]]:
        """Indices of the patterns that fit each whole text."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
        joined = np.frombuffer(b"".join(texts[i] for i in order), dtype=np.uint8)
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64) if len(order) else lengths
        state = np.tile(self.first, (len(order), 1))
        active = len(order)
        for at in range(int(lengths[0]) if len(order) else 0):
            while lengths[active - 1] <= at:
                active -= 1
            read, now = joined[begins[:active] + at], state[:active]
            moved = now << ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.moves[read]) | (now & self.holds[read])
        fits = np.stack([(state[:, end // 64] >> np.uint64(end % 64)) & ONE for end in self.ends] or
                        [np.zeros(len(order), dtype=np.uint64)], axis=1)
        found: list[list[int]] = [[] for _ in texts]
        for row, pattern in zip(*np.nonzero(fits)):
            found[order[row]].append(int(pattern))
        return found


@functools.lru_cache(8)
def _in_worker(patterns: tuple[str, ...]) -> GlobSet:
    return GlobSet(patterns)


def host(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash or the end, ASCII letters in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """From the end of the host up to a question mark, hash or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting(text: Column, patterns: Sequence[str]) -> Column:
    """Array of the indices of all ``patterns`` that fit the text; null texts are empty."""
    patterns = tuple(patterns)

    @F.arrow_udf(ArrayType(IntegerType()))
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            texts = [t or b"" for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(_in_worker(patterns).matches(texts), pa.list_(pa.int32()))

    return each(text)


def domain_globs(rule: str) -> list[str]:
    """The globs of a rule ``host/path``: it fits the host and its subdomains, and all paths that begin like its own."""
    return [f"{rule}**", f"*.{rule}**"]


def judge(url: Column, rules: Sequence[tuple[str, str]], suspicious: Sequence[str] = ()) -> Column:
    """Struct of ``host``, ``path``, ``rule`` and ``verdict`` for a URL.

    ``rules`` are pairs of ``allow`` or ``block`` and a ``host/path``; the longest that fits decides, and is named in
    ``rule``. Where none fits, ``rule`` is null and the URL is blocked if one of the globs ``suspicious`` fits its host
    and path. A null URL, or one without ``://``, has an empty host and path, which only globs for them can fit.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule[1]), rule[1], rule[0] == "allow"))
    patterns = [glob for _, rule in ranked for glob in domain_globs(rule)]
    canonical = F.concat(host(url), path(url))
    # each rule has two globs, and the longest rule comes first
    best = F.array_min(fitting(canonical, [*patterns, *suspicious]))
    by_rule = best < len(patterns)
    at = F.floor(best / 2).cast("int")
    names, verdicts = (F.array(*(F.lit(r[i]) for r in ranked)) if ranked else F.array().cast("array<string>") for i in (1, 0))
    return F.struct(host(url).alias("host"), path(url).alias("path"), F.when(by_rule, F.get(names, at)).alias("rule"),
                    F.when(by_rule, F.get(verdicts, at)).when(best.isNotNull(), "block").otherwise("allow").alias("verdict"))
