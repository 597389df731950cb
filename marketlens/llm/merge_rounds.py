"""Byte-level byte-pair encoding of many words at once, and decoding.

Words of similar length are the rows of a padded matrix of tokens. In each round every row merges its leftmost pair of
lowest rank; rows lose one column, and rows without a pair left are done. The ranks of neighbouring tokens stand in a
second matrix, so a round looks up only the two pairs that its merge made, in a hash table made of arrays.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marketlens.llm.batches import slices
from marketlens.llm.bpe import FIRST_NEWER, WORDS

NEVER = np.iinfo(np.int32).max
#: Characters of distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 5_000_000
#: Where a text can be cut before it is searched for words: at a single space between them.
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
#: Cells of a matrix, and bytes of a word from which on it is handled alone.
CELLS, LONG = 1 << 20, 1024


class PairRanks:
    """Ranks of pairs of tokens, hashed into arrays with linear probing."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.shift = np.uint64(64 - max(len(pairs), 1).bit_length() - 2)
        size = 1 << (64 - int(self.shift))
        self.keys, self.ranks, self.probes = np.full(size, 2**64 - 1, np.uint64), np.full(size, NEVER, np.int32), 0
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == 2**64 - 1]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.ranks[slot[placed]] = keys[placed], ranks[placed]
            left = np.setdiff1d(left, placed)
            slot[left] = (slot[left] + 1) & (size - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or NEVER."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.ranks[slot], NEVER)
        for _ in range(1, self.probes):
            open_ = np.flatnonzero((found == NEVER) & (self.keys[slot] != 2**64 - 1) & (self.keys[slot] != keys))
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            found[open_] = np.where(self.keys[slot[open_]] == keys[open_], self.ranks[slot[open_]], NEVER)
        return found


class CharacterClasses(dict):
    """Maps characters that newer versions of Unicode may class differently to plain ones of the class tiktoken sees."""

    def __init__(self):
        super().__init__()
        alone = {bytes([b]): b for b in range(256)}
        self.tests = [(tiktoken.Encoding(name, pat_str=name, mergeable_ranks=alone, special_tokens={}), stand_in)
                      for name, stand_in in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " "))]

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char if char < FIRST_NEWER else next((c for test, c in self.tests if test.encode_ordinary(char)), "%")
        return self[code]


class RoundEncoder:
    """Packs the ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.ids = read_ranks(definition)
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = rank
        self.rank_of = PairRanks(pairs)
        self.padding = max(self.ids.values()) + 1
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        #: Tokens after whose making a lower rank can come up beside them.
        self.unsettled = {part for pair, rank in pairs.items() for part in pair if rank < part}
        self.classes = CharacterClasses()
        self.pieces: dict[str, bytes] = {}
        self.remembered = 0

    def _rows(self, words: list[bytes], width: int) -> Iterator[tuple[int, bytes]]:
        """The number of each word, of at most ``width`` bytes, with its packed ids."""
        tokens = np.full((len(words), width), self.padding, np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        tokens[np.arange(width) < size[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.rank_of(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(words), width - 1)
        number = np.arange(len(words))
        while len(number):
            at, row = ranks.argmin(1), np.arange(len(number))
            best = ranks[row, at]
            done = best == NEVER
            if done.any():
                packed = tokens[done].astype("<u4")
                yield from ((n, ids[:s].tobytes()) for n, s, ids in zip(number[done].tolist(), size[done].tolist(), packed))
                go_on = ~done
                tokens, ranks, number, size = tokens[go_on], ranks[go_on], number[go_on], size[go_on]
                at, best, row = at[go_on], best[go_on], np.arange(len(number))
                if not len(number):
                    return
            tokens[row, at] = best
            stays = np.ones(tokens.shape, bool)
            stays[row, at + 1] = False
            tokens, size = tokens[stays].reshape(len(row), -1), size - 1
            stays = np.ones(ranks.shape, bool)
            stays[row, at] = False
            ranks = ranks[stays].reshape(len(row), -1)
            for side in (at - 1, at):
                there = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[there, side[there]] = self.rank_of(tokens[there, side[there]], tokens[there, side[there] + 1])
            if not ranks.shape[1]:
                ranks = np.full((len(row), 1), NEVER, np.int32)

    def _long(self, word: bytes) -> bytes:
        """A single row, which merges all its pairs of lowest rank in one round wherever that gives the same."""
        tokens = self.of_byte[np.frombuffer(word, np.uint8)]
        ranks = self.rank_of(tokens[:-1], tokens[1:])
        while len(ranks) and (best := int(ranks.min())) != NEVER:
            at = np.flatnonzero(ranks == best)
            if best in self.unsettled:
                at = at[:1]
            else:  # of pairs that overlap, every second one, from the left
                first = np.r_[True, np.diff(at) > 1]
                at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
            tokens[at] = best
            tokens, ranks = np.delete(tokens, at + 1), np.delete(ranks, at)
            at = at - np.arange(len(at))
            for side in (at - 1, at):
                side = side[(side >= 0) & (side < len(ranks))]
                ranks[side] = self.rank_of(tokens[side], tokens[side + 1])
        return tokens.astype("<u4").tobytes()

    def _words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Packed ids of distinct words. A word that is a token stays whole, whatever merging would give."""
        found, buckets = {}, {}
        for word in words:
            rank = self.ids.get(word)
            if rank is not None:
                found[word] = rank.to_bytes(4, "little")
            elif len(word) > LONG:
                found[word] = self._long(word)
            else:
                buckets.setdefault((len(word) + 3) // 4 * 4 if len(word) <= 32 else 1 << (len(word) - 1).bit_length(), []).append(word)
        for width, bucket in buckets.items():
            step = CELLS // width
            for start in range(0, len(bucket), step):
                rows = bucket[start:start + step]
                found.update((rows[n], ids) for n, ids in self._rows(rows, width))
        return found

    def _split(self, piece: str) -> list[bytes]:
        """The words of a piece of text, each of which is encoded by itself."""
        if max(piece) < FIRST_NEWER:
            return [w.encode() for w in WORDS.findall(piece)]
        return [piece[m.start():m.end()].encode() for m in WORDS.finditer(piece.translate(self.classes))]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [BEFORE_WORD.split(text) if text else [] for text in texts]
        if self.remembered > REMEMBERED:
            self.pieces, self.remembered = {}, 0
        new = {piece: self._split(piece) for piece in set().union(*cut).difference(self.pieces)}
        words = self._words({word for split in new.values() for word in split})
        for piece, split in new.items():
            self.pieces[piece] = b"".join([words[w] for w in split])
            self.remembered += len(piece)
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]


class RoundDecoder:
    """Turns packed ids back into bytes."""

    def __init__(self, definition: str):
        self.bytes = {rank: token for token, rank in read_ranks(definition).items()}

    def decode(self, packed: list[bytes]) -> list[bytes]:
        return [b"".join(map(self.bytes.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed]


def read_ranks(definition: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from lines with the token in base 64 and the rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}


@functools.lru_cache(2)
def _in_worker(kind: type, definition: str) -> RoundEncoder | RoundDecoder:
    """Built once in each worker process."""
    return kind(definition)


def encode(spark: SparkSession, text: Column, definition: str) -> Column:
    """Binary column of token ids (little-endian unsigned 32-bit); a null or empty text has none.

    ``definition`` is the text of a file of ranks; it is sent to the executors, which need no files.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(BinaryType())
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _in_worker(RoundEncoder, shared.value)
        for batch in slices(batches):
            yield pa.array(encoder.encode([t or "" for t in batch.to_pylist()]), pa.binary())

    return each(text)


def decode(spark: SparkSession, ids: Column, definition: str) -> Column:
    """Binary column of the bytes that packed ids stand for; null ids give none."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(BinaryType())
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _in_worker(RoundDecoder, shared.value)
        for batch in slices(batches):
            yield pa.array(decoder.decode([p or b"" for p in batch.to_pylist()]), pa.binary())

    return each(ids)
