"""Collocations: phrases whose words stand together more often than their parts suggest.

The corpus is a weighted de Bruijn graph: its nodes are runs of words, and an edge leads from a run to the one that starts
a word later. Only the edges, the longest phrases, are counted in the corpus. A shorter phrase is a node, and occurs as
often as the edges that leave it together, plus the pieces of text that end with it. A node that mostly runs on into one
edge, or comes out of one, is no phrase of its own: it is compacted into the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import slices
from marketlens.llm.storage import stored

#: Ends a piece of text. What else ends one is turned into it, and tabs into spaces.
END = b"."
SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" ")
#: Words that a task gathers before it counts them.
GATHERED = 6_000_000


class EdgeCounter:
    """Counts the longest phrases that start at each word, with the numbers of their words packed into one integer."""

    def __init__(self, max_words: int):
        self.max_words, self.bits = max_words, 63 // max_words
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {END: 0}
        self.runs: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.gathered = 0

    def parts(self, text: str) -> Iterator[tuple[list[bytes], int]]:
        """A text's words and ends, in parts with few enough words to be numbered.

        Each comes with the number of phrases that start in it; after those follow the first words of the next part.
        """
        words = text.encode().lower().translate(SEPARATORS).replace(END, b" . ").split()
        step = 1 << (self.bits - 1)
        for at in range(0, len(words), step):
            yield words[at:at + step + self.max_words - 1], min(step, len(words) - at)

    def add(self, words: list[bytes], starts: int) -> None:
        for word in set(words).difference(self.numbers):
            self.numbers[word] = len(self.numbers)
        run = np.zeros(len(words) + self.max_words, np.int64)
        run[:len(words)] = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.runs.append(run)
        self.starts.append((run > 0) & (np.arange(len(run)) < starts))
        self.gathered += len(words)

    def has_room(self, words: list[bytes]) -> bool:
        return len(self.numbers) + len(words) < 1 << self.bits

    def counts(self) -> tuple[list[pa.Array], pa.Array]:
        """For each place in a phrase its word, null after the phrase's end; and how often each phrase occurs."""
        run, starts = np.concatenate(self.runs), np.concatenate(self.starts)
        at = np.flatnonzero(starts)
        packed, goes_on = run[at], np.ones(len(at), bool)
        for i in range(1, self.max_words):
            following = run[at + i]
            goes_on &= following > 0
            packed |= np.where(goes_on, following, 0) << (i * self.bits)
        edges, n = np.unique(packed, return_counts=True)
        words = pa.array([None, *(w.decode() for w in list(self.numbers)[1:])], pa.string())
        places = [words.take(pa.array((edges >> (i * self.bits)) & ((1 << self.bits) - 1))) for i in range(self.max_words)]
        return places, pa.array(n, pa.int64())


def _count_edges(max_words: int):
    """The longest phrases that start at each word of a task's texts: first two words, those after them, and count."""
    def emptied(counters: dict[str, EdgeCounter]) -> Iterator[pa.RecordBatch]:
        for lang, counter in counters.items():
            if not counter.gathered:
                continue
            places, n = counter.counts()
            counter.clear()
            for at in range(0, len(n), 50_000):
                first, second, *later = [p.slice(at, 50_000) for p in places]
                head = pc.binary_join_element_wise(first, second, " ", null_handling="skip")
                tail = pa.repeat("", len(head))
                if later:  # a row of nulls alone would be left out
                    tail = pc.binary_join_element_wise(later[0].fill_null(""), *later[1:], " ", null_handling="skip")
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(head)), head, tail, n.slice(at, 50_000)],
                                                 ["lang", "head", "tail", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, EdgeCounter] = {}
        gathered = 0
        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counter = counters.setdefault(lang, EdgeCounter(max_words))
                for words, starts in counter.parts(text):
                    if gathered > GATHERED or not counter.has_room(words):
                        yield from emptied(counters)
                        gathered = 0
                    counter.add(words, starts)
                    gathered += len(words)
        yield from emptied(counters)
    return run


def phrase_counts(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Phrases ``(lang, phrase, n)`` of one to ``max_words`` words that occur ``min_count`` times or more.

    ``texts`` has ``lang`` and ``text``, neither null. The row with an empty phrase counts all words of its language,
    rare ones too. Each task counts its edges before the shuffle. That brings edges with the same first two words
    together, so the counts of all nodes of two or more words follow without another one.
    """
    edges = (texts.mapInArrow(_count_edges(max_words), "lang string, head string, tail string, n long")
             .repartition("lang", "head").groupBy("lang", "head", "tail").agg(F.sum("n").alias("n")))
    spaces = F.length("tail") - F.length(F.replace(F.col("tail"), F.lit(" "), F.lit("")))
    nodes = [F.struct(F.lit("").alias("tail"), F.col("n"))]
    for words in range(1, max_words - 1):
        reaches = (F.col("tail") != "") & (spaces >= words - 1)
        worth_it = F.col("n") >= min_count if words == max_words - 2 else F.lit(True)  # an edge has no other share
        nodes.append(F.when(reaches & worth_it, F.struct(F.substring_index("tail", " ", words).alias("tail"), F.col("n"))))
    flows = edges.select("lang", "head", F.explode(F.array_compact(F.array(*nodes))).alias("e")).select("lang", "head", "e.*")
    flows = flows.groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))
    whole = F.when((F.col("n") >= min_count) & F.col("head").contains(" "),
                   F.struct(F.concat_ws(" ", "head", F.nullif("tail", F.lit(""))).alias("phrase"), F.col("n")))
    first = F.when(F.col("tail") == "", F.struct(F.substring_index("head", " ", 1).alias("phrase"), F.col("n")))
    every = F.when(F.col("tail") == "", F.struct(F.lit("").alias("phrase"), F.col("n")))
    rows = flows.select("lang", F.explode(F.array_compact(F.array(whole, first, every))).alias("p")).select("lang", "p.*")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _words(phrase: str, first: Column | int, last: Column | int) -> Column:
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, last - first + 1), " ")


def collocations(texts: DataFrame, lang_col: str, text_col: str, min_count: int = 10, max_words: int = 3,
                 compacted_from: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often their words meet than their parts suggest.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and
    tabs. A phrase of ``a`` occurrences that is cut into parts with ``l`` and ``r`` occurrences scores
    ``floor(1000000 * a * a / (l * r))``; its lowest-scoring cut counts. A phrase is left out where one word more, before
    or after it, gives a phrase with at least ``compacted_from`` percent of its occurrences and no fewer than
    ``min_count``.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of the language. A null language is
    ``und``. Null and empty texts have no words; repeated rows count as often as they stand there; equal scores go by
    ``a``, then by the phrase's bytes. An empty table gives no rows. Other columns do not matter.
    """
    texts = texts.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = stored(phrase_counts(texts.where(F.length("text") > 0), min_count, max_words), "phrase-counts")
    size = F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase").contains(" ")).withColumn("size", size)
    longer = phrases.where("size > 2").select("lang", "n", F.explode(F.array(
        _words("phrase", 1, F.col("size") - 1), _words("phrase", F.lit(2), F.col("size")))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * compacted_from))
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
                      "size").select("*", _words("phrase", F.lit(1), F.col("k")).alias("left"),
                                     _words("phrase", F.col("k") + 1, F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(15,0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * cast(1000000 as decimal(7,0))) div ({exact['l']} * {exact['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))
    order = Window.partitionBy("lang").orderBy(F.col("c.score").desc(), F.col("a").desc(), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "c.l", "c.r", "n", "c.score")
