"""Finding personal data by labelers that vote, weighted by how reliable they turn out to be.

Strict rules find spans that are certain. Looser patterns find more candidates: spelled-out addresses, phone numbers
without a country code, card numbers with a wrong digit. Several labelers (format, gazetteer, context, neighbourhood)
vote on every candidate or abstain. Expectation-maximisation estimates from their agreement alone how often each
labeler is right, which gives every pattern of votes a probability, and these train the classifier of spans.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from marketlens.llm.batches import slices
from marketlens.llm.storage import stored

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELLED_EMAIL = re.compile(
    r"\b[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z]{2,24}\b){1,4}", re.I)
#: What every spelled-out address contains; texts without it are not searched further.
SPELLED_AT = re.compile(r" at |\(at\)|\[at\]", re.I)
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])")

#: Words that stand before personal data of each kind, and words that say a number is something else.
CONTEXT = {
    "email": ("mail", "contact", "write", "reach"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "cell", "whatsapp"),
}
OTHERWISE = ("version", "isbn", "order", "invoice", "part", "serial", "section", "page", "year", "ticket")
TOP_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info")
CALLING_CODES = ("1", "7", "33", "34", "39", "41", "43", "44", "49", "52", "55", "61", "81", "86", "91")
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)")
#: Characters before a candidate that are read for context, and around it for other personal data.
BEFORE, AROUND = 40, 200

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number ends in the right check digit."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Spans that the strict rules find, by kind and start. The time taken grows in proportion to the text."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, free := domain.end()))
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))]
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def possible_spans(text: str, taken: list[Span]) -> list[Span]:
    """Looser matches that do not overlap ``taken`` or each other, by start."""
    loose = [("email", *m.span()) for m in SPELLED_EMAIL.finditer(text)] if SPELLED_AT.search(text) else []
    loose += [("phone", *m.span()) for m in LOCAL_PHONE.finditer(text)]
    loose += [("card", *m.span()) for m in DIGITS.finditer(text) if 15 <= sum(c.isdigit() for c in m[0]) <= 19]
    busy, kept = sorted((start, end) for _, start, end in taken), []
    at = free = 0
    for kind, start, end in sorted(loose, key=lambda s: (s[1], -s[2])):
        while at < len(busy) and busy[at][1] <= start:
            at += 1
        if start >= free and not (at < len(busy) and busy[at][0] < end):
            kept.append((kind, start, end))
            free = end
    return kept


def votes(text: str, span: Span, strict: bool, near: bool) -> str:
    """One letter for each labeler: ``y`` personal data, ``n`` something else, ``-`` no opinion."""
    kind, start, end = span
    value, before = text[start:end], re.findall(r"[a-z]+", text[max(0, start - BEFORE):start].lower())[-4:]
    digits = "".join(filter(str.isdigit, value))
    if kind == "email":
        listed = "y" if re.findall(r"[a-z]+", value.lower())[-1:] and re.findall(r"[a-z]+", value.lower())[-1] in TOP_DOMAINS else "n"
        shape = "y" if strict or re.search(r"[(\[]", value) else "-"
    elif kind == "card":
        listed, shape = "y" if ISSUERS.match(digits) else "n", "y" if luhn(digits) else "n"
    elif kind == "phone":
        listed = "-" if value[0] != "+" else "y" if digits.startswith(CALLING_CODES) else "n"
        shape = "y" if 10 <= len(digits) <= 13 else "n"
    else:
        listed, shape = "n" if value.startswith(("0.", "127.", "255.")) else "y", "-"
    context = "n" if any(w in OTHERWISE for w in before) else "y" if any(w.startswith(CONTEXT[kind]) for w in before) else "-"
    return ("y" if strict else "-") + listed + shape + context + ("y" if near else "-")


SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()),
    StructField("certain", BooleanType()), StructField("votes", StringType())]))


def voted_spans(text: str) -> list[dict]:
    """All certain and possible spans of a text, with the labelers' votes."""
    sure = certain_spans(text)
    maybe = possible_spans(text, sure)
    starts = np.sort(np.array([start for _, start, _ in sure], dtype=np.int64))
    out = []
    for strict, spans in ((True, sure), (False, maybe)):
        for span in spans:
            around = np.searchsorted(starts, span[2] + AROUND) - np.searchsorted(starts, span[1] - AROUND)
            out.append(dict(zip(("kind", "start", "end", "certain", "votes"),
                                (*span, strict, votes(text, span, strict, around > strict)))))
    return out


def candidates(text: Column) -> Column:
    """Column of ``voted_spans``; a null text has none."""

    @F.arrow_udf(SPANS)
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("certain", pa.bool_()), ("votes", pa.string())]))
        for batch in slices(batches):
            yield pa.array([voted_spans(t or "") for t in batch.to_pylist()], kind)

    return each(text)


def vote_probabilities(patterns: list[str], counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a candidate is personal data, for each pattern of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth. The start is the share of votes in favour.
    """
    seen = np.array([["yn-".index(v) for v in p] for p in patterns])
    in_favour, against = (seen == 0).sum(axis=1), (seen == 1).sum(axis=1)
    truth = (in_favour + 0.5) / (in_favour + against + 1)
    for _ in range(rounds):
        weights = np.stack([counts * truth, counts * (1 - truth)])
        score = np.log(weights.sum(axis=1) + 1)
        for labeler in range(seen.shape[1]):
            tally = np.stack([np.bincount(seen[:, labeler], w, 3) for w in weights]) + 1
            score = score + np.log(tally / tally.sum(axis=1, keepdims=True)).T[seen[:, labeler]]
        new = 1 / (1 + np.exp(np.clip(score[:, 1] - score[:, 0], -500, 500)))
        if np.abs(new - truth).max() < 1e-9:
            break
        truth = new
    return truth


def fit_classifier(kinds: list[str], patterns: list[str], counts: np.ndarray) -> np.ndarray:
    """Logistic regression of a span's kind and votes on the estimated truth; its probability for each pattern."""
    truth = vote_probabilities(patterns, counts)
    inputs = np.array([[1, *(k == kind for kind in KINDS), *itertools.chain(*((v == "y", v == "n") for v in p))]
                       for k, p in zip(kinds, patterns)], dtype=float)
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (truth - chance)) - weights
        curve = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def accepted_votes(found: DataFrame) -> list[str]:
    """Kinds, each with a pattern of votes, that the trained classifier takes for personal data.

    It is fitted to how often each pattern occurs in column ``spans``, over all rows; there are at most a few hundred
    patterns however large the table is.
    """
    seen = (found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").agg(F.count("*").alias("n"))
            .orderBy("kind", "votes").collect())
    if not seen:
        return []
    chances = fit_classifier([r["kind"] for r in seen], [r["votes"] for r in seen], np.array([r["n"] for r in seen], float))
    return [r["kind"] + r["votes"] for r, chance in zip(seen, chances) if chance >= 0.5]


def find(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``spans`` of each row: kind, start, end (in characters, end exclusive) and whether it is certain.

    Spans are listed by kind, in the order of ``KINDS``, then by start. Certain spans always stay; the trained
    classifier decides on the others. Null and empty texts have none.
    """
    found = stored(df.select(F.col(id_col).alias("id"), candidates(F.col(text_col)).alias("spans")), "personal-data")
    accepted = accepted_votes(found)
    order = F.array(*map(F.lit, KINDS))
    kept = F.filter("spans", lambda s: s["certain"] | F.concat(s["kind"], s["votes"]).isin(accepted))
    ranked = F.sort_array(F.transform(kept, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["certain"].alias("certain"))))
    return found.select(F.col("id").alias(id_col), F.transform(ranked, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain"))).alias("spans"))


def mask(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in angle brackets.

    Where spans overlap, the later one stands for what it covers beyond the earlier one, if anything.
    """
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["end"] > at:
            parts += [text[at:span["start"]], f"<{span['kind']}>"]
            at = span["end"]
    return "".join([*parts, text[at:]])


def masked(text: Column, spans: Column) -> Column:
    """``mask`` for a column of texts and one of spans; null texts become empty."""

    @F.arrow_udf(StringType())
    def each(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array([mask(t or "", s or []) for t, s in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    return each(text, spans)


def mask_all(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with the personal data in ``text_col`` replaced by its kind. Null texts stay null.

    The texts are read twice, to fit the classifier and to mask, but never shuffled or stored.
    """
    accepted = frozenset(accepted_votes(df.select(candidates(F.col(text_col)).alias("spans"))))

    def clean(text: str) -> str:
        return mask(text, [s for s in voted_spans(text) if s["certain"] or s["kind"] + s["votes"] in accepted])

    @F.arrow_udf(StringType())
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([None if t is None else clean(t) for t in batch.to_pylist()], pa.string())

    return df.withColumn(text_col, each(F.col(text_col)))
