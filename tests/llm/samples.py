"""Small tables of invented texts that the tests of several operators share, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, ids string, `row` int, t1 string, line string, n int"


def texts(seed: int = 1) -> list[str | None]:
    """Null, empty, blank, very long, repeated and near-identical texts, and random ones."""
    rng = random.Random(seed)
    words = ["the", "The", "a", "of", "Zürich", "naïve", "漢字", "x", "don't", "it's", "12", "a1", "#", "|", "end.", "é"]
    base = " ".join(rng.choice(words[:12]) + str(rng.randint(0, 99)) for _ in range(80))
    some = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(12)]
    lines = ["Shared line", "shared LINE ", "\tshared line", "other", "", "  ", "\x0b", "É", "é"]
    many = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(25)]
    return [None, "", " ", "\n", "\n\n", "one", "one two", "one two three", "a\u00a0b\u2003c", base, base, base + " more",
            base.replace(" ", "  ", 3), *some, *many, "word " * 30_000, "y" * 50_000, "1" * 20_000, "\x00 \x1c \x85",
            "<|endoftext|> in <|endoftext|>text", "a b c a b c a b c", "İstanbul ΣΑΣ ß"]


def table(spark, values: list[str | None]):
    """Documents with columns whose names operators might use themselves; ids repeat once and are null once."""
    rows = [(i, t, None if i % 3 == 0 else "host", "x", i, "y", "z", 1) for i, t in enumerate(values)]
    rows[-1] = (None, *rows[-1][1:])
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)
