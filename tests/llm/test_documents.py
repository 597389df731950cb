"""Text operators against plain Python that follows each definition word by word."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import bpe, lines, packing, personal_data, quality_rules, simhash
from tests.llm.samples import SCHEMA, table, texts

SPACE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, texts()).cache()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_encoding_equals_the_library(spark, docs):
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    ids = docs.select("text", bpe.encode(spark, F.col("text"), definition).alias("packed"))
    for row in ids.withColumn("back", bpe.decode(spark, F.col("packed"), definition)).collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert array("I", bytes(row["packed"])).tolist() == want
        assert row["back"] == library.decode(want, skip_special_tokens=False)


def test_encoding_of_random_text_equals_the_library():
    import random
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    library, mine, rng = Tokenizer.from_str(definition), bpe.PrefixEncoder(definition), random.Random(2)
    parts = ["a", "aa", "th", "e", " ", "  ", "\n", "'s", "'ll", "é", "漢", "\u0558", "\x1c", "\x85", "1", "!", "\u3000", "😀"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 15)))
        assert array("I", mine.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids


def test_fingerprints_and_groups(docs):
    def fingerprint(text):
        words = split_words(lower(text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r["doc_id"], fingerprint(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], r[1], smallest[g]) for r, g in zip(rows, group))
    got = simhash.near_duplicates(docs, "doc_id", "text").collect()
    assert Counter((r["doc_id"], r["fp"] % 2 ** 64, r["component_id"]) for r in got) == want


def test_links_lose_no_pair_in_crowded_buckets(spark):
    """Hundreds of fingerprints that differ in a few of the same bits, so that buckets grow far beyond direct pairs."""
    import random
    rng = random.Random(4)
    prints = list({sum(1 << b for b in rng.sample(range(0, 40, 3), rng.randint(0, 4))) for _ in range(400)} |
                  {rng.getrandbits(63) for _ in range(50)})
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp bigint")).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 for r in links)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for r in links:
        group[root(r["a"])] = root(r["b"])
    for i, p in enumerate(prints):
        assert all(root(p) == root(q) for q in prints[:i] if (p ^ q).bit_count() <= 2)


def test_covering_masks_avoid_every_pair_of_positions():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_common_lines_are_dropped_everywhere(docs):
    rows = docs.collect()
    key = lambda line: lower(line.strip(SPACE))
    seen = Counter(k for r in rows for k in {key(x) for x in (r["text"] or "").split("\n")})
    want = Counter()
    for r in rows:
        parts = (r["text"] or "").split("\n")
        kept = [x for x in parts if not key(x) or seen[key(x)] < 10]
        want[r["doc_id"], "\n".join(kept), len(parts), len(parts) - len(kept), r["row"], r["line"]] += 1
    got = lines.drop_common_lines(docs, "text", 10).collect()
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"], r["row"], r["line"]) for r in got) == want
    assert any(count for *_, count, _, _ in want)


def test_runs_are_merged_by_level(spark):
    runs = lines.LineRuns(spark)
    for day in range(9):  # invented batches that share one line
        batch = spark.createDataFrame([(f"day {day}\nevery day",)], "text string")
        runs.add(lines.keyed(batch, "text"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert runs.common(9).count() == 1 and runs.common(1).count() == 10


def test_another_session_reads_and_merges_stored_runs_without_a_shuffle(spark, tmp_path):
    batch = lambda day: lines.keyed(spark.createDataFrame([(f"day {day}\nevery day",)] * 2, "text string"), "text")
    first = lines.LineRuns(spark, f"{tmp_path}/it's a store")
    for day in range(3):  # invented batches that share one line
        first.add(batch(day))
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "7")
    second = lines.LineRuns(other, first.folder)
    assert (second.levels, second.buckets) == ([sorted(first.levels[0])], first.buckets)
    counts = second.counts()
    assert sorted(r.documents for r in counts.collect()) == [2, 2, 2, 6]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    second.add(batch(3), batches=2)
    assert [len(level) for level in second.levels] == [1, 1]
    assert sorted(r.documents for r in second.counts().collect()) == [2, 2, 2, 2, 8]


def test_counts_within_a_text(docs):
    got = quality_rules.judge(docs, "doc_id", "text", "source").collect()
    want = Counter()
    for r in docs.collect():
        text, ws = r["text"] or "", split_words(r["text"])
        windows = Counter(zip(ws, ws[1:], ws[2:]))
        repeated = {k for i in range(len(ws) - 2) if windows[tuple(ws[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        with_word = [x for x in text.split("\n") if split_words(x)]
        want[r["doc_id"], len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text), len(with_word) - len(set(with_word)),
             len(repeated), len(ws) < 50 or 100 * len(repeated) > 50 * len(ws)] += 1
    assert Counter(tuple(r)[:7] for r in got) == want
    assert all(not r["kept"] for r in got if r["base_failed"])


def test_boilerplate_is_counted_per_host_and_copies_are_spared(spark):
    prose = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    notice = prose("n", 200)
    rows = ([(i, f"{prose(i, 30)}\n{notice}", "a") for i in range(30)] + [(100, f"{prose(100, 30)}\n{notice}", "b")]
            + [(200 + i, f"{prose(200, 90)}\n{prose(201, 90)}", "a") for i in range(30)])
    got = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string"),
                                                        "doc_id", "text", "source").collect()}
    assert not any(got[i]["kept"] for i in range(30)) and got[0]["boilerplate_words"] == 200
    assert got[100]["kept"]
    assert sum(got[200 + i]["kept"] for i in range(30)) == 30


def test_pages_with_short_titles_do_not_hide_their_menu(spark):
    menu = " ".join(f"menu{i}" for i in range(400))
    for words in (1, 5, 6):
        rows = [(i, f"{' '.join(f't{i}x{k}' for k in range(words))}\n{menu}", "a") for i in range(40)]
        got = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string"), "doc_id", "text", "source")
        assert {(r["boilerplate_words"], r["kept"]) for r in got.collect()} == {(400, False)}


def test_verdicts_equal_plain_counting_of_texts_for_each_line(spark):
    rnd = random.Random(6)
    lines_ = [" ".join(f"l{k}w{i}" for i in range(rnd.randint(1, 40))) for k in range(6)]
    rows = [(i, "\n".join(rnd.choices(lines_, k=rnd.randint(0, 6)) + [f"own{i} " * rnd.randint(0, 2)] + [f"x{i}y{j}" for j in range(rnd.randint(0, 40))]),
             rnd.choice(["a", "b", None])) for i in range(240)]
    rows += rows[:20] + [(999, None, "a")]
    texts = defaultdict(set)
    for _, text, host in rows:
        for line in {x.strip().lower() for x in (text or "").split("\n")} - {""}:
            texts[host, line].add(text)
    want = Counter()
    for i, text, host in rows:
        words = (text or "").split()
        removed = sum(len(x.split()) for x in (text or "").split("\n") if len(texts[host, x.strip().lower()]) > 20)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[i, removed, not failed and len(words) - removed >= 0.2 * len(words)] += 1
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string"), "doc_id", "text", "source")
    assert Counter((r["doc_id"], r["boilerplate_words"], r["kept"]) for r in got.collect()) == want
    assert {kept for _, _, kept in want} == {True, False} and any(removed for _, removed, _ in want)


def test_boilerplate_of_many_lines_is_found(spark):
    line = lambda k: " ".join(f"w{k}x{i}" for i in range(8))
    menu = "\n".join(line(f"m{k}") for k in range(50))
    rows = [(i, f"{line(2 * i)}\n{menu}\n{line(2 * i + 1)}", "a") for i in range(200)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string"), "doc_id", "text", "source").collect()
    assert {(r["boilerplate_words"], r["kept"]) for r in got} == {(400, False)}


def test_packing_is_gapless_and_keeps_every_token(docs):
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids + [2]
    pieces = packing.pack(docs, "doc_id", "text", definition, 512).collect()
    whole = defaultdict(list)
    for p in pieces:
        whole[p["sequence_id"]].append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"] > 0
    for k, parts in whole.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) == 512 or k == max(whole)
    assert sorted(whole) == list(range(len(whole)))
    stream = b"".join(bytes(p["ids"]) for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])))
    texts_of = Counter(array("I", ids(r["text"])).tobytes() for r in docs.collect())
    at = 0
    row = sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))
    for p in row:
        if p["start"] == 0:
            texts_of[stream[at:at + 4 * p["doc_tokens"]]] -= 1
        at += 4 * p["length"]
    assert not any(texts_of.values())
    packed = packing.sequences(packing.pack(docs, "doc_id", "text", definition, 512)).collect()
    assert sum(len(r["ids"]) for r in packed) == len(stream)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Invented personal data only; the rules are written as they are defined."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and total % 10 == 0 or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_certain_spans_follow_the_plain_rules(docs):
    import random
    rng = random.Random(3)
    parts = ["a@b.cc", "@", ".", "_", "x-y", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199",
             "+", "12", " ", "-", "00", ".5", "٣", "é", "(at)", "(", ")", "d.e"]
    cases = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(4000)]
    for text in cases:
        assert personal_data.certain_spans(text) == plain_spans(text), text
    got = personal_data.find(docs, "doc_id", "text").where("size(spans) > 0").collect()
    assert all(s["kind"] in PLAIN for r in got for s in r["spans"])


def test_voting_adds_spans_in_context_and_masks_them(spark):
    """All names, numbers and addresses here are invented."""
    calls = [f"Please call me, my phone is 555-01{i:02d}-{1000 + i} or write to ann{i}@example.com today" for i in range(40)]
    orders = [f"See order 555-01{i:02d}-{1000 + i} of the parts list, nothing else in here" for i in range(40)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(calls + orders + [None, ""])], "doc_id int, text string")
    found = personal_data.find(df, "doc_id", "text")
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found.collect()}
    assert sum(kinds[i] == ["email", "phone"] for i in range(40)) >= 38
    assert sum(kinds[40 + i] == [] for i in range(40)) >= 38
    assert kinds[80] == kinds[81] == []
    text = df.join(found, "doc_id").select(personal_data.masked(F.col("text"), F.col("spans")).alias("t")).where("t LIKE '%<email>%'")
    assert text.first()["t"] == "Please call me, my phone is <phone> or write to <email> today"
    joined = df.join(found, "doc_id").select("doc_id", personal_data.masked(F.col("text"), F.col("spans")).alias("t"))
    at_once = {r["doc_id"]: r["text"] for r in personal_data.mask_all(df, "text").collect()}
    assert at_once == {r["doc_id"]: r["t"] for r in joined.collect()} | {80: None}


def test_spelled_addresses_need_no_brackets():
    """All addresses are invented."""
    for address in ("john at example.com", "JOHN AT EXAMPLE DOT COM", "john[AT]example.com", "john (at) example (dot) com"):
        assert personal_data.possible_spans(f"{address}, please", []) == [("email", 0, len(address))]


def test_overlapping_spans_are_masked_to_their_end():
    """The number and the address are invented."""
    text = "Ask +1 555 010 0199 2cool@example.com today"
    spans = [{"kind": kind, "start": start, "end": end} for kind, start, end in personal_data.certain_spans(text)]
    assert personal_data.mask(text, spans) == "Ask <phone><email> today"
    inside = [{"kind": "phone", "start": 4, "end": 19}, {"kind": "card", "start": 7, "end": 19}]
    assert personal_data.mask(text, inside) == "Ask <phone> 2cool@example.com today"


def test_addresses_with_very_many_zeros():
    zeros = "0" * 5000
    assert personal_data.certain_spans(f"{zeros}1.2.3.{zeros}") == [("ip", 0, 10006)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    for result in (lines.drop_common_lines(none, "text"), quality_rules.judge(none, "doc_id", "text", "source"),
                   simhash.near_duplicates(none, "doc_id", "text"), packing.pack(none, "doc_id", "text", definition),
                   personal_data.find(none, "doc_id", "text")):
        assert result.collect() == []
