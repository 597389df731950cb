"""Merge rounds, hard negatives and collocations against plain versions of the same rules. All rows are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives, merge_rounds, phrases, queries
from marketlens.llm.bpe import tokenizer_file


# ---------------------------------------------------------------- encoding in merge rounds

@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=merge_rounds.read_ranks(ranks), special_tokens={})


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_ids_equal_the_librarys_on_mixed_and_very_long_words(ranks, library):
    rnd = random.Random(5)
    parts = ["a", "B", "s", "'", "'re", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "ß", "1", "²", "中文", "🙂", "́", "%", "the", "ing",
             "\U0003d824", "‍", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(3000)]
    texts += ["a" * 5000, "ab" * 1500, " " * 3000, "=-" * 2000, "".join(rnd.choices("etaoin", k=4000)), "中文" * 900]
    encoder, decoder = merge_rounds.RoundEncoder(ranks), merge_rounds.RoundDecoder(ranks)
    ids = encoder.encode(texts)
    assert ids == [packed(library.encode_ordinary(t)) for t in texts]
    assert decoder.decode(ids) == [t.encode() for t in texts]


def test_a_worker_forgets_pieces_without_changing_ids(ranks, monkeypatch):
    monkeypatch.setattr(merge_rounds, "REMEMBERED", 10)
    encoder = merge_rounds.RoundEncoder(ranks)
    assert encoder.encode(["some words here"]) == encoder.encode(["some words here"]) != encoder.encode(["other words"])


def write_documents(spark, root, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")


def test_encoded_documents_have_digests_of_ids_and_bytes(spark, tmp_path, library):
    texts = [None, "", "Two words", "Two words"]
    write_documents(spark, tmp_path, [(i, t, "en", "s") for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in queries.round_encoding(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_no_documents_give_no_encodings(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert queries.round_encoding(spark, str(tmp_path)).count() == 0


# ---------------------------------------------------------------- hard negatives

def plain_negatives(rows, every):
    known = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for a, (label, vector) in known.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in known.items() if len(v) == len(vector)}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if i != a and known[i][0] == label][:5]:
            fits = [i for i in best if known[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fits[:3])}
    return out


VECTORS = "id long, label int, v array<double>, score double, rank int, request int"


def test_negatives_equal_a_search_through_all_rows(spark):
    rnd = random.Random(3)
    base = [[rnd.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = [(i, rnd.randint(0, 3), [x + rnd.gauss(0, 0.1) for x in rnd.choice(base)]) for i in range(400)]
    rows += [(400 + i, i % 4, base[0]) for i in range(30)]  # equal vectors: ties go by id
    rows += [(500, None, base[0]), (501, 1, None), (None, 1, base[0]), (502, 1, [float("nan")] * 6), (503, 1, [None] * 6),
             (504, 1, [float("inf")] * 6), (505, 1, []), (510, 1, [0.0] * 6), (520, 1, [0.5, 0.5]), (521, 2, [0.4, 0.4]), (522, 1, [0.5, 0.6])]
    df = spark.createDataFrame([(*r, 1.0, 1, 1) for r in rows], VECTORS)
    got = [tuple(r) for r in hard_negatives.mine(df, "id", "label", "v", F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 10)
    assert hard_negatives.mine(df.where("id < 0"), "id", "label", "v", F.col("id") % 10 == 0).count() == 0


def test_members_stop_before_the_end_of_their_list():
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(20, 16))
    vectors = np.floor(256 * (centres[np.arange(20_000) % 20] + rnd.normal(size=(20_000, 16)) * 0.02))
    candidates = {"id": np.arange(20_000), "label": np.zeros(20_000, int), "v": vectors}
    asked = {"anchor_id": np.arange(400), "label": np.zeros(400, int), "low": np.full(400, -np.inf), "high": np.full(400, np.inf),
             "v": vectors[:400]}
    rows, ids, scores, looked_at = hard_negatives.best_of_lists(asked, candidates, 5, True)
    everything = vectors[:400] @ vectors.T
    everything[np.arange(400), np.arange(400)] = -np.inf
    assert looked_at < everything.size / 4
    assert sorted(scores[rows == 7]) == sorted(np.sort(everything[7])[-5:]) and len(ids) == 2000


# ---------------------------------------------------------------- collocations

def plain_collocations(rows, min_count, max_words, best):
    counts, out = {}, []
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            found[()] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        phrases_ = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in phrases_.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 50 * n[p[i:i + k]]}
        scored = []
        for p in phrases_.keys() - inside:
            score, k = min((1000000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_plain_counting(spark, max_words):
    rnd = random.Random(8)
    words = ["a", "b", "New", "york", "city", "É", "été", "x y", "#"]
    text = "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(3000))
    rows = [("en", text), ("en", text[:4000]), (None, "New York city " * 40), ("und", "new york."), ("de", None), ("de", ""), ("fr", "!?")]
    df = spark.createDataFrame([(*r, 5, "p") for r in rows], "lang string, text string, n int, phrase string")
    got = phrases.collocations(df, "lang", "text", 10, max_words, best=30)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, max_words, 30)
    assert phrases.collocations(df.where("n = 0"), "lang", "text").count() == 0


def test_texts_with_more_words_than_can_be_numbered_are_cut_without_losing_phrases():
    counter = phrases.EdgeCounter(12)  # five bits for each word
    total = Counter()

    def count():
        places, n = counter.counts()
        for phrase, times in zip(zip(*(p.to_pylist() for p in places)), n.to_pylist()):
            total[phrase] += times
        counter.clear()

    for words, starts in counter.parts(" ".join(f"w{i % 40}" for i in range(400))):
        if counter.gathered and not counter.has_room(words):
            count()
        counter.add(words, starts)
    count()
    assert sum(total.values()) == 400
    assert total[tuple(f"w{i}" for i in range(12))] == 10


def test_registered_collocations_read_documents(spark, tmp_path):
    write_documents(spark, tmp_path, [(i, "red wine, red wine", "en", "s") for i in range(6)])
    assert [tuple(r) for r in queries.language_collocations(spark, str(tmp_path)).collect()] == [
        ("en", 1, "red wine", 12, 12, 12, 24, 1000000)]
