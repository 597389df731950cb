"""Learned operators on held-out rows, and vector, URL and graph operators against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import lattice, line_crf, queries, secret_scan, url_filter
from marketlens.llm.graph import components


def test_line_quality_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = queries.line_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == k] for k in (1, 0))
    assert np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad]) > 0.95
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9


def test_line_scores_of_odd_texts():
    model = line_crf.LineField().fit([b"A plain line of words.\nAnd more.", b"### $$$ %%%\n|||"] * 20, [1, 0] * 20)
    scores = model.scores([b"", b"\n\n", b"x" * 100_000, b"A plain line of words.", b"### $$$", b"A plain line.\n" * 5000])
    assert ((scores >= 0) & (scores <= 1)).all() and scores[3] > 0.5 > scores[4]
    assert line_crf.LineField().fit([], []).scores([b"a"])[0] == 0.5


def test_training_reads_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(line_crf.LineField, "fit", lambda self, texts, good: seen.append(sorted(map(len, texts))) or self)
    long = "A plain line of words.\n" * 2000 + "### $$$"
    labelled = spark.createDataFrame([(long, 0), ("short", 1), ("short", 1), ("none", None)], "text string, quality int")
    line_crf.train(labelled, "text", "quality")
    line_crf.train(labelled, "text", "quality", max_chars=100)
    assert seen == [[5, len(long)], [5]]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    emission, ties = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    got = line_crf.forward_backward(emission, ties, np.array([3, 4]))[0]
    for begin, n in ((0, 3), (3, 4)):
        total, good = 0.0, np.zeros(n)
        for path in np.ndindex(*(2,) * n):
            weight = np.exp(sum(emission[begin + i, s] for i, s in enumerate(path)) + sum(ties[a, b] for a, b in zip(path, path[1:])))
            total += weight
            good += weight * np.array(path)
        assert np.allclose(got[begin:begin + n, 1], good / total)


def test_secret_scan_tells_keys_from_checksums(spark):
    """All keys and checksums are digests of numbers, made up for this test."""
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(f'the token = "{digest(i)}" here', 1) for i in range(120)] + [(f"commit {digest(-i - 1)} by", 0) for i in range(120)]
    random.Random(1).shuffle(rows)
    model = secret_scan.train(spark.createDataFrame(rows[:160] + [(None, 1), ("no candidate", 0)], "t string, y int"), "t", "y")
    held = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows[160:])] + [(900, None, 0), (901, "", 0)], "id int, t string, y int")
    found = {r["id"]: r for r in secret_scan.find(held, "id", "t", model).collect()}
    right = sum((len(found[r["id"]]["secrets"]) > 0) == (r["y"] == 1) for r in held.collect())
    assert right >= 0.95 * (len(rows) - 160) and found[900]["n_candidates"] == found[901]["n_candidates"] == 0


def test_secrets_without_digits_and_short_ones_are_judged(spark):
    """All passwords are random letters, made up for this test."""
    rng = random.Random(2)
    password = lambda n: "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ") for _ in range(n))
    keys = [password(rng.choice((8, 10, 20))) for _ in range(200)]
    rows = [(f"set password={k} and", k, 1) for k in keys] + [("some ordinary sentences describing something", None, 0)] * 50
    model = secret_scan.train(spark.createDataFrame(rows[50:], "t string, k string, y int"), "t", "y", found_col="k")
    held = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(rows[:50])] + [(99, rows[-1][0])], "id int, t string")
    found = {r["id"]: [(s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find(held, "id", "t", model).collect()}
    assert sum(found[i] == [(13, 13 + len(keys[i]))] for i in range(50)) >= 48 and found[99] == []


def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 64))
    near = [c + rng.normal(size=64) * s for c in centres[:30] for s in (0.05, 0.2, 0.35)]
    crowd = [centres[0] + rng.normal(size=64) * 0.1 for _ in range(60)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0], [2.0, 4.0], list(2 * centres[1])]
    return [*map(list, [*centres, *near, *crowd]), *odd, list(centres[2]), list(centres[2])]


def test_vector_links_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 16)  # so that crowded cells are compared in several blocks
    values = [v if v is None else [x if x is None else float(x) for x in v] for v in vectors()]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "vec_id bigint, embedding array<double>, cell string")
    got = {r["vec_id"]: r for r in lattice.near_duplicates(df, "vec_id", "embedding").collect()}
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(values)
             if v and None not in v and np.isfinite(v).all() and any(v)}
    want = {i: sum(j != i and len(u) == len(v) and u @ v >= 0.9 for j, v in sound.items()) for i, u in sound.items()}
    assert len(got) == len(values)
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(len(values)) if i not in sound)
    assert all(got[i]["n_links"] <= n for i, n in want.items())
    assert sum(got[i]["n_links"] for i in want) >= 0.97 * sum(want.values())
    assert got[len(values) - 1]["component_id"] == got[2]["component_id"] == 2


def test_lattice_points_are_nearest():
    x = np.random.default_rng(2).normal(size=(500, 8)) * 3
    points, around = lattice.nearest_point(x), lattice.shortest_vectors()
    assert len(around) == 240
    own = ((x - points) ** 2).sum(axis=1)
    assert (own[:, None] <= (((x - points)[:, None] - around[None]) ** 2).sum(axis=2) + 1e-9).all()


def test_globs_against_regular_expressions():
    rng = random.Random(5)
    patterns = ["".join(rng.choice(["a", "b", "/", "*", "**", "?", "é"]) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    texts = ["".join(rng.choice("ab/é") for _ in range(rng.randint(0, 9))) for _ in range(400)] + ["a" * 3000]

    def expression(glob):
        return re.compile("".join(".*" if len(p) > 1 else "[^/]*" if p == "*" else "." if p == "?" else re.escape(p)
                                  for p in re.findall(r"\*+|.", glob, re.S)), re.S)

    compiled = list(map(expression, patterns))
    got = url_filter.GlobSet(patterns).matches([t.encode() for t in texts])
    for text, found in zip(texts, got):
        assert sorted(found) == [i for i, p in enumerate(compiled) if p.fullmatch(text)]
    assert url_filter.GlobSet([]).matches([b"a"]) == [[]] and url_filter.GlobSet(["a"]).matches([]) == []


def test_url_rules(spark):
    cases = {
        "http://www.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"), "http://a.com": ("a.com", "", None, "allow"),
        "https://x.org/www.example.com/en/": ("x.org", "/www.example.com/en/", None, "allow"),
        "https://big-casino.org/": ("big-casino.org", "/", None, "block"), "http://b.net/es/#x": ("b.net", "/es/", "net/es/", "block"),
        "https://big-casino.org": ("big-casino.org", "", None, "block"), "https://big-casino.org?x=1": ("big-casino.org", "", None, "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), "a://b?c://net/es/": ("b", "", None, "allow"),
        "x://" + "l" * 5000 + ".com/\n": ("l" * 5000 + ".com", "/\n", "com/", "allow"),
    }
    df = spark.createDataFrame([*((u,) for u in cases), (None,)], "url string")
    got = {r["url"]: tuple(r["v"]) for r in df.select("url", url_filter.judge(F.col("url"), queries.URL_RULES, queries.SUSPICIOUS_URLS).alias("v")).collect()}
    assert got == cases | {None: ("", "", None, "allow")}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(200, i) for i in range(201, 260)] + [(300, 300), (5, 4), (5, 4)]
    random.Random(1).shuffle(edges)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 200 for i in range(201, 260)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_short_values_are_judged_where_they_are_assigned():
    text = "note: this, pwd=ab12x, key: 'Zq9!' and x = y; a longish-word"
    assert [text[a:b] for a, b in secret_scan.places(text)] == ["this", "ab12x", "longish-word"]


def test_secret_scan_without_secrets_to_learn_from_finds_none(spark):
    # both the finding and the document are made up
    columns = "id int, t string, y int, row int, found string"
    harmless = spark.createDataFrame([(1, "commit 2fd4e1c67a2d28fced84", 0, 1, "x")], columns)
    assert secret_scan.train(harmless, "t", "y") is None and secret_scan.train(harmless.where("id = 0"), "t", "y") is None
    assert [tuple(r) for r in secret_scan.find(harmless, "id", "t", None).collect()] == [(1, 1, [])]
    leaked = secret_scan.train(harmless.withColumn("y", F.lit(1)), "t", "y")
    assert secret_scan.find(harmless, "row", "t", leaked).first()["n_candidates"] == 1
    assert secret_scan.find(harmless.where("id = 0"), "id", "t", leaked).count() == 0
