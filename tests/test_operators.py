"""Hand-worked cases for the operators' edge rules. All rows here are made up for the tests."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from marketlens.functions.text import split_drop_trailing, wildcard_to_like
from marketlens.operators import brands, feed, logs, recommend, search, skew


def test_app_log_validation_and_routing(spark):
    body = '{"cm":{"mid":"m1"},"et":[]}'
    rows = [
        (1, '  {"en":"start","mid":"m1"}\t'),          # start log, trimmed
        (2, "1767230551319|" + body),                  # valid event
        # contains 'start', so it is treated as a start log, which is not braced
        (3, "1767230551319|" + body.replace("m1", "start")),
        (4, "176723055131|" + body),                   # 12 digits
        (5, "1767230551319|{\"a\":\"x|y\"}"),          # '|' inside the JSON: three parts
        (6, "1767230551319|" + body + "||"),           # trailing empty parts are dropped
        (7, ""),
        (2, "1767230551319|" + body),                  # repeated line
    ]
    out = {r.line_id: r for r in logs.ingest_app_logs(spark.createDataFrame(rows, "line_id long, line string")).collect()}
    assert len(out) == 7
    assert out[1].topic == "topic_start" and out[1].line == '{"en":"start","mid":"m1"}'
    assert out[2].topic == "topic_event" and out[6].topic == "topic_event"
    for i in (3, 4, 5, 7):
        assert out[i].topic is None and out[i].reject_reason
    assert all((r.topic is None) != (r.reject_reason is None) for r in out.values())


def test_app_event_rows_flatten_named_object_elements(spark):
    line = ('1767230551319|{"cm":{"mid":"m1","uid":"7","os":"11"},"et":[{"ett":"1767230550000","en":"display",'
            '"kv":{"goodsid":8,"place":"x"}},5,{"en":""},{"ett":"12a","en":"error"},{"en":"ad"}]}')
    tagged = logs.ingest_app_logs(spark.createDataFrame([(1, line)], "line_id long, line string"))
    rows = sorted(logs.app_event_rows(tagged).collect(), key=lambda r: r.event_index)
    assert [(r.event_index, r.event_name) for r in rows] == [(0, "display"), (3, "error"), (4, "ad")]
    assert rows[0].kv == {"goodsid": "8", "place": "x"} and rows[2].kv == {}
    assert rows[0].event_time == dt.datetime(2026, 1, 1, 1, 22, 30) and rows[1].event_time is None
    assert rows[0].mid == "m1" and rows[0].ar is None


def test_access_lines_of_both_layouts(spark):
    rows = [
        (1, "10.0.0.1 1767240250853 /a?id=1"),
        (2, '10.0.0.2  2026-01-02T01:59:25+08:00 /b 10.0.3.7:8080 304 "Mozilla/5.0 (X11; Linux)"'),
        (3, "10.0.0.3 2026-01-02T25:59:25+08:00 /c h 200 \"-\""),   # impossible hour
        (4, "10.0.0.4 17672402508 /d"),                                # short time
        (5, "10.0.0.5 1767240250853"),                                 # cut off
    ]
    out = {r.line_id: r for r in logs.parse_access_log(spark.createDataFrame(rows, "line_id long, line string")).collect()}
    assert set(out) == {1, 2}
    assert out[1].url == "/a?id=1" and out[1].host is None
    assert out[2].ts == dt.datetime(2026, 1, 1, 17, 59, 25)
    assert (out[2].host, out[2].status, out[2].agent) == ("10.0.3.7:8080", 304, "Mozilla/5.0 (X11; Linux)")


def test_video_records_cleaning(spark):
    rows = [(1, "a\tb\tc\tx & y\te\tf\tg\th\ti\tr1\tr2"), (2, "a\tb\tc\td\te\tf\tg\th\t\t"), (3, "a\tb\tc\td e\te\tf\tg\th\ti")]
    out = {r.mid: r.record for r in logs.clean_video_records(spark.createDataFrame(rows, "mid long, line string")).collect()}
    assert out == {1: "a\tb\tc\tx&y\te\tf\tg\th\ti\tr1&r2", 3: "a\tb\tc\tde\te\tf\tg\th\ti"}


def test_split_drops_only_trailing_empties(spark):
    df = spark.createDataFrame([("a||b||",), ("",), ("|",)], "s string")
    got = [r[0] for r in df.select(split_drop_trailing(F.col("s"), r"\|")).collect()]
    assert got == [["a", "", "b"], [], []]


def test_wildcards_phrases_and_highlights(spark):
    assert wildcard_to_like("a*b?%_") == "a%b_\\%\\_"
    movies = spark.createDataFrame([(1, "The Big_Sleep", "x"), (2, "Big Sleep of the BIG", "y"), (3, "Bigger", "z")],
                                   "mid long, name string, language string")
    assert [r.mid for r in search.search_wildcard(movies, "name", "The Big?Sleep").collect()] == [1]
    hits = movies.where(search.any_token_in(F.col("name"), "big")).select(
        "mid", search.highlight(F.col("name"), ["big"]).alias("h")).orderBy("mid").collect()
    assert [(r.mid, r.h) for r in hits] == [(1, "The <em>Big</em>_Sleep"), (2, "<em>Big</em> Sleep of the <em>BIG</em>")]
    phrase = movies.where(search.phrase_in(search.tokens(F.col("name")), search.tokens(F.lit("sleep of")))).collect()
    assert [r.mid for r in phrase] == [2]


def test_score_candidates_example(spark):
    cands = spark.createDataFrame([(1, 100)], "uid long, mid long")
    recent = spark.createDataFrame([(1, 10, 5.0), (1, 11, 4.0), (1, 12, 3.0), (1, 13, 5.0)],
                                   "uid long, r_mid long, score double")
    sims = spark.createDataFrame([(100, 10, 0.9), (100, 11, 0.8), (100, 12, 0.75), (100, 13, 0.7)],
                                 "mid long, other long, sim double")
    (row,) = recommend.score_candidates(cands, recent, sims).collect()
    assert math.isclose(row.value, 3.617697, abs_tol=1e-6)


def test_feed_example_follow_unfollow_refollow(spark):
    base = [(1, "A", "publish", None, "a1", 1), (2, "R", "follow", "A", None, 2), (3, "R", "follow", "B", None, 3),
            (4, "B", "publish", None, "b1", 4), (5, "A", "publish", None, "a2", 5), (6, "B", "publish", None, "b2", 6),
            (7, "A", "publish", None, "a3", 7)]
    schema = "seq long, uid string, action string, target string, content string, ts long"

    def read(rows):
        a = spark.createDataFrame(rows, schema)
        return [r.content for r in feed.read_feed(feed.build_inboxes(a), a).orderBy("pos").collect()]

    assert read(base[:3]) == ["a1"]
    assert read(base) == ["a3", "a2", "b2", "b1"]
    unfollow = base + [(8, "R", "unfollow", "A", None, 8)]
    assert read(unfollow) == ["b2", "b1"]
    assert read(unfollow + [(9, "R", "follow", "A", None, 9)]) == ["a3", "a2", "b2", "b1"]


def test_brand_switch_example(spark):
    views = spark.createDataFrame([("u", 0, "B", 1, 1), ("u", 0, "A", 2, 2), ("u", 0, "A", 3, 3), ("u", 0, "A", 3, 3)],
                                  "uid string, use_type int, brand string, product_id long, event_time long")
    got = [(r.view_no, r.brand, r.delta) for r in brands.brand_switch_deltas(views).orderBy("view_no", "delta").collect()]
    assert got == [(1, "B", 1), (3, "B", -1), (3, "A", 1)]


def test_sparse_cosine_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vocab = ["t%d" % i for i in range(12)]
    rows, vecs = [], {}
    for i in range(40):
        terms = rng.choice(vocab, size=rng.integers(1, 5), replace=False)
        v = {t: float(rng.integers(1, 4)) for t in terms}
        if i % 9 == 0 and i > 0:
            v = dict(vecs[i - 1])     # identical vectors collapse to one signature
        vecs[i] = v
        rows += [(i, t, w) for t, w in v.items()]
    weights = spark.createDataFrame(rows, "id long, term string, weight double")
    got = {(r.id, r.other): r.sim for r in recommend.cosine_pairs_sparse(weights, 0.5).collect()}

    def cos(a, b):
        dot = sum(a[t] * b.get(t, 0.0) for t in a)
        return dot / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    want = {(i, j): cos(vecs[i], vecs[j]) for i in vecs for j in vecs if i != j and cos(vecs[i], vecs[j]) > 0.5}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], min(want[k], 1.0), abs_tol=1e-9) for k in want)


def test_dense_cosine_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    m = rng.normal(size=(30, 6))
    m[4] = 0.0
    df = spark.createDataFrame([(i, [float(x) for x in m[i]]) for i in range(30)], "id long, v array<double>")
    got = {(r.id, r.other) for r in recommend.cosine_pairs_dense(df, "id", "v", 0.3, block_rows=7).collect()}
    n = np.linalg.norm(m, axis=1)
    want = {(i, j) for i in range(30) for j in range(30)
            if i != j and n[i] > 0 and n[j] > 0 and m[i] @ m[j] / (n[i] * n[j]) > 0.3}
    assert got == want


def test_brand_switches_do_not_depend_on_the_bucket_size(spark, small):
    from marketlens.sources.tables import read_table
    views = read_table(spark, small, "brand_views")
    results = [sorted(brands.brand_switch_deltas(views, bucket_ms=b).collect()) for b in (1, 3_600_000, 1 << 50)]
    assert results[0] == results[1] == results[2] and len(results[0]) > 0


def test_feed_for_chosen_readers_only(spark):
    schema = "seq long, uid string, action string, target string, content string, ts long"
    a = spark.createDataFrame([(1, "A", "publish", None, "a1", 1), (2, "R", "follow", "A", None, 2),
                               (3, "S", "follow", "A", None, 3), (4, "S", "follow", "A", None, 4)], schema)
    readers = spark.createDataFrame([("S",)], "reader string")
    got = [(r.reader, r.pos, r.content) for r in feed.read_feed(feed.build_inboxes(a), a, readers).collect()]
    assert got == [("S", 1, "a1")]


def test_daily_ad_and_goods_performance(spark):
    day = dt.datetime(2026, 1, 2, 3)
    rows = [("m1", "ad", {"action": "4", "source": "a"}), ("m1", "ad", {"action": "4", "source": "a"}),
            (None, "ad", {"action": "4", "source": "a"}), ("m2", "ad", {"action": "5", "source": "a"}),
            ("m2", "ad", {"action": "1"}), ("m2", "ad", {"action": "9", "source": "b"}),
            ("m1", "display", {"action": "1", "goodsid": "7"}), ("m1", "display", {"action": "2", "goodsid": "7"}),
            ("m1", "newsdetail", {"action": "4", "goodsid": "7", "news_staytime": "10"}),
            ("m1", "newsdetail", {"action": "4", "goodsid": "7", "news_staytime": "x"}),
            ("m1", "favorites", {"course_id": "8"}), ("m1", "display", {"action": "1", "goodsid": ""})]
    events = spark.createDataFrame([(day, *r) for r in rows],
                                   "server_time timestamp, mid string, event_name string, kv map<string,string>")
    ads = {r.source: tuple(r)[2:] for r in logs.daily_ad_performance(events).collect()}
    assert ads == {"a": (0, 0, 0, 3, 1, 1 / 3, 1), None: (1, 0, 0, 0, 0, None, 0)}
    goods = {r.goods_id: tuple(r)[2:] for r in logs.daily_goods_performance(events).collect()}
    assert goods == {"7": (1, 1, 1.0, 0, 0, 2, 10.0, 0), "8": (0, 0, None, 0, 0, 0, None, 1)}


def test_daily_game_revenue_counts_devices_once(spark):
    def record(offset, mid, events, ts="1767312000000"):
        return 0, offset, dt.datetime(2026, 1, 2), f'{{"common":{{"mid":"{mid}","game_name":"g"}},"events":{events},"ts":{ts}}}'

    def bought(kind):
        return f'[{{"en":"diamondShop","kv":{{"buyKind":"{kind}"}}}}]'

    rows = [record(1, "a", bought(3)), record(1, "a", bought(3)), record(2, "a", bought(4)), record(3, "b", bought(99)),
            record(4, "c", "[]"), record(5, "", bought(3)), record(6, "d", "[]", "1767398400000")]
    records = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, arrived_at timestamp, value string")
    got = {r.dt.day: tuple(r)[2:] for r in logs.daily_game_revenue(records).collect()}
    assert got == {2: (3, 3, 15, 1, 1 / 3, 15.0), 3: (1, 0, 0, 0, 0.0, None)}


def test_hourly_url_visitors_counts_addresses_once_an_hour(spark):
    rows = [("1", dt.datetime(2026, 1, 1, 5, 1), "/a"), ("1", dt.datetime(2026, 1, 1, 5, 59), "/a"),
            ("2", dt.datetime(2026, 1, 1, 5, 2), "/a"), ("1", dt.datetime(2026, 1, 1, 6), "/a"), ("1", dt.datetime(2026, 1, 1, 6), "/A")]
    got = logs.hourly_url_visitors(spark.createDataFrame(rows, "ip string, ts timestamp, url string")).collect()
    assert {(r.hour_start.hour, r.url, r.visitors) for r in got} == {(5, "/a", 2), (6, "/a", 1), (6, "/A", 1)}


def test_copies_of_an_item_are_not_all_paired_with_each_other(spark):
    from marketlens.operators import recommend as rec
    weights = spark.createDataFrame([(i, t, 1.0) for i in range(200) for t in ("a", "b")] + [(500, t, 1.0) for t in ("a", "b", "c")],
                                    "id long, term string, weight double")
    few, whole = rec.cosine_pairs_sparse(weights, 0.5, 3), rec.cosine_pairs_sparse(weights, 0.5)
    lists = [sorted((r.id, r["rank"], r.other) for r in rec.ranked_lists(p, "id", "other", "sim", 3).collect()) for p in (few, whole)]
    assert lists[0] == lists[1] and len(lists[0]) == 3 * 201
    assert few.count() < 5 * 201 < whole.count()


def test_names_copied_for_each_salt_are_not_broadcast(spark):
    searches = spark.createDataFrame([(i, f"u{i % 3}") for i in range(20)], "id long, uid string")
    names = spark.createDataFrame([("u0", "a"), ("u1", "b")], "uid string, name string")
    joined = skew.salted_join(searches, names, "uid", "id", 4, tasks=6)
    assert {(r.id, r.name) for r in joined.collect()} == {(i, "ab"[i % 3]) for i in range(20) if i % 3 < 2}
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert skew.tasks_for(searches, rows_per_task=2) == 10
