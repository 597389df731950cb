"""Log cleaning queries: app logs, access lines, game records, search text, movie genres."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import logs
from marketlens.session import work_dir
from marketlens.sources import files
from marketlens.sources.tables import read_table


def ingest_app_logs(spark: SparkSession, root: str) -> DataFrame:
    return logs.ingest_app_logs(read_table(spark, root, "app_log_lines"))


def app_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return logs.app_event_rows(ingest_app_logs(spark, root))


def app_event_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store one typed table for each app event under ``store``, a new folder by default, and read all of them as one."""
    store = store or f"{work_dir(spark, 'app-events')}/tables"
    typed = logs.typed_events(app_event_rows(spark, root))
    files.write_event_tables(typed, store)
    return spark.read.schema(typed.schema).parquet(store).select(*typed.columns)


def app_start_table(spark: SparkSession, root: str) -> DataFrame:
    return logs.app_start_table(ingest_app_logs(spark, root))


def app_sessions(spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    tagged = ingest_app_logs(spark, root)
    return logs.app_sessions(logs.app_event_rows(tagged), logs.app_start_table(tagged), gap)


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_access_log(read_table(spark, root, "access_log"))


def game_daily_actives(spark: SparkSession, root: str) -> DataFrame:
    return logs.game_daily_actives(read_table(spark, root, "game_records"))


def game_purchases(spark: SparkSession, root: str) -> DataFrame:
    return logs.game_purchases(read_table(spark, root, "game_records")).drop("ar", "vc", "client_time")


def game_records_in_range(spark: SparkSession, root: str, game_name: str = "ball_rush",
                          from_dt: str = "2026-02-01", to_dt: str = "2026-02-28") -> DataFrame:
    return logs.game_records_in_range(read_table(spark, root, "game_records"), game_name, from_dt, to_dt)


def hourly_url_visitors(spark: SparkSession, root: str) -> DataFrame:
    return logs.hourly_url_visitors(parse_access_log(spark, root))


def daily_game_revenue(spark: SparkSession, root: str) -> DataFrame:
    return logs.daily_game_revenue(read_table(spark, root, "game_records"))


def game_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return logs.game_cohort_revenue(read_table(spark, root, "game_records"))


def daily_ad_performance(spark: SparkSession, root: str) -> DataFrame:
    return logs.daily_ad_performance(app_event_rows(spark, root))


def daily_goods_performance(spark: SparkSession, root: str) -> DataFrame:
    return logs.daily_goods_performance(app_event_rows(spark, root))


def normalize_event_times(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    return logs.normalize_event_times(read_table(spark, root, "game_records"), read_table(spark, root, "access_log"), zone)


def split_movie_genres(spark: SparkSession, root: str, pattern: str = r"\|") -> DataFrame:
    return logs.split_to_rows(read_table(spark, root, "movies"), "mid", "genres", pattern)


def lowercase_search_terms(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "search_log").dropDuplicates(["id"])
    return s.select("id", "uid", F.lower("key_word").alias("key_word_lower"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

LOWERCASE_SEARCH_TERMS_SQL = "SELECT id, uid, lower(key_word) AS key_word_lower FROM (SELECT DISTINCT * FROM search_log)"

SPLIT_MOVIE_GENRES_SQL = """
WITH p AS (SELECT mid, string_split(genres, '|') AS parts FROM movies),
     t AS (SELECT mid, parts, (SELECT coalesce(max(i), 0) FROM range(1, len(parts) + 1) r(i) WHERE parts[i] <> '') AS keep
           FROM p)
SELECT mid, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS piece FROM t, range(1, keep + 1) r(i)
"""

_GAME = """
(SELECT kafka_partition, kafka_offset, arrived_at, value ->> '$.common.mid' AS mid, value ->> '$.common.uid' AS uid,
        value ->> '$.common.game_name' AS game_name, value ->> '$.common.ar' AS ar, value ->> '$.common.ch' AS ch,
        value ->> '$.common.vc' AS vc, make_timestamp(CAST(value ->> '$.ts' AS BIGINT) * 1000) AS ts
 FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM game_records)
 WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT')
   AND length(value ->> '$.common.mid') > 0 AND length(value ->> '$.common.game_name') > 0)
"""

GAME_DAILY_ACTIVES_KEYS_SQL = f"""
SELECT DISTINCT game_name, CAST(ts AS DATE) AS dt, mid FROM {_GAME}
"""

GAME_RECORDS_IN_RANGE_SQL = f"""
SELECT kafka_partition, kafka_offset, mid, ts FROM {_GAME}
WHERE game_name = 'ball_rush' AND CAST(ts AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
"""

_TRIMMED = "regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

INGEST_APP_LOGS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) line_id, {_TRIMMED} AS line FROM app_log_lines),
     p AS (SELECT line_id, line, string_split(regexp_replace(line, '\\|+$', ''), '|') AS parts FROM l),
     v AS (SELECT line_id, line,
                  CASE WHEN contains(line, 'start') THEN
                         CASE WHEN starts_with(line, '{{') AND ends_with(line, '}}') THEN 'topic_start' END
                       WHEN len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]{{13}}')
                            AND starts_with(regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '{{')
                            AND ends_with(regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '}}')
                         THEN 'topic_event' END AS topic
           FROM p)
SELECT line_id, line, topic, topic IS NULL AS rejected FROM v
"""

PARSE_ACCESS_LOG_SQL = """
WITH t AS (SELECT line_id, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS l FROM access_log),
     s AS (SELECT line_id, regexp_extract(l, '^([^ ]+) +([0-9]{13}) +([^ ]+)$', ['ip', 'ms', 'url']) AS m FROM t
           WHERE regexp_full_match(l, '[^ ]+ +[0-9]{13} +[^ ]+')),
     g AS (SELECT line_id,
                  regexp_extract(l, '^([^ ]+) +([^ ]+) +([^ ]+) +([^ ]+) +([0-9]{3}) +"(.*)"$',
                                 ['ip', 'ts', 'url', 'host', 'status', 'agent']) AS m
           FROM t WHERE regexp_full_match(l, '[^ ]+ +[^ ]+ +[^ ]+ +[^ ]+ +[0-9]{3} +".*"'))
SELECT line_id, m.ip, make_timestamp(CAST(m.ms AS BIGINT) * 1000) AS ts, m.url, NULL AS host, NULL AS status,
       NULL AS agent FROM s
UNION ALL
SELECT line_id, m.ip, CAST(timezone('UTC', try_strptime(m.ts, '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP) AS ts, m.url,
       m.host, CAST(m.status AS INTEGER), m.agent
FROM g WHERE regexp_full_match(m.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
  AND try_strptime(m.ts, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
"""

GAME_PURCHASES_SQL = """
WITH g AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM game_records),
     p AS (SELECT kafka_partition, kafka_offset, value ->> '$.common.mid' AS mid, value ->> '$.common.uid' AS uid,
                  value ->> '$.common.game_name' AS game_name, value ->> '$.events[0].kv.buyKind' AS buy_kind,
                  TRY_CAST(value ->> '$.ts' AS BIGINT) AS ts
           FROM g WHERE json_valid(value) AND value ->> '$.events[0].en' = 'diamondShop')
SELECT kafka_partition, kafka_offset, mid, uid, game_name, buy_kind,
       CASE WHEN buy_kind IN ('0', '2', '12', '16') THEN 3 WHEN buy_kind IN ('1', '25') THEN 1 WHEN buy_kind = '3' THEN 5
            WHEN buy_kind IN ('4', '8', '13', '15', '17', '21', '26') THEN 10 WHEN buy_kind IN ('5', '14', '19') THEN 30
            WHEN buy_kind IN ('6', '9', '23', '27') THEN 50 WHEN buy_kind IN ('7', '11', '24') THEN 100
            WHEN buy_kind = '10' THEN 8 WHEN buy_kind IN ('18', '20', '22') THEN 20 ELSE 0 END AS price,
       make_timestamp(ts * 1000) AS ts, CAST(make_timestamp(ts * 1000) AS DATE) AS dt
FROM p
"""

APP_START_TABLE_SQL = f"""
WITH s AS (SELECT line_id, line FROM ({INGEST_APP_LOGS_SQL}) WHERE topic = 'topic_start' AND json_valid(line)
           AND json_type(line) = 'OBJECT')
SELECT line_id, line ->> '$.mid' AS mid, line ->> '$.uid' AS uid, line ->> '$.os' AS os, line ->> '$.ar' AS ar,
       line ->> '$.vn' AS vn, line ->> '$.nw' AS nw, line ->> '$.entry' AS entry, line ->> '$.open_ad_type' AS open_ad_type,
       line ->> '$.action' AS action,
       CASE WHEN regexp_full_match(line ->> '$.loading_time', '[+-]?[0-9]+') THEN TRY_CAST(line ->> '$.loading_time' AS INTEGER) END
         AS loading_time,
       line ->> '$.detail' AS detail,
       CASE WHEN regexp_full_match(line ->> '$.t', '[0-9]+') THEN make_timestamp(TRY_CAST(line ->> '$.t' AS BIGINT) * 1000) END
         AS client_time
FROM s
"""

APP_EVENT_KEYS_SQL = f"""
WITH e AS (SELECT line_id, substr(line, 15) AS body, make_timestamp(CAST(substr(line, 1, 13) AS BIGINT) * 1000) AS server_time
           FROM ({INGEST_APP_LOGS_SQL}) WHERE topic = 'topic_event'),
     j AS (SELECT line_id, server_time, CAST(body -> '$.et' AS JSON[]) AS et FROM e
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.et') = 'ARRAY')
SELECT line_id, CAST(i - 1 AS INTEGER) AS event_index, server_time, et[i] ->> '$.en' AS event_name
FROM j, range(1, len(et) + 1) r(i)
WHERE json_type(et[i]) = 'OBJECT' AND json_type(et[i], '$.en') = 'VARCHAR' AND length(et[i] ->> '$.en') > 0
"""

NORMALIZE_EVENT_TIMES_SQL = f"""
WITH g AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value FROM game_records),
     v AS (SELECT 'game_ts' AS source, CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR) AS id,
                  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT')
                       THEN make_timestamp(CAST(value ->> '$.ts' AS BIGINT) * 1000) END AS instant FROM g
           UNION ALL
           SELECT 'game_client_time', CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR),
                  CASE WHEN json_valid(value) AND regexp_full_match(value ->> '$.events[0].kv.clientTime', '[0-9]+')
                       THEN make_timestamp(CAST(value ->> '$.events[0].kv.clientTime' AS BIGINT) * 1000) END FROM g
           UNION ALL
           SELECT 'access_log', CAST(line_id AS VARCHAR), ts FROM ({PARSE_ACCESS_LOG_SQL}))
SELECT source, id, instant, epoch_ms(instant) AS epoch_ms, CAST(floor(epoch_ms(instant) / 1000) AS BIGINT) AS epoch_s,
       strftime(instant, '%Y-%m-%d %H:%M:%S') AS text, CAST(hour(instant) AS INTEGER) AS hr
FROM v
"""

GAME_COHORT_REVENUE_SQL = f"""
WITH r AS (SELECT g.*, CAST(g.ts AS DATE) AS dt, coalesce(p.price, 0) AS price
           FROM {_GAME} g LEFT JOIN ({GAME_PURCHASES_SQL}) p USING (kafka_partition, kafka_offset)),
     d AS (SELECT game_name, mid, ch, dt AS join_date FROM r
           QUALIFY row_number() OVER (PARTITION BY game_name, mid ORDER BY ts, kafka_partition, kafka_offset) = 1),
     x AS (SELECT r.game_name, r.mid, r.dt, r.price, d.ch, d.join_date FROM r JOIN d ON r.game_name = d.game_name AND r.mid = d.mid),
     days AS (SELECT DISTINCT game_name, join_date, ch, dt FROM x)
SELECT y.game_name, y.join_date, y.ch, CAST(y.dt - y.join_date AS INTEGER) AS day_number, count(DISTINCT x.mid) AS devices,
       count(DISTINCT x.mid) FILTER (WHERE x.dt = y.dt) AS active_devices,
       count(DISTINCT x.mid) FILTER (WHERE x.price > 0 AND x.dt <= y.dt) AS payers,
       CAST(coalesce(sum(x.price) FILTER (WHERE x.dt <= y.dt), 0) AS BIGINT) AS revenue,
       coalesce(sum(x.price) FILTER (WHERE x.dt <= y.dt), 0) / count(DISTINCT x.mid) AS revenue_per_device
FROM days y JOIN x ON x.game_name = y.game_name AND x.join_date = y.join_date AND x.ch IS NOT DISTINCT FROM y.ch
GROUP BY y.game_name, y.join_date, y.ch, y.dt
"""

# over the views app_events (mid, event_time, event_name, action) and app_starts (mid, client_time)
APP_SESSIONS_SQL = """
WITH a AS (SELECT mid, event_time AS t, event_name, action FROM app_events
           UNION ALL SELECT mid, client_time, NULL, NULL FROM app_starts),
     b AS (SELECT *, t - lag(t) OVER (PARTITION BY mid ORDER BY t) > INTERVAL 30 MINUTE AS begins
           FROM a WHERE mid <> '' AND t IS NOT NULL),
     c AS (SELECT *, 1 + count(*) FILTER (WHERE begins) OVER (PARTITION BY mid ORDER BY t) AS session_no FROM b)
SELECT mid, CAST(session_no AS INTEGER) AS session_no, CAST(min(t) AS DATE) AS dt, min(t) AS start_time, max(t) AS end_time,
       epoch_us(max(t) - min(t)) // 1000000 AS duration_s, count(*) FILTER (WHERE event_name IS NULL) AS launches,
       count(event_name) AS events, count(*) FILTER (WHERE event_name = 'newsdetail' AND action = '2') AS page_views,
       count(*) FILTER (WHERE event_name = 'error') AS errors
FROM c GROUP BY mid, session_no
"""
