"""Cleaning and flattening of collected logs: app logs, access lines, game records, video lines.

Parsing never fails a job on a bad line. Validators return every line with
either a destination or a reason; parsers drop what does not parse and offer
a companion that returns the rejected lines with their reason.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import jtrim, split_drop_trailing
from marketlens.functions.times import iso_offset_to_ts, millis_text_to_ts

# ---------------------------------------------------------------- app logs

COMMON_FIELDS = ["mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba", "sv", "g", "hw", "t", "nw", "ln", "la"]


def _braced(col: Column) -> Column:
    return col.startswith("{") & col.endswith("}")


def ingest_app_logs(lines: DataFrame) -> DataFrame:
    """Validate collected app log lines and tag them ``topic_start`` or ``topic_event``.

    A line containing ``start`` is a start log and must be a braced body. Any
    other line is an event log: exactly two ``|``-separated parts (trailing
    empty parts dropped), 13 digits then a braced body. The JSON is not
    parsed here. Rejected lines get a null topic and a reason.
    """
    x = lines.dropDuplicates(["line_id"]).select("line_id", jtrim(F.col("line")).alias("line"))
    parts = split_drop_trailing(F.col("line"), r"\|")
    is_start = F.col("line").contains("start")
    body = jtrim(F.element_at(parts, 2))
    start_ok = _braced(F.col("line"))
    event_ok = (F.size(parts) == 2) & F.element_at(parts, 1).rlike(r"^[0-9]{13}$") & _braced(body)
    reason = (F.when(is_start & ~start_ok, "start log is not a braced JSON body")
              .when(~is_start & (F.size(parts) != 2), "event log does not split on | into two parts")
              .when(~is_start & ~F.element_at(parts, 1).rlike(r"^[0-9]{13}$"), "event log time is not 13 digits")
              .when(~is_start & ~_braced(body), "event log body is not a braced JSON body"))
    topic = F.when(is_start & start_ok, "topic_start").when(~is_start & event_ok, "topic_event")
    return x.select("line_id", "line", topic.alias("topic"),
                    F.when(topic.isNull(), reason).alias("reject_reason"))


EVENT_ENVELOPE = "cm map<string,string>, ap string, et array<string>"
EVENT_ELEMENT = "ett string, en string, kv map<string,string>"


def app_event_rows(tagged: DataFrame) -> DataFrame:
    """One row per named event of each valid event line, with device fields and payload."""
    ev = tagged.where(F.col("topic") == "topic_event")
    pos = F.instr(F.col("line"), "|")
    body = F.substring(F.col("line"), pos + 1, 1 << 30)
    parsed = ev.select(
        "line_id",
        F.timestamp_millis(F.substring(F.col("line"), 1, 13).cast("bigint")).alias("server_time"),
        F.when(F.json_object_keys(body).isNotNull(), F.from_json(body, EVENT_ENVELOPE)).alias("j"),
    )
    exploded = parsed.where(F.col("j.et").isNotNull()).select(
        "line_id", "server_time", F.col("j.cm").alias("cm"), F.posexplode("j.et").alias("event_index", "e"))
    elem = F.when(F.col("e").startswith("{"), F.from_json(F.col("e"), EVENT_ELEMENT))
    rows = exploded.withColumn("el", elem).where(F.length(F.col("el.en")) > 0)
    return rows.select(
        "line_id", F.col("event_index").cast("int").alias("event_index"), "server_time",
        *[F.col("cm")[k].alias(k) for k in ("mid", "uid", "os", "ar")],
        F.col("el.en").alias("event_name"),
        millis_text_to_ts(F.col("el.ett")).alias("event_time"),
        F.coalesce(F.col("el.kv"), F.create_map().cast("map<string,string>")).alias("kv"),
    )


START_FIELDS = ("mid string, uid string, os string, ar string, vn string, nw string, entry string, "
                "open_ad_type string, action string, loading_time string, detail string, t string")


def app_start_table(tagged: DataFrame) -> DataFrame:
    """A typed table of valid start lines: device fields and launch details."""
    st = tagged.where(F.col("topic") == "topic_start")
    parsed = st.where(F.json_object_keys("line").isNotNull()).select(
        "line_id", F.from_json("line", START_FIELDS).alias("j"))
    lt = F.col("j.loading_time")
    return parsed.select(
        "line_id",
        *[F.col(f"j.{k}").alias(k) for k in ("mid", "uid", "os", "ar", "vn", "nw", "entry", "open_ad_type", "action")],
        F.when(lt.rlike(r"^[+-]?[0-9]+$"), lt.try_cast("int")).alias("loading_time"),
        F.col("j.detail").alias("detail"),
        millis_text_to_ts(F.col("j.t")).alias("client_time"),
    )


# Payload keys of each app event; those in EVENT_NUMBERS are whole numbers, the others text.
EVENT_PAYLOADS = {
    "display": ["action", "goodsid", "place", "extend1", "category"],
    "newsdetail": ["entry", "action", "goodsid", "showtype", "news_staytime", "loading_time", "type1", "category"],
    "loading": ["action", "loading_time", "loading_way", "extend1", "extend2", "type", "type1"],
    "ad": ["entry", "action", "content", "detail", "source", "behavior", "newstype", "show_style"],
    "notification": ["action", "type", "ap_time", "content"],
    "active_foreground": ["push_id", "access"],
    "active_background": ["active_source"],
    "comment": ["comment_id", "userid", "p_comment_id", "content", "addtime", "other_id", "praise_count", "reply_count"],
    "favorites": ["id", "course_id", "userid", "add_time"],
    "praise": ["id", "userid", "target_id", "type", "add_time"],
    "error": ["errorBrief", "errorDetail"],
}
EVENT_NUMBERS = ["comment_id", "userid", "p_comment_id", "other_id", "praise_count", "reply_count", "id", "course_id",
                 "target_id"]
EVENT_KEYS = ["event_name", "line_id", "event_index", "dt", "server_time", "event_time", "mid", "uid", "os", "ar"]


def typed_events(events: DataFrame) -> DataFrame:
    """Events that have a table, with every table's payload keys as typed columns.

    A column that is not among an event's own keys is null. Text stays as given; a number that is not written as
    digits, with an optional minus sign, gives null.
    """
    owners: dict[str, list[str]] = {}
    for name, keys in EVENT_PAYLOADS.items():
        for key in keys:
            owners.setdefault(key, []).append(name)
    columns = []
    for key, names in owners.items():
        value = F.when(F.col("event_name").isin(names), F.col("kv")[key])
        number = F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))
        columns.append((number if key in EVENT_NUMBERS else value).alias(key))
    rows = events.where(F.col("event_name").isin(list(EVENT_PAYLOADS))).withColumn("dt", F.to_date("server_time"))
    return rows.select(*EVENT_KEYS, *columns)


def event_table(typed: DataFrame, name: str) -> DataFrame:
    """One event's rows with its own columns only."""
    return typed.where(F.col("event_name") == name).select(*EVENT_KEYS, *EVENT_PAYLOADS[name])


def daily_ad_performance(events: DataFrame) -> DataFrame:
    """Ad events of each UTC day and source by what happened, with the click rate and the devices that saw an ad.

    Devices are counted from one row each, so no busy source is gathered in one task. A missing source is a row too.
    """
    action = F.col("kv")["action"]
    kinds = {"requests": "1", "cached": "2", "slots_shown": "3", "ads_shown": "4", "clicks": "5"}
    by_device = (events.where((F.col("event_name") == "ad") & action.isin(*kinds.values()))
                 .groupBy(F.to_date("server_time").alias("dt"), F.col("kv")["source"].alias("source"), "mid")
                 .agg(*(F.count_if(action == code).alias(name) for name, code in kinds.items())))
    reached = F.count_if(F.col("mid").isNotNull() & (F.col("ads_shown") > 0))
    totals = by_device.groupBy("dt", "source").agg(*(F.sum(name).alias(name) for name in kinds), reached.alias("devices_reached"))
    return totals.select("dt", "source", *kinds, F.when(F.col("ads_shown") > 0, F.col("clicks") / F.col("ads_shown"))
                         .alias("click_rate"), "devices_reached")


def daily_goods_performance(events: DataFrame) -> DataFrame:
    """Exposures, clicks, page views, failed loads, time on page and favourites of each product and UTC day."""
    name, kv = F.col("event_name"), F.col("kv")
    goods = F.when(name.isin("display", "newsdetail"), kv["goodsid"]).when(name == "favorites", kv["course_id"])
    step = (F.when(name == "favorites", "favorites")
            .when(name == "display", F.when(kv["action"] == "1", "exposures").when(kv["action"] == "2", "clicks"))
            .when(name == "newsdetail", F.when(kv["action"] == "2", "page_views").when(kv["action"] == "3", "load_failures")
                  .when(kv["action"] == "4", "exits")))
    stay = F.when((step == "exits") & kv["news_staytime"].rlike(r"^[0-9]+\z"), kv["news_staytime"].cast("double"))
    steps = ("exposures", "clicks", "page_views", "load_failures", "exits", "favorites")
    rows = events.select(F.to_date("server_time").alias("dt"), goods.alias("goods_id"), step.alias("step"), stay.alias("stay"))
    totals = (rows.where((F.col("goods_id") != "") & F.col("step").isNotNull()).groupBy("dt", "goods_id")
              .agg(*(F.count_if(F.col("step") == s).alias(s) for s in steps), F.avg("stay").alias("avg_stay")))
    return totals.select("dt", "goods_id", "exposures", "clicks",
                         F.when(F.col("exposures") > 0, F.col("clicks") / F.col("exposures")).alias("click_rate"),
                         "page_views", "load_failures", "exits", "avg_stay", "favorites")


def app_sessions(events: DataFrame, starts: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Visits of each device: its launches and events in time order, cut wherever more than ``gap`` passes without any.

    Activity within one time slot as long as the gap never spans a cut, so it is summed by device and slot first. A busy
    device then has at most one row for each slot, however much it does. Activity without a time or device is left out.
    """
    width = gap // timedelta(microseconds=1)
    name = F.col("event_name")
    kind = (F.when((name == "newsdetail") & (F.col("kv")["action"] == "2"), "page view").when(name == "error", "error")
            .otherwise("event"))
    activity = (events.select("mid", F.col("event_time").alias("at"), kind.alias("kind"))
                .union(starts.select("mid", "client_time", F.lit("launch"))).where((F.col("mid") != "") & F.col("at").isNotNull()))
    micros = F.unix_micros("at")
    slots = activity.groupBy("mid", (micros - F.pmod(micros, F.lit(width))).alias("slot")).agg(
        F.min("at").alias("start_time"), F.max("at").alias("end_time"),
        F.count_if(F.col("kind") == "launch").alias("launches"), F.count_if(F.col("kind") != "launch").alias("events"),
        F.count_if(F.col("kind") == "page view").alias("page_views"), F.count_if(F.col("kind") == "error").alias("errors"))
    device = Window.partitionBy("mid").orderBy("slot")
    pause = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(device))
    number = F.count_if("begins").over(device.rowsBetween(Window.unboundedPreceding, 0)) + 1
    numbered = slots.withColumn("begins", pause > width).withColumn("session_no", number.cast("int"))
    counts = ("launches", "events", "page_views", "errors")
    visits = numbered.groupBy("mid", "session_no").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *(F.sum(c).alias(c) for c in counts))
    length = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1_000_000)
    return visits.select("mid", "session_no", F.to_date("start_time").alias("dt"), "start_time", "end_time",
                         length.alias("duration_s"), *counts)


# ---------------------------------------------------------------- access lines

_LONG_FORM = r'^([^ ]+) +([^ ]+) +([^ ]+) +([^ ]+) +([^ ]+) +(.*)$'


def _access_fields(lines: DataFrame) -> DataFrame:
    t = jtrim(F.col("line"))
    fields = F.split(t, " +")
    n = F.size(F.filter(fields, lambda s: s != ""))
    short_ts = F.when((n == 3) & F.element_at(fields, 2).rlike(r"^[0-9]{13}$"),
                      F.timestamp_millis(F.element_at(fields, 2).cast("bigint")))
    rest = F.regexp_extract(t, _LONG_FORM, 6)
    agent_ok = rest.rlike(r'^".*"$') & (F.length(rest) >= 2)
    status = F.regexp_extract(t, _LONG_FORM, 5)
    long_ok = (n >= 6) & status.rlike(r"^[0-9]{3}$") & agent_ok
    long_ts = F.when(long_ok, iso_offset_to_ts(F.regexp_extract(t, _LONG_FORM, 2)))
    return lines.select(
        "line_id", "line",
        F.when(n == 3, "short").when(long_ok, "long").alias("form"),
        F.element_at(fields, 1).alias("ip"),
        F.coalesce(short_ts, long_ts).alias("ts"),
        F.when(n == 3, F.element_at(fields, 3)).otherwise(F.regexp_extract(t, _LONG_FORM, 3)).alias("url"),
        F.when(long_ok, F.regexp_extract(t, _LONG_FORM, 4)).alias("host"),
        F.when(long_ok, status.cast("int")).alias("status"),
        F.when(long_ok, F.regexp_extract(rest, r'^"(.*)"$', 1)).alias("agent"),
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed requests from access lines of both layouts; lines fitting neither are dropped.

    Short form: ``ip millis url``. Long form: ``ip iso_time url host status "agent"``
    where the agent may hold spaces and the time's offset is honoured.
    """
    f = _access_fields(lines)
    return f.where(F.col("form").isNotNull() & F.col("ts").isNotNull()).select(
        "line_id", "ip", "ts", "url", "host", "status", "agent")


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Access lines that fit neither layout, with a reason."""
    f = _access_fields(lines)
    reason = (F.when(F.col("form").isNull(), "fits neither layout")
              .otherwise("time is not a real instant"))
    return f.where(F.col("form").isNull() | F.col("ts").isNull()).select("line_id", "line", reason.alias("reason"))


def hourly_url_visitors(requests: DataFrame) -> DataFrame:
    """Exact number of distinct client addresses for each URL and UTC hour with a request."""
    return requests.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "url").agg(F.countDistinct("ip").alias("visitors"))


# ---------------------------------------------------------------- game records

GAME_RECORD = ("common struct<mid string, uid string, game_name string, ar string, ch string, vc string>, "
               "events array<struct<en string, kv struct<buyKind string, clientTime string>>>, ts bigint")


def parse_game_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Records with the JSON value parsed; bad JSON gives a null ``r``.

    A record delivered again, with the same partition and offset, counts once unless ``distinct`` is false.
    """
    x = records.dropDuplicates(["kafka_partition", "kafka_offset"]) if distinct else records
    return x.select("kafka_partition", "kafka_offset", "arrived_at",
                    F.when(F.json_object_keys("value").isNotNull(), F.from_json("value", GAME_RECORD)).alias("r"))


def _is_valid_record() -> Column:
    return (F.length(F.col("r.common.mid")) > 0) & (F.length(F.col("r.common.game_name")) > 0) & F.col("r.ts").isNotNull()


def flatten_game_log(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid records flattened: device fields, event time, its UTC date and hour.

    A record is valid when it parses, has a non-empty mid and game name and a
    numeric ``ts`` in epoch milliseconds.
    """
    p = parse_game_records(records, distinct)
    ts = F.timestamp_millis(F.col("r.ts"))
    return p.where(_is_valid_record()).select(
        "kafka_partition", "kafka_offset", "arrived_at",
        *[F.col(f"r.common.{k}").alias(k) for k in ("mid", "uid", "game_name", "ar", "ch", "vc")],
        ts.alias("ts"), F.to_date(ts).alias("dt"), F.hour(ts).alias("hr"))


def game_daily_actives(records: DataFrame) -> DataFrame:
    """The first-arriving record of each (game, UTC day, device).

    An aggregate by key with ``min_by`` on arrival (ties by partition and
    offset), which combines map-side, so a very active device costs no more
    than others.
    """
    f = flatten_game_log(records)
    order = F.struct("arrived_at", "kafka_partition", "kafka_offset")
    first = f.groupBy("game_name", "dt", "mid").agg(
        F.min_by(F.struct("uid", "ar", "ch", "vc", "ts", "hr"), order).alias("v"))
    return first.select("game_name", "dt", "mid", "v.uid", "v.ar", "v.ch", "v.vc", "v.ts", "v.hr")


# Whole-dollar price of each diamond-shop buy kind; kinds not listed cost 0.
BUY_KIND_PRICES = {
    "0": 3, "1": 1, "2": 3, "3": 5, "4": 10, "5": 30, "6": 50, "7": 100, "8": 10, "9": 50,
    "10": 8, "11": 100, "12": 3, "13": 10, "14": 30, "15": 10, "16": 3, "17": 10, "18": 20,
    "19": 30, "20": 20, "21": 10, "22": 20, "23": 50, "24": 100, "25": 1, "26": 10, "27": 50,
}

def _lookup(key: Column, table: dict, default) -> Column:
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[key], F.lit(default))


def game_purchases(records: DataFrame) -> DataFrame:
    """Records whose first event is a diamond-shop purchase, priced by buy kind.

    The price table is a literal map of 28 entries evaluated inside the
    projection: no join and no shuffle.
    """
    p = parse_game_records(records)
    first = F.get(F.col("r.events"), 0)
    kind = first["kv"]["buyKind"]
    price = _lookup(kind, BUY_KIND_PRICES, 0).cast("int")
    ts = F.timestamp_millis(F.col("r.ts"))
    return p.where(first["en"] == "diamondShop").select(
        "kafka_partition", "kafka_offset",
        F.col("r.common.mid").alias("mid"), F.col("r.common.uid").alias("uid"),
        F.col("r.common.game_name").alias("game_name"), F.col("r.common.ar").alias("ar"), F.col("r.common.vc").alias("vc"),
        kind.alias("buy_kind"),
        price.alias("price"), first["kv"]["clientTime"].alias("client_time"),
        F.when(price > 0, F.format_string("diamond shop item %s for $%d", kind, price)).otherwise("not for sale").alias("label"),
        ts.alias("ts"), F.to_date(ts).alias("dt"))


def _purchase() -> tuple[Column, Column]:
    """Whether a parsed record is a diamond-shop purchase, and its price, 0 for other records."""
    first = F.get(F.col("r.events"), 0)
    bought = F.coalesce(first["en"] == "diamondShop", F.lit(False))
    return bought, F.when(bought, _lookup(first["kv"]["buyKind"], BUY_KIND_PRICES, 0)).otherwise(0)


def daily_game_revenue(records: DataFrame) -> DataFrame:
    """Revenue, paying devices and pay rate of each game and UTC day, beside the devices active that day.

    Counts valid records only. Devices are summed up first, so no game is gathered in one task.
    """
    bought, price = _purchase()
    by_device = (parse_game_records(records).where(_is_valid_record())
                 .groupBy(F.col("r.common.game_name").alias("game_name"), F.to_date(F.timestamp_millis("r.ts")).alias("dt"),
                          F.col("r.common.mid").alias("mid"))
                 .agg(F.count_if(bought).alias("purchases"), F.sum(price).alias("revenue")))
    totals = by_device.groupBy("game_name", "dt").agg(
        F.count("*").alias("active_devices"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"),
        F.count_if(F.col("revenue") > 0).alias("paying_devices"))
    return totals.select("game_name", "dt", "active_devices", "purchases", "revenue", "paying_devices",
                         (F.col("paying_devices") / F.col("active_devices")).alias("pay_rate"),
                         F.when(F.col("paying_devices") > 0, F.col("revenue") / F.col("paying_devices")).alias("revenue_per_payer"))


def game_cohort_revenue(records: DataFrame) -> DataFrame:
    """What the devices that a channel brought to a game on a date have spent by each later day with any of them active.

    A device belongs to the channel of its earliest record in the game. Valid records are summed by device and day first,
    so the windows see one row for each active day of a device, and of a cohort, at most.
    """
    record = F.struct(F.col("r.ts"), "kafka_partition", "kafka_offset", F.col("r.common.ch"))
    active = (parse_game_records(records).where(_is_valid_record())
              .groupBy(F.col("r.common.game_name").alias("game_name"), F.col("r.common.mid").alias("mid"),
                       F.to_date(F.timestamp_millis("r.ts")).alias("dt"))
              .agg(F.sum(_purchase()[1]).alias("revenue"), F.min(record).alias("record")))
    device = Window.partitionBy("game_name", "mid")
    joined = active.select(
        "game_name", "dt", "revenue", F.min("dt").over(device).alias("join_date"), F.min("record").over(device)["ch"].alias("ch"),
        F.min(F.when(F.col("revenue") > 0, F.col("dt"))).over(device).alias("first_paid"))
    cohort = ["game_name", "join_date", "ch"]
    days = joined.groupBy(*cohort, F.date_diff("dt", "join_date").alias("day_number")).agg(
        F.count("*").alias("active_devices"), F.sum("revenue").alias("spent"),
        F.count_if(F.col("dt") == F.col("first_paid")).alias("new_payers"))
    so_far = Window.partitionBy(*cohort).orderBy("day_number").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select(*cohort, "day_number", F.first("active_devices").over(so_far).alias("devices"), "active_devices",
                         F.sum("new_payers").over(so_far).alias("payers"), F.sum("spent").over(so_far).alias("revenue"))
    return totals.withColumn("revenue_per_device", F.col("revenue") / F.col("devices"))


def game_records_in_range(records: DataFrame, game_name: str, from_dt: str, to_dt: str) -> DataFrame:
    """Device and time of one game's records within an inclusive UTC date range."""
    f = flatten_game_log(records)
    return f.where((F.col("game_name") == game_name)
                   & F.col("dt").between(F.lit(from_dt).cast("date"), F.lit(to_dt).cast("date"))).select(
        "kafka_partition", "kafka_offset", "mid", "ts")


def normalize_event_times(records: DataFrame, access_lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Mixed time fields as instants, epoch values, wall-clock text and hour in one zone.

    Sources: each game record's ``ts`` and its first event's ``clientTime``, and
    each parsed access line's time. An unparsable value gives nulls throughout.
    """
    p = parse_game_records(records)
    rid = F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
    game_ts = p.select(F.lit("game_ts").alias("source"), rid.alias("id"),
                       F.timestamp_millis(F.col("r.ts")).alias("instant"))
    client = p.select(F.lit("game_client_time").alias("source"), rid.alias("id"),
                      millis_text_to_ts(F.get(F.col("r.events"), 0)["kv"]["clientTime"]).alias("instant"))
    acc = parse_access_log(access_lines).select(F.lit("access_log").alias("source"),
                                                F.col("line_id").cast("string").alias("id"),
                                                F.col("ts").alias("instant"))
    allv = game_ts.unionByName(client).unionByName(acc)
    local = F.from_utc_timestamp(F.col("instant"), zone)
    return allv.select(
        "source", "id", "instant",
        F.unix_millis("instant").alias("epoch_ms"),
        F.unix_seconds("instant").alias("epoch_s"),
        F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("text"),
        F.hour(local).alias("hr"))


# ---------------------------------------------------------------- delimited records

def clean_video_records(lines: DataFrame, id_col: str = "mid", line_col: str = "line") -> DataFrame:
    """Clean tab-separated video records.

    Trailing empty fields do not count; lines with fewer than 9 fields are
    dropped; spaces are removed from field 4; fields 10 onward are joined by
    ``&`` after a tab.
    """
    parts = split_drop_trailing(F.col(line_col), "\t")
    fixed = F.transform(F.slice(parts, 1, 9), lambda x, i: F.when(i == 3, F.regexp_replace(x, " ", "")).otherwise(x))
    head = F.array_join(fixed, "\t")
    tail = F.array_join(F.slice(parts, 10, 1 << 30), "&")
    record = F.when(F.size(parts) > 9, F.concat(head, F.lit("\t"), tail)).otherwise(head)
    return lines.where(F.size(parts) >= 9).select(F.col(id_col).alias(id_col), record.alias("record"))


def split_to_rows(df: DataFrame, key: str, col: str, pattern: str = r"\|") -> DataFrame:
    """One row per piece of a text split on a regular expression; trailing empties dropped."""
    return df.select(key, F.posexplode(split_drop_trailing(F.col(col), pattern)).alias("pos", "piece")).select(
        key, F.col("pos").cast("int").alias("pos"), "piece")


def lowercase_columns(df: DataFrame, cols: list[str], suffix: str = "_lower") -> DataFrame:
    return df.select(*df.columns, *[F.lower(F.col(c)).alias(c + suffix) for c in cols])
