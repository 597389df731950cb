"""Each query against its reference SQL, on the sf0.01 tables and on the tables with odd rows."""

import os

import pytest

from marketlens.plans import feed, logs, metrics, movies, profiles, skew, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (warehouse.buyer_breakdown, warehouse.BUYER_BREAKDOWN_SQL),
    (metrics.active_totals, metrics.ACTIVE_TOTALS_SQL),
    (metrics.retention_matrix, metrics.RETENTION_MATRIX_SQL),
    (logs.normalize_event_times, logs.NORMALIZE_EVENT_TIMES_SQL),
    (movies.ugc_recommendation_details, movies.UGC_RECOMMENDATION_DETAILS_SQL),
    (logs.app_start_table, logs.APP_START_TABLE_SQL),
    (profiles.merge_user_profiles, profiles.MERGE_USER_PROFILES_SQL),
    (movies.load_movie_catalogue, movies.LOAD_MOVIE_CATALOGUE_SQL),
    (movies.search_movies_all, movies.SEARCH_MOVIES_ALL_SQL),
    (movies.search_movies_any, movies.SEARCH_MOVIES_ANY_SQL),
    (movies.search_movie_page, movies.SEARCH_MOVIE_PAGE_SQL),
    (movies.ugc_content_similarity, movies.UGC_CONTENT_SIMILARITY_SQL),
    (movies.top_praised_ugc_monthly, movies.TOP_PRAISED_UGC_MONTHLY_SQL),
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (warehouse.user_dimension, warehouse.USER_DIMENSION_SQL),
    (warehouse.quarterly_gmv, warehouse.QUARTERLY_GMV_SQL),
    (warehouse.order_lines_as_of_dimensions, warehouse.ORDER_LINES_AS_OF_DIMENSIONS_SQL),
    (metrics.daily_active_trend, metrics.DAILY_ACTIVE_TREND_SQL),
    (metrics.weekly_active_trend, metrics.WEEKLY_ACTIVE_TREND_SQL),
    (metrics.monthly_active_trend, metrics.MONTHLY_ACTIVE_TREND_SQL),
    (metrics.hourly_first_visits, metrics.HOURLY_FIRST_VISITS_SQL),
    (feed.follow_suggestions, feed.FOLLOW_SUGGESTIONS_SQL),
    (logs.game_cohort_revenue, logs.GAME_COHORT_REVENUE_SQL),
    (warehouse.sales_cube, warehouse.SALES_CUBE_SQL),
    (movies.recommend_by_tags, movies.RECOMMEND_BY_TAGS_SQL),
    (feed.follow_graph, feed.FOLLOW_GRAPH_SQL),
    (feed.build_inboxes, feed.BUILD_INBOXES_SQL),
    (feed.read_feed, feed.READ_FEED_SQL),
    (feed.posts_by_author, feed.POSTS_BY_AUTHOR_SQL),
    (skew.partition_load, skew.PARTITION_LOAD_SQL),
    (skew.salted_user_activity, skew.SALTED_USER_ACTIVITY_SQL),
    (skew.drop_hot_keys, skew.DROP_HOT_KEYS_SQL),
    (skew.hot_key_search_join, skew.HOT_KEY_SEARCH_JOIN_SQL),
    (skew.salted_search_join, skew.HOT_KEY_SEARCH_JOIN_SQL),
    (skew.search_with_names, skew.SEARCH_WITH_NAMES_SQL),
    (skew.bucket_by_key_suffix, skew.BUCKET_BY_KEY_SUFFIX_SQL),
    (logs.lowercase_search_terms, logs.LOWERCASE_SEARCH_TERMS_SQL),
    (logs.split_movie_genres, logs.SPLIT_MOVIE_GENRES_SQL),
    (logs.game_records_in_range, logs.GAME_RECORDS_IN_RANGE_SQL),
    (metrics.active_device_counts, metrics.ACTIVE_DEVICE_COUNTS_SQL),
    (metrics.retention_rates, metrics.RETENTION_RATES_SQL),
    (warehouse.sku_dimension, warehouse.SKU_DIMENSION_SQL),
    (warehouse.order_info_enriched, warehouse.ORDER_INFO_ENRICHED_SQL),
    (warehouse.order_payment_allocation, warehouse.ORDER_PAYMENT_ALLOCATION_SQL),
    (warehouse.brand_revenue, warehouse.BRAND_REVENUE_SQL),
    (warehouse.category_revenue, warehouse.CATEGORY_REVENUE_SQL),
    (warehouse.daily_gmv, warehouse.DAILY_GMV_SQL),
    (warehouse.province_gmv, warehouse.PROVINCE_GMV_SQL),
    (profiles.adult_registrations, profiles.ADULT_REGISTRATIONS_SQL),
    (profiles.birth_decade_cohorts, profiles.BIRTH_DECADE_COHORTS_SQL),
    (profiles.registered_age_stats, profiles.REGISTERED_AGE_STATS_SQL),
    (profiles.age_buckets, profiles.AGE_BUCKETS_SQL),
    (profiles.daily_registration_counts, profiles.DAILY_REGISTRATION_COUNTS_SQL),
    (profiles.truncated_average_age, profiles.TRUNCATED_AVERAGE_AGE_SQL),
    (profiles.average_age, profiles.AVERAGE_AGE_SQL),
    (profiles.sum_ages_with_rejects, profiles.SUM_AGES_WITH_REJECTS_SQL),
    (profiles.users_by_id, profiles.USERS_BY_ID_SQL),
    (profiles.search_users_age_range, profiles.SEARCH_USERS_AGE_RANGE_SQL),
    (profiles.keyword_word_count, profiles.KEYWORD_WORD_COUNT_SQL),
    (profiles.user_term_frequencies, profiles.USER_TERM_FREQUENCIES_SQL),
    (profiles.user_keywords, profiles.USER_KEYWORDS_SQL),
    (profiles.inverted_index, profiles.INVERTED_INDEX_SQL),
    (profiles.brand_switch_deltas, profiles.BRAND_SWITCH_DELTAS_SQL),
    (movies.movie_rating_counts, movies.MOVIE_RATING_COUNTS_SQL),
    (movies.monthly_movie_rating_counts, movies.MONTHLY_MOVIE_RATING_COUNTS_SQL),
    (movies.movie_average_ratings, movies.MOVIE_AVERAGE_RATINGS_SQL),
    (movies.movie_genre_matches, movies.MOVIE_GENRE_MATCHES_SQL),
    (movies.top_movies_per_genre, movies.TOP_MOVIES_PER_GENRE_SQL),
    (movies.movie_tfidf_features, movies.MOVIE_TFIDF_FEATURES_SQL),
    (movies.movie_content_similarity, movies.MOVIE_CONTENT_SIMILARITY_SQL),
    (movies.top_praised_ugc, movies.TOP_PRAISED_UGC_SQL),
    (movies.search_movies_wildcard, movies.SEARCH_MOVIES_WILDCARD_SQL),
    (movies.search_movies_in, movies.SEARCH_MOVIES_IN_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


def test_routing_matches_reference_sql_apart_from_json_layout(spark, tables):
    root, con = tables
    cols = "seq, out_topic, op, change_time"
    assert_same(warehouse.route_db_changes(spark, root).selectExpr(*cols.split(", ")), con,
                f"SELECT {cols} FROM ({warehouse.ROUTE_DB_CHANGES_SQL})")


def test_projections_match_reference_sql(spark, tables):
    root, con = tables
    tagged = logs.ingest_app_logs(spark, root).selectExpr("line_id", "line", "topic", "topic IS NULL AS rejected")
    assert_same(tagged, con, logs.INGEST_APP_LOGS_SQL)
    assert_same(warehouse.current_dimensions(spark, root).drop("data"), con, warehouse.CURRENT_DIMENSIONS_SQL)
    assert_same(warehouse.route_canal_changes(spark, root).drop("data"), con, warehouse.ROUTE_CANAL_CHANGES_SQL)
    assert_same(logs.game_purchases(spark, root).drop("label"), con, logs.GAME_PURCHASES_SQL)


def test_derived_queries_match_reference_sql(spark, tables):
    from pyspark.sql import functions as F
    root, con = tables
    events = logs.app_event_rows(spark, root)
    assert_same(events.select("line_id", "event_index", "server_time", "event_name"), con, logs.APP_EVENT_KEYS_SQL)
    con.register("app_events", events.select("server_time", "mid").toPandas())
    con.register("orders_enriched", warehouse.order_info_enriched(spark, root).select("create_date", "user_id").toPandas())
    assert_same(metrics.conversion_funnel(spark, root), con, metrics.CONVERSION_FUNNEL_SQL)
    prefs = profiles.brand_preferences(spark, root).select(
        "uid", F.sort_array(F.transform(F.map_entries("counts"), lambda e: F.array(e["key"], e["value"].cast("string")))),
        "favourite", "views")
    assert_same(prefs, con, profiles.BRAND_PREFERENCES_SQL)
    hl = movies.highlight_movie_matches(spark, root)
    assert_same(hl.select("mid"), con, movies.HIGHLIGHT_MATCH_IDS_SQL)
    sets = warehouse.frequent_sku_sets(spark, root).where("size <= 2")
    assert_same(sets, con, warehouse.SKU_PAIRS_SQL)


def test_app_sessions_match_reference_sql(spark, tables):
    root, con = tables
    events = logs.app_event_rows(spark, root).selectExpr("mid", "event_time", "event_name", "kv['action'] AS action")
    con.register("app_events", events.toPandas())
    con.register("app_starts", logs.app_start_table(spark, root).select("mid", "client_time").toPandas())
    assert_same(logs.app_sessions(spark, root), con, logs.APP_SESSIONS_SQL)


def test_daily_active_keys_match_reference_sql(spark, tables):
    root, con = tables
    assert_same(logs.game_daily_actives(spark, root).select("game_name", "dt", "mid"), con,
                logs.GAME_DAILY_ACTIVES_KEYS_SQL)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, tables, query, sql):
    root, con = tables
    assert_same(query(spark, root), con, sql)
