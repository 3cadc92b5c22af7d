"""Explicit schemas of the landed tables and of the flat post archive."""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
])

RAW_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("company", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", USER),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("in_reply_to", T.LongType()),
    T.StructField("quote", T.StringType()),
    T.StructField("quote_count", T.LongType()),
])

PAGE_LOG = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("account_slot", T.IntegerType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("returned", T.IntegerType()),
    T.StructField("last_kept_id", T.LongType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

POST_LOCATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("location_name", T.StringType()),
])

POST_TOPICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("topic", T.StringType()),
])

SCORE_ITEM = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("scores", T.ArrayType(T.ArrayType(SCORE_ITEM))),
    T.StructField("error", T.StringType()),
])

TRACKED_COMPANIES = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("tracked_since", T.DateType()),
])

TABLE_SCHEMAS = {
    "raw_posts": RAW_POSTS,
    "page_log": PAGE_LOG,
    "archive_files": ARCHIVE_FILES,
    "post_locations": POST_LOCATIONS,
    "post_topics": POST_TOPICS,
    "model_scores": MODEL_SCORES,
    "tracked_companies": TRACKED_COMPANIES,
}

# The fifteen archive columns in the order the legacy export writes them.
EXPORT_COLUMNS = [
    "user_id", "username", "id", "created_at_datetime", "text", "lang", "reply_count",
    "retweet_count", "favorite_count", "view_count", "location", "hashtags", "in_reply_to",
    "quote", "quote_count",
]

# The flat archive: the fifteen export columns plus the company searched and the fetch time.
ARCHIVE_COLUMNS = EXPORT_COLUMNS + ["company", "fetched_at"]

ARCHIVE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at_datetime", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("in_reply_to", T.LongType()),
    T.StructField("quote", T.StringType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Counters compared, after the fetch time, to pick the most recent state of a post.
SURVIVOR_COUNTERS = ["favorite_count", "retweet_count", "reply_count", "quote_count", "view_count"]
