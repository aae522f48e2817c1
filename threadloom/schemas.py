"""Declared schemas of the input tables and of the published outputs.

Every reader binds columns by name against these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("dump", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("community_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("retrieved_on", T.TimestampType()),
])

RAW_COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("dump", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("community_id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("gilded", T.IntegerType()),
    T.StructField("edited", T.BooleanType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("retrieved_on", T.TimestampType()),
])

DUMP_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

EDGE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("value", T.StringType()),
])

DUMP_MANIFEST = T.StructType([T.StructField("value", T.StringType())])

USER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

COMMUNITY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("request", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# The fields the ingest reads from one JSON dump line. Everything is read as a
# string: a JSON number in a string field comes through as its decimal text.
DUMP_RECORD = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
])

TABLES = {
    "raw_posts": RAW_POSTS,
    "raw_comments": RAW_COMMENTS,
    "dump_lines": DUMP_LINES,
    "edge_lines": EDGE_LINES,
    "dump_manifest": DUMP_MANIFEST,
    "user_requests": USER_REQUESTS,
    "community_requests": COMMUNITY_REQUESTS,
}

PERIOD = ["year", "month"]
