"""Fixed schemas of the crawl state tables and of their inputs."""

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

URLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("failed_tries", T.ShortType()),
    T.StructField("last_crawled_at", NTZ),
    T.StructField("queued", T.BooleanType()),
    T.StructField("created_at", NTZ),
    T.StructField("canonical_url_id", T.LongType()),
])

LINKS = T.StructType([
    T.StructField("source_url_id", T.LongType()),
    T.StructField("destination_url_id", T.LongType()),
])

REDIRECTS = T.StructType([
    T.StructField("source_url_id", T.LongType()),
    T.StructField("destination_url_id", T.LongType()),
    T.StructField("redirect_type", T.IntegerType()),
    T.StructField("created_at", NTZ),
])

PAGES = T.StructType([
    T.StructField("url_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("created_at", NTZ),
    T.StructField("icon", T.StringType()),
])

RANKS = T.StructType([
    T.StructField("url_id", T.LongType()),
    T.StructField("rank", T.DoubleType()),
])

# One fetched page as a crawler submits it. ``batch_id`` names the submission,
# ``batch_pos`` the record's position in it and ``submitted_at`` is the clock
# value ("now") the whole submission is applied with.
RECORDS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_pos", T.LongType()),
    T.StructField("submitted_at", NTZ),
    T.StructField("crawler", T.StringType()),
    T.StructField("fetched_at", NTZ),
    T.StructField("url", T.StringType()),
    T.StructField("old_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("redirect_type", T.StringType()),
    T.StructField("canonical_url", T.StringType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", NTZ),
    T.StructField("crawler", T.StringType()),
    T.StructField("body", T.StringType()),
])

FAILURES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("failed_tries", T.ShortType()),
    T.StructField("reported_at", NTZ),
    T.StructField("crawler", T.StringType()),
])

QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("issued_at", NTZ),
    T.StructField("query", T.StringType()),
])

# Fields of one page record, shared by fetched records and parsed payloads.
RECORD_FIELDS = ["url", "old_url", "title", "description", "content", "icon",
                 "metadata", "links", "redirect_type", "canonical_url"]

# Longest URL or icon the tables accept, in characters.
MAX_URL_LENGTH = 2048

# Failed fetches in a row at which a URL is purged.
PURGE_THRESHOLD = 5
