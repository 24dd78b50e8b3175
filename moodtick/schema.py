"""Declared schemas of the raw inputs and of the stored tables."""

from pyspark.sql import types as T

_NAMED_USER = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

# The declared fields of one archived post, as the raw JSON carries them.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("favorited", T.BooleanType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("user", _NAMED_USER),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("urls", T.ArrayType(T.StructType([
            T.StructField("expanded_url", T.StringType())]))),
        T.StructField("user_mentions", T.ArrayType(_NAMED_USER)),
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType())]))),
    ])),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("friends_count", T.IntegerType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("statuses_count", T.IntegerType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("utc_offset", T.IntegerType()),
        T.StructField("time_zone", T.StringType()),
    ])),
    T.StructField("in_reply_to_screen_name", T.StringType()),
])

POST_FIELDS = [f.name for f in POST_SCHEMA.fields]

# The seven daily measures, in feature order.
MEASURES = ["total", "positive", "neutral", "negative",
            "positive_urls", "neutral_urls", "negative_urls"]

# Prediction columns, one per direction model.
METHODS = ["regression", "svm", "decisiontree"]

# Confusion cells in column order; each is named for the actual direction.
OUTCOMES = ["up_hit", "down_hit", "up_miss", "down_miss"]
