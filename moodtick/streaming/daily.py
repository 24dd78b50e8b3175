"""Event-time daily sentiment over the landing stream, with a lateness allowance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from moodtick.functions.measures import standin_sentiment
from moodtick.operators.daily import daily_measures
from moodtick.schema import MEASURES
from moodtick.sources.posts import flatten_posts, parse_post_lines
from moodtick.streaming.source import batch_path, landing_stream, run_to_end

LATENESS_DAYS = 7
# One day in microseconds.
DAY = 86_400_000_000


def stream_posts(lines: DataFrame) -> DataFrame:
    """Valid, English, dated posts of a batch of landed lines (company = feed)."""
    parsed = parse_post_lines(lines).where(~F.col("corrupt"))
    return flatten_posts(parsed, keep=("file_name", "line_no", "landed_at"))


@dataclass(frozen=True)
class Seen:
    """Greatest event times (epoch microseconds) of the posts read so far.

    ``last`` is the newest landing instant and ``there`` the greatest event time of posts that landed
    at it; ``before`` is that of all posts that landed earlier. The next batch may hold more posts of
    the same instant, which is why the two are kept apart.
    """

    before: int | None = None
    last: int | None = None
    there: int | None = None

    @property
    def newest(self) -> int | None:
        return max((t for t in (self.before, self.there) if t is not None), default=None)


def _seen_before(spark: SparkSession, state: str, batch_id: int) -> Seen:
    """What all batches before this one have seen: the state that the batch before it left."""
    try:
        row = (spark.read.parquet(state).where(F.col("batch_id") < batch_id)
               .orderBy(F.desc("batch_id")).select("before", "last", "there").first())
    except AnalysisException:
        return Seen()
    return Seen(*row) if row else Seen()


def _instants(posts: DataFrame, seen: Seen) -> DataFrame:
    """Greatest event time of each landing instant, together with the last one of earlier batches."""
    own = posts.select(F.unix_micros("landed_at").alias("instant"), F.unix_micros("ts").alias("ts"))
    earlier = posts.sparkSession.createDataFrame([(seen.last, seen.there)] if seen.last is not None else [],
                                                 "instant long, ts long")
    return (own.union(earlier).groupBy("instant").agg(F.max("ts").alias("newest"))
            .withColumn("minute", F.floor(F.col("instant") / 60_000_000)))


def keep_on_time(posts: DataFrame, seen: Seen, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Drop a post when its ``ts`` is more than the allowance before the greatest
    ``ts`` of all posts that landed strictly earlier.

    The running maximum over landing instants is taken in two levels: over the minutes that a batch
    spans, of which there are few, and then within each minute by tasks of their own.
    """
    instants = _instants(posts, seen)
    minutes = instants.groupBy("minute").agg(F.max("newest").alias("newest")).orderBy("minute").collect()
    starts, newest = [], seen.before
    for r in minutes:
        starts.append((r.minute, newest))
        newest = r.newest if newest is None else max(newest, r.newest)
    starts = F.broadcast(posts.sparkSession.createDataFrame(starts, "minute long, start long"))
    earlier = Window.partitionBy("minute").orderBy("instant").rowsBetween(Window.unboundedPreceding, -1)
    bounds = instants.join(starts, "minute").select("instant", F.greatest(
        "start", F.max("newest").over(earlier)).alias("bound"))
    keyed = posts.withColumn("instant", F.unix_micros("landed_at"))
    late = F.unix_micros("ts") < F.col("bound") - lateness_days * DAY
    return (keyed.join(bounds, "instant").where(F.col("bound").isNull() | ~late)
            .select(*[keyed[c] for c in posts.columns]))


def _seen_after(posts: DataFrame, seen: Seen) -> Seen:
    instants = _instants(posts, seen)
    last = instants.agg(F.max("instant")).first()[0]
    if last is None:
        return seen
    at = F.col("instant") == last
    row = instants.agg(F.max(F.when(~at, F.col("newest"))), F.max(F.when(at, F.col("newest")))).first()
    return Seen(max((t for t in (seen.before, row[0]) if t is not None), default=None), last, row[1])


def _last_settled(newest: int | None, lateness_days: int) -> int | None:
    """The last day (since 1970) that posts on time can no longer belong to."""
    return None if newest is None else newest // DAY - 1 - lateness_days


def daily_batch(out: str, lateness_days: int):
    """The per-batch handler: partial measures, what was seen, and the rows that are settled now."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        posts = stream_posts(batch).persist()
        seen = _seen_before(spark, f"{out}/state", batch_id)
        kept = keep_on_time(posts, seen, lateness_days)
        partial = daily_measures(kept.withColumn("sentiment", standin_sentiment(F.col("id"))))
        partial.write.mode("overwrite").parquet(batch_path(f"{out}/partials", batch_id))
        now = _seen_after(posts, seen)
        posts.unpersist()
        first, last = (_last_settled(s.newest, lateness_days) for s in (seen, now))
        if last is not None and first != last:
            day = F.unix_date("day")
            fresh = (spark.read.parquet(f"{out}/partials").where(F.col("batch_id") <= batch_id)
                     .where((day <= last) & (day > first if first is not None else F.lit(True))))
            combine_partials(fresh).write.mode("overwrite").parquet(batch_path(f"{out}/settled", batch_id))
        # the state comes last: a batch that is run again starts from what the one before it left
        spark.createDataFrame([(now.before, now.last, now.there)], "before long, last long, there long") \
            .write.mode("overwrite").parquet(batch_path(f"{out}/state", batch_id))
    return handle


def run_daily_sentiment(spark: SparkSession, landing: str | DataFrame, out: str, max_files: int = 4,
                        lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Consume what has landed and return the final per company-day measures of the
    posts kept under the lateness allowance (planted sentiment).

    Each micro-batch stores only its partial measures per company and day; the
    result adds the partials up, which equals aggregating all kept posts at once
    because every measure is a count or a sum.
    """
    run_to_end(landing_stream(spark, landing, max_files), daily_batch(out, lateness_days),
               f"{out}/checkpoint")
    return combine_partials(spark.read.parquet(f"{out}/partials"))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Add per-batch partial daily measures into the final measures."""
    sums = [F.sum(m).cast(partials.schema[m].dataType).alias(m) for m in MEASURES]
    return partials.groupBy("company_id", "day").agg(*sums).select(
        "company_id", "day", *MEASURES)


def settled_daily_sentiment(spark: SparkSession, out: str) -> DataFrame:
    """The company-days that ``run_daily_sentiment`` has published as final, while it runs or after.

    A day is published with the batch whose event times pass its end by the lateness allowance: once,
    across restarts too, and never revised. A post that lands in the same instant as the one that
    settled its day, but in a later batch, comes too late for it.
    """
    schema = spark.read.parquet(f"{out}/partials").drop("batch_id").schema
    try:
        return spark.read.schema(schema).parquet(f"{out}/settled").select(*schema.names)
    except AnalysisException:  # no day is settled yet
        return spark.createDataFrame([], schema)
