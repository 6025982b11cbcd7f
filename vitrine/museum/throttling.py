"""How the image service slowed enrichment down, and whether its pauses were kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

THROTTLED = (403, 410, 429, 500, 502, 503, 504)
#: Backoff without a Retry-After header: doubles from the first to the longest pause, in seconds.
FIRST_PAUSE, LONGEST_PAUSE = 0.8, 60.0
HTTP_DATE = r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) GMT$"


def epoch_micros(moment: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    since = moment - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def retry_after_micros(header: Column, requested: Column) -> Column:
    """The pause that a Retry-After header demands, as seconds or as a date; null if it says nothing usable."""
    text = F.trim(header)
    seconds = F.when(text.rlike(r"^\+?(\d+\.?\d*|\.\d+)$"), text.try_cast("double") * 1_000_000)
    date = F.when(text.rlike(HTTP_DATE), F.try_to_timestamp(F.regexp_extract(text, HTTP_DATE, 1), F.lit("dd MMM yyyy HH:mm:ss")))
    return F.coalesce(seconds, epoch_micros(date.cast("timestamp_ntz")) - requested)


def throttle_report(requests: DataFrame) -> DataFrame:
    """Per enrichment batch: requests, throttled answers by kind, the pauses demanded, and requests sent too early.

    Throttled answers and network failures demand a pause: what Retry-After says, otherwise a backoff
    that doubles with every such row since the last success. A pause lasts until the latest end demanded so far.
    Only narrow rows are sorted, once, by batch and time; a batch is read as a stream and never held.
    """
    status = F.col("http_status")
    throttled, failed = F.coalesce(status.isin(*THROTTLED), F.lit(False)), status.isNull()
    success = F.coalesce((status == 404) | (status < 400), F.lit(False))
    at = Window.partitionBy("batch_id").orderBy("requested", "request_id")
    so_far = at.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = requests.withColumn("requested", epoch_micros(F.col("requested_at"))).select(
        "batch_id", "request_id", "requested", "http_status", throttled.alias("throttled"), success.alias("success"),
        (throttled | failed).alias("pauses"), F.when(throttled, retry_after_micros(F.col("retry_after"), F.col("requested"))).alias("asked"))
    counted = rows.withColumn("failures", F.count_if("pauses").over(so_far)).withColumn(
        "row", F.col("failures") - F.coalesce(F.max(F.when(F.col("success"), F.col("failures"))).over(so_far), F.lit(0)))
    backoff = F.least(F.lit(FIRST_PAUSE) * F.pow(F.lit(2.0), F.col("row") - 1), F.lit(LONGEST_PAUSE)) * 1_000_000
    pause = F.when(F.col("pauses"), F.when(F.col("asked") > 0, F.col("asked")).otherwise(backoff))
    paused = counted.withColumn("until", F.max(F.col("requested") + F.round(pause).cast("long")).over(so_far)).withColumn(
        "until_before", F.lag("until").over(at))
    return paused.groupBy("batch_id").agg(
        F.count("*").alias("requests"), F.count_if(status == 403).alias("throttle_403"), F.count_if(status == 429).alias("throttle_429"),
        F.count_if(F.col("throttled") & ~status.isin(403, 429)).alias("throttle_other"),
        (F.coalesce(F.sum(F.when(F.col("throttled"), F.col("until") - F.col("requested"))), F.lit(0)) / 1_000_000).alias("backoff_seconds"),
        F.count_if(F.col("requested") < F.col("until_before")).alias("early_requests"))
