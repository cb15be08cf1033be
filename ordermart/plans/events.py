"""What users do before they buy, and before they run into an error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import EPOCH, micros_between
from ..operators.earlier import with_earlier

SECOND = 1_000_000
HOUR = 3600 * SECOND


def user_events(events: DataFrame) -> DataFrame:
    """Events with a time, a user and a type, each once, and ``at``, their time in microseconds."""
    known = events.select("event_id", "ts", "user_id", "event_type").dropna(subset=["ts", "user_id", "event_type"])
    return known.distinct().withColumn("at", micros_between("ts", EPOCH))


def click_to_purchase(events: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Clicks, purchases and conversions of every user who clicked or bought.

    A purchase is a conversion if it follows a click by at most ``within_seconds`` and no other
    purchase lies between them, so a click leads to one purchase at most.
    """
    def number(kind):
        return F.count_if(F.col("event_type") == kind)

    moments = user_events(events).where(F.col("event_type").isin("click", "purchase")).groupBy("user_id", "at").agg(
        number("click").alias("clicks"), number("purchase").alias("purchases"))
    seen = with_earlier(moments, "user_id", "at", HOUR, latest={
        "click_at": F.when(F.col("clicks") > 0, F.col("at")), "bought_at": F.when(F.col("purchases") > 0, F.col("at"))})
    # A purchase at the time of the click itself was made before the click could lead to one.
    converted = ((F.col("purchases") > 0) & (F.col("at") - F.col("click_at") <= within_seconds * SECOND)
                 & (F.col("bought_at").isNull() | (F.col("click_at") >= F.col("bought_at"))))
    return seen.groupBy("user_id").agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases"),
                                       F.count_if(converted).alias("conversions"))


def errors_with_last_action(events: DataFrame) -> DataFrame:
    """Every error with the user's latest earlier event of another type, NULL if there is none.

    Of several at the same time, the one with the highest event_id counts, then the last type.
    """
    is_error = F.col("event_type") == "error"
    seen = with_earlier(user_events(events), "user_id", "at", HOUR,
                        latest={"last": F.when(~is_error, F.struct("ts", "event_id", "event_type"))})
    return seen.where(is_error).select("event_id", "user_id", "ts", F.col("last.event_id").alias("last_event_id"),
                                       F.col("last.event_type").alias("last_event_type"), F.col("last.ts").alias("last_ts"))
