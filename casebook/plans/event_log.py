"""Searches in large logs: who met whom, who stayed how long, and which statements fit a clue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(time: Column) -> Column:
    """Microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def suspect_contacts(checkins: DataFrame, person: DataFrame, suspects: Sequence[int], minutes: int = 10) -> DataFrame:
    """suspect_id, contact_id, name, days, first_met, last_met.

    People meet when they check in to the same event at most ``minutes``
    apart.  Time is cut into slots of that length; a suspect's check-in looks
    into its own slot and the two beside it, so the log is joined by equal
    keys and only what lies near a suspect is compared.
    """
    length = minutes * 60_000_000
    known = checkins.select("person_id", "event", F.col("time").cast("timestamp_ntz").alias("time")).filter(
        F.col("person_id").isNotNull() & F.col("event").isNotNull() & F.col("time").isNotNull())
    slotted = known.withColumn("slot", F.floor(_micros(F.col("time")) / length))
    seen = slotted.filter(F.col("person_id").isin(*suspects)).distinct().select(
        F.col("person_id").alias("suspect_id"), "event", F.col("time").alias("met"),
        F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot"))
    near = slotted.join(seen, ["event", "slot"]).filter(
        (F.col("person_id") != F.col("suspect_id")) & (F.abs(F.timestamp_diff("MICROSECOND", F.col("met"), F.col("time"))) <= length))
    contacts = near.groupBy("suspect_id", F.col("person_id").alias("contact_id")).agg(
        F.count_distinct(F.to_date("met")).alias("days"), F.min("met").alias("first_met"), F.max("met").alias("last_met"))
    names = person.select(F.col("id").alias("contact_id"), "name")
    return contacts.join(names, "contact_id", "left").select("suspect_id", "contact_id", "name", "days", "first_met", "last_met")


def visits(events: DataFrame, minutes: int = 30) -> DataFrame:
    """user_id, visit_start, visit_end, events, event_types: runs of events at most ``minutes`` apart.

    Events are first grouped within each day and the resulting pieces then
    joined across midnight, so even a user with a large share of the log is
    spread over many tasks.
    """
    longest = minutes * 60_000_000

    def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("start", "end")
        gap = F.timestamp_diff("MICROSECOND", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.col("start"))
        number = F.sum(F.when(gap > longest, 1).otherwise(0)).over(before.rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("gap_number", number)

    known = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", F.col("ts").cast("timestamp_ntz").alias("start"), "event_type").withColumn("end", F.col("start"))
    daily = grouped(known.withColumn("day", F.to_date("start")), ["user_id", "day"]).groupBy("user_id", "day", "gap_number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("events"), F.collect_set("event_type").alias("types"))
    return grouped(daily.drop("gap_number"), ["user_id"]).groupBy("user_id", "gap_number").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("long").alias("event_types")).drop("gap_number")


def clue_ranking(interviews: DataFrame, words: Sequence[str]) -> DataFrame:
    """person_id, transcript, words_found, score: interviews that hold a word of the clue, best first.

    A word weighs the more the fewer interviews hold it, and counts as often
    as it occurs.  Words are runs of letters, compared in lower case.
    """
    clue = sorted({word.lower() for word in words})
    known = interviews.filter(F.col("transcript").isNotNull())
    lower = F.lower("transcript")
    times = [F.regexp_count(lower, F.lit(rf"(?<!\p{{L}})\Q{word}\E(?!\p{{L}})")).alias(f"times_{i}") for i, word in enumerate(clue)]
    counted = known.select("person_id", "transcript", *times)
    n = F.count(F.lit(1)).cast("double")
    weights = counted.agg(F.array(*(F.log(n / F.nullif(F.count_if(F.col(f"times_{i}") > 0), F.lit(0))) for i in range(len(clue)))).alias("w"))
    found = sum((F.col(f"times_{i}") > 0).cast("int") for i in range(len(clue)))
    score = sum(F.col(f"times_{i}") * F.coalesce(F.get("w", F.lit(i)), F.lit(0.0)) for i in range(len(clue)))
    return counted.withColumn("w", weights.scalar()).filter(found > 0).select(
        "person_id", "transcript", found.alias("words_found"), score.alias("score")).orderBy(F.desc("score"))
