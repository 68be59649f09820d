"""Sleep regularity, daily activity rhythm and what a night does to the next day.

All take minutes on the participants' local clock (see ``operators.sleep``).
Minutes are shuffled by keys that split a participant's record; windows and
arrays over a whole participant only hold its hours or the 24 hours of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import MS_PER_DAY, MS_PER_MINUTE, floor_ms

PID = "participant_id"


def sleep_regularity(states: DataFrame) -> DataFrame:
    """How often a participant is in the same state, asleep or awake, a day apart.

    Pairs are minutes exactly 24 elapsed hours apart, both worn.  The index is
    100 if their states always agree, -100 if they never do, and NULL without
    pairs.  A window holds one minute of the day, over the participant's days.
    """
    same_time = Window.partitionBy(PID, F.col("minute_ms") % MS_PER_DAY).orderBy("minute_ms")
    asleep = F.when(F.col("state").isin("sleep", "wake"), F.col("state") == "sleep")
    rows = states.select(PID, "minute_ms", asleep.alias("asleep"))
    before = F.when(F.lag("minute_ms").over(same_time) == F.col("minute_ms") - MS_PER_DAY, F.lag("asleep").over(same_time))
    return (rows.withColumn("same", F.col("asleep") == before)
                .groupBy(PID)
                .agg(F.count("same").alias("n_pairs"), F.count_if("same").cast("long").alias("n_same"))
                .withColumn("sleep_regularity_index", F.try_divide(200.0 * F.col("n_same"), F.col("n_pairs")) - 100))


def rest_activity_rhythm(minutes: DataFrame) -> DataFrame:
    """Stability, fragmentation and amplitude of each participant's daily movement.

    Works on the mean movement of each local clock hour with worn minutes.
    Interdaily stability is the share of its variance that the mean day explains;
    intradaily variability sets the change from hour to hour against that variance.
    L5 and M10 are the quietest 5 and the busiest 10 successive hours of the mean
    day, past midnight too, and need all of its 24 hours.  Quotients without a
    divisor are NULL, so participants who always move alike have neither ratio.
    """
    hours = (minutes.filter(F.col("wear") & F.col("zc").isNotNull())
                    .groupBy(PID, "date", "hour").agg(F.avg("zc").alias("x"))
                    .withColumn("at", F.unix_date("date") * 24 + F.col("hour")))
    in_order = Window.partitionBy(PID).orderBy("at")
    step = F.when(F.lag("at").over(in_order) == F.col("at") - 1, F.col("x") - F.lag("x").over(in_order))
    by_hour = (hours.withColumn("step", step).groupBy(PID, "hour")
                    .agg(F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("within"),
                         F.sum(F.col("step") * F.col("step")).alias("steps"), F.count("step").alias("n_steps"),
                         F.min("x").alias("lo"), F.max("x").alias("hi")))
    total = lambda value: F.aggregate("hours", F.lit(0.0), lambda a, h: a + value(h))
    square = lambda h: (h["mean"] - F.col("m")) * (h["mean"] - F.col("m"))
    days = (by_hour.groupBy(PID)
                   .agg(F.sum("n").alias("n_hours"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("m"),
                        (F.sum("steps") / F.sum("n_steps")).alias("step"), (F.min("lo") < F.max("hi")).alias("varies"),
                        F.array_sort(F.collect_list(F.struct("hour", "n", "mean", "within"))).alias("hours"))
                   .withColumn("v", F.when(F.col("varies"), total(lambda h: h["within"] + h["n"] * square(h)) / F.col("n_hours")))
                   .withColumn("round", F.when(F.size("hours") == 24, F.transform(F.concat("hours", F.slice("hours", 1, 9)), lambda h: h["mean"]))))

    def windows(width, sign):
        # Means that differ only by the order of addition are ties.
        mean = lambda k: F.aggregate(F.slice("round", k + 1, width), F.lit(0.0), lambda a, x: a + x) / width
        return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda k: F.struct(
            (sign * F.round(mean(k), 9)).alias("rank"), k.alias("hour"), mean(k).alias("mean"))))

    return (days.withColumn("rest", F.when(F.col("round").isNotNull(), windows(5, 1)))
                .withColumn("active", F.when(F.col("round").isNotNull(), windows(10, -1)))
                .select(PID, "n_hours",
                        F.try_divide(total(square) / F.size("hours"), F.col("v")).alias("interdaily_stability"),
                        F.try_divide("step", "v").alias("intradaily_variability"),
                        F.col("rest.mean").alias("l5"), F.col("rest.hour").alias("l5_hour"),
                        F.col("active.mean").alias("m10"), F.col("active.hour").alias("m10_hour"),
                        F.try_divide(F.col("active.mean") - F.col("rest.mean"), F.col("active.mean") + F.col("rest.mean")).alias("relative_amplitude")))


OUTCOMES = {"heart_rate": "hr", "movement": "zc", "stress": "stress"}


def nights_and_next_days(states: DataFrame, stress: DataFrame) -> DataFrame:
    """Sleep minutes of each night with sleep, and means over the wake minutes after it.

    ``stress`` holds plausible stress samples; each counts once, whatever its minute.
    """
    levels = (stress.groupBy(PID, floor_ms(F.col("unixTimestampInMs"), MS_PER_MINUTE).alias("minute_ms"))
                    .agg(F.sum("stressLevel").alias("level"), F.count("stressLevel").alias("n_levels")))
    night = Window.partitionBy(PID, "monitoring_date")
    last = F.max(F.when(F.col("state") == "sleep", F.col("minute_ms"))).over(night)
    day = (F.col("state") == "wake") & (F.col("minute_ms") > F.col("last"))
    return (states.select(PID, "minute_ms", "monitoring_date", "state", "hr", "zc")
                  .join(levels, [PID, "minute_ms"], "left")
                  .withColumn("last", last).filter("last IS NOT NULL")
                  .groupBy(PID, "monitoring_date")
                  .agg(F.count_if(F.col("state") == "sleep").cast("double").alias("sleep_min"),
                       F.avg(F.when(day, F.col("hr"))).alias("hr"), F.avg(F.when(day, F.col("zc"))).alias("zc"),
                       F.try_divide(F.sum(F.when(day, F.col("level"))), F.sum(F.when(day, F.col("n_levels")))).alias("stress")))


def sleep_next_day(nights: DataFrame) -> DataFrame:
    """Within-person regression of the next day's means on the minutes of sleep.

    One row for each outcome, also without nights.  Participants count with two
    nights or more that have the outcome; each one's own means are taken off.
    """
    y_of, x = {name: F.col(c) for name, c in OUTCOMES.items()}, F.col("sleep_min")
    own = []
    for name, y in y_of.items():
        n, known = F.count(y), F.when(y.isNotNull(), x)
        sums = F.struct(n.alias("n"), (n * F.var_pop(known)).alias("xx"), (n * F.covar_pop(known, y)).alias("xy"), (n * F.var_pop(y)).alias("yy"))
        own.append(F.when(n >= 2, sums).alias(name))
    total = lambda name, part: F.coalesce(F.sum(f"{name}.{part}"), F.lit(0)).alias(part)
    rows = nights.groupBy(PID).agg(*own).agg(*(
        F.struct(F.lit(name).alias("outcome"), total(name, "n"), F.count(name).alias("people"),
                 *(total(name, part).cast("double").alias(part) for part in ("xx", "xy", "yy"))).alias(name) for name in OUTCOMES))
    positive = lambda c: F.when(c > 0, c)
    xx, xy, yy, free = F.col("xx"), F.col("xy"), F.col("yy"), F.col("n") - F.col("people") - 1
    slope = xy / positive(xx)
    return (rows.select(F.inline(F.array(*OUTCOMES)))
                .select("outcome", F.col("n").alias("n_nights"), F.col("people").alias("n_participants"), slope.alias("slope"),
                        F.sqrt(F.greatest(yy - slope * xy, F.when(slope.isNotNull(), F.lit(0.0))) / positive(free) / positive(xx)).alias("std_error"),
                        (xy / F.sqrt(positive(xx * yy))).alias("correlation")))
