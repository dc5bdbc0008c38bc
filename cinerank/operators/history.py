"""What was known about users and movies at the time of each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.current import valid_ratings

DAY = 86_400


def rating_changes(raw: DataFrame) -> DataFrame:
    """Each time a pair's current rating was set: what it ``added`` to the count and ``gained`` in the sum.

    A first rating adds one, a later one replaces the value before. ``is_current`` marks
    the one that still holds. Rows are dealt out by user once, which also serves what is
    computed per user from the result.
    """
    at_once = valid_ratings(raw).repartition("user_id").groupBy("user_id", "movie_id", "ts").agg(
        F.max(F.struct("logged_at", "rating")).alias("last")).select("user_id", "movie_id", "ts", "last.rating")
    pair = Window.partitionBy("user_id", "movie_id").orderBy("ts")
    before = F.lag("rating").over(pair)
    return at_once.select("*", before.isNull().cast("long").alias("added"),
                          (F.col("rating") - F.coalesce(before, F.lit(0.0))).alias("gained"),
                          F.lead("ts").over(pair).isNull().alias("is_current"))


def _before(changes: DataFrame, name: str, n, total) -> DataFrame:
    n, total = F.coalesce(n, F.lit(0)), F.coalesce(total, F.lit(0.0))
    return changes.withColumns({f"{name}_n": n, f"{name}_avg": F.when(n > 0, total / n)})


def with_user_totals_before(changes: DataFrame) -> DataFrame:
    """Add ``user_n`` and ``user_avg``: the user's ratings just before each change.

    A user's ratings are few enough for one task.
    """
    earlier = Window.partitionBy("user_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    return _before(changes, "user", F.sum("added").over(earlier), F.sum("gained").over(earlier))


def with_movie_totals_before(changes: DataFrame) -> DataFrame:
    """Add ``movie_n`` and ``movie_avg``: the movie's ratings just before each change.

    Days are summed first, and changes are only ordered within a day, so a movie with a
    large share of all ratings is spread over as many tasks as it has days.
    """
    changes = changes.withColumn("_day", F.floor(F.col("ts") / DAY))
    earlier_days = Window.partitionBy("movie_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (changes.groupBy("movie_id", "_day").agg(F.sum("added").alias("_a"), F.sum("gained").alias("_g"))
            .select("movie_id", "_day", F.sum("_a").over(earlier_days).alias("_days_n"),
                    F.sum("_g").over(earlier_days).alias("_days_sum")))
    same_day = Window.partitionBy("movie_id", "_day").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    within = changes.withColumns({"_n": F.sum("added").over(same_day), "_sum": F.sum("gained").over(same_day)})
    n = F.coalesce("_days_n", F.lit(0)) + F.coalesce("_n", F.lit(0))
    total = F.coalesce("_days_sum", F.lit(0.0)) + F.coalesce("_sum", F.lit(0.0))
    return _before(within.join(days, ["movie_id", "_day"]), "movie", n, total).drop(
        "_day", "_days_n", "_days_sum", "_n", "_sum")
