"""Jobs that look at ratings in the order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.operators.current import current_ratings
from cinerank.operators.history import rating_changes, with_movie_totals_before, with_user_totals_before
from cinerank.plans.sql import CURRENT_RATINGS_CTE, HALF_STAR_LIST
from cinerank.session import cut_lineage
from cinerank.sources.sinks import materialize
from cinerank.sources.tables import read_table


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current rating with its user's and movie's rating count and mean just before it.

    Training rows built this way hold nothing that was unknown at the time of the rating.
    """
    changes = rating_changes(read_table(spark, tables_dir, "movie_ratings"))
    rows = with_movie_totals_before(cut_lineage(with_user_totals_before(changes)))
    return materialize(spark, rows.where("is_current").select(
        "user_id", "movie_id", "rating", "ts", "user_n", "user_avg", "movie_n", "movie_avg"), "point_in_time_features")


def _totals_before_sql(key: str, other: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT user_id, movie_id, count(*) AS n, avg(r) AS mean FROM (
    SELECT c.user_id, c.movie_id, e.{other} AS other,
           max({{'ts': e.ts, 'logged_at': e.logged_at, 'rating': e.rating}}).rating AS r
    FROM current c JOIN valid e ON e.{key} = c.{key} AND e.ts < c.ts GROUP BY ALL
  ) GROUP BY ALL
)"""


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
valid AS (
  SELECT * FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN ({HALF_STAR_LIST})
), {_totals_before_sql("user_id", "movie_id", "by_user")}, {_totals_before_sql("movie_id", "user_id", "by_movie")}
SELECT c.user_id, c.movie_id, c.rating, c.ts, coalesce(u.n, 0) AS user_n, u.mean AS user_avg,
       coalesce(m.n, 0) AS movie_n, m.mean AS movie_avg
FROM current c LEFT JOIN by_user u USING (user_id, movie_id) LEFT JOIN by_movie m USING (user_id, movie_id)
"""


def model_ageing_report(spark: SparkSession, tables_dir: str, cutoff: int = 1_767_225_600, rank: int = 4) -> DataFrame:
    """month, n_test, n_scored, rmse, mean_rmse of a model trained on ratings before ``cutoff``.

    ``cutoff`` is in epoch seconds, by default the start of 2026. ``mean_rmse`` is the error
    of predicting the mean of all training ratings for the same rows.
    """
    raw = read_table(spark, tables_dir, "movie_ratings")
    train = cut_lineage(current_ratings(raw.where(F.col("ts") < cutoff)).select("user_id", "movie_id", "rating"))
    test = current_ratings(raw.where(F.col("ts") >= cutoff)).select("user_id", "movie_id", "rating", "ts")
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = als.fit(train, als.AlsParams(rank=rank), validate=False)[0].score(test, how="left")

    def rmse(guess) -> F.Column:
        return F.sqrt(F.avg(F.when(F.col("prediction").isNotNull(), F.pow(F.col("rating") - guess, 2))))

    month = F.date_format(F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int")), "yyyy-MM")
    return scored.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_test"), F.count("prediction").alias("n_scored"),
        rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(mean).cast("double")).alias("mean_rmse"))
