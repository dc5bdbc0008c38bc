"""Features at the time of a rating, and how models age."""

import pytest
from pyspark.sql import functions as F

from cinerank.operators.current import current_ratings
from cinerank.operators.history import rating_changes, with_user_totals_before
from cinerank.plans import history
from cinerank.sources.tables import read_table
from tests.conftest import sf
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_features_match_sql(spark, scale):
    assert_same(history.point_in_time_features(spark, sf(scale)), sf(scale), history.POINT_IN_TIME_FEATURES_SQL)


def test_users_totals_deal_rows_out_once(spark, sf001, capsys):
    changes = rating_changes(read_table(spark, sf001, "movie_ratings"))
    with_user_totals_before(changes).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_ageing_covers_every_test_rating(spark, sf001):
    raw = read_table(spark, sf001, "movie_ratings")
    cutoff = int(raw.approxQuantile("ts", [0.7], 0.01)[0])
    rows = history.model_ageing_report(spark, sf001, cutoff).collect()
    test = current_ratings(raw.where(F.col("ts") >= cutoff))
    train = current_ratings(raw.where(F.col("ts") < cutoff))
    known = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi")
    assert sum(r.n_test for r in rows) == test.count() and sum(r.n_scored for r in rows) == known.count() > 0
    mean = train.agg(F.avg("rating")).first()[0]
    month = F.date_format(F.timestamp_seconds("ts"), "yyyy-MM")
    expected = {r.month: r.error for r in known.groupBy(month.alias("month")).agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("error")).collect()}
    assert {r.month: pytest.approx(r.mean_rmse) for r in rows if r.n_scored} == expected
    assert all((r.rmse is None) == (r.n_scored == 0) for r in rows)
    early = history.model_ageing_report(spark, sf001, -1).collect()
    assert all(r.n_scored == 0 and r.rmse is None and r.mean_rmse is None for r in early)
