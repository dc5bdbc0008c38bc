"""Summary and quality jobs against their reference SQL, on clean and odd tables."""

import pytest
from pyspark.sql import functions as F

from cinerank.plans import ingest, reports
from tests.conftest import sf
from tests.oracle import assert_same

REPORT_JOBS = ["dataset_counts", "item_stats", "user_stats", "min_support", "preview",
               "dedupe_ratings", "append_profile_ratings", "split_three_way", "split_two_way",
               "sample_ratings", "rating_histogram", "arrival_lag_report", "data_quality_report",
               "orphan_ratings_report", "movie_links_check", "read_side_tables",
               "monthly_rating_volume", "baseline_rmse", "genre_stats", "user_genre_preferences",
               "movies_by_year", "cold_start_popular", "persist_item_stats",
               "top_movies_by_genre"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_sql(spark, scale, name):
    d = sf(scale)
    assert_same(getattr(reports, name)(spark, d), d, getattr(reports, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, scale):
    d = sf(scale)
    assert_same(ingest.upsert_profile_ratings(spark, d), d, ingest.UPSERT_PROFILE_RATINGS_SQL)


def test_quality_reasons_cover_every_row(spark, odd):
    from cinerank.sources.tables import read_table
    total = read_table(spark, odd, "movie_ratings").count()
    report = reports.data_quality_report(spark, odd).toPandas()
    assert report["n_rows"].sum() == total
    assert (report["n_rows"] > 0).all()


def test_min_support_is_monotone(spark, sf001):
    def ids(n):
        return {r[0] for r in reports.min_support(spark, sf001, n).collect()}
    assert ids(40) <= ids(25) <= ids(1)


@pytest.mark.parametrize("name", ["monthly_rating_volume", "arrival_lag_report",
                                  "upsert_profile_ratings"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    job = getattr(reports, name, None) or getattr(ingest, name)
    utc = sorted(job(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_maintained_current_table_is_used(spark, sf001, tmp_path):
    from cinerank.sources.tables import CURRENT_TABLE_CONF
    derived = sorted(reports.item_stats(spark, sf001).collect())
    table = reports.dedupe_ratings(spark, sf001)
    path = str(tmp_path / "current")
    table.where(F.col("movie_id") != 4711).write.parquet(path)
    spark.conf.set(CURRENT_TABLE_CONF, path)
    try:
        from_table = {r.movie_id for r in reports.item_stats(spark, sf001).collect()}
    finally:
        spark.conf.unset(CURRENT_TABLE_CONF)
    assert from_table == {r.movie_id for r in derived} - {4711}
