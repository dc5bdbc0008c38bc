"""Current ratings from the raw log."""

from cinerank.operators import current


def test_number_of_tasks_follows_the_rows(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id % 1000 AS user_id", "id % 5 AS movie_id", "id / 1000 AS rating", "id AS ts",
                                        "timestamp_seconds(id) AS logged_at")
    monkeypatch.setattr(current, "TASK_ROWS", 50)
    latest = current.latest_per_pair(rows)
    assert latest.rdd.getNumPartitions() == 60
    assert latest.where("ts >= 2000").count() == latest.count() == 1000


def test_a_task_gets_few_rows(spark):
    rows = spark.range(20_000_000).selectExpr("id AS user_id", "id % 5 AS movie_id", "4.5D AS rating", "id AS ts",
                                              "timestamp_seconds(id) AS logged_at")
    assert current.latest_per_pair(rows).rdd.getNumPartitions() >= 40
