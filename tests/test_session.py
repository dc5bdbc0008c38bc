"""Session helpers: checkpoint folder, fresh output folders, lineage cuts."""

from cinerank import session


def test_checkpoint_dir_is_reused(spark):
    first = session.checkpoint_dir(spark)
    assert first and session.checkpoint_dir(spark) == first


def test_output_dirs_are_fresh(spark):
    a = session.output_dir(spark, "t")
    b = session.output_dir(spark, "t")
    assert a != b and "/t-" in a


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    cut = session.cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())


def test_local_path_strips_scheme():
    assert session.local_path("file:///tmp/x") == "/tmp/x"
    assert session.local_path("/tmp/y") == "/tmp/y"
