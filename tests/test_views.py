from seisflow.plans.views import publish_stored_view


def test_view_follows_a_rebuilt_mart(spark, tmp_path):
    path = str(tmp_path / "mart")
    spark.range(3).write.parquet(path)
    publish_stored_view(spark, path, ["id"], "rebuilt_view")
    spark.range(5).write.mode("overwrite").parquet(path)
    assert spark.table("rebuilt_view").count() == 5
