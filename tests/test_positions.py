"""Global positions against a plain sort."""

from pyspark.sql import functions as F

from specflow.operators.positions import with_positions


def test_positions_follow_the_order_without_gaps(spark):
    rows = [(i, i % 7 if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score long").repartition(13)
    found = with_positions(df, F.col("score").desc_nulls_last(), F.col("id"))
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.score) for r in sorted(found.collect(), key=lambda r: r.position)] == expected
    assert sorted(r.position for r in found.collect()) == list(range(1, 501))


def test_one_value_held_by_all_rows_is_split(spark):
    df = spark.range(2000).withColumn("same", F.lit("x"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so few rows would be put together again
    try:
        found = with_positions(df, "same", "id")
        assert found.where("position != id + 1").count() == 0
        assert found.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(setting)


def test_empty_table_and_a_clashing_name(spark):
    assert with_positions(spark.range(0), "id").count() == 0
    found = with_positions(spark.range(3).withColumn("position", F.lit("old")), "id")
    assert [tuple(r) for r in found.orderBy("id").collect()] == [(0, 1), (1, 2), (2, 3)]
