"""Display cells on worked rows."""

from pyspark.sql import functions as F

from vitalspark.plans.display import cell


def test_cells(spark):
    df = spark.createDataFrame([(2.254, 0.99, 5.09), (1.0, None, 2.0), (None, 1.0, 2.0)], "a double, b double, c double")
    found = [r[0] for r in df.select(cell("%s [%s-%s]", 2, F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == ["2.25 [0.99-5.09]", "1.00 [NA-2.00]", None]
