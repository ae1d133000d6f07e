from pyspark.sql import functions as F

from shoplake.functions import features as fx
from shoplake.functions import sql_functions
from shoplake.functions.udfs import features_struct, predict_udf
from shoplake.operators import models


def test_sql_functions_match_dataframe_expressions(spark, sf01):
    sql_functions.register(spark)
    users = spark.read.parquet(f"{sf01}/shop_users.parquet")
    users.createOrReplaceTempView("users_for_test")
    via_sql = spark.sql("""SELECT id, normalize_region(administrative_unit) AS r, is_woman(birth_number) AS w,
                                  birth_year(birth_number, 2024) AS y FROM users_for_test""")
    via_df = users.select("id", fx.normalize_region(F.col("administrative_unit")).alias("r"),
                          fx.is_woman(F.col("birth_number")).alias("w"),
                          fx.birth_year(F.col("birth_number")).alias("y"))
    assert via_sql.exceptAll(via_df).count() == 0 and via_df.exceptAll(via_sql).count() == 0
    plan = via_sql._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_sql_time_of_day_and_domain(spark):
    sql_functions.register(spark)
    rows = spark.sql("""SELECT time_of_day(TIMESTAMP'2024-01-01 05:00:00') AS a,
                               time_of_day(TIMESTAMP'2024-01-01 06:00:00') AS b,
                               time_of_day(TIMESTAMP'2024-01-01 21:59:00') AS c,
                               email_domain('x@y@z.cz') AS d, email_domain('nobody') AS e""").collect()[0]
    assert (rows.a, rows.b, rows.c, rows.d, rows.e) == ("night", "morning", "evening", "z.cz", "")


def test_predict_udf_equals_expression(spark):
    df = spark.range(50).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).alias("b"))
    udf = predict_udf(spark, 1.5, [2.0, -0.5])
    out = df.select(udf(features_struct(["a", "b"])).alias("p"),
                    models.linear_prediction(["a", "b"], 1.5, [2.0, -0.5]).alias("q"))
    assert out.where(F.abs(F.col("p") - F.col("q")) > 1e-9).count() == 0
