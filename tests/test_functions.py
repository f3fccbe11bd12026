import math

import numpy as np
from pyspark.sql import functions as F
from tessera.functions.rng import laplace, pick_index, std_normal, uniform


def test_uniform_normal_laplace_moments(spark):
    df = spark.range(100_000).select(
        uniform(F.lit(1), F.col("id")).alias("u"),
        std_normal(F.lit(1), F.col("id")).alias("z"),
        laplace(F.lit(2.0), F.lit(1), F.col("id")).alias("l"),
        pick_index(F.lit(128), F.lit(1), F.col("id")).alias("j"))
    s = df.agg(F.avg("u"), F.var_pop("u"), F.avg("z"), F.stddev_pop("z"), F.avg(F.abs("l")), F.avg("l"),
               F.min("j"), F.max("j"), F.min("u"), F.max("u")).first()
    assert abs(s[0] - 0.5) < 0.01 and abs(s[1] - 1 / 12) < 0.005
    assert abs(s[2]) < 0.02 and abs(s[3] - 1) < 0.02
    assert abs(s[4] - 2.0) < 0.05 and abs(s[5]) < 0.05
    assert s[6] == 0 and s[7] == 127
    assert 0 < s[8] and s[9] < 1


def test_draws_are_deterministic(spark):
    a = spark.range(1000).select(std_normal(F.lit(3), F.col("id")).alias("z")).collect()
    b = spark.range(1000).repartition(7).orderBy("id").select(std_normal(F.lit(3), F.col("id")).alias("z")).collect()
    assert a == b
