"""Roll-ups of the benchmark timing log (table ``run_timings``).

The log has one row per timed sub-step of an experiment (``qNN-customer-sfF``,
``qNN-orders-sfF`` or ``exact-qNN-sfF``). Lines logged twice are identical in
every column and count once. Each roll-up below has a reference SQL text
(a constant named for what it computes) that a second engine can run over
the raw table as a check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NUMERIC_COLUMNS = ("elapsed_time", "scale_factor", "max_mi", "trial")
BENCHMARK_MI = 0.125
HISTOGRAM_BINS = 10


def merge_lines(log: DataFrame) -> DataFrame:
    """One row per (experiment, step, label): summed time and number of lines merged."""
    return (log.distinct().groupBy("experiment", "step", "label")
            .agg(F.sum("elapsed_time").alias("elapsed_time"), F.count(F.lit(1)).alias("lines")))


MERGED_TIMING_LINES_SQL = """
SELECT experiment, step, label, SUM(elapsed_time) AS elapsed_time, COUNT(*) AS lines
FROM (SELECT DISTINCT * FROM run_timings) t
GROUP BY experiment, step, label
"""


def step_means(log: DataFrame) -> DataFrame:
    """Per (experiment, step): mean over trials of the trial's summed time (0 if all null)."""
    per_trial = (log.distinct().groupBy("experiment", "step", "trial")
                 .agg(F.coalesce(F.sum("elapsed_time"), F.lit(0.0)).alias("trial_time")))
    return per_trial.groupBy("experiment", "step").agg(
        F.avg("trial_time").alias("step_time"), F.count(F.lit(1)).cast("int").alias("n_trials"))


STEP_MEANS_SQL = """
SELECT experiment, step, AVG(trial_time) AS step_time, CAST(COUNT(*) AS INT) AS n_trials
FROM (
    SELECT experiment, step, trial, COALESCE(SUM(elapsed_time), 0.0) AS trial_time
    FROM (SELECT DISTINCT * FROM run_timings) t
    GROUP BY experiment, step, trial
) per_trial
GROUP BY experiment, step
"""

_PRIVATE_CUSTOMER = r"^q([0-9]+)-customer-sf([0-9.]+)$"
_EXACT = r"^exact-q([0-9]+)-sf([0-9.]+)$"


def _query_label(num: Column) -> Column:
    return F.concat(F.lit("Q"), num.cast("string"))


def benchmark_summary(log: DataFrame, mi: float = BENCHMARK_MI) -> DataFrame:
    """Per shopper-unit private query and scale factor: mean step times and their total."""
    rows = (log.where(F.col("experiment").rlike(_PRIVATE_CUSTOMER))
            .where((F.col("step") != "step2") | (F.col("max_mi") == F.lit(mi))))
    means = step_means(rows)
    tagged = means.select(
        F.regexp_extract("experiment", _PRIVATE_CUSTOMER, 1).cast("int").alias("qnum"),
        F.regexp_extract("experiment", _PRIVATE_CUSTOMER, 2).cast("double").alias("scale_factor"),
        "step", "step_time")
    wide = tagged.groupBy("qnum", "scale_factor").agg(
        *[F.sum(F.when(F.col("step") == s, F.col("step_time"))).alias(s) for s in ("step1", "step2", "step3")])
    total = sum((F.coalesce(F.col(s), F.lit(0.0)) for s in ("step1", "step2", "step3")), F.lit(0.0))
    rank = F.row_number().over(Window.orderBy("qnum", "scale_factor")).cast("int")
    return wide.select(rank.alias("rank"), _query_label(F.col("qnum")).alias("query"), "qnum", "scale_factor",
                       "step1", "step2", "step3", total.alias("total"))


BENCHMARK_SUMMARY_SQL = """
WITH rows AS (
    SELECT DISTINCT * FROM run_timings
    WHERE regexp_matches(experiment, '^q([0-9]+)-customer-sf([0-9.]+)$')
      AND (step <> 'step2' OR max_mi = 0.125)
), per_trial AS (
    SELECT experiment, step, trial, COALESCE(SUM(elapsed_time), 0.0) AS trial_time
    FROM rows GROUP BY experiment, step, trial
), means AS (
    SELECT experiment, step, AVG(trial_time) AS step_time FROM per_trial GROUP BY experiment, step
), wide AS (
    SELECT CAST(regexp_extract(experiment, '^q([0-9]+)-', 1) AS INT) AS qnum,
           CAST(regexp_extract(experiment, 'sf([0-9.]+)$', 1) AS DOUBLE) AS scale_factor,
           SUM(CASE WHEN step = 'step1' THEN step_time END) AS step1,
           SUM(CASE WHEN step = 'step2' THEN step_time END) AS step2,
           SUM(CASE WHEN step = 'step3' THEN step_time END) AS step3
    FROM means GROUP BY 1, 2
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY qnum, scale_factor) AS INT) AS rank,
       'Q' || CAST(qnum AS VARCHAR) AS query, qnum, scale_factor, step1, step2, step3,
       COALESCE(step1, 0.0) + COALESCE(step2, 0.0) + COALESCE(step3, 0.0) AS total
FROM wide
"""


def slowdown_penalty(log: DataFrame, mi: float = BENCHMARK_MI) -> DataFrame:
    """How many times slower each private query is than its exact run, per scale factor."""
    summary = benchmark_summary(log, mi)
    exact = (step_means(log.where(F.col("experiment").rlike(_EXACT) & (F.col("step") == "exact")))
             .select(F.regexp_extract("experiment", _EXACT, 1).cast("int").alias("e_qnum"),
                     F.regexp_extract("experiment", _EXACT, 2).cast("double").alias("e_sf"),
                     F.col("step_time").alias("exact_time")))
    joined = summary.join(exact, (F.col("qnum") == F.col("e_qnum")) & (F.col("scale_factor") == F.col("e_sf")), "left")
    return joined.select("query", "scale_factor", F.col("total").alias("private_time"), "exact_time",
                         (F.col("total") / F.nullif(F.col("exact_time"), F.lit(0.0))).alias("penalty"))


SLOWDOWN_PENALTY_SQL = f"""
WITH summary AS ({BENCHMARK_SUMMARY_SQL}),
exact_trials AS (
    SELECT experiment, trial, COALESCE(SUM(elapsed_time), 0.0) AS trial_time
    FROM (SELECT DISTINCT * FROM run_timings) t
    WHERE regexp_matches(experiment, '^exact-q([0-9]+)-sf([0-9.]+)$') AND step = 'exact'
    GROUP BY experiment, trial
), exact AS (
    SELECT CAST(regexp_extract(experiment, '^exact-q([0-9]+)-', 1) AS INT) AS e_qnum,
           CAST(regexp_extract(experiment, 'sf([0-9.]+)$', 1) AS DOUBLE) AS e_sf,
           AVG(trial_time) AS exact_time
    FROM exact_trials GROUP BY experiment
)
SELECT query, scale_factor, total AS private_time, exact_time, total / NULLIF(exact_time, 0) AS penalty
FROM summary LEFT JOIN exact ON qnum = e_qnum AND scale_factor = e_sf
"""


def experiment_order(log: DataFrame) -> DataFrame:
    """Distinct experiment names ranked by the number after their first 'q' (nulls last)."""
    qnum = F.regexp_extract("experiment", r"q([0-9]+)", 1)
    named = log.select("experiment").distinct().withColumn(
        "qnum", F.when(qnum != "", qnum.cast("int")))
    rank = F.row_number().over(Window.orderBy(F.col("qnum").asc_nulls_last(), "experiment")).cast("int")
    return named.select("experiment", "qnum", rank.alias("rank"))


EXPERIMENT_ORDER_SQL = """
WITH named AS (
    SELECT experiment,
           CAST(NULLIF(regexp_extract(experiment, 'q([0-9]+)', 1), '') AS INT) AS qnum
    FROM (SELECT DISTINCT experiment FROM run_timings) e
)
SELECT experiment, qnum,
       CAST(ROW_NUMBER() OVER (ORDER BY qnum NULLS LAST, experiment) AS INT) AS rank
FROM named
"""


def mi_values(log: DataFrame) -> DataFrame:
    """Distinct non-null information bounds, with row counts, in ascending order."""
    counted = (log.distinct().where(F.col("max_mi").isNotNull())
               .groupBy("max_mi").agg(F.count(F.lit(1)).alias("rows")))
    return counted.select("max_mi", "rows", F.row_number().over(Window.orderBy("max_mi")).cast("int").alias("rank"))


MI_VALUES_SQL = """
SELECT max_mi, COUNT(*) AS rows, CAST(ROW_NUMBER() OVER (ORDER BY max_mi) AS INT) AS rank
FROM (SELECT DISTINCT * FROM run_timings) t
WHERE max_mi IS NOT NULL
GROUP BY max_mi
"""


def numeric_histograms(log: DataFrame, columns=NUMERIC_COLUMNS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of each numeric column over its non-null values (rows as stored).

    Bin i holds a + i*w < v <= a + (i+1)*w, bin 0 also holds the minimum a;
    with a = b every value is in bin 0. Every column with values gets all
    ``bins`` rows, empty bins with count 0.
    """
    long = log.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])).alias("e")
    ).select("e.column", "e.v").where(F.col("v").isNotNull())
    bounds = long.groupBy("column").agg(F.min("v").alias("a"), F.max("v").alias("b"))
    width = (F.col("b") - F.col("a")) / F.lit(float(bins))
    # bounds holds one row per column: a handful of rows, safe to broadcast
    with_bounds = long.join(F.broadcast(bounds), "column").withColumn("w", width)
    guess = F.least(F.lit(bins - 1), F.greatest(F.lit(0), (F.ceil((F.col("v") - F.col("a")) / F.col("w")) - 1)))
    guess = F.when(F.col("w") == 0, F.lit(0)).otherwise(guess).cast("int")

    def lower_of(i: Column) -> Column:
        return F.col("a") + i * F.col("w")

    fixed = (F.when((F.col("g") > 0) & (F.col("v") <= lower_of(F.col("g"))), F.col("g") - 1)
             .when((F.col("g") < bins - 1) & (F.col("v") > lower_of(F.col("g") + 1)), F.col("g") + 1)
             .otherwise(F.col("g")))
    counts = (with_bounds.withColumn("g", guess).withColumn("bin", fixed.cast("int"))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = bounds.withColumn("w", width).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (spine.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int").alias("bin"),
                    (F.col("a") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("a") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


NUMERIC_HISTOGRAMS_SQL = """
WITH long AS (
    SELECT 'elapsed_time' AS "column", CAST(elapsed_time AS DOUBLE) AS v FROM run_timings
    UNION ALL SELECT 'scale_factor', CAST(scale_factor AS DOUBLE) FROM run_timings
    UNION ALL SELECT 'max_mi', CAST(max_mi AS DOUBLE) FROM run_timings
    UNION ALL SELECT 'trial', CAST(trial AS DOUBLE) FROM run_timings
), vals AS (
    SELECT * FROM long WHERE v IS NOT NULL
), bounds AS (
    SELECT "column", MIN(v) AS a, MAX(v) AS b, (MAX(v) - MIN(v)) / 10.0 AS w FROM vals GROUP BY "column"
), binned AS (
    SELECT vals."column",
           CASE WHEN w = 0 OR v <= a THEN 0
                ELSE (SELECT MIN(i) FROM range(10) r(i) WHERE v <= a + (i + 1) * w OR i = 9) END AS bin
    FROM vals JOIN bounds USING ("column")
), counts AS (
    SELECT "column", bin, COUNT(*) AS cnt FROM binned GROUP BY "column", bin
)
SELECT b."column", CAST(r.i AS INT) AS bin, a + r.i * w AS lower, a + (r.i + 1) * w AS upper,
       COALESCE(cnt, 0) AS count
FROM bounds b CROSS JOIN range(10) r(i)
LEFT JOIN counts c ON c."column" = b."column" AND c.bin = r.i
"""
