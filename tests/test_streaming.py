from tessera.plans.batch import append_timings
from tessera.streaming.timing_stream import merged_lines_stream


def test_stream_folds_appended_timing_rows(spark, tmp_path):
    log = str(tmp_path / "log")
    # made-up timing rows of one benchmark run
    append_timings(spark, log, [("q01-customer-bench", "step1", "run", 1.5, None, None, 0),
                                ("q01-customer-bench", "step2", "run", 0.5, None, 0.125, 0)])
    query = (merged_lines_stream(spark, log).writeStream.outputMode("complete").format("memory")
             .queryName("merged_timing").option("checkpointLocation", str(tmp_path / "ckpt")).start())
    try:
        query.processAllAvailable()
        append_timings(spark, log, [("q01-customer-bench", "step1", "run", 2.0, None, None, 1)])
        query.processAllAvailable()
        rows = {(r["step"]): (r["elapsed_time"], r["lines"]) for r in spark.sql("SELECT * FROM merged_timing").collect()}
    finally:
        query.stop()
    assert rows == {"step1": (3.5, 2), "step2": (0.5, 1)}
