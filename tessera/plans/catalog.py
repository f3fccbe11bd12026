"""Every job of the library as a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds one Parquet file per table. Jobs that persist outputs
(membership, cells, releases, results) write them below the session's
checkpoint folder, keyed by the data folder (see :func:`tessera.session.run_dir`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rng import masked_samples
from tessera.operators import dp, timing
from tessera.operators.cells import value_arrays, with_scale
from tessera.operators.release import (DEFAULT_MI, DEFAULT_TRIALS, MI_SWEEP, every_trial, reassemble_arrays, release_cells,
                                       release_trials, with_mi)
from tessera.operators.sampling import (DEFAULT_SAMPLES, PURCHASE, SHOPPER, membership,
                                        membership_bits, selected_units)
from tessera.plans import evaluation as ev
from tessera.plans.attack import membership_attack
from tessera.plans.exact import exact_query
from tessera.plans.forecast import refusal_forecast
from tessera.plans.private import PRIVATE_QUERIES
from tessera.plans.runner import REPEATABLE, materialized_stats, persist_membership, private_result, run_private
from tessera.plans.seed_audit import audit_all
from tessera.session import run_dir
from tessera.sources.results import read_parquet, write_csv, write_json, write_parquet, write_tsv
from tessera.sources.tables import Tables


def _root(spark: SparkSession, data_dir: str) -> str:
    return run_dir(spark, data_dir, "private")


# Exact queries -------------------------------------------------------------------

def _exact(number: int):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return exact_query(spark, Tables(spark, data_dir), number)
    return run


exact_pricing_summary = _exact(1)
exact_minimum_cost_supplier = _exact(2)
exact_shipping_priority = _exact(3)
exact_order_priority = _exact(4)
exact_local_supplier_volume = _exact(5)
exact_forecast_revenue = _exact(6)
exact_volume_shipping = _exact(7)
exact_market_share = _exact(8)
exact_product_profit = _exact(9)
exact_returned_items = _exact(10)
exact_important_stock = _exact(11)
exact_shipping_modes = _exact(12)
exact_customer_distribution = _exact(13)
exact_promotion_effect = _exact(14)
exact_top_supplier = _exact(15)
exact_parts_supplier_relationship = _exact(16)
exact_small_quantity_revenue = _exact(17)
exact_large_volume_customers = _exact(18)
exact_discounted_revenue = _exact(19)
exact_part_promotion = _exact(20)
exact_waiting_suppliers = _exact(21)
exact_sales_opportunity = _exact(22)


# Private queries -------------------------------------------------------------------

def _private(name: str, rescale: bool = False):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return private_result(spark, data_dir, name, _root(spark, data_dir), DEFAULT_MI, replace(REPEATABLE, rescale=rescale))
    return run


private_pricing_summary = _private("q01")
private_pricing_summary_rescaled = _private("q01", rescale=True)
private_shipping_priority = _private("q03")
private_order_priority = _private("q04")
private_order_priority_by_purchase = _private("q04_orders")
private_local_supplier_volume = _private("q05")
private_forecast_revenue = _private("q06")
private_volume_shipping = _private("q07")
private_market_share = _private("q08")
private_product_profit = _private("q09")
private_shipping_modes = _private("q12")
private_shipping_modes_by_purchase = _private("q12_orders")
private_customer_distribution = _private("q13")
private_promotion_effect = _private("q14")
private_promotion_effect_by_purchase = _private("q14_orders")
private_top_supplier = _private("q15")
private_top_supplier_by_purchase = _private("q15_orders")
private_small_quantity_revenue = _private("q17")
private_discounted_revenue = _private("q19")
private_part_promotion = _private("q20")
private_waiting_suppliers = _private("q21")
private_sales_opportunity = _private("q22")


# Sampling ------------------------------------------------------------------------------

def _membership(unit, complementary: bool = False):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        tables = Tables(spark, data_dir)
        settings = replace(REPEATABLE, complementary=complementary)
        path = persist_membership(spark, tables, unit, settings, _root(spark, data_dir))
        return masked_samples(read_parquet(spark, path), "members", settings.samples, complementary)
    return run


shopper_membership = _membership(SHOPPER)
purchase_membership = _membership(PURCHASE)
shopper_membership_complementary = _membership(SHOPPER, complementary=True)


def shopper_membership_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense audit bits of the shopper membership, one array per sample."""
    tables = Tables(spark, data_dir)
    path = f"{_root(spark, data_dir)}/audit/membership_bits/samples={DEFAULT_SAMPLES}"
    write_parquet(membership_bits(tables.shoppers, SHOPPER.key, DEFAULT_SAMPLES, REPEATABLE.seed), path)
    return read_parquet(spark, path)


def purchase_selected_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted member purchase keys per sample, for audit."""
    tables = Tables(spark, data_dir)
    path = f"{_root(spark, data_dir)}/audit/selected_units/samples={DEFAULT_SAMPLES}"
    write_parquet(selected_units(tables.purchases, PURCHASE.key, DEFAULT_SAMPLES, REPEATABLE.seed), path)
    return read_parquet(spark, path)


def membership_seed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the recorded seeds reproduce every persisted membership."""
    return audit_all(spark, Tables(spark, data_dir), _root(spark, data_dir))


# Cells -------------------------------------------------------------------------------------

def _stats(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    _, stats = materialized_stats(spark, tables, PRIVATE_QUERIES[name], _root(spark, data_dir), REPEATABLE)
    return stats


def pricing_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each pricing-summary cell in each sample (null where absent)."""
    keys = list(PRIVATE_QUERIES["q01"].keys)
    return value_arrays(_stats(spark, data_dir, "q01"), keys, DEFAULT_SAMPLES)


def pricing_noise_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise scale var_pop / (2 * mi) of every pricing-summary cell."""
    keys = list(PRIVATE_QUERIES["q01"].keys)
    return with_scale(_stats(spark, data_dir, "q01"), DEFAULT_MI).select(*keys, "cell", "n_values", "var_pop", "scale")


def purchase_count_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refusal of each cell of the private shopper-count histogram, before noise."""
    return _stats(spark, data_dir, "q13").select("c_count", "cell", "n_present", "n_values", "refused")


def purchase_count_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the private shopper-count histogram with first sample and sample count."""
    tables = Tables(spark, data_dir)
    run = run_private(spark, tables, PRIVATE_QUERIES["q13"], _root(spark, data_dir), settings=REPEATABLE)
    return read_parquet(spark, run.template)


# Releases -------------------------------------------------------------------------------------

def local_revenue_release_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private local-maker revenue with all 1000 releases of each cell as an array."""
    tables = Tables(spark, data_dir)
    query = PRIVATE_QUERIES["q05"]
    run = run_private(spark, tables, query, _root(spark, data_dir), DEFAULT_MI, REPEATABLE, DEFAULT_TRIALS)
    releases = read_parquet(spark, f"{run.folder}/releases/mi={DEFAULT_MI}")
    return reassemble_arrays(releases, list(query.keys), list(query.outputs))


def order_priority_release_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 releases of every cell of the private order-priority count."""
    query = PRIVATE_QUERIES["q04"]
    rel = release_trials(_stats(spark, data_dir, "q04"), list(query.keys), query.name, REPEATABLE.seed,
                         DEFAULT_MI, DEFAULT_TRIALS)
    return every_trial(rel).select("o_orderpriority", F.col("trial").cast("int"), "scale", F.col("release_num").alias("release"))


def order_priority_mi_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private order-priority counts released for each of ten information bounds."""
    query = PRIVATE_QUERIES["q04"]
    rel = release_cells(with_mi(_stats(spark, data_dir, "q04"), MI_SWEEP), list(query.keys), query.name,
                        REPEATABLE.seed, F.col("mi"))
    return rel.select("mi", "o_orderpriority", "scale", "refused", F.col("release_num").alias("release"))


def surplus_maker_text_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 draws of every text cell of the private surplus-stock maker list, per bound."""
    return ev.categorical_trials(spark, Tables(spark, data_dir), _root(spark, data_dir))


# Evaluation ----------------------------------------------------------------------------------

def _eval(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(spark, Tables(spark, data_dir), _root(spark, data_dir))
    return run


evaluation_relative_error = _eval(ev.relative_errors)
evaluation_refusal_rate = _eval(ev.refusal_rate)
evaluation_error_by_mi = _eval(ev.errors_by_mi)
evaluation_rank_agreement = _eval(ev.rank_agreements)
evaluation_set_overlap = _eval(ev.set_overlaps)
evaluation_refusal_difference = _eval(ev.refusal_difference)
evaluation_private_vs_laplace = _eval(ev.private_vs_dp)
evaluation_unit_comparison = _eval(ev.unit_comparison)


evaluation_laplace_error = _eval(ev.dp_errors)
evaluation_membership_attack = _eval(membership_attack)


def refusal_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supporting units and risk of refusal of every private cell, before any sample is drawn."""
    return refusal_forecast(spark, Tables(spark, data_dir))


# Differential-privacy baseline -----------------------------------------------------------------

def sensitivity_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.sensitivity_orders(Tables(spark, data_dir))


def items_per_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.items_per_shopper(Tables(spark, data_dir))


def sensitivity_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.sensitivity_items(Tables(spark, data_dir))


def laplace_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.laplace_counts(spark, Tables(spark, data_dir))


def laplace_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.laplace_items(spark, Tables(spark, data_dir))


# Timing log --------------------------------------------------------------------------------------

def _timing(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Tables(spark, data_dir).run_timings)
    return run


timing_merged_lines = _timing(timing.merge_lines)
timing_step_means = _timing(timing.step_means)
timing_slowdown_penalty = _timing(timing.slowdown_penalty)
timing_experiment_order = _timing(timing.experiment_order)
timing_mi_values = _timing(timing.mi_values)
timing_numeric_histograms = _timing(timing.numeric_histograms)


def timing_benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean step times of each query, also written as JSON and as tab-separated text."""
    summary = timing.benchmark_summary(Tables(spark, data_dir).run_timings)
    folder = run_dir(spark, data_dir, "benchmark_summary")
    write_json(summary, f"{folder}/json")
    write_tsv(summary, f"{folder}/tsv")
    return summary


# Batch jobs and user SQL ------------------------------------------------------------------------

def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.plans.batch import ingest_typed_tables
    return ingest_typed_tables(spark, data_dir, run_dir(spark, data_dir, "ingest"))


def exact_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.plans.batch import exact_batch_run
    return exact_batch_run(spark, data_dir, run_dir(spark, data_dir, "exact_batch"))


def private_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.plans.batch import private_batch_run
    return private_batch_run(spark, data_dir, run_dir(spark, data_dir, "private_batch"), settings=REPEATABLE)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.plans.batch import benchmark_run
    return benchmark_run(spark, data_dir, run_dir(spark, data_dir, "benchmark"))


def private_against_exact_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times slower each private query is than its exact counterpart on these tables."""
    from tessera.plans.batch import benchmark_comparison
    return benchmark_comparison(spark, data_dir, run_dir(spark, data_dir, "comparison"))


def published_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to all 22 questions, published exactly, privately or not at all, from a fresh secret seed."""
    from tessera.plans.publish import publish_answers
    return publish_answers(spark, data_dir, run_dir(spark, data_dir, "answers"))


def private_user_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example of a user query run privately: late purchases per order priority."""
    from tessera.plans.plain_sql import LATE_PURCHASES, answer_table
    return answer_table(spark, Tables(spark, data_dir), LATE_PURCHASES, _root(spark, data_dir), settings=REPEATABLE)


def private_plain_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three everyday questions in ordinary SQL: two about shoppers, answered privately, and one about goods."""
    from tessera.plans.plain_sql import EVERYDAY_QUESTIONS, answers
    return answers(spark, Tables(spark, data_dir), EVERYDAY_QUESTIONS, _root(spark, data_dir), settings=REPEATABLE)
