import math

import pytest

from conftest import duck
from tessera.plans.forecast import FORECAST, refusal_forecast

LATE_PURCHASES = """
    SELECT coalesce(o_orderpriority, 'NULL'), count(DISTINCT {unit}) FROM purchases
    WHERE o_orderdate >= DATE '1999-07-01' AND o_orderdate < DATE '1999-10-01'
      AND EXISTS (SELECT 1 FROM purchase_lines WHERE l_orderkey = o_orderkey AND l_commitdate < l_receiptdate)
    GROUP BY o_orderpriority"""
DISCOUNTED = """
    SELECT l_returnflag || '|' || l_linestatus, count(DISTINCT o_custkey) FROM purchase_lines JOIN purchases ON l_orderkey = o_orderkey
    JOIN shoppers ON c_custkey = o_custkey WHERE l_shipdate <= DATE '2001-09-02' AND l_discount IS NOT NULL GROUP BY l_returnflag, l_linestatus"""


@pytest.fixture(scope="module")
def forecast(spark, tables):
    return refusal_forecast(spark, tables).collect()


def test_units_equal_plain_counts(forecast, sf001):
    con = duck(sf001)
    for query, column, sql in [("priv_q04", "order_count", LATE_PURCHASES.format(unit="o_custkey")), ("priv_q01", "avg_disc", DISCOUNTED),
                               ("priv_q04_orders", "order_count", LATE_PURCHASES.format(unit="o_orderkey"))]:
        assert {r["group"]: r["units"] for r in forecast if (r["query"], r["column"]) == (query, column)} == dict(con.execute(sql).fetchall())


def test_risk_follows_the_units(forecast):
    assert {f"priv_{name}" for name in FORECAST} >= {r["query"] for r in forecast} >= {f"priv_q{n}" for n in ("06", "14", "17", "19", "14_orders")}
    assert len({(r["query"], r["group"], r["column"]) for r in forecast}) == len(forecast)
    assert {r["refusal_risk"] for r in forecast if r["query"] == "priv_q03"} == {1.0}
    for r in forecast:
        assert math.isclose(r["refusal_risk"], 1 - (1 - 2.0 ** -r["units"]) ** 128, abs_tol=1e-6)
    assert [r["group"] for r in forecast if r["query"] == "priv_q19"] == [""]


def test_query_without_groups_has_a_row_even_without_units(spark, tables):
    class NoLines:
        def __getitem__(self, name):
            return tables[name].limit(0) if name == "purchase_lines" else tables[name]
        __getattr__ = __getitem__

    assert [tuple(r) for r in refusal_forecast(spark, NoLines(), ("q06", "q05")).collect()] == [("priv_q06", "", "revenue", 0, 1.0)]
