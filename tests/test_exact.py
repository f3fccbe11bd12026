import pytest

from conftest import duck, same_rows
from tessera.plans.exact import EXACT_QUERIES, exact_query, sql_text
from tessera.sources.tables import Tables


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_exact_queries_match_second_engine(spark, data_root, folder_name):
    import os
    folder = os.path.join(data_root, folder_name)
    tables = Tables(spark, folder)
    con = duck(folder)
    for number, name in EXACT_QUERIES.items():
        got = exact_query(spark, tables, number).collect()
        want = con.execute(sql_text(name)).fetchall()
        assert same_rows(got, want), name


def test_waiting_suppliers_without_pairs_equals_exists_form(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.1")
    got = exact_query(spark, Tables(spark, folder), 21, top_k=False).collect()
    want = duck(folder).execute(sql_text("suppliers_who_kept_orders_waiting_exists")).fetchall()
    assert same_rows(got, want) and len(got) > 0


def test_top_k_can_be_left_out(spark, tables):
    limited = exact_query(spark, tables, 3).count()
    whole = exact_query(spark, tables, 3, top_k=False).count()
    assert limited == 10 and whole > limited


def test_exact_schema(spark, tables):
    df = exact_query(spark, tables, 18)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "string", "bigint", "bigint", "date", "decimal(15,2)", "decimal(25,2)"]
