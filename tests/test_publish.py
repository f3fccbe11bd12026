from pathlib import Path

import pytest

from conftest import same_rows
from tessera.plans.exact import exact_query
from tessera.plans.publish import publish_answers
from tessera.sources.tables import Tables


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("answers")
    return folder, {r["query"]: r for r in publish_answers(spark, sf001, str(folder)).collect()}


def test_each_question_is_answered_by_its_rule(published):
    _, report = published
    assert list(report) == [f"Q{n}" for n in range(1, 23)]
    assert [q for q, r in report.items() if r["mode"] == "exact"] == ["Q2", "Q11", "Q16"]
    assert [q for q, r in report.items() if r["mode"] == "refused"] == ["Q3", "Q10", "Q18"]
    for r in report.values():
        assert (r["cells"] is None) == (r["mode"] != "private")
        assert r["mode"] != "private" or 0 <= r["refused_cells"] <= r["cells"]


def test_answers_are_written_without_secrets(spark, published):
    folder, report = published
    assert {p.name for p in (folder / "published").iterdir()} == {q for q, r in report.items() if r["mode"] != "refused"}
    clean = Tables(spark, f"{folder}/tables/clean", suffix="")
    for n in (2, 11, 16):
        assert same_rows(spark.read.parquet(f"{folder}/published/Q{n}").collect(), exact_query(spark, clean, n).collect())
    first = spark.read.parquet(f"{folder}/published/Q1")
    assert first.count() == report["Q1"]["rows"] and first.columns[:3] == ["l_returnflag", "l_linestatus", "sum_qty"]
    seeds = {r["seed"] for p in Path(folder / "audit/membership_seeds").rglob("*.parquet") for r in spark.read.parquet(str(p)).collect()}
    assert len(seeds) == 1 and len(seeds.pop()) == 32
