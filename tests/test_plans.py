"""Physical plans stay on the JVM and read only what they need."""

from __future__ import annotations

import pytest
from wayfare.plans import survey_2010 as s10
from wayfare.plans import survey_2018 as s18
from wayfare.sources import tables

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    s18.modal_share_report, s18.intermodal_classification_2018,
    s10.modal_share_2010, s10.clean_trips_2010,
])
def test_no_python_in_query_plans(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_raw_scan_prunes_columns_and_pushes_filters(spark, data_root):
    raw = tables.trips_2018(spark, f"{data_root}/sf0.001")
    df = s18.harmonise_zone_codes(raw).where("IDENT IS NOT NULL").select("IDENT", "origin_departement_id")
    plan = _plan(df)
    assert "struct<IDENT:bigint,ORDEP:string>" in plan
    assert "IsNotNull(IDENT)" in plan


def test_households_are_not_broadcast_to_band_trips_by_vehicles(spark, data_root):
    plan = _plan(s10.modal_share_by_car_ownership_2010(spark, f"{data_root}/sf0.001"))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
