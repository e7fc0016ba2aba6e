"""Reports whose results are estimates or side outputs, checked against brute force."""

from __future__ import annotations

import math
import os

import pytest
from wayfare.plans import survey_2010 as s10


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_clean_2010_counts(spark, folder):
    counts = {r["table"]: r["rows"] for r in s10.survey_2010_clean(spark, folder).collect()}
    clean = s10.clean_stage(spark, folder)
    assert counts == {"households": clean.households.count(), "persons": clean.persons.count(),
                      "trips": clean.trips.count()}
    # every kept trip belongs to a kept person, every kept household has one
    assert clean.trips.join(clean.persons, "person_id", "left_anti").count() == 0
    assert clean.households.join(clean.persons, "household_id", "left_anti").count() == 0
