"""Indicators against plain computations over the published tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from wayfare.plans import indicators
from wayfare.plans import survey_2010 as s10
from wayfare.plans import survey_2018 as s18


def test_study_area_of_whole_region_gives_the_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    whole = indicators.modal_share_study_area(spark, folder, departments=())
    reports = s18.modal_share_report(spark, folder).unionByName(s10.modal_share_2010(spark, folder))
    key = lambda r: (r.modal_share_id, r.mode or "")
    assert sorted(whole.collect(), key=key) == sorted(reports.collect(), key=key)


def test_study_area_keeps_persons_who_stay_inside(spark, data_root):
    folder, area = f"{data_root}/sf0.001", {"75", "92"}
    trips = s18.survey_2018_clean_trips(spark, folder).collect()
    places = defaultdict(set)
    for t in trips:
        places[t.person_id] |= {t.departement_id, t.origin_departement_id, t.destination_departement_id}
    want = sum(t.trip_weight or 0 for t in trips if places[t.person_id] <= area)
    got = indicators.modal_share_study_area(spark, folder, departments=("92", "75", "92")).collect()
    sums = defaultdict(float)
    for r in got:
        sums[r.modal_share_id] += r.nb_trips_W
    assert want > 0 and all(sums[block] == pytest.approx(want) for block, _ in s18.SHARE_BLOCKS)


def test_standard_errors_equal_those_of_all_deviations(spark, data_root):
    folder = f"{data_root}/sf0.001"
    survey = s18.filter_stage(spark, folder)
    rows = [r for r in s18.classified_trips(survey, ["egt_household_id"]).collect() if r.trip_weight is not None]
    got = indicators.modal_share_standard_errors(spark, folder).collect()
    assert len(got) == s18.modal_share_report(spark, folder).count()
    total, n = sum(r.trip_weight for r in rows), len({r.egt_household_id for r in rows})
    columns = dict(s18.SHARE_BLOCKS)
    for g in got:
        away, having = defaultdict(float), set()
        for r in rows:
            has = r[columns[g.modal_share_id]] == g.mode
            away[r.egt_household_id] += r.trip_weight * (has - g.percentage / 100)
            having |= {r.egt_household_id} if has else set()
        error = 100 * math.sqrt(n / (n - 1) * sum(z * z for z in away.values())) / total
        assert g.standard_error == pytest.approx(error, rel=1e-9, abs=1e-9) and g.households == len(having)
        assert g.upper - g.lower == pytest.approx(2 * 1.96 * error, abs=1e-9)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tours_equal_those_cut_by_hand(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want, tour, person = {}, [], None
    trips = sorted(s10.clean_trips_2010(spark, folder).collect(), key=lambda t: (t.person_id, t.trip_id))
    for t, after in zip(trips, [*trips[1:], None]):
        number = number + 1 if not tour and t.person_id == person else number if tour else 1
        tour, person = [*tour, t], t.person_id
        if t.following_purpose == "home" or after is None or after.person_id != person:
            away = [x for x in tour if x.following_purpose != "home"]
            known = [x.euclidean_distance for x in tour if x.euclidean_distance is not None]
            want[person, number] = (
                len(tour), tour[0].preceding_purpose == "home", t.following_purpose == "home", tour[0].departure_time, t.arrival_time,
                pytest.approx(sum(known)) if known else None,
                max(away, key=lambda x: x.activity_duration or 0).following_purpose if away else "home",
                max(tour, key=lambda x: x.euclidean_distance or 0).mode, t.trip_weight,
            )
            tour = []
    got = {(r.person_id, r.tour_number): tuple(r)[2:] for r in indicators.home_based_tours_2010(spark, folder).collect()}
    assert got == want
