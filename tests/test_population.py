"""Adjusted weights, hourly presence and repaired distances against plain computations."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wayfare.operators.medians import exact_medians
from wayfare.operators.raking import rake
from wayfare.plans import indicators, population_2010
from wayfare.plans import survey_2010 as s10
from wayfare.plans import survey_2018 as s18

TABLES = pytest.mark.parametrize("tables", ["sf0.001", "odd"])


@TABLES
def test_adjusted_weights_stand_for_all_residents(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    attributes = {r.person_id: r for r in s10.person_attributes_2010(spark, folder).collect()}
    residents = [attributes[r.person_id] for r in s10.residents_only_2010(spark, folder).collect()]
    band = lambda a: None if a is None else "0-17" if a < 18 else "18-64" if a < 65 else "65+"
    groups = [lambda r: r.departement_id, lambda r: r.sex, lambda r: band(r.age)]
    kept = [attributes[r.person_id] for r in s10.survey_2010_filter(spark, folder).collect()]
    weights = {r.person_id: r.person_weight or 0.0 for r in kept}
    targets = [Counter() for _ in groups]
    for r in residents:
        for target, group in zip(targets, groups):
            target[group(r)] += r.person_weight or 0.0
    for _ in range(100):
        worst = 0.0
        for target, group in zip(targets, groups):
            now = Counter()
            for r in kept:
                now[group(r)] += weights[r.person_id]
            for r in kept:
                if now[group(r)]:
                    weights[r.person_id] *= target[group(r)] / now[group(r)]
        for target, group in zip(targets, groups):
            now = Counter()
            for r in kept:
                now[group(r)] += weights[r.person_id]
            worst = max([worst, *(abs(w / target[g] - 1) for g, w in now.items() if w)])
        if worst <= 1e-9:
            break
    got = population_2010.reweight_respondents_2010(spark, folder).collect()
    assert len(got) == len(kept)
    for r in got:
        assert r.adjusted_weight is None if r.person_weight is None else r.adjusted_weight == pytest.approx(weights[r.person_id], rel=1e-6)
    report = population_2010.reweighting_report_2010(spark, folder).collect()
    assert all(r.met for r in report if r.represented and r.grouping == "age_band")


def test_groups_without_respondents_are_reported(spark):
    everyone = spark.createDataFrame([(1, "a", "x", 2.0), (2, "a", "y", 3.0), (3, "b", "y", 5.0), (4, None, "y", 1.0), (5, "a", "x", None)], "id int, g string, h string, w double")
    adjusted, report = rake(everyone.where("id in (1, 2, 5)"), everyone, ["g", "h"], "w")
    found = {(r.grouping, r.group): (r.target, r.represented, r.met) for r in report.collect()}
    assert found["g", "b"] == (5.0, False, False) and found["g", None] == (1.0, False, False) and found["h", "y"] == (9.0, True, True)
    assert not found["g", "a"][2]  # the two groupings ask for different sums
    assert {r.id: r.adjusted_weight for r in adjusted.collect()} == {1: pytest.approx(2.0), 2: pytest.approx(9.0), 5: None}


@TABLES
def test_presence_equals_that_of_each_person(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    persons = s10.survey_2010_filter(spark, folder).collect()
    chains = defaultdict(list)
    for t in sorted(s10.clean_trips_2010(spark, folder).collect(), key=lambda t: t.trip_id):
        chains[t.person_id].append(t)
    heads, weights = Counter(), Counter()
    for p in persons:
        chain = chains[p.person_id]
        for hour in range(24):
            t = hour * 3600
            ended = [x for x in chain if x.arrival_time <= t]
            if any(x.departure_time <= t < x.arrival_time for x in chain):
                state = hour, None, "travelling"
            elif ended:
                state = hour, ended[-1].destination_departement_id, ended[-1].following_purpose
            elif chain:
                state = hour, chain[0].origin_departement_id, chain[0].preceding_purpose
            else:
                state = hour, p.departement_id, "home"
            heads[state] += 1
            weights[state] += p.person_weight or 0.0
    got = population_2010.present_population_2010(spark, folder).collect()
    assert {tuple(r)[:3]: r.persons for r in got} == heads and len(got) == len(heads)
    assert all(r.persons_W == pytest.approx(weights[tuple(r)[:3]]) for r in got)


@TABLES
def test_distances_are_repaired_by_the_nearest_median(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    trips = s18.survey_2018_filter_trips(spark, folder).collect()
    usable = lambda d: d is not None and 0 < d <= 200_000
    groups = defaultdict(list)
    for t in trips:
        if usable(t.euclidean_distance):
            ends = (t.origin_departement_id, t.destination_departement_id)
            for key in (("mode", *ends, t.mode_7), ("departments", *ends), ("all",)):
                groups[key].append(t.euclidean_distance)

    def repaired(t) -> tuple:
        if usable(t.euclidean_distance):
            return (*t, "reported")
        ends = (t.origin_departement_id, t.destination_departement_id)
        for key in (("mode", *ends, t.mode_7), ("departments", *ends), ("all",)):
            if groups[key]:
                return (*t[:7], statistics.median(groups[key]), *t[8:], key[0])
        return (*t[:7], None, *t[8:], "none")

    assert trips[0].__fields__[7] == "euclidean_distance"
    assert Counter(map(repaired, trips)) == Counter(map(tuple, indicators.repair_distances_2018(spark, folder).collect()))


def test_each_fallback_and_unusable_distances(spark):
    schema = "origin_departement_id string, destination_departement_id string, mode_7 string, euclidean_distance double"
    rows = [("75", "92", "walk", 10.0), ("75", "92", "walk", None), ("75", "92", "car", float("nan")), ("93", "93", "car", -1.0), ("75", "75", "car", 20.0), ("75", "75", "car", 200_001.0)]
    got = {tuple(r)[:3] + (r.distance_source,): r.euclidean_distance for r in indicators.repair_distances(spark.createDataFrame(rows, schema)).collect()}
    assert got["75", "92", "car", "departments"] == 10.0 and got["93", "93", "car", "all"] == 15.0 and got["75", "75", "car", "mode"] == 20.0
    none = indicators.repair_distances(spark.createDataFrame(rows[3:4], schema)).collect()
    assert [(r.euclidean_distance, r.distance_source) for r in none] == [(None, "none")]


def test_exact_medians_of_ties_and_wide_gaps(spark):
    groups = {"a": [1.0], "b": [1.0, 9000.5], "c": [2.0] * 7 + [3.25] * 7, None: [0.1, 0.2, 0.3, 0.4, 77.0], "d": [-3.5, -3.25, 8.0, 8.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    assert {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()} == {g: statistics.median(v) for g, v in groups.items()}
    assert exact_medians(df.where(F.col("v").isNull()), ["g"], "v").collect() == []
