"""Day plans and the simulated population against plain computations."""

from __future__ import annotations

from collections import Counter, defaultdict

from wayfare.plans import population_2010 as p10
from wayfare.plans import survey_2010 as s10


def test_each_trip_ends_one_activity_and_begins_the_next(spark, data_root):
    survey = s10.filter_stage(spark, f"{data_root}/sf0.001")
    chains = defaultdict(list)
    for t in survey.trips.orderBy("trip_id").collect():
        chains[t.person_id].append(t)
    expected = {}
    for p in survey.persons.collect():
        trips = chains[p.person_id]
        start = (trips[0].preceding_purpose, trips[0].origin_departement_id) if trips else ("home", p.departement_id)
        places = [(*start, None)] + [(t.following_purpose, t.destination_departement_id, t.arrival_time) for t in trips]
        ends = [(t.departure_time, t.mode) for t in trips] + [(None, None)]
        expected |= {(p.person_id, i): (*place, *end) for i, (place, end) in enumerate(zip(places, ends))}
    assert any(len(c) > 3 for c in chains.values()) and len(chains) > sum(map(bool, chains.values()))
    for chunk_rows in (2, 10**6):  # long chains are cut into chunks
        rows = p10.day_plans(survey.persons, survey.trips, chunk_rows).collect()
        assert len(rows) == len(expected)
        assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == expected


def test_copies_follow_the_weights(spark):
    rows = [(i, 2.25 if i % 2 else 0.5) for i in range(4000)] + [(9001, None), (9002, 0.0), (9003, 7000.0)]
    persons = spark.createDataFrame(rows, "person_id long, w double")
    drawn = [tuple(r) for r in p10.drawn_copies(persons, "w", 1.0, 7).select("person_id", "copy_number").collect()]
    copies = Counter(i for i, _ in drawn)
    assert len(set(drawn)) == len(drawn) and all(1 <= n <= copies[i] for i, n in drawn)
    assert all(abs(copies[i] - (w or 0)) < 1 for i, w in rows) and copies[9003] == 7000
    more = sum(copies[i] - int(w) for i, w in rows[:4000])
    assert abs(more - 1500) <= 4 * (2000 * 0.25 + 2000 * 0.1875) ** 0.5 + 1
    again = p10.drawn_copies(persons.repartition(13), "w", 1.0, 7).select("person_id", "copy_number").collect()
    assert sorted(map(tuple, again)) == sorted(drawn)
    assert Counter(r.person_id for r in p10.drawn_copies(persons, "w", 1.0, 8).collect()) != copies


def test_simulated_persons_have_their_whole_day(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = p10.synthetic_population(spark, folder, rate=0.01)
    people = {(r.person_id, r.copy_number) for r in tables["population"].collect()}
    plans = Counter(r.person_id for r in p10.day_plans_2010(spark, folder).collect())
    activities = Counter((r.person_id, r.copy_number) for r in tables["activities"].collect())
    assert people and activities == {key: plans[key[0]] for key in people}
