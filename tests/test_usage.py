"""Usage of machines and reserved labs against brute force, minute by minute."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from labledger.operators.intervals import as_micros
from labledger.operators.placement import placed_in_order
from labledger.plans import usage
from labledger.plans.reservations import reservation_alternatives

MONDAY = dt.datetime(2026, 3, 2)
EXERCISES = "id long, vm_id long, start_time timestamp_ntz, end_time timestamp_ntz"
RESERVATIONS = "id long, lab_id long, start_time timestamp_ntz, end_time timestamp_ntz"


def at(minutes):
    return MONDAY + dt.timedelta(minutes=minutes)


def exercises(seed, machines, rows=150, span=4000):
    pick = random.Random(seed)
    starts = [pick.randint(0, span) for _ in range(rows)]
    return [(i, pick.choice(machines), s, s + pick.randint(1, 400)) for i, s in enumerate(starts)]


def test_peak_concurrency(spark):
    rows = exercises(1, [1, 1, 1, 2, None]) + [(900, 3, 480, 600), (901, 3, 540, 660), (902, 3, 600, 720)]
    running = defaultdict(int)
    for _, vm, s, e in rows:
        for minute in range(s, e):
            running[vm, minute] += 1
    want = {4: (0, None)}
    for vm in (1, 2, 3):
        peak = max(n for (v, _), n in running.items() if v == vm)
        want[vm] = (peak, at(min(m for (v, m), n in running.items() if v == vm and n == peak)))
    assert want[3] == (2, at(540))
    frame = spark.createDataFrame([(i, vm, at(s), at(e)) for i, vm, s, e in rows], EXERCISES)
    found = usage.vm_peak_concurrency(spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "id long"), frame)
    assert {r.vm_id: (r.peak, r.peak_start) for r in found.collect()} == want


def test_reservation_usage(spark):
    rows = exercises(2, [1, 2, 3, 4, None])
    lab_of = {1: 1, 2: 1, 3: 2, 4: None}
    held = [(i, 1 + i % 2, 300 * i, 300 * i + 60 * (i % 5 + 1)) for i in range(14)] + [(90, 7, 0, 60), (91, None, 0, 60)]
    want = {}
    for i, lab, s, e in held:
        if lab:
            met = [(max(s, s2), min(e, e2)) for _, vm, s2, e2 in rows if vm and lab_of[vm] == lab and s < e2 and e > s2]
            want[i] = (lab, len(met), 60 * len({m for a, b in met for m in range(a, b)}))
    found = usage.reservation_usage(
        spark.createDataFrame([(i, lab, at(s), at(e)) for i, lab, s, e in held], RESERVATIONS),
        spark.createDataFrame(list(lab_of.items()), "id long, lab_id long"),
        spark.createDataFrame([(i, vm, at(s), at(e)) for i, vm, s, e in rows], EXERCISES))
    assert {r.reservation_id: (r.lab_id, r.exercises, r.used_seconds) for r in found.collect()} == want
    assert any(seconds and count > 1 for _, count, seconds in want.values())


def hours_of(spark, held, vms=()):
    frame = spark.createDataFrame([(i, lab, at(s), at(e)) for i, (lab, s, e) in enumerate(held)], RESERVATIONS)
    found = usage.lab_hourly_occupancy(frame, spark.createDataFrame([(v,) for v in vms], "lab_id long"))
    return {(r.lab_id, r.weekday, r.hour): r.occupancy for r in found.collect()}


def test_hourly_occupancy(spark):
    week = 7 * 24 * 60
    held = [(1, 90, 200), (1, 1000, 1000 + 2 * week + 45), (2, week - 30, week + 30), (1, 6 * week - 60, 6 * week)]
    minutes = defaultdict(int)
    for lab, s, e in held:
        for m in range(s, e):
            minutes[lab, m % week // 1440 + 1, m % 1440 // 60] += 1
    found = hours_of(spark, held, [3, None])
    assert len(found) == 3 * 168
    assert all(abs(share - minutes[key] / (6 * 60)) < 1e-12 for key, share in found.items())
    assert hours_of(spark, [], [3]) == {}


def test_ten_years_make_few_rows(spark):
    years = 522 * 7 * 24 * 60
    found = hours_of(spark, [(1, 0, years)])
    assert set(found.values()) == {1.0}


def test_prepared_machines_are_given_in_order(spark):
    prepared = {1: [1, 2], 2: [2, 3], 3: [3]}
    pick = random.Random(7)
    rows = [(i, pick.choice([1, 1, 2, 3, 4]), s, e) for i, _, s, e in exercises(3, [1], rows=400, span=20_000)]
    held, want = [], {}
    for i, scenario, s, e in sorted(rows, key=lambda r: (r[2], r[0])):
        free = [vm for vm in prepared.get(scenario, ()) if not any(v == vm and s < e2 and e > s2 for v, s2, e2 in held)]
        want[i] = ("assigned", free[0]) if free else ("none_free" if scenario in prepared else "not_prepared", None)
        held += [(free[0], s, e)] if free else []
    assert {outcome for outcome, _ in want.values()} == {"assigned", "none_free", "not_prepared"}
    frame = spark.createDataFrame([(i, c, at(s), at(e)) for i, c, s, e in rows],
                                  "id long, attack_scenario_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    links = spark.createDataFrame([(s, vm) for s, vms in prepared.items() for vm in vms * 2], "id_attack_scenario long, id_vm long")
    found = usage.prepared_vm_assignment(frame, links)
    assert {r.exercise_id: (r.outcome, r.vm_id) for r in found.collect()} == want
    # Short stretches, which items cross all the time, give the same places.
    items = as_micros(frame).selectExpr("id", "case attack_scenario_id when 1 then array(1L, 2L) when 2 then array(2L, 3L) when 3 then array(3L) end as places", "_s", "_e")
    assert {r.id: r.place for r in placed_in_order(items, 20).collect()} == {i: vm for i, (_, vm) in want.items()}
    assert placed_in_order(items.limit(0)).count() == 0


def test_next_free_time_for_refused_requests(spark):
    held = [(1, 1, 480, 600), (2, 1, 660, 720), (3, 1, 720, 780), (4, 1, 1000, 1010), (5, 2, 0, 9000), (6, None, 0, 5)]
    asked = [(10, 1, 540, 630), (11, 1, 540, 600), (12, 1, 490, 1490), (13, 1, 700, 901), (14, 1, 620, 700), (15, 2, 10, 20), (16, 1, 590, 650)]
    want = {}
    for i, lab, s, e in asked:
        want[i] = next(t for t in range(s, 10_000) if not any(lab == k and t < e2 and t + e - s > s2 for _, k, s2, e2 in held))
    frames = [spark.createDataFrame([(i, lab, at(s), at(e)) for i, lab, s, e in rows], RESERVATIONS) for rows in (asked, held)]
    for size in (2, 100):
        found = reservation_alternatives(*frames, lookup_rows=size).collect()
        assert {r.id: r.next_start for r in found} == {i: at(t) for i, t in want.items()}
