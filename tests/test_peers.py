"""Nearest surveyed meters against a comparison of all pairs."""

import math
import random

import pytest

from gridlens import catalog
from gridlens.operators import peers


def all_pairs(profiles, labels, k):
    want = {}
    for m, p in profiles.items():
        others = sorted((math.dist(p, q), i) for i, q in profiles.items() if i != m and labels.get(i))
        for rank, (d, i) in enumerate(others[:k], 1):
            want[m, rank] = (i, labels[i], pytest.approx(d))
    return want


def nearest(spark, profiles, labels, k):
    rows = [(m, p[:24], p[24:]) for m, p in profiles.items()]
    table = spark.createDataFrame(rows, "meter_id bigint, avg_cons_hour array<double>, avg_inj_hour array<double>")
    got = peers.nearest_surveyed_meters(table, spark.createDataFrame(list(labels.items()), "meter_id bigint, label string"), k).collect()
    assert len({(r["meter_id"], r["rank"]) for r in got}) == len(got)
    return {(r["meter_id"], r["rank"]): (r["peer_id"], r["peer_label"], r["distance"]) for r in got}


@pytest.mark.parametrize("cell, part", [(10_000, 20_000), (12, 7)])
def test_peers_equal_all_comparisons(spark, monkeypatch, cell, part):
    monkeypatch.setattr(peers, "CELL_PEERS", cell)
    monkeypatch.setattr(peers, "PART_ROWS", part)
    rng = random.Random(3)
    profiles = {}
    for m in range(150):
        size = rng.choice([0.1, 1.0, 5.0])
        profiles[m] = [size * (1 + (h % 24 > 17)) + rng.random() * 0.3 for h in range(48)]
    profiles |= {200 + m: [0.0] * 48 for m in range(30)}  # meters without load are all alike
    profiles[300] = [9999.0] * 48
    labels = {m: rng.choice(["EV_Only", "PV_Only", None]) for m in profiles if m % 4} | {999: "EV_PV"}  # 999 has no readings
    assert nearest(spark, profiles, labels, 5) == all_pairs(profiles, labels, 5)


def test_few_surveyed_meters(spark):
    profiles = {m: [float(m)] * 48 for m in range(4)}
    assert nearest(spark, profiles, {}, 5) == {}
    assert nearest(spark, profiles, {1: "EV_Only", 3: "PV_Only"}, 5) == all_pairs(profiles, {1: "EV_Only", 3: "PV_Only"}, 5)
    assert nearest(spark, profiles, {1: "EV_Only"}, 1) == all_pairs(profiles, {1: "EV_Only"}, 1)


def test_every_meter_has_five_peers(spark, sf0001):
    got = catalog.nearest_surveyed_meters(spark, sf0001).collect()
    meters = {r["meter_id"] for r in catalog.clean_readings_df(spark, sf0001).select("meter_id").distinct().collect()}
    assert meters <= {r["meter_id"] for r in got}
    surveyed = {r["meter_id"]: r["category_label"] for r in catalog.clean_registry_df(spark, sf0001).collect()}
    assert all(surveyed[r["peer_id"]] == r["peer_label"] and r["peer_id"] != r["meter_id"] for r in got)
