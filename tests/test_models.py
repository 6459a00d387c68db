import math
import random

import numpy as np

from sortlake.operators.ml import approval_model, approval_scores, center_coordinates, location_clusters


def test_approval_model_held_out_accuracy(spark):
    rng = random.Random(5)
    rows = []
    # Made-up reports: approval depends on the waste type and one word of the text.
    for i in range(600):
        wt = rng.choice(["organik", "anorganik", "berbahaya"])
        word = rng.choice(["tumpukan", "sedikit"])
        label = 1.0 if (wt == "berbahaya" or word == "tumpukan") else 0.0
        if rng.random() < 0.05:
            label = 1.0 - label
        rows.append((f"R{i}", f"laporan {word} di jalan", "teks", "littering", wt, "P", -6.2, 106.8, label, i % 5))
    df = spark.createDataFrame(rows, "id string, title string, description string, report_type string, "
                                     "waste_type string, province string, latitude double, longitude double, "
                                     "label double, fold int")
    train, test = df.filter("fold < 4"), df.filter("fold = 4")
    model = approval_model(train, ["title", "description"], ["report_type", "waste_type", "province"],
                           "latitude", "longitude")
    scored = approval_scores(model, test, ["title", "description"], "latitude", "longitude").collect()
    accuracy = sum((r.approval_probability > 0.5) == (r.label == 1.0) for r in scored) / len(scored)
    assert accuracy > 0.85


def brute_force_assign(points, centers):
    return [int(np.argmin([np.sum((p - c) ** 2) for c in centers])) for p in points]


def test_hotspots_find_separated_groups(spark):
    rng = np.random.default_rng(3)
    truth = [(-6.2, 106.8), (-7.25, 112.75), (3.6, 98.7), (-8.65, 115.2)]
    rows = []
    for g, (lat, lon) in enumerate(truth):
        for i in range(50):
            rows.append((f"{g}-{i}", float(lat + rng.normal(0, 0.05)), float(lon + rng.normal(0, 0.05)), g))
    rows.append(("bad", 95.0, 10.0, -1))
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double, g int")
    model, assigned = location_clusters(df, "latitude", "longitude", 4)
    got = assigned.collect()
    assert len(got) == 200
    pairs = {(r.g, r.hotspot) for r in got}
    assert len(pairs) == 4 and len({h for _, h in pairs}) == 4
    centers = [np.array(c) for c in model.clusterCenters()]
    xyz = [np.array([math.cos(math.radians(r.latitude)) * math.cos(math.radians(r.longitude)),
                     math.cos(math.radians(r.latitude)) * math.sin(math.radians(r.longitude)),
                     math.sin(math.radians(r.latitude))]) for r in got]
    assert brute_force_assign(xyz, centers) == [r.hotspot for r in got]
    for c in centers:
        lat, lon = center_coordinates(*c)
        assert min(abs(lat - t[0]) + abs(lon - t[1]) for t in truth) < 0.1
