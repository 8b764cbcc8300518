"""Distances, nearest neighbours and groups against brute force, on rows built here."""

import math
import random
from collections import Counter

from monutally.operators import nearby
from monutally.plans import jobs


def km(a, b):
    (la, lo), (lb, lob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lob - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_only_plain_decimals_in_range_are_usable(spark):
    rows = [("50.1", "30"), ("-90", "+180."), ("90.01", "1"), ("5e1", "30"), (" 50", "30"), (None, "30"), ("50", "181"), ("NaN", "1")]
    got = nearby.usable_coordinates(spark.createDataFrame(rows, "lat string, lon string")).collect()
    assert [tuple(r) for r in got] == [(50.1, 30.0), (-90.0, 180.0)] + [(None, None)] * 6
    numbers = spark.createDataFrame([(50.0, 30.0), (float("nan"), 1.0), (None, 1.0)], "lat double, lon double")
    assert [r.lat for r in nearby.usable_coordinates(numbers).collect()] == [50.0, None, None]


def test_nearest_at_any_distance(spark):
    rng = random.Random(6)
    towns = [(f"T{i:02}", rng.uniform(48, 50), rng.uniform(30, 33)) for i in range(40)]
    towns += [("east", 0.0, 179.9), ("pole", 89.5, 10.0), ("twin-b", -40.0, 20.0), ("twin-a", -40.0, 20.0), ("lost", None, 5.0)]
    points = [(rng.uniform(47, 51), rng.uniform(29, 34)) for _ in range(60)]
    points += [(0.0, -179.9), (89.9, -170.0), (-41.0, 20.0), (-80.0, -100.0), (None, 3.0)]
    found = nearby.nearest(
        spark.createDataFrame(points + points[:3], "lat double, lon double"),
        spark.createDataFrame(towns, "code string, lat double, lon double"),
        "code",
    ).collect()
    assert len(found) == len(points) - 1
    for r in found:
        best = min((round(km((r.lat, r.lon), (la, lo)), 9), code) for code, la, lo in towns if la is not None)
        assert r.nearest == best[1] and abs(r.distance_km - best[0]) < 1e-6
    nowhere = spark.createDataFrame([], "code string, lat double, lon double")
    assert nearby.nearest(spark.createDataFrame(points, "lat double, lon double"), nowhere, "code").count() == 0


def test_groups_equal_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for center in ((50.0, 30.0), (50.03, 30.02), (10.0, 179.999), (89.999, 0.0)):
        # Dense enough for many positions in a cell, and for gaps close to the limit.
        rows += [(f"m{len(rows) + k}", center[0] + rng.gauss(0, 0.02), center[1] + rng.gauss(0, 0.03)) for k in range(70)]
    rows = [(i, min(la, 90.0), lo if lo <= 180 else lo - 360) for i, la, lo in rows]
    rows += [("far", -30.0, 5.0), ("m0", 50.4, 30.4), ("M0", 50.4, 30.4), ("chain", 50.4 + 0.0179, 30.4)]
    positions = spark.createDataFrame(rows + rows[:5] + [(None, 1.0, 1.0), ("nowhere", None, None)], "id string, lat double, lon double")
    root = {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (a, *at) in enumerate(rows):
        for b, *other in rows[:n]:
            if km(at, other) <= 1:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    sizes = Counter(find(i) for i in root)
    found = nearby.groups_within(positions, 1).collect()
    assert {r.id: (r.group_id, r.members) for r in found} == {i: (find(i), sizes[find(i)]) for i in root}
    assert len(found) == len(root) and nearby.groups_within(positions.limit(0), 1).count() == 0


def test_location_by_name_then_by_coordinates(spark, tmp_path):
    monuments = spark.createDataFrame(
        [
            ("46-227-0140", "a", "м. Липки", None, "50.0", "30.0"),
            ("46-227-0141", "b", "Невідоме", None, "50.0", "30.0"),
            ("46-227-0142", "c", None, None, "50.0", "east"),
            (None, "d", "Липки", "d.jpg", "51.2", "31.0"),
        ],
        "id string, name string, municipality string, image string, lat string, lon string",
    )
    code_map = spark.createDataFrame(
        [("UA46000000000000001", "4622700000", "C", "Липки")], "katotth string, koatuu string, category string, name string"
    )
    places = spark.createDataFrame(
        [("UA4600000000", 40.0, 20.0), ("UA4600000001", 50.0, 30.1), ("UA4600000002", 51.0, 31.0)],
        "adm4_pcode string, lat double, lon double",
    )
    got = jobs.catalogue_location_job(spark, monuments, code_map, places, str(tmp_path / "located")).collect()
    assert {r.id: (r.adm4, r.method, r.distance_km and round(r.distance_km, 3)) for r in got} == {
        "46-227-0140": ("UA4600000000", "name", None),
        "46-227-0141": ("UA4600000001", "nearest", round(km((50, 30), (50, 30.1)), 3)),
        "46-227-0142": (None, "none", None),
        None: ("UA4600000002", "nearest", round(km((51.2, 31), (51, 31)), 3)),
    }


def test_search_starts_smaller_among_crowded_targets(spark):
    def radius(step):
        targets = spark.range(400).selectExpr(f"50 + id % 20 * {step} AS lat", f"30 + id div 20 * {step} AS lon")
        return nearby._first_radius(nearby._on_sphere(targets))

    assert radius(0.2) == nearby.FIRST_RADIUS_KM and radius(0.002) < 1


def test_cells_meet_their_neighbours_in_few_blocks(spark):
    cells = spark.range(-2000, 2000).selectExpr("struct(id % 13 AS x, id div 13 % 17 AS y, id div 221 AS z) AS cell")
    blocks = cells.select("cell", nearby._later_blocks().alias("blocks")).collect()
    for (x, y, z), reached in blocks:
        later = [(a, b, c) for a, b, c in nearby._around(2) if (a, b, c) > (0, 0, 0)]
        assert {((x + a) // 8, (y + b) // 8, (z + c) // 8) for a, b, c in later} <= {tuple(b) for b in reached}
    assert sum(len(b) for _, b in blocks) < 4 * len(blocks)
