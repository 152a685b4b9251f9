"""Ranges, fragments and reserves against plain searches, on small made-up sightings."""

import math
import random
from collections import defaultdict

import numpy as np

from threatscape.operators.cover import greedy_cover
from threatscape.plans import geography

KEY = "scientific_name_clean"
SIGHTINGS = f"{KEY} string, latitude double, longitude double"


def made_up(seed, n, species):
    rng = random.Random(seed)
    return [(rng.choice(species), round(rng.uniform(-9, 9), 2), round(rng.uniform(-9, 9), 2)) for _ in range(n)]


def area_by_directions(points):
    """Area of the convex polygon round some points: edges are pairs with all others on one side."""
    area = 0.0
    for ax, ay in points:
        for bx, by in points:
            sides = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in points if (x, y) not in ((ax, ay), (bx, by))]
            if (ax, ay) != (bx, by) and sides and min(sides) > 0:
                area += (ax * by - bx * ay) / 2
    return area


def test_range_estimates_match_a_search_over_all_edges(spark):
    rows = made_up(1, 300, ["hot"] * 9 + ["rare"]) + [("one", 5.0, 5.0)] * 3 + [("line", 0.0, float(i)) for i in range(4)] + [
        ("one", 0.0, 0.0), ("gone", 91.0, 0.0), ("gone", 0.0, float("nan")), ("pole", 90.0, 180.0)]
    points = defaultdict(list)
    for name, lat, lon in rows:
        if abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0):
            points[name].append((6371 * math.radians(lon), 6371 * math.sin(math.radians(lat))))
    got = {r[KEY]: r for r in geography.occurrence_range_estimates(spark.createDataFrame(rows, SIGHTINGS).repartition(3)).collect()}
    assert got.keys() == points.keys() == {"hot", "rare", "one", "line", "pole"}
    for name, at in points.items():
        occupied = 4.0 * len({(x // 2, y // 2) for x, y in at})
        assert (got[name]["n_records"], got[name]["aoo_km2"]) == (len(at), occupied)
        assert math.isclose(got[name]["eoo_km2"], max(area_by_directions(set(at)), occupied), rel_tol=1e-9), name


def test_corners_of_repeated_and_aligned_points():
    x, y = np.array([0.0, 1, 2, 2, 2, 0, 0, 1, 0]), np.array([0.0, 0, 0, 1, 2, 2, 1, 1, 0])
    assert sorted({(a, b) for a, b in zip(x[geography.corners(x, y)], y[geography.corners(x, y)])}) == [(0, 0), (0, 2), (2, 0), (2, 2)]


def test_fragments_touch_at_corners_and_across_the_date_line(spark):
    rows = [("a", 10.5, 179.5), ("a", 11.5, -179.5), ("a", 11.5, -179.5), ("a", 13.5, -179.5), ("a", 90.0, 10.0), ("a", 89.0, -170.0),
            ("b", 12.5, -179.5), ("a", 0.0, 0.0)]
    got = geography.population_fragments(spark.createDataFrame(rows, SIGHTINGS)).collect()
    assert sorted(map(tuple, got)) == [("a", 10, 179, 2, 3), ("a", 13, -180, 1, 1), ("a", 89, -170, 1, 1), ("a", 89, 10, 1, 1), ("b", 12, -180, 1, 1)]


def test_species_are_handled_in_batches_that_keep_each_whole(spark):
    rows = made_up(3, 400, [f"s{i}" for i in range(40)] + ["hot"] * 20)
    sightings = spark.createDataFrame(rows, SIGHTINGS)
    fragments, estimates = geography.population_fragments(sightings), geography.occurrence_range_estimates(sightings)
    for table in (fragments, estimates):  # one call for each species would cost more than its work
        assert "FlatMapGroupsInPandas" not in table._jdf.queryExecution().toString()
    wanted = sorted(map(tuple, fragments.collect())), sorted(map(tuple, estimates.collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert (sorted(map(tuple, fragments.collect())), sorted(map(tuple, estimates.collect()))) == wanted
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    cells = {(name, math.floor(lat), math.floor(lon)) for name, lat, lon in rows}
    assert sum(row[3] for row in wanted[0]) == len(cells) and sum(row[4] for row in wanted[0]) == len(rows)


def greedy(cells):
    left, steps, everything = dict(cells), [], set().union(*cells.values())
    covered = set()
    while covered != everything:
        site = min(left, key=lambda c: (-len(left[c] - covered), c))
        new = len(left[site] - covered)
        covered |= left.pop(site)
        steps.append((len(steps) + 1, *site, len(cells[site]), new, len(covered) / len(everything)))
    return steps


def test_cover_equals_one_choice_at_a_time(spark):
    for seed in range(3):
        rng = random.Random(seed)
        rows = [(rng.randint(-3, 3), rng.randint(-3, 3), f"s{int(rng.paretovariate(0.6)) % 60}") for _ in range(250)]
        cells = defaultdict(set)
        for lat, lon, name in rows:
            cells[lat, lon].add(name)
        frame = spark.createDataFrame(rows + [(None, 1, "x"), (1, 1, None)], "lat int, lon int, name string")
        assert list(map(tuple, greedy_cover(frame, ["lat", "lon"], "name").orderBy("site_rank").collect())) == greedy(cells)
    assert greedy_cover(frame.limit(0), ["lat", "lon"], "name").count() == 0


def test_reserves_hold_threatened_species_only(spark):
    seen = spark.createDataFrame([("a", 1.5, 1.5), ("b", 1.5, 1.6), ("c", 2.5, 1.5), ("safe", 3.5, 1.5), ("a", 0.0, 0.0)], SIGHTINGS)
    dataset = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), ("c", 1), ("safe", 0), ("unseen", 1), (None, 1)], f"{KEY} string, threatened int")
    got = geography.reserve_selection(seen, dataset)
    assert got.columns == ["site_rank", "cell_lat", "cell_lon", "n_threatened", "n_new", "covered_share"]
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, 2, 2, 2 / 3), (2, 2, 1, 1, 1, 1.0)]
