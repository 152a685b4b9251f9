"""Risk over time, calibrated risk and name suggestions against plain versions, on small made-up rows."""

import random
from datetime import datetime, timezone
from threatscape.plans.risk import STATUS_WEIGHTS, calibrated, status_index_by_year


def test_index_follows_each_species_through_the_years(spark):
    rng, rows = random.Random(5), []
    for i in range(150):
        at = datetime(rng.randint(2001, 2009), rng.choice([1, 12]), rng.choice([1, 31]), rng.choice([0, 23]), tzinfo=timezone.utc)
        rows.append((rng.randrange(1000) * 1000 + i, rng.randrange(40), rng.choice(["AVES", "Aves", None]), at,
                     rng.choice([*STATUS_WEIGHTS, "DD", "Lc", None]), rng.choice(["Global", "Global", "Europe"])))
    used = [r for r in rows if r[5] == "Global" and r[4] in STATUS_WEIGHTS]
    years, species = [r[3].year for r in used], {}
    for r in sorted(used, key=lambda r: (r[3], r[0])):
        species.setdefault(r[1], []).append(r)
    want = {}
    for year in range(min(years), max(years) + 1):
        for history in species.values():
            name = next((r[2] for r in reversed(history) if r[2]), "Unknown")
            last = [r for r in history if r[3].year <= year] or history[:1]
            n, total = want.get((name, year), (0, 0))
            want[name, year] = n + 1, total + STATUS_WEIGHTS[last[-1][4]]
    frame = spark.createDataFrame(rows, "assessment_id long, taxonid long, class_name string, assessment_date timestamp, category string, scope string")
    got = {(r[0], r[1]): (r[2], round(r[3], 9)) for r in status_index_by_year(frame).collect()}
    assert got == {key: (n, round(1 - total / (5 * n), 9)) for key, (n, total) in want.items()}
    assert status_index_by_year(frame.limit(0)).count() == 0


def pooled(rows):
    """Isotonic fit: neighbouring groups merge while the earlier one's mean isn't smaller."""
    groups = []
    for score in sorted({s for s, _ in rows}):
        labels = [y for s, y in rows if s == score]
        groups.append(([score], sum(labels), len(labels)))
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            b, a = groups.pop(), groups.pop()
            groups.append((a[0] + b[0], a[1] + b[1], a[2] + b[2]))
    return {score: total / n for scores, total, n in groups for score in scores}


def test_calibration_is_the_isotonic_fit(spark):
    rng = random.Random(3)
    rows = [(s, int(rng.random() < s)) for s in (round(rng.random(), 2) for _ in range(400))]
    for case in (rows, [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], [(0.5, 1), (0.5, 0)]):
        want = pooled(case)
        got = calibrated(spark.createDataFrame(case, "p double, y int"), "p", "y").collect()
        assert len(got) == len(case) and all(abs(r["calibrated"] - want[r["p"]]) < 1e-9 for r in got)


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
