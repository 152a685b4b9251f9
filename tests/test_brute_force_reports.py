"""Report queries on real tables compared with pandas computations of the same rules."""

import bisect
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from threatscape.plans import dashboard, dataset

FOLDERS = ["sf0.001", "odd"]


def served_pdf(spark, data_dir):
    return dashboard.served_table_job(spark, data_dir).toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_rate_by_range_bin_matches_qcut(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = [r for r in dashboard.served_table_job(spark, data_dir).collect() if (r.range_area or 0) > 0 and r.log_range_area is not None]
    values = sorted(r.log_range_area for r in rows)
    edges = []
    for fifth in range(6):  # linear interpolation between the neighbouring ranks
        place = fifth * (len(values) - 1) / 5
        low = int(place)
        high = min(low + 1, len(values) - 1)
        edges.append(values[low] + (values[high] - values[low]) * (place - low))
    edges = sorted(set(edges))
    bins = {}
    for r in rows:
        bins.setdefault(max(bisect.bisect_left(edges, r.log_range_area) - 1, 0), []).append(r)
    got = dashboard.rate_by_range_bin_job(spark, data_dir).toPandas().set_index("bin")
    assert list(got.index) == sorted(bins)
    for place, members in bins.items():
        row, areas = got.loc[place], [r.log_range_area for r in members]
        assert row.n_species == sum(r.scientific_name is not None for r in members)
        assert row.threatened_percentage == pytest.approx(100 * sum(r.threatened for r in members) / len(members))
        assert row.range_label == f"{min(areas):.1f}–{max(areas):.1f}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_histogram_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    df = served_pdf(spark, data_dir)
    m = df[(df.range_area > 0) & df.log_range_area.notna()]
    lo, hi = m.log_range_area.min(), m.log_range_area.max()
    span = hi - lo
    step = next(s for e in range(-6, 6) for s in (1 * 10.0 ** e, 2 * 10.0 ** e, 5 * 10.0 ** e)
                if span / s <= 40) if span > 0 else 1.0
    start = math.floor(lo / step) * step
    b = max(1, math.ceil((hi - start) / step))
    want = {}
    for x, t in zip(m.log_range_area, m.threatened):
        k = (min(math.floor((x - start) / step), b - 1), "Threatened" if t == 1 else "Not threatened")
        want[k] = want.get(k, 0) + 1
    got = {(round((r.bin_start - start) / step), r.status): r.n
           for r in dashboard.range_histogram_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    df = served_pdf(spark, data_dir).sort_values("assessment_id")
    names = df.scientific_name.fillna("").str.lower().tolist()
    commons = df.main_common_name.fillna("").str.lower().tolist()
    ids = df.assessment_id.tolist()
    want = {}
    for q in pq.read_table(os.path.join(data_dir, "name_queries.parquet")).to_pylist():
        text = q["query_text"].strip().lower()
        if not text:
            continue
        hits = [i for i, s, c in zip(ids, names, commons) if text in s or text in c][:30]
        if hits:
            want[q["query_id"]] = hits
    got = {}
    for r in dashboard.search_names_job(spark, data_dir).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.assessment_id))
    assert {k: [a for _, a in sorted(v)] for k, v in got.items()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_taxonomy_options_match_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    tree = {}
    for r in dashboard.served_table_job(spark, data_dir).collect():
        if r.class_final != "Unknown":
            families = tree.setdefault(r.class_final, {}).setdefault(r.order_final, set())
            families.add(r.family_final)
    want = set()
    for name, orders in tree.items():
        want.add(("class", None, None, name))
        for order in orders.keys() - {"Unknown"} or {"Unknown"}:
            want.add(("order", name, None, order))
            want |= {("family", name, order, family) for family in orders.get(order, set()) - {"Unknown"} or {"Unknown"}}
    got = {(r.kind, r.class_final, r.order_final, r.value)
           for r in dashboard.taxonomy_options_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_group_rates_match_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = dashboard.served_table_job(spark, data_dir).collect()
    for level, k in (("class_final", 10), ("order_final", 10)):
        named, all_rows, threatened = Counter(), Counter(), Counter()
        for r in rows:
            named[r[level]] += r.scientific_name is not None
            all_rows[r[level]] += 1
            threatened[r[level]] += r.threatened
        want = {(g, n, round(threatened[g] / all_rows[g], 12)) for g, n in named.items() if n >= k and g != "Unknown"}
        got = {(r.group_value, r.n_species, round(r.threatened_rate, 12))
               for r in dashboard.group_rates_job(spark, data_dir, level, k).collect()}
        assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_views_match_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ds = dataset.published_dataset(spark, data_dir).toPandas()
    sv = served_pdf(spark, data_dir)

    counts = ds.class_final.dropna().value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.class_final, r.n) for r in dashboard.top_classes_job(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(top)]

    top_names = [c for c, _ in top]
    sub = ds[ds.class_final.isin(top_names)]
    codes = [c for c in ("LC", "NT", "VU", "EN", "CR") if c in set(sub.category_final)]
    want = {}
    for c in top_names:
        rows = sub[sub.class_final == c]
        for code in codes:
            n = int((rows.category_final == code).sum())
            want[(c, code)] = (n, round(n / len(rows), 12))
    got = {(r.class_final, r.category_final): (r.n, round(r.share, 12))
           for r in dashboard.class_status_shares_job(spark, data_dir).collect()}
    assert got == want

    orders = {}
    for order, name, threatened in zip(ds.order_final, ds.scientific_name_clean, ds.threatened):
        if isinstance(order, str):
            orders.setdefault(order, []).append((isinstance(name, str), threatened))
    large = {order: sum(named for named, _ in members) for order, members in orders.items()}
    share = {order: sum(t for _, t in members) / len(members) for order, members in orders.items()}
    best = sorted((order for order, n in large.items() if n >= 50), key=lambda order: (-share[order], order))[:15]
    got = [(r.order_final, r.n_species) for r in dashboard.order_summary_job(spark, data_dir).orderBy("rank").collect()]
    assert got == [(order, large[order]) for order in best]

    k = dashboard.overview_kpis_job(spark, data_dir).first()
    assert (k.n_names, k.n_threatened, k.n_classes, k.n_with_range) == (
        sv.scientific_name.dropna().nunique(), int(sv.threatened.sum()), sv.class_final.nunique(),
        int((sv.range_area > 0).sum()))

    dist = {r.code: r.n for r in dashboard.status_distribution_job(spark, data_dir).collect()}
    assert dist == {c: int((sv.category_final == c).sum()) for c in ("LC", "NT", "VU", "EN", "CR")}

    comp = {(r.group_value, r.code): r.n for r in dashboard.group_composition_job(spark, data_dir, min_size=10).collect()}
    ranking = [r.group_value for r in dashboard.group_ranking_job(spark, data_dir, min_size=10).collect()]
    assert {g for g, _ in comp} == set(ranking)
    for g in ranking:
        for c in ("LC", "NT", "VU", "EN", "CR"):
            assert comp[(g, c)] == int(((sv.class_final == g) & (sv.category_final == c)).sum())


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_source_coverage_matches_pandas(spark, data_root, folder):
    from threatscape.plans import quality

    data_dir = os.path.join(data_root, folder)
    sv = served_pdf(spark, data_dir)
    g = sv.groupby("class_final")
    want = {c: (len(d), round(d.threatened.mean(), 12), round((d.range_area > 0).mean(), 12),
                round((d.gbif_occurrence_count > 0).mean(), 12)) for c, d in g}
    got = {r.class_final: (r.n_rows, round(r.threatened_share, 12), round(r.mapped_share, 12),
                           round(r.sighted_share, 12))
           for r in quality.class_source_coverage_job(spark, data_dir).collect()}
    assert got == want


def test_habitat_rates_match_pandas(spark, data_root):
    from threatscape.plans import quality

    data_dir = os.path.join(data_root, "sf0.001")
    sv = served_pdf(spark, data_dir)
    g = sv.groupby(["has_marine", "has_terrestrial", "has_freshwater"])
    want = {k: (len(d), round(d.threatened.mean(), 12)) for k, d in g}
    got = {(r.has_marine, r.has_terrestrial, r.has_freshwater): (r.n_rows, round(r.threatened_share, 12))
           for r in quality.habitat_rates_job(spark, data_dir).collect()}
    assert got == want
