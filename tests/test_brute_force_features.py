"""Range and occurrence features rebuilt row by row in plain Python and compared."""

import math
import os
import re
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from threatscape.functions import MISSING_TOKENS
from threatscape.plans import dataset

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ALIASES = {"sci_name": "scientific_name", "class": "class_name", "order_": "order_name",
           "family": "family_name", "genus": "genus_name", "shape_area": "range_area",
           "shape_leng": "range_length", "shape_length": "range_length"}


def missing(v):
    return None if v is None or v == "" or v in MISSING_TOKENS else v


def number(v):
    if v is None:
        return None
    t = v.strip()
    if NUMBER.fullmatch(t):
        return float(t)
    if re.fullmatch(r"[+-]?(inf|infinity)", t.lower()):
        return -math.inf if t.startswith("-") else math.inf
    return None


def key(v):
    return None if v is None else v.strip().lower()


def flag(v):
    return 1 if v is not None and v.strip().lower() in ("true", "1", "yes", "y") else 0


def dbf_rows(data):
    if len(data) < 32 or (data[0] & 7) != 3:
        return None
    n, hl, rl = struct.unpack("<IHH", data[4:12])
    if hl > len(data):
        return None
    fields, pos, off = {}, 32, 1
    while pos < hl and data[pos] != 0x0D:
        d = data[pos:pos + 32]
        fields[d[:11].split(b"\0")[0].decode().lower()] = (chr(d[11]), off, d[16])
        off += d[16]
        pos += 32
    if "sci_name" not in fields or len(data) < hl + n * rl:
        return None
    out = []
    for i in range(n):
        rec = data[hl + i * rl: hl + (i + 1) * rl]
        if rec[:1] != b" ":
            continue
        row = {}
        for name, (t, o, ln) in fields.items():
            raw = rec[o:o + ln].decode("latin-1")
            if t in "NF":
                s = raw.strip(" \0*")
                row[name] = float(s) if s else None
            elif t == "L":
                row[name] = "true" if raw[:1] in "TtYy" else "false" if raw[:1] in "FfNn" else None
            else:
                row[name] = raw.rstrip(" \0")
        out.append({ALIASES.get(k, k): v for k, v in row.items()})
    return out


def mode(values):
    counts = Counter(v for v in values if v is not None)
    if not counts:
        return None
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_range_features_match_python(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    records = []
    for f in pq.read_table(os.path.join(small_dir, "range_files.parquet")).to_pylist():
        if f["path"].endswith(".dbf"):
            records += dbf_rows(f["content"]) or []
    for b in pq.read_table(os.path.join(small_dir, "range_basins.parquet")).to_pylist():
        row = {ALIASES.get(k, k): (missing(v) if isinstance(v, str) else v) for k, v in b.items()}
        for c in ("range_area", "range_length", "yrcompiled"):
            row[c] = number(row.get(c))
        records.append(row)
    groups = defaultdict(list)
    for r in records:
        k = key(r.get("scientific_name"))
        if k is not None:
            groups[k].append(r)
    want = {}
    for k, rows in groups.items():
        areas = [r.get("range_area") for r in rows if r.get("range_area") is not None]
        lengths = [r.get("range_length") for r in rows if r.get("range_length") is not None]
        years = [r.get("yrcompiled") for r in rows if r.get("yrcompiled") is not None]
        want[k] = (mode(r.get("scientific_name") for r in rows), mode(r.get("category") for r in rows),
                   mode(r.get("class_name") for r in rows), mode(r.get("legend") for r in rows),
                   round(sum(areas), 6), len(rows), max(flag(r.get("marine")) for r in rows),
                   max(flag(r.get("freshwater")) for r in rows), max(years) if years else None,
                   round(sum(lengths), 6))
    got = {r.scientific_name_clean: (r.scientific_name_spatial, r.category_spatial, r.class_spatial, r.legend,
                                     round(r.range_area, 6), r.num_spatial_records, r.has_marine,
                                     r.has_freshwater, r.yrcompiled, round(r.range_length, 6))
           for r in dataset.range_features_job(spark, small_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_occurrence_features_match_python(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    agg = defaultdict(lambda: [0, set(), [], []])
    for r in pq.read_table(os.path.join(small_dir, "occurrences.parquet")).to_pylist():
        k = key(missing(r["species"]))
        lat, lon = number(missing(r["decimalLatitude"])), number(missing(r["decimalLongitude"]))
        if k is None or lat is None or lon is None:
            continue
        a = agg[k]
        a[0] += 1
        if missing(r["countryCode"]) is not None:
            a[1].add(r["countryCode"])
        a[2].append(lat)
        a[3].append(lon)
    want = {k: (a[0], len(a[1]), min(a[2]), max(a[3]), (max(a[2]) - min(a[2])) * (max(a[3]) - min(a[3])))
            for k, a in agg.items()}
    got = {r.scientific_name_clean: (r.gbif_occurrence_count, r.gbif_country_count, r.lat_min, r.lon_max,
                                     r.gbif_geo_spread)
           for r in dataset.occurrence_features_job(spark, small_dir).collect()}
    assert got == want


def python_features(data_dir):
    records = []
    for f in pq.read_table(os.path.join(data_dir, "range_files.parquet")).to_pylist():
        if f["path"].endswith(".dbf"):
            records += dbf_rows(f["content"]) or []
    for b in pq.read_table(os.path.join(data_dir, "range_basins.parquet")).to_pylist():
        row = {ALIASES.get(k, k): (missing(v) if isinstance(v, str) else v) for k, v in b.items()}
        for c in ("range_area", "range_length", "yrcompiled"):
            row[c] = number(row.get(c))
        records.append(row)
    groups = defaultdict(list)
    for r in records:
        k = key(r.get("scientific_name"))
        if k is not None:
            groups[k].append(r)
    out = {}
    for k, rows in groups.items():
        years = [r["yrcompiled"] for r in rows if r.get("yrcompiled") is not None]
        out[k] = {"category": mode(r.get("category") for r in rows),
                  "class": mode(r.get("class_name") for r in rows),
                  "area": sum(r["range_area"] for r in rows if r.get("range_area") is not None),
                  "n": len(rows), "marine": max(flag(r.get("marine")) for r in rows),
                  "year": max(years) if years else None}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dataset_rows_match_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    feats = python_features(data_dir)
    occ = Counter()
    for r in pq.read_table(os.path.join(data_dir, "occurrences.parquet")).to_pylist():
        k = key(missing(r["species"]))
        if k is not None and number(missing(r["decimalLatitude"])) is not None \
                and number(missing(r["decimalLongitude"])) is not None:
            occ[k] += 1
    want = {}
    for a in pq.read_table(os.path.join(data_dir, "assessments.parquet")).to_pylist():
        k = key(missing(a["scientific_name"]))
        f = feats.get(k) if k is not None else None
        cat = missing(a["category"])
        cat = cat if cat is not None else (f["category"] if f else None)
        cls = missing(a["class_name"])
        cls = cls if cls is not None else (f["class"] if f else None)
        if cat not in ("LC", "NT", "VU", "EN", "CR"):
            continue
        area = f["area"] if f else 0.0
        want[a["assessment_id"]] = (cat, cls, int(cat in ("VU", "EN", "CR")), round(area, 6),
                                    f["n"] if f else 0, f["marine"] if f else 0,
                                    (f["year"] if f and f["year"] is not None else 0.0),
                                    round(math.log1p(max(area, 0.0)), 9), occ.get(k, 0) if k else 0)
    got = {r.assessment_id: (r.category_final, r.class_final, r.threatened, round(r.range_area, 6),
                             r.num_spatial_records, r.has_marine, r.yrcompiled, round(r.log_range_area, 9),
                             r.gbif_occurrence_count)
           for r in dataset.build_dataset_job(spark, data_dir).collect()}
    assert got == want
