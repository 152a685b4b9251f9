import math
import os

import duckdb
import pytest

from threatscape.plans import dataset


def duck(data_dir, sql):
    con = duckdb.connect()
    for name in ("assessments", "occurrences"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql", [
    (dataset.load_assessments_job, dataset.LOAD_ASSESSMENTS_SQL),
    (dataset.load_occurrences_job, dataset.LOAD_OCCURRENCES_SQL),
    (dataset.occurrence_features_job, dataset.OCCURRENCE_FEATURES_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_portable_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(norm(v) for v in r) for r in job(spark, data_dir).collect()]
    want = [tuple(norm(v) for v in r) for r in duck(data_dir, sql)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
