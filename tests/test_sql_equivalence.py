"""Every report with equivalent SQL matches DuckDB on the same tables."""

import pytest

from quarry.reports import air, logs, measurements, sales, sensors
from tests.compare import diff, duck

MODULES = (air, logs, measurements, sales, sensors)
HELPERS = {"CURRENT_READINGS_SQL", "PARSED_REQUESTS_SQL", "STAMP_TIME_SQL", "SUMMARY_SELECT_SQL", "DEDUP_SQL", "ACCESS_LOG_ARCHIVE_SQL"}
CASES = [
    (m, name[:-4].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and name not in HELPERS
]


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_matches_duckdb_sql(spark, module, query, scale, request):
    folder = request.getfixturevalue(scale)
    df = getattr(module, query)(spark, folder)
    problem = diff(df, duck(folder), getattr(module, query.upper() + "_SQL"))
    assert problem is None, problem
