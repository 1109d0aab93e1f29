"""Every job with reference SQL agrees with it, on a sample and on the odd tables."""

import pytest

from compare import duck_with_views, same_rows
from tidemark import jobs
from tidemark.jobs_sql import REFERENCE_SQL

# Jobs that store tables run once, on the sample; the others also on the odd tables.
STORING = {
    "quarantine_sink",
    "star_refresh",
    "mart_refresh",
    "fact_month_layout",
    "fact_month_slice",
    "incremental_silver_merge",
    "incremental_mart_refresh",
    "silver_snapshot",
}
CASES = [(name, "sf0.001") for name in sorted(REFERENCE_SQL)] + [
    (name, "odd") for name in sorted(REFERENCE_SQL) if name not in STORING
]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    source = f"{data_dir}/{folder}"
    con = duck_with_views(source)
    problems = same_rows(getattr(jobs, name)(spark, source), con.sql(REFERENCE_SQL[name]))
    assert not problems, "\n".join(problems)
