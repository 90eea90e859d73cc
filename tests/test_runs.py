"""Both runs write the same reports as the single jobs, and log every step."""

import pytest

from tessera.plans import education_jobs as edj
from tessera.plans import energy_jobs as enj
from tessera.plans import runs

RUNS = {
    "education": (runs.education_run, runs.EDUCATION_REPORTS, edj, ["high_scores", "student_totals", "academic_records", "major_performance"]),
    "energy": (runs.energy_run, runs.ENERGY_REPORTS, enj, ["high_consumption", "consumer_totals", "region_energy"]),
}


@pytest.mark.parametrize("name", RUNS)
def test_a_run_reports_what_the_single_jobs_do(spark, small, tmp_path, name):
    run, reports, jobs, more = RUNS[name]
    steps = {r["step"]: r for r in run(spark, small, str(tmp_path)).collect()}
    for report in [*reports, *more]:
        written = spark.read.parquet(str(tmp_path / report))
        single = getattr(jobs, f"{report}_job")(spark, small)
        assert written.dtypes == single.dtypes, report
        rows = lambda df: sorted(map(repr, df.collect()))
        assert rows(written) == rows(single), report
        assert steps[report]["rows"] == written.count() > 0
    model = steps["placement_model" if name == "education" else "demand_model"]
    assert model["rows"] == 1 and "=" in model["detail"]
