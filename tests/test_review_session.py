"""The whole review run writes outputs equal to each job's own result."""

from __future__ import annotations

import tempfile
from pathlib import Path

from compare import as_bag

from revisa.operators import prepare
from revisa.plans import jobs
from revisa.plans.review import run_review_session
from revisa.sources.tables import ReviewTables


def test_session_outputs_equal_the_jobs(spark, small_dir):
    out = f"{tempfile.mkdtemp(prefix='revisa-session-')}/run"
    kpis = run_review_session(spark, ReviewTables(spark, small_dir), out, "20260302_1000")
    assert as_bag(kpis.collect()) == as_bag(jobs.review_kpis(spark, small_dir).collect())
    for name in ("top_courses", "period_distribution", "student_dossiers"):
        folder = "dossiers" if name == "student_dossiers" else name
        written = spark.read.parquet(f"{out}/{folder}").collect()
        assert as_bag(written) == as_bag(getattr(jobs, name)(spark, small_dir).collect()), name
    decided = spark.read.parquet(f"{out}/decisions").collect()
    assert as_bag(decided) == as_bag(jobs.fold_decisions(spark, small_dir).collect())
    prepared = spark.read.parquet(f"{out}/prepared/requests").select(*prepare.REQUEST_COLUMNS).collect()
    assert as_bag(prepared) == as_bag(jobs.clean_key(spark, small_dir).join(
        jobs.prepare_inputs(spark, small_dir), ["request_id", "nusp"]).collect())
    counts = spark.read.parquet(f"{out}/prepared/invalid_key_counts").collect()
    assert as_bag(counts) == as_bag(jobs.invalid_key_counts(spark, small_dir).collect())
    reports = sorted(p.name for p in Path(out, "reports").iterdir())
    names = ["dados", "manifesto", "relatorio_completo_pareceres", "relatorio_nao_indeferidos"]
    assert reports == [f"{name}_20260302_1000" for name in names]
