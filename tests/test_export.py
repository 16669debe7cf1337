"""Both report folders share one timestamp and read back equal to their reports."""

from __future__ import annotations

import tempfile

import fixture
from compare import as_bag
from pyspark.sql import functions as F

from revisa.operators import decisions, prepare, report
from revisa.plans import jobs
from revisa.plans.review import export_reports
from revisa.sources.report_sink import read_workbooks


def test_export_reports_round_trip(spark):
    requests = prepare.prepare_requests(fixture.requests(spark), keep_source=True)
    full = report.full_report(requests, fixture.headers(spark), decisions.fold_decisions(fixture.events(spark)))
    out = tempfile.mkdtemp(prefix="revisa-export-")
    result = export_reports(full, out, "20260301_0930")
    assert result.full_folder.endswith("relatorio_completo_pareceres_20260301_0930")
    assert result.not_rejected_folder.endswith("relatorio_nao_indeferidos_20260301_0930")
    columns = list(report.REPORT_HEADERS)
    header = [report.REPORT_HEADERS[c] for c in columns]
    for folder, expected in (
        (result.full_folder, result.full_report),
        (result.not_rejected_folder, decisions.not_rejected(result.full_report)),
    ):
        back = read_workbooks(spark, folder, header, columns, {"nusp": "bigint"}).orderBy("position")
        want = expected.orderBy("request_id").select(*columns)
        assert [tuple(r)[: len(columns)] for r in back.collect()] == [tuple(r) for r in want.collect()]
    manifest = result.manifest.agg(F.sum("rows")).first()[0]
    assert manifest == 6 + 4
    assert as_bag(result.full_report.collect()) == as_bag(full.collect())


def test_manifest_of_an_earlier_export_is_read_from_its_folder(spark, small_dir):
    out = tempfile.mkdtemp(prefix="revisa-export-")
    full = jobs.export_reports(spark, small_dir, out).count()
    listed = jobs.report_manifest(spark, small_dir, out).where("report = 'relatorio_completo_pareceres'")
    assert listed.agg(F.sum("rows")).first()[0] == full


def test_report_manifest_counts_both_reports(spark, small_dir):
    manifest = jobs.report_manifest(spark, small_dir).collect()
    by_report = {}
    for r in manifest:
        by_report[r.report] = by_report.get(r.report, 0) + r.rows
    full = jobs.apply_decisions(spark, small_dir).count()
    kept = jobs.not_rejected(spark, small_dir).count()
    assert by_report == {"relatorio_completo_pareceres": full, "relatorio_nao_indeferidos": kept}
    assert len({r.ts for r in manifest}) == 1 and all(r.file.endswith(".xlsx") for r in manifest)
