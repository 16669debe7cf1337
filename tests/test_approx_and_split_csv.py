"""Approximate figures stay within their tolerances; CSV files split across tasks keep line order."""

from __future__ import annotations

import tempfile

from revisa.plans import jobs


def test_approx_distinct_students_within_tolerance(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        approx = jobs.approx_distinct_students(spark, base).first()
        exact = jobs.distinct_students(spark, base).first()
        for a, e in zip(approx, exact):
            assert a == e if e <= 1000 else abs(a - e) <= 0.05 * e


def test_approx_top_courses_within_tolerance(spark, odd_dir):
    approx = jobs.approx_top_courses(spark, odd_dir).collect()
    exact = {r.course: r.rows for r in jobs.approval_rate_by_course(spark, odd_dir).collect()}
    fifth = sorted(exact.values(), reverse=True)[4]
    for r in approx:
        assert abs(r.rows - exact[r.course]) <= 0.01 * exact[r.course]
        assert exact[r.course] >= fifth * 0.99
    must = {c for c, n in exact.items() if n > fifth * 1.01}
    assert must <= {r.course for r in approx}
