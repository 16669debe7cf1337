"""The aggregate-based fold equals a step-by-step fold on any action log."""

from __future__ import annotations

import fixture
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revisa import profile as P
from revisa.operators import decisions

VALUES = [*P.STATUSES, "Talvez", "deferido sg", None, "", "nota", "outra nota"]
ACTIONS = ["set_status", "save_note", "reopen"]


def brute_fold(rows):
    """Apply each request's actions one by one in seq order, copies counted once."""
    by_request: dict[int, dict[int, tuple]] = {}
    for seq, rid, action, value in rows:
        by_request.setdefault(rid, {})[seq] = (action, value)
    out = {}
    for rid, events in by_request.items():
        status, note = P.PENDING, ""
        for seq in sorted(events):
            action, value = events[seq]
            if action == P.SET_STATUS:
                status = value if value in P.STATUSES else P.PENDING
                if status == P.PENDING:
                    note = ""
            elif action == P.SAVE_NOTE and status != P.PENDING:
                note = value if value is not None else ""
        out[rid] = (status, note)
    return out


event = st.tuples(st.integers(0, 3), st.sampled_from(ACTIONS), st.sampled_from(VALUES))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_fold_matches_step_by_step(spark, events, rnd):
    rows = [(seq, rid, action, value) for seq, (rid, action, value) in enumerate(events, start=1)]
    # Arrival order and redelivered copies must not matter.
    arrived = rows + rnd.sample(rows, k=min(3, len(rows)))
    rnd.shuffle(arrived)
    got = {r.request_id: (r.status, r.justificativa) for r in decisions.fold_decisions(fixture.events(spark, arrived)).collect()}
    assert got == brute_fold(rows)


def test_upsert_starts_from_saved_state(spark):
    saved = spark.createDataFrame(
        [(0, "Deferido SG", "nota salva"), (1, "Talvez", "x"), (2, "Pendente", "y"), (3, "Indeferido SG", None)],
        "request_id bigint, status string, justificativa string",
    )
    events = fixture.events(spark, [(1, 0, "save_note", "nova"), (2, 2, "save_note", "ignorada"), (3, 9, "set_status", "Deferido SG")])
    got = {r.request_id: (r.status, r.justificativa) for r in decisions.upsert_decisions(saved, events).collect()}
    assert got == {
        0: ("Deferido SG", "nova"),
        1: ("Pendente", ""),
        2: ("Pendente", ""),
        3: ("Indeferido SG", ""),
        9: ("Deferido SG", ""),
    }
    again = {r.request_id: (r.status, r.justificativa) for r in decisions.upsert_decisions(saved, events).collect()}
    assert again == got


def test_status_before_each_action_with_a_hot_request(spark):
    rnd = __import__("random").Random(11)
    rows = []
    for seq in range(1, 3001):
        rid = 7 if rnd.random() < 0.8 else rnd.randrange(1, 40)
        action = rnd.choice(ACTIONS)
        rows.append((seq, rid, action, rnd.choice(VALUES)))
    got = {
        r.seq: r.status_before
        for r in decisions.status_before_each_action(fixture.events(spark, rows), num_partitions=16).collect()
    }
    status: dict[int, str] = {}
    expected = {}
    for seq, rid, action, value in rows:
        expected[seq] = status.get(rid, P.PENDING)
        if action == P.SET_STATUS:
            status[rid] = value if value in P.STATUSES else P.PENDING
    assert got == expected
