"""Live decisions: the reviewer action log folded as it streams in.

Spark keeps, for each request, the actions that can still count. ``Pendente`` resets status and
note, so nothing before the last action that set it counts. After it, only the last note does,
and the last status before that note shows that it was allowed. Later statuses all stay, because
a late note may fall between them. Late actions are merged by ``seq``, and one that is already
held, or no longer counts, changes nothing. So the result is the batch fold of the whole log,
whatever the batches, the order of arrival and the restarts.

Requests are numbered by their place in the sheets. Neighbouring ones share one list in the state
store: Python needs several calls to the store for each list, which cost far more than reading
the few actions of some more requests.

Whenever a request's actions change, its decision is appended to a table with a running
number; the current decision is the one with the largest.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from revisa.profile import PENDING, SAVE_NOTE, SET_STATUS, STATUSES
from revisa.streaming.tables import StreamFolders, append_stream, appended_rows

# Requests whose numbers differ in these lowest bits only share a list, 32 at most.
_GROUP_BITS = 5
_ACTIONS = "request_id bigint, seq bigint, action string, value string, change bigint"
_CHANGES = "request_id bigint, status string, justificativa string, change bigint"
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_NON_PENDING = frozenset(STATUSES) - {PENDING}

# Spark first runs the processor in a Python process beside the driver, which knows no shipped
# packages. So the processor travels as code, and uses nothing of this package but constants.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sets_pending(action: str, value: str | None) -> bool:
    return action == SET_STATUS and value not in _NON_PENDING


def _still_counting(actions: dict[int, tuple]) -> dict[int, tuple]:
    """Those of a request's ``actions`` by ``seq`` that can still count, or the last if none can."""
    pending = max((seq for seq, (action, value, _) in actions.items() if _sets_pending(action, value)), default=None)
    if pending is not None:
        actions = {seq: action for seq, action in actions.items() if seq >= pending}
    statuses = [seq for seq, (action, *_) in actions.items() if action == SET_STATUS]
    note = max((seq for seq, (action, *_) in actions.items() if action == SAVE_NOTE), default=None)
    if note is not None:
        before = max((seq for seq in statuses if seq < note), default=note)
        statuses = [note, *(seq for seq in statuses if seq >= before)]
    return {seq: actions[seq] for seq in statuses or [max(actions)]}


def _fold(actions: dict[int, tuple]) -> tuple[str, str]:
    """Status and note after ``actions`` by ``seq``, of which only the first may set ``Pendente``."""
    status, note = PENDING, ""
    for _seq, (action, value, _) in sorted(actions.items()):
        if action == SET_STATUS:
            status = value if value in _NON_PENDING else PENDING
        elif action == SAVE_NOTE and status != PENDING:
            note = value if value is not None else ""
    return status, note


class RequestDecisions(StatefulProcessor):
    """Merges new actions into the state of neighbouring requests and gives the decisions they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.actions = handle.getListState("actions", _ACTIONS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held, change = defaultdict(dict), 1
        for request_id, seq, action, value, given in self.actions.get():
            held[request_id][seq] = (action, value, given)
            change = max(change, given + 1)
        new = defaultdict(dict)
        for _group, request_id, seq, action, value in rows:
            new[request_id][seq] = (action, value, change)
        changed = []
        for request_id, actions in new.items():
            counting = _still_counting(actions | held[request_id])
            if counting != held[request_id]:
                held[request_id] = counting
                changed.append(request_id)
        if changed:
            self.actions.put([(r, seq, *action) for r, actions in held.items() for seq, action in actions.items()])
        for request_id in changed:
            status, note = _fold(held[request_id])
            yield Row(request_id=request_id, status=status, justificativa=note, change=change)

    def close(self) -> None:
        pass


def run_decision_stream(events: DataFrame, folders: StreamFolders, available_now: bool = True) -> StreamingQuery:
    """Start the live decision job over a streaming action log."""
    spark = events.sparkSession
    neighbours = F.shiftright("request_id", _GROUP_BITS).alias("neighbours")
    actions = events.select(neighbours, "request_id", "seq", "action", "value")
    changes = actions.groupBy("neighbours").transformWithState(RequestDecisions(), _CHANGES, "append", "none")
    # State with several variables needs this store; a query keeps the one it starts with.
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        return append_stream(changes, folders, available_now)
    finally:
        spark.conf.set(_STORE, before)


def current_decisions(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The current decision of every request whose actions the job has seen."""
    latest = F.max_by(F.struct("status", "justificativa"), "change").alias("d")
    return appended_rows(spark, folders).groupBy("request_id").agg(latest).select("request_id", "d.*")
