"""The score monitor against one SQL computation, over stops and repeated batches."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from cohortlens.plans.defaults import ALL_ATTRIBUTES
from cohortlens.plans.streaming import monitor_fairness_stream
from cohortlens.streaming import monitor
from tests.helpers import assert_same_rows, duck, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monitored_rates_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(monitor_fairness_stream(spark, base), duck(base, reference_sql("monitor_fairness_stream")), monitor.KEY)


def test_later_scores_replace_earlier_ones_over_a_stop(spark):
    # Made-up scores: one is replaced, one withdrawn by a null, one arrives after its successor, one is sent twice.
    def day(n):
        return pd.Timestamp(2020, 1, n)
    first = [(1, "m", 0.9, 1, day(1)), (2, "m", 0.8, 0, day(1)), (3, "m", 0.2, 0, day(5)), (4, "m", 0.7, 1, day(1)), (1, "m", 0.9, 1, day(1))]
    second = [(1, "m", 0.1, 1, day(2)), (2, "m", None, 0, day(2)), (3, "m", 0.9, 0, day(3)), (4, "m", 0.7, 1, day(1)), (5, "k", 0.6, 0, day(9))]
    source, work = tempfile.mkdtemp(prefix="scores-"), tempfile.mkdtemp(prefix="monitor-")
    table, flags = os.path.join(work, "table"), spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "eid long, pa_sex int")
    columns = ["eid", "model", "score", "outcome", "scored_at"]

    def deliver(rows, name):
        frame = pd.DataFrame(rows, columns=columns).astype({"outcome": "int32", "scored_at": "datetime64[us]"})
        frame.to_parquet(os.path.join(source, name), index=False)
        monitor.start_monitor(spark, source, flags, ["sex"], table, os.path.join(work, "checkpoint")).awaitTermination()
        return {(r.model, r.grp): tuple(r)[3:] for r in monitor.current_rates(spark, table).collect()}
    assert deliver(first, "a.parquet") == {("m", 0): (2, 1, 1.0, 1.0, 1.0), ("m", 1): (2, 1, 0.5, 1.0, 0.0)}
    assert deliver(second, "b.parquet") == {("m", 0): (1, 1, 1.0, 1.0, None), ("m", 1): (2, 1, 0.0, 0.0, 0.0), ("k", 0): (1, 0, 1.0, None, 1.0)}
    # A batch that is repeated changes nothing.
    repeated = spark.createDataFrame([(1, "m", 1, 0.9, 1)], "eid long, model string, change int, score double, outcome int")
    monitor._update(table, flags, ["sex"], 0.5)(repeated, 1)
    assert len(monitor._committed(spark, table)) == 2 and monitor.current_rates(spark, table).count() == 3


def test_many_batches_keep_every_score_without_python_tasks(spark, monkeypatch):
    # Made-up scores over five batches: participant 1 is rescored in each, 2 and 3 only once, early and late.
    monkeypatch.setattr(monitor, "WHOLE_EVERY", 2)
    table, flags = tempfile.mkdtemp(prefix="monitor-"), spark.createDataFrame([(1, 1)], "eid long, pa_sex int")
    write = monitor._update(table, flags, ["sex"], 0.5)

    def scores(rows):
        return spark.createDataFrame([(e, "m", t, s is not None, s or 0.0, 1) for e, t, s in rows],
                                     "eid long, model string, scored_at long, has_score boolean, score double, outcome int")
    for batch in range(5):
        late = {0: [(2, 0, 0.9)], 4: [(2, -1, 0.1), (3, 4, 0.2)]}.get(batch, [])
        write(scores([(1, batch, batch / 5), *late]), batch)
    assert {r.grp: (r.n_rows, r.selection_rate) for r in monitor.current_rates(spark, table).collect()} == {1: (1, 1.0), 0: (2, 0.5)}
    changes = monitor._score_changes(monitor._compared(scores([(1, 9, None)]), None))
    assert "Python" not in changes._jdf.queryExecution().toString() and changes.count() == 0
