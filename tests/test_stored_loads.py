"""Exports that arrive late, again or in part leave all other stored rows as they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rotaflow.jobs import activity, records
from rotaflow.plans import states
from rotaflow.sources.loads import Loads
from rotaflow.sources.scratch import new_folder
from rotaflow.sources.sinks import write_periods
from rotaflow.sources.tables import Tables


def log(spark, *rows):
    """Made-up state log rows: agent, start hour, end hour, day of export."""
    cells = [(f"{a}@x.y", None, "Available", 1, True, f"2026-03-{d:02} {s:02}:00:00", None if e is None else f"2026-03-{d:02} {e:02}:00:00", "60", "Home", dt.datetime(2026, 3, x, 9)) for a, d, s, e, x in rows]
    return spark.createDataFrame(cells, "email string, queue string, state string, active_contacts int, productive boolean, start_text string, end_text string, seconds string, site string, exported_at timestamp_ntz")


def test_late_and_repeated_exports_add_only_what_is_new(spark):
    loads = Loads(spark, new_folder(spark))
    first = log(spark, ("a", 1, 8, 9, 2), ("a", 1, 8, 9, 2), ("b", 1, 8, None, 2), ("a", 2, 8, 9, 3), ("a", 1, 8, 9, 3))
    counts = lambda df: {r.export_date.day: tuple(r)[1:] for r in df.collect()}
    assert counts(states.load_exports(first, loads)) == {2: (3, 1, 1, 0), 3: (2, 0, 1, 1)}
    assert counts(states.load_exports(first, loads)) == {2: (3, 1, 1, 0), 3: (2, 0, 1, 1)}
    late = first.union(log(spark, ("a", 1, 8, 9, 1), ("c", 1, 7, 8, 1)))
    assert counts(states.load_exports(late, loads)) == {1: (2, 0, 1, 1), 2: (3, 1, 1, 0), 3: (2, 0, 1, 1)}
    assert loads.rows().select(*states.STATE_COLUMNS).exceptAll(states.clean_states(late)).isEmpty()
    assert loads.rows().count() == states.clean_states(late).count() == 3


def test_a_load_that_stops_midway_changes_nothing(spark, monkeypatch):
    loads = Loads(spark, new_folder(spark))
    states.load_exports(log(spark, ("a", 1, 8, 9, 2)), loads)
    both = log(spark, ("a", 1, 8, 9, 2), ("b", 1, 8, 9, 3))
    with monkeypatch.context() as m:
        m.setattr(type(both), "coalesce", lambda *_: 1 / 0)  # stops after the rows are written, before the record is
        with pytest.raises(ZeroDivisionError):
            states.load_exports(both, loads)
    assert loads.rows().count() == 1
    states.load_exports(both, loads)
    assert loads.rows().count() == 2


def test_increments_add_up_to_the_typed_log(spark, odd):
    found = activity.state_log_increments(spark, odd).agg(F.sum("new_intervals"), F.sum("row_count")).first()
    assert found[0] == activity.state_log_ingest(spark, odd).count()
    assert found[1] == Tables(spark, odd).agent_states.count()


def test_ledger_exports_replace_their_own_rows_only(spark, odd, sf001):
    folder = new_folder(spark)
    counts = {t: records.adjustment_ledger(spark, t).count() for t in (odd, sf001)}
    for tables, export in ((odd, "march"), (sf001, "april"), (odd, "march")):
        records.write_adjustments(spark, tables, folder, export)
    rows = Loads(spark, folder).rows()
    assert rows.count() == sum(counts.values())
    assert not rows.where("end_date is null").isEmpty()


def test_undated_rows_stay_when_others_arrive(spark):
    out = new_folder(spark)
    rows = lambda *r: spark.createDataFrame(r, "id int, day date")
    write_periods(rows((1, None), (2, None), (3, dt.date(2026, 3, 2))), out, "day", keys=["id"])
    write_periods(rows((2, None), (4, None)), out, "day", keys=["id"])
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4]
