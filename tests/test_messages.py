"""Mailbox reports on made-up messages."""

import datetime as dt

from rotaflow.plans import messages as M

COLUMNS = "folder string, received timestamp_ntz, sender string, subject string, attachments array<string>"
DAY = dt.datetime(2026, 3, 2, 9)


def _notices(spark, subjects):
    rows = [("HR", DAY, "lead@example.test", s, None) for s in subjects]
    return [(r.employee_id, r.name) for r in M.exit_notices(spark.createDataFrame(rows, COLUMNS)).collect()]


def test_exit_notices_take_id_and_name_from_the_subject(spark):
    n = M.EXIT_NOTICE
    assert _notices(spark, [f"{n}_Zoé Lumi_EID:40000012"]) == [(40000012, "ZOÉ LUMI")]
    assert _notices(spark, [f"{n.lower()}_ana  o'neil_eid:4000001234 again 50000000"]) == [(4000001234, "ANA ONEIL")]
    assert _notices(spark, [f"{n}_Ana Berg", f"{n} 123456789012", f"{n}"]) == [(None, "ANA BERG"), (None, None), (None, None)]


def test_replies_forwards_and_other_subjects_are_no_notices(spark):
    n = M.EXIT_NOTICE
    assert _notices(spark, [f"RE: {n}_A_EID:40000012", f"fw:{n}_A_EID:40000012", "Lunch", None]) == []
    assert len(_notices(spark, [f"Reminder {n}_A_EID:40000012"] * 2)) == 2


def test_volume_has_every_folder_on_every_day(spark):
    later = DAY + dt.timedelta(days=3)
    rows = [
        ("Plans", DAY, "a", "New schedule projections, week 10", ["notes.txt", "W10.XLSX"]),
        ("Plans", DAY, "a", "Schedule Projections", [None, "plan.pdf"]),
        ("Plans", DAY, "a", None, ["plan.csv"]),
        ("plans", later, "a", "Schedule Projections", None),
        (None, later, "a", "Schedule Projections", ["plan.csv.zip"]),
    ]
    volume = M.message_volume(spark.createDataFrame(rows, COLUMNS))
    got = {(r.folder, r.day.day): (r.messages, r.projections) for r in volume.collect()}
    assert got == {("Plans", 2): (3, 1), ("Plans", 5): (0, 0), ("plans", 2): (0, 0), ("plans", 5): (1, 0), (None, 2): (0, 0), (None, 5): (1, 0)}
    matrix = {r.folder: (r["2026-03-02"], r["2026-03-05"]) for r in M.volume_matrix(volume).collect()}
    assert matrix == {"Plans": (3, 0), "plans": (0, 1), None: (0, 1)}


def test_no_messages(spark, tmp_path):
    none = spark.createDataFrame([], COLUMNS)
    assert M.exit_notices(none).count() == 0 and M.message_volume(none).count() == 0
    M.write_volume_matrix(spark.createDataFrame([("Plans", DAY, "a", "x", None)], COLUMNS), str(tmp_path / "matrix"))
    assert spark.read.option("header", True).csv(str(tmp_path / "matrix")).collect()[0].asDict() == {"folder": "Plans", "2026-03-02": "1"}
