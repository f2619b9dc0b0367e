"""The current complaints: batches in any order, ties, unreadable fields."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from tractflow.plans import current
from tractflow.plans.current import COLUMNS, CurrentComplaints
from tractflow.sources.schemas import SOURCES


def record(number: str, reported: str | None, **fields: str | None) -> tuple:
    return tuple({"cmplnt_num": number, "rpt_dt": reported, **fields}.get(c) for c in COLUMNS)


# Made-up complaint records: later versions, ties on the date, unreadable dates, exact repeats.
BATCHES = [
    [record("1", "01/05/2020", ofns_desc="THEFT"), record("1", "1/6/2020", ofns_desc="ARSON", latitude="40.5"),
     record("2", "00/00/0000", ofns_desc="Z"), record("3", "02/02/2021", ky_cd="9", ofns_desc="A")],
    [record("2", "03/03/2019", ofns_desc="B", cmplnt_fr_dt="02/30/2019"), record("3", "02/02/2021", ky_cd="10", ofns_desc="B"),
     record("3", "02/02/2021", ky_cd="9", ofns_desc="A"), record("4", None, latitude="north", borough="")],
    [record("1", "12/31/2019", ofns_desc="LATE NEWS OF AN OLD VERSION"), record("3", "02/02/2021", ky_cd="9", ofns_desc=None)],
]


def taken_in(spark, batches) -> CurrentComplaints:
    complaints = CurrentComplaints(spark, tempfile.mkdtemp(prefix="complaints-"), "complaints_test")
    for batch in batches:
        complaints.take_in(spark.createDataFrame(batch, SOURCES["crime"]))
    return complaints


def test_batches_in_any_order_give_what_one_gives(spark):
    together = [r for batch in BATCHES for r in batch]
    complaints = taken_in(spark, [BATCHES[2], BATCHES[0] + BATCHES[1]])
    result = sorted(map(tuple, complaints.current().collect()), key=lambda r: r[0])
    # Records with an unreadable date or coordinate are also set aside.
    review = sorted((r["cmplnt_num"], *r["unreadable"]) for r in complaints.review().collect())
    assert review == [("2", "cmplnt_fr_dt"), ("2", "rpt_dt"), ("4", "latitude")]
    assert result == sorted(map(tuple, taken_in(spark, [together]).current().collect()), key=lambda r: r[0])
    rows = {r[0]: dict(zip([*COLUMNS, "versions"], r)) for r in result}
    assert [rows[n]["versions"] for n in "1234"] == [3, 2, 4, 1]
    assert (rows["1"]["ofns_desc"], rows["1"]["latitude"], rows["1"]["rpt_dt"]) == ("ARSON", 40.5, datetime.date(2020, 1, 6))
    assert rows["2"]["ofns_desc"] == "B" and rows["2"]["cmplnt_fr_dt"] is None
    assert rows["3"]["ky_cd"] == "9" and rows["3"]["ofns_desc"] == "A"  # "9" follows "10"; a missing text is lowest
    assert rows["4"]["latitude"] is None and rows["4"]["borough"] is None


def test_only_repeated_numbers_are_compared(spark, capsys, monkeypatch):
    records = spark.createDataFrame([r for batch in BATCHES for r in batch], SOURCES["crime"]).withColumn("versions", F.lit(1).cast("long"))
    latest = current.latest_versions(records)
    latest.explain()
    single = capsys.readouterr().out.split("SortAggregate")[0]
    assert "LeftAnti" in single and "Exchange hashpartitioning" not in single
    monkeypatch.setattr(current, "REPEATED_NUMBERS", 0)  # as with too many to broadcast
    assert sorted(map(str, latest.collect())) == sorted(map(str, current.latest_versions(records).collect()))
