"""Sheet loads: reasons, repeats, stops at any point, and documents equal to a full build."""

import os
import tempfile

import pytest

from carelog import schemas
from carelog.operators import documents, ingest, sheets
from carelog.plans import sheet_loads as loads
from carelog.plans.loads import open_store
from carelog.sources.batches import AlreadyLoaded, BatchTables
from carelog.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck_rows, spark_rows

LOADS = {
    "patients": (loads.append_patient_sheets, "patient_sheet_rows",
                 sheets.APPEND_PATIENT_SHEETS_SQL),
    "rooms": (loads.append_room_sheets, "room_sheet_rows", sheets.APPEND_ROOM_SHEETS_SQL),
    "room_status_log": (loads.append_status_sheets, "status_sheet_rows",
                        sheets.APPEND_STATUS_SHEETS_SQL),
}


def new_tables(spark, given=None):
    folder = os.path.join(tempfile.mkdtemp(prefix="carelog-"), "tables")
    tables = open_store(spark, folder)
    for name, rows in (given or {}).items():
        tables.write(name, rows, "given")
    return tables


def stored(spark, root):
    return new_tables(spark, {n: read_table(spark, root, n) for n in schemas.FLAT_TABLES})


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", LOADS)
def test_loads_match_sql(spark, table, copy):
    load, name, sql = LOADS[table]
    root = data_root(copy)
    tables, rows = stored(spark, root), read_table(spark, root, name)
    found = load(tables, rows)
    assert_matches_sql(found, root, sql)
    added = found.where("reason IS NULL").count()
    total = duck_rows(root, f"SELECT COUNT(*) FROM {table}")[0][0] + added
    assert tables.read(table).count() == total
    assert tables.read(loads.REFUSED_ROWS).count() == rows.count() - added
    if table == "room_status_log":
        with pytest.raises(AlreadyLoaded):
            load(tables, rows)
    else:
        assert load(tables, rows).where("reason IS NULL").count() == 0
    assert tables.read(table).count() == total


def test_first_reason_of_each_patient_row(spark):
    # Registry and sheet rows made up for the test.
    tables = new_tables(spark, {"patients": spark.createDataFrame([(1, 30, "Otro")],
                                                                  schemas.PATIENTS)})
    cells = [(" 2.0", "40", "Otro"), ("2", "40", "Otro"), ("3", "5", "Otro"), ("3", "5", "otro"),
             ("3", "x", "Otro"), ("1", "31", "Otro"), ("1", None, "Otro"), ("y", "1", "Otro"),
             ("4", "1", " "), ("4", "1", "z" * 21), ("4", "1", "z" * 20)]
    rows = spark.createDataFrame([(f"{'ba'[k % 2]}.xlsx", k, *c) for k, c in enumerate(cells)],
                                 schemas.PATIENT_SHEET_ROWS)
    found = loads.append_patient_sheets(tables, rows).orderBy("source_row").collect()
    assert [r.reason for r in found] == [
        "repeated_patient", None, "conflicting_patient", "conflicting_patient", "bad_age",
        "stored_patient", "bad_age", "bad_patient", "bad_gender", "bad_gender", None]
    assert sorted(spark_rows(tables.read("patients"))) == [(1, 30, "Otro"), (2, 40, "Otro"),
                                                           (4, 1, "z" * 20)]


def sheet(spark, file, cells):
    return spark.createDataFrame([(file, k, *c) for k, c in enumerate(cells)],
                                 schemas.ACTIVITY_SHEET_ROWS)


def clinic(spark):
    """Tables with documents, made up for the test; room 7 isn't in the catalog."""
    log = spark.createDataFrame([(5, 1, 7, None, "old"), (3, 1, 1, None, "older")],
                                schemas.ACTIVITY_LOG)
    tables = new_tables(spark, {
        "patients": spark.createDataFrame([(1, 30, "Otro"), (2, 4, None), (3, 5, None)],
                                          schemas.PATIENTS),
        "rooms": spark.createDataFrame([(1, "Caja")], schemas.ROOMS), "activity_log": log})
    loads.write_documents(tables)
    return tables


def batches(spark):
    at = "2024-03-02 10:00:00"
    return [sheet(spark, "b.xlsx", [(at, "2", "1", "x"), (at, "1", "1", "y"), (at, "1", "1", "y"),
                                    (at, "9", "1", "unknown"), ("?", "3", "1", "bad")]),
            sheet(spark, "a.xlsx", [(at, "1", "1", "z")])]


def full_build(tables):
    return documents.nest_patient_activities(tables.read("patients"), tables.read("activity_log"),
                                             tables.read("rooms"))


def test_refreshed_documents_equal_a_full_build(spark):
    tables = clinic(spark)
    first, second = batches(spark)
    assert sorted(spark_rows(loads.refresh_patient_documents(tables, first))) == [(1, 2, 4),
                                                                                  (2, 1, 1)]
    assert spark_rows(loads.refresh_patient_documents(tables, second)) == [(1, 1, 5)]
    again = loads.refresh_patient_documents(tables, first)
    assert sorted(spark_rows(again)) == [(1, 2, 5), (2, 1, 1)]
    docs = loads.current_documents(tables)
    assert sorted(spark_rows(docs), key=repr) == sorted(spark_rows(full_build(tables)), key=repr)
    assert [a.activity for a in docs.where("patient_id = 1").first().activities] == [
        "older", "old", "y", "y", "z"]
    assert tables.read("patient_docs").count() == 3 + 2 + 1
    assert sorted(r.log_id for r in tables.read("activity_log").collect()) == [3, 5, 6, 7, 8, 9]


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_stopped_refresh_ends_like_a_clean_one(spark, monkeypatch, writes):
    tables, (first, second) = clinic(spark), batches(spark)
    write, left = BatchTables.write, [writes]

    def stop_after(self, *args):
        if not left[0]:
            raise InterruptedError("stopped by the test")
        left[0] -= 1
        write(self, *args)

    monkeypatch.setattr(BatchTables, "write", stop_after)
    with pytest.raises(InterruptedError):
        loads.refresh_patient_documents(tables, first)
    monkeypatch.setattr(BatchTables, "write", write)
    loads.refresh_patient_documents(tables, second)
    loads.refresh_patient_documents(tables, first)
    docs = loads.current_documents(tables)
    assert sorted(spark_rows(docs), key=repr) == sorted(spark_rows(full_build(tables)), key=repr)
    ids = [r.log_id for r in tables.read("activity_log").collect()]
    assert len(ids) == len(set(ids)) == 6


def test_known_files_in_a_new_batch_are_refused(spark):
    tables, (first, second) = clinic(spark), batches(spark)
    loads.refresh_patient_documents(tables, first)
    with pytest.raises(AlreadyLoaded):
        loads.refresh_patient_documents(tables, first.union(second))


def test_numbers_do_not_depend_on_blocks(spark):
    rows = spark.createDataFrame([(f"{k % 3}", k * 7 % 50) for k in range(150) if k % 4],
                                 "source_file string, source_row long").distinct()
    expected = sorted(spark_rows(rows))
    for block in (1, 9, 1000):
        found = ingest.number_rows(rows, 10, block).orderBy("log_id").collect()
        assert [(r.source_file, r.source_row) for r in found] == expected
        assert [r.log_id for r in found] == list(range(11, 11 + len(expected)))


def test_long_documents_are_refreshed_in_pages(spark):
    tables = clinic(spark)
    # A log made up for the test, whose ids lie far apart.
    tables.write("activity_log", spark.createDataFrame([(7_000_000, 1, 1, None, "far")],
                                                       schemas.ACTIVITY_LOG), "more")
    assert spark_rows(loads.refresh_patient_documents(tables, batches(spark)[1])) == [(1, 1, 4)]
    newest = loads.current_pages(tables).where("patient_id = 1")
    assert sorted(len(r.activities) for r in newest.collect()) == [2, 2]
    assert [a.activity for a in loads.current_documents(tables).where("patient_id = 1")
            .first().activities] == ["older", "old", "far", "z"]
