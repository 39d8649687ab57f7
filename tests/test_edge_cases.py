"""Hand-built clinic tables exercising band edges, ties, shared names, unused rooms,
day boundaries, source order, childless parents and planted defects."""

import datetime as dt

import pytest

from carelog import schemas
from carelog.operators import documents, quality, reports
from tests.oracle import spark_rows

T = dt.datetime


@pytest.fixture()
def clinic(spark):
    # A small clinic made up for the tests: patients, rooms and log rows are invented.
    patients = spark.createDataFrame(
        [(1, 17, "Femenino"), (2, 18, "Masculino"), (3, 60, "Femenino"), (4, 61, "Otro"),
         (5, 18, "Femenino")], schemas.PATIENTS)
    rooms = spark.createDataFrame(
        [(1, "Recepción"), (2, "Laboratorio"), (3, "Laboratorio"), (4, "Sala vacía")],
        schemas.ROOMS)
    log = spark.createDataFrame([
        (1, 1, 1, T(2021, 5, 31, 7, 13, 16), "papelería"),
        (2, 1, 1, T(2021, 5, 31, 7, 12, 14), "registro"),
        (3, 2, 1, T(2021, 5, 31, 23, 59, 59, 600000), "registro"),
        (4, 2, 2, T(2021, 6, 1, 0, 0, 0), "examen"),
        (5, 3, 3, T(2021, 6, 1, 8, 0, 0), "examen"),
        (6, 1, 1, T(2021, 5, 31, 7, 13, 16), "papelería"),
        (7, 4, 1, T(2021, 6, 2, 9, 0, 0), "registro"),
    ], schemas.ACTIVITY_LOG)
    status = spark.createDataFrame([
        (1, 2, T(2021, 6, 1, 0, 20), "limpieza"), (2, 2, T(2021, 6, 1, 0, 25), "disponible"),
    ], schemas.ROOM_STATUS_LOG)
    return patients, rooms, log, status


def rows(df):
    return spark_rows(df)


def test_band_edges(clinic):
    patients, *_ = clinic
    got = dict(rows(reports.age_band_counts(patients)))
    assert got == {"Pediátrico": 1, "Mediana edad": 3, "Geriátrico": 1}


def test_rooms_sharing_a_name_and_repeat_visits(clinic):
    _, rooms, log, _ = clinic
    got = sorted(rows(reports.patients_per_room(log, rooms)))
    assert got == [(1, "Recepción", 3), (2, "Laboratorio", 1), (3, "Laboratorio", 1)]


def test_fewer_than_k_and_ties(clinic):
    patients, *_ = clinic
    assert rows(reports.most_common_ages(patients)) == [(18, 2), (17, 1), (60, 1), (61, 1)]


def test_unused_rooms(clinic):
    _, rooms, log, _ = clinic
    assert rows(reports.quietest_rooms(log, rooms))[0][0] == 2
    assert rows(reports.quietest_rooms(log, rooms, include_unused=True))[0] == (4, "Sala vacía", 0)
    assert (4, "Sala vacía", 0) not in rows(reports.busiest_rooms(log, rooms, k=10))


def test_midnight_and_tied_days(clinic):
    _, _, log, _ = clinic
    assert rows(reports.busiest_day(log)) == [(dt.date(2021, 5, 31), 2)]


def test_documents_keep_source_order_and_empty_arrays(clinic):
    patients, rooms, log, status = clinic
    docs = {r.patient_id: r for r in documents.nest_patient_activities(patients, log, rooms)
            .collect()}
    assert [a.activity for a in docs[1].activities] == ["papelería", "registro", "papelería"]
    assert docs[5].activities == []
    room_docs = {r.room_id: r for r in documents.nest_room_statuses(rooms, status).collect()}
    assert [s.status for s in room_docs[2].statuses] == ["limpieza", "disponible"]
    assert room_docs[1].statuses == [] and room_docs[3].statuses == [] and room_docs[4].statuses == []


def test_unknown_room_and_unknown_patient(spark, clinic):
    patients, rooms, log, _ = clinic
    extra = spark.createDataFrame([(8, 1, 99, T(2021, 6, 3, 9), "registro"),
                                   (9, 99, 1, T(2021, 5, 31, 9), "registro")],
                                  schemas.ACTIVITY_LOG)
    dirty = log.unionByName(extra)
    tables = {"patients": patients, "rooms": rooms, "activity_log": dirty,
              "room_status_log": clinic[3]}
    assert sorted(rows(quality.check_foreign_keys(tables))) == [
        ("activity_log.patient_id", 9, 99), ("activity_log.room_id", 8, 99)]
    assert 99 not in [r[0] for r in rows(reports.patients_per_room(dirty, rooms))]
    assert dict(((r[0]), r[2]) for r in rows(reports.patients_per_room(dirty, rooms)))[1] == 4
    assert rows(reports.busiest_day(dirty)) == [(dt.date(2021, 5, 31), 3)]
    docs = documents.nest_patient_activities(patients, dirty, rooms)
    assert 99 not in [r.patient_id for r in docs.collect()]
    names = {(r.patient_id, r.position): r.room_name
             for r in documents.unnest_activities(docs).collect()}
    assert "Desconocida" in names.values()
    nested = dict((r[0], r[2]) for r in rows(documents.nested_patients_per_room(docs)))
    assert nested[99] == 1


def test_null_age_duplicate_key_and_long_gender(spark, clinic):
    patients, rooms, log, status = clinic
    extra = spark.createDataFrame([(6, None, "Otro"), (1, 40, "Femenino"),
                                   (7, 30, "x" * 21)], schemas.PATIENTS)
    dirty = patients.unionByName(extra)
    tables = {"patients": dirty, "rooms": rooms, "activity_log": log, "room_status_log": status}
    assert dict(rows(reports.age_band_counts(dirty)))["Geriátrico"] == 2
    assert dict(rows(reports.age_band_counts(dirty, null_label="Pediátrico")))["Pediátrico"] == 2
    nulls = {(t, c): n for t, c, n in rows(quality.check_not_null(tables))}
    assert nulls[("patients", "age")] == 1 and nulls[("rooms", "room_name")] == 0
    assert len(nulls) == 10
    assert rows(quality.check_primary_key(tables)) == [("patients", 1, 2)]
    lengths = {(t, c): n for t, c, _, n in rows(quality.check_max_length(tables))}
    assert lengths[("patients", "gender")] == 1 and lengths[("rooms", "room_name")] == 0


def test_gender_collation(spark):
    # Made-up labels differing only in case and accents.
    df = spark.createDataFrame([(1, 30, "Femenino"), (2, 31, "FEMENINO"), (3, 32, "Fémenino"),
                                (4, 33, "Otro")], schemas.PATIENTS)
    exact = dict(rows(reports.gender_counts(df)))
    assert len(exact) == 4
    folded = sorted(n for _, n in rows(reports.gender_counts(df, collation="UNICODE_CI_AI")))
    assert folded == [1, 3]


def test_cross_model_parity(clinic):
    patients, rooms, log, _ = clinic
    docs = documents.nest_patient_activities(patients, log, rooms)
    pairs = [
        (reports.age_band_counts(patients), documents.nested_age_band_counts(docs)),
        (reports.gender_counts(patients), documents.nested_gender_counts(docs)),
        (reports.most_common_ages(patients), documents.nested_most_common_ages(docs)),
        (reports.least_common_ages(patients), documents.nested_least_common_ages(docs)),
    ]
    for flat, nested in pairs:
        assert sorted(rows(flat)) == sorted(rows(nested))
    flat_rooms = sorted((r[0], r[2]) for r in rows(reports.patients_per_room(log, rooms)))
    nested_rooms = sorted((r[0], r[2]) for r in rows(documents.nested_patients_per_room(docs)))
    assert flat_rooms == nested_rooms
    (flat_day,) = rows(reports.busiest_day(log))
    (nested_day,) = rows(documents.nested_busiest_day(docs))
    assert (flat_day[0].isoformat(), flat_day[1]) == nested_day


def test_unnest_inverts_nest(clinic):
    patients, rooms, log, _ = clinic
    docs = documents.nest_patient_activities(patients, log, rooms)
    flat = documents.unnest_activities(docs).select(
        "patient_id", "event_time", "activity", "room_id", "room_name")
    enriched = documents.enrich_room_names(log, rooms).select(
        "patient_id", "event_time", "activity", "room_id", "room_name")
    assert sorted(rows(flat)) == sorted(rows(enriched))


def test_room_spelt_two_ways_in_one_document_counts_once(spark):
    # Patient documents made up for the test.
    docs = spark.createDataFrame([
        (1, [(None, None, (5, "Caja")), (None, None, (5, "CAJA")), (None, None, (None, None))]),
        (2, [(None, None, (5, None)), (None, None, None)]), (3, []), (4, None),
    ], "patient_id long, activities array<struct<event_time: timestamp_ntz, activity: string, "
       "room: struct<room_id: long, room_name: string>>>")
    assert rows(documents.nested_patients_per_room(docs)) == [(5, "CAJA", 2), (None, None, 2)]


def test_primary_key_check_sees_stored_rows(spark):
    # Catalog rows made up for the test.
    new = spark.createDataFrame([(1, "Caja"), (2, "Lab"), (None, "Sala")], schemas.ROOMS)
    stored = spark.createDataFrame([(2, "Lab"), (3, "Rayos"), (3, "Rayos")], schemas.ROOMS)
    assert sorted(rows(quality.check_primary_key({"rooms": new})), key=str) == [
        ("rooms", None, 1)]
    assert sorted(rows(quality.check_primary_key({"rooms": new}, stored={"rooms": stored})),
                  key=str) == [("rooms", 2, 2), ("rooms", None, 1)]
