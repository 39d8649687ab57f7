"""Properties of the reports over random small clinics: counts add up, repeated log rows
and repartitioning change nothing, and flattening inverts nesting."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from carelog import schemas
from carelog.operators import documents, reports
from tests.oracle import spark_rows

ages = st.one_of(st.none(), st.integers(-1, 151))
genders = st.sampled_from(["Femenino", "Masculino", "Otro", "femenino", " Otro", None])
times = st.one_of(st.none(), st.datetimes(dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 9)))
log_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 8)),
                              st.one_of(st.none(), st.integers(1, 5)), times,
                              st.sampled_from(["registro", "examen", None])), max_size=40)


def frames(spark, patients, log):
    p = spark.createDataFrame([(i + 1, a, g) for i, (a, g) in enumerate(patients)],
                              schemas.PATIENTS)
    rooms = spark.createDataFrame([(1, "Admisión"), (2, "Triaje"), (3, None), (4, "Caja")],
                                  schemas.ROOMS)
    a = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(log)], schemas.ACTIVITY_LOG)
    return p, rooms, a


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(ages, genders), min_size=1, max_size=30), log_rows)
def test_properties(spark, patients, log):
    p, rooms, a = frames(spark, patients, log)
    total = len(patients)
    assert sum(n for _, n in spark_rows(reports.age_band_counts(p))) == total
    assert sum(n for _, n in spark_rows(reports.gender_counts(p))) == total
    assert sum(n for *_, n in spark_rows(reports.age_band_by_gender(p))) == total

    doubled = a.unionByName(a.withColumn("log_id", a.log_id + 1000)).repartition(5)
    for report in (lambda x: reports.patients_per_room(x, rooms),
                   reports.daily_patients, reports.daily_patients_per_room,
                   lambda x: reports.busiest_rooms(x, rooms, include_unused=True)):
        assert sorted(spark_rows(report(a)), key=repr) == sorted(spark_rows(report(doubled)), key=repr)

    docs = documents.nest_patient_activities(p, a, rooms)
    flat = documents.unnest_activities(docs).select("patient_id", "event_time", "activity",
                                                    "room_id")
    registered = a.join(p.select("patient_id"), "patient_id", "left_semi").select(
        "patient_id", "event_time", "activity", "room_id")
    assert sorted(spark_rows(flat), key=repr) == sorted(spark_rows(registered), key=repr)
