"""Report jobs over the flat tables and the patient documents.

Each job takes a session and the folder holding the clinic tables, and returns
the lazy result; the caller's action runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelog.operators import (
    approx,
    documents,
    flow,
    forecast,
    lateness,
    models,
    occupancy,
    reports,
    visits,
)
from carelog.sources.tables import read_table


def age_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_band_counts(read_table(spark, root, "patients"))


def gender_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.gender_counts(read_table(spark, root, "patients"))


def gender_counts_folded(spark: SparkSession, root: str) -> DataFrame:
    return reports.gender_counts_folded(read_table(spark, root, "patients"))


def age_band_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_band_by_gender(read_table(spark, root, "patients"))


def most_common_ages(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_common_ages(read_table(spark, root, "patients"))


def least_common_ages(spark: SparkSession, root: str) -> DataFrame:
    return reports.least_common_ages(read_table(spark, root, "patients"))


def patients_per_room(spark: SparkSession, root: str) -> DataFrame:
    return reports.patients_per_room(read_table(spark, root, "activity_log"),
                                     read_table(spark, root, "rooms"))


def busiest_rooms(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_rooms(read_table(spark, root, "activity_log"),
                                 read_table(spark, root, "rooms"))


def quietest_rooms(spark: SparkSession, root: str) -> DataFrame:
    return reports.quietest_rooms(read_table(spark, root, "activity_log"),
                                  read_table(spark, root, "rooms"))


def busiest_rooms_incl_unused(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_rooms(read_table(spark, root, "activity_log"),
                                 read_table(spark, root, "rooms"), include_unused=True)


def quietest_rooms_incl_unused(spark: SparkSession, root: str) -> DataFrame:
    return reports.quietest_rooms(read_table(spark, root, "activity_log"),
                                  read_table(spark, root, "rooms"), include_unused=True)


def busiest_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_day(read_table(spark, root, "activity_log"))


def top_busy_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_days(read_table(spark, root, "activity_log"), 10)


def monthly_patients(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_patients(read_table(spark, root, "activity_log"))


def daily_patients_per_room(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_patients_per_room(read_table(spark, root, "activity_log"))


def room_patients_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.room_patients_by_age_band(read_table(spark, root, "activity_log"),
                                             read_table(spark, root, "rooms"),
                                             read_table(spark, root, "patients"))


def patient_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_activity_summary(read_table(spark, root, "activity_log"))


def latest_room_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_room_status(read_table(spark, root, "room_status_log"))


def room_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.room_status_counts(read_table(spark, root, "room_status_log"))


def enrich_room_names(spark: SparkSession, root: str) -> DataFrame:
    return documents.enrich_room_names(read_table(spark, root, "activity_log"),
                                       read_table(spark, root, "rooms"))


def nested_age_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_age_band_counts(read_table(spark, root, "patient_docs"))


def nested_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_gender_counts(read_table(spark, root, "patient_docs"))


def nested_most_common_ages(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_most_common_ages(read_table(spark, root, "patient_docs"))


def nested_least_common_ages(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_least_common_ages(read_table(spark, root, "patient_docs"))


def nested_patients_per_room(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_patients_per_room(read_table(spark, root, "patient_docs"))


def nested_busiest_rooms(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_busiest_rooms(read_table(spark, root, "patient_docs"))


def nested_quietest_rooms(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_quietest_rooms(read_table(spark, root, "patient_docs"))


def nested_busiest_day(spark: SparkSession, root: str) -> DataFrame:
    return documents.nested_busiest_day(read_table(spark, root, "patient_docs"))


def unnest_activities(spark: SparkSession, root: str) -> DataFrame:
    return documents.unnest_activities(read_table(spark, root, "patient_docs"))


def document_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_activity_summary(read_table(spark, root, "patient_docs"))


def approx_patients_per_room(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_patients_per_room(read_table(spark, root, "activity_log"),
                                           read_table(spark, root, "rooms"))


def approx_daily_patients(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_patients(read_table(spark, root, "activity_log"))


def approx_busiest_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_busiest_day(read_table(spark, root, "activity_log"))


def rooms_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return documents.rooms_by_weekday(read_table(spark, root, "patient_docs"))


def late_rows_per_room_month(spark: SparkSession, root: str) -> DataFrame:
    return lateness.late_rows_per_room_month(read_table(spark, root, "activity_log"))


def patient_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.patient_visits(read_table(spark, root, "activity_log"))


def room_occupancy_timeline(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.room_occupancy_timeline(read_table(spark, root, "room_status_log"))


def forecast_room_patients(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_room_patients(read_table(spark, root, "activity_log"))


def activity_by_room_status(spark: SparkSession, root: str) -> DataFrame:
    return flow.activity_by_room_status(read_table(spark, root, "activity_log"),
                                        read_table(spark, root, "room_status_log"))


def patient_room_moves(spark: SparkSession, root: str) -> DataFrame:
    return flow.patient_room_moves(read_table(spark, root, "activity_log"))


def room_stay_times(spark: SparkSession, root: str) -> DataFrame:
    return flow.room_stay_times(read_table(spark, root, "activity_log"))


def peak_room_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return flow.peak_room_occupancy(read_table(spark, root, "activity_log"))


def patient_return_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return flow.patient_return_cohorts(read_table(spark, root, "activity_log"))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    return models.compare_models(read_table(spark, root, "patients"),
                                 read_table(spark, root, "activity_log"),
                                 read_table(spark, root, "rooms"))
