"""Data-quality checks: keys, references, required columns and text lengths.

Each check returns its violations as a DataFrame instead of failing, so a load
can report every problem at once.  Tables are passed as a mapping from table
name to DataFrame; each check scans only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog import schemas
from carelog.operators.spread import spread

Tables = Mapping[str, DataFrame]


def _stack(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------- keys

def key_counts(df: DataFrame, key: str, stored: DataFrame | None = None) -> DataFrame:
    """(key_value, row_count) for key values of ``df`` held by two or more rows, or null.

    Rows of ``stored`` count too, so a key that is already stored is reported.
    """
    found = df.select(F.col(key).alias("key_value"), F.lit(True).alias("_given"))
    if stored is not None:
        found = found.union(stored.select(key, F.lit(False)))
    return (spread(found, "key_value").groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("_given").alias("_given"))
            .where(F.col("_given") & ((F.col("row_count") > 1) | F.col("key_value").isNull()))
            .drop("_given"))


def check_primary_key(tables: Tables, keys: Mapping[str, str] = schemas.PRIMARY_KEYS,
                      stored: Tables | None = None) -> DataFrame:
    """Duplicated or null key values of every keyed table present in ``tables``.

    With ``stored`` tables, keys that these hold already are duplicates as well.
    """
    parts = [key_counts(tables[name], key, (stored or {}).get(name)).select(
                 F.lit(name).alias("table_name"), "key_value", "row_count")
             for name, key in keys.items() if name in tables]
    return _stack(parts)


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {key} AS key_value, COUNT(*) AS row_count FROM {name} "
    f"GROUP BY {key} HAVING COUNT(*) > 1 OR {key} IS NULL"
    for name, key in schemas.PRIMARY_KEYS.items())


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no match in the parent.

    The distinct child keys are checked first (partial aggregation removes hot
    keys), and only the unresolved keys are joined back to the child rows.
    """
    parent_keys = parent.select(F.col(parent_column).alias(column)).dropDuplicates()
    child_keys = child.where(F.col(column).isNotNull()).select(column).dropDuplicates()
    missing = child_keys.join(parent_keys, column, "left_anti")
    return child.join(missing, column, "left_semi")


def check_foreign_keys(tables: Tables, references=schemas.FOREIGN_KEYS) -> DataFrame:
    """(reference, log_id, key_value) per child row whose reference does not resolve."""
    parts = []
    for child, column, parent, parent_column in references:
        bad = orphans(tables[child], column, tables[parent], parent_column)
        parts.append(bad.select(F.lit(f"{child}.{column}").alias("reference"), "log_id",
                                F.col(column).alias("key_value")))
    return _stack(parts)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{column}' AS reference, log_id, {column} AS key_value FROM {child} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {pcol} FROM {parent} "
    f"WHERE {pcol} IS NOT NULL)"
    for child, column, parent, pcol in schemas.FOREIGN_KEYS)


# ---------------------------------------------------------------- columns

def column_checks(tables: Tables, required=schemas.REQUIRED_COLUMNS,
                  limits=schemas.MAX_LENGTHS) -> DataFrame:
    """(check, table_name, column_name, max_length, violation_count), zeros included.

    Counts nulls in required columns (``not_null``) and texts over their limit (``max_length``).
    All counts of a table come from one aggregation over one scan.
    """
    counts = {}
    for table, column in required:
        counts.setdefault(table, []).append(
            ("not_null", column, None, F.count_if(F.col(column).isNull())))
    for table, column, limit in limits:
        counts.setdefault(table, []).append(
            ("max_length", column, limit, F.count_if(F.char_length(column) > limit)))
    parts = []
    for table, found in counts.items():
        totals = tables[table].agg(*[count.alias(str(i)) for i, (*_, count) in enumerate(found)])
        parts.append(totals.select(F.inline(F.array(*[F.struct(
            F.lit(check).alias("check"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), F.lit(limit).cast("int").alias("max_length"),
            F.col(str(i)).alias("violation_count"))
            for i, (check, column, limit, _) in enumerate(found)]))))
    return _stack(parts)


def check_not_null(tables: Tables, required=schemas.REQUIRED_COLUMNS) -> DataFrame:
    """Null count of every required column, zeros included."""
    return column_checks(tables, required, ()).select("table_name", "column_name",
                                                      "violation_count")


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) - COUNT({c}) AS violation_count "
    f"FROM {t}" for t, c in schemas.REQUIRED_COLUMNS)


def check_max_length(tables: Tables, limits=schemas.MAX_LENGTHS) -> DataFrame:
    """Count of values longer than the declared limit, in code points, nothing trimmed."""
    return column_checks(tables, (), limits).drop("check")


CHECK_MAX_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
    f"COUNT(*) FILTER (WHERE length({c}) > {n}) AS violation_count FROM {t}"
    for t, c, n in schemas.MAX_LENGTHS)


def validate_clinic_tables(tables: Tables) -> DataFrame:
    """One report: (check, table_name, column_name, violation_count), zeros included.

    primary_key counts rows whose key is null or shared; foreign_key counts rows
    with a non-null key absent from the parent; not_null and max_length are
    the column checks above.
    """
    parts = []
    for name, key in schemas.PRIMARY_KEYS.items():
        if name not in schemas.FLAT_TABLES:
            continue
        bad = key_counts(tables[name], key).agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("violation_count"))
        parts.append(bad.select(F.lit("primary_key").alias("check"),
                                F.lit(name).alias("table_name"),
                                F.lit(key).alias("column_name"), "violation_count"))
    for child, column, parent, parent_column in schemas.FOREIGN_KEYS:
        bad = orphans(tables[child], column, tables[parent], parent_column)
        parts.append(bad.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit("foreign_key").alias("check"), F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"), "violation_count"))
    parts.append(column_checks(tables).drop("max_length"))
    return _stack(parts)


VALIDATE_CLINIC_TABLES_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'primary_key' AS \"check\", '{t}' AS table_name, '{k}' AS column_name, "
     f"COALESCE(SUM(n) FILTER (WHERE n > 1 OR k IS NULL), 0)::BIGINT AS violation_count "
     f"FROM (SELECT {k} AS k, COUNT(*) AS n FROM {t} GROUP BY {k}) g"
     for t, k in schemas.PRIMARY_KEYS.items() if t in schemas.FLAT_TABLES]
    + [f"SELECT 'foreign_key', '{c}', '{col}', COUNT(*) FROM {c} WHERE {col} IS NOT NULL AND "
       f"{col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
       for c, col, p, pc in schemas.FOREIGN_KEYS]
    + [f"SELECT 'not_null', '{t}', '{c}', COUNT(*) - COUNT({c}) FROM {t}"
       for t, c in schemas.REQUIRED_COLUMNS]
    + [f"SELECT 'max_length', '{t}', '{c}', COUNT(*) FILTER (WHERE length({c}) > {n}) FROM {t}"
       for t, c, n in schemas.MAX_LENGTHS])


# ---------------------------------------------------------------- repeats

def dedupe_patient_registry(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, conflicts): one row per id whose rows all agree, and every row of the others.

    Exact repeats collapse (nulls equal).  Over the distinct rows of an id the
    column minimums are that row itself when the id has one distinct row.
    """
    distinct_rows = patients.select("patient_id", "age", "gender").dropDuplicates()
    per_id = distinct_rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("age").alias("age"), F.min("gender").alias("gender"))
    clean = per_id.where(F.col("_rows") == 1).select("patient_id", "age", "gender")
    conflicting_ids = per_id.where(F.col("_rows") > 1).select("patient_id")
    conflicts = patients.join(conflicting_ids, "patient_id", "left_semi")
    return clean, conflicts


DEDUPE_PATIENT_REGISTRY_SQL = """
SELECT patient_id, MIN(age) AS age, MIN(gender) AS gender
FROM (SELECT DISTINCT patient_id, age, gender FROM patients) d
GROUP BY patient_id HAVING COUNT(*) = 1
"""


def find_repeated_activity_rows(activity_log: DataFrame) -> DataFrame:
    """Groups of log rows equal in patient, room, time and text (nulls equal)."""
    content = ["patient_id", "room_id", "event_time", "activity"]
    return (activity_log.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("log_id").alias("first_log_id"))
            .where(F.col("row_count") >= 2))


FIND_REPEATED_ACTIVITY_ROWS_SQL = """
SELECT patient_id, room_id, event_time, activity, COUNT(*) AS row_count,
       MIN(log_id) AS first_log_id
FROM activity_log GROUP BY ALL HAVING COUNT(*) >= 2
"""
