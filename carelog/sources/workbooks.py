"""Rows of spreadsheet workbooks, from a folder or from a table with one whole .xlsx file per row.

Tasks only unpack the files; their XML parts are then read by Spark.  Cells are numbered, looked up
among the shared texts and given their column names by joins and windows within a workbook.
"""

from __future__ import annotations

import base64
import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

WORKBOOK = "sheets struct<sheet: array<struct<`_r:id`: string>>>"
RELATIONS = "Relationship array<struct<_Id: string, _Target: string>>"
TEXT = "struct<t: string, r: array<struct<t: string>>>"
SHARED = f"si array<{TEXT}>"
SHEET = ("sheetData struct<row: array<struct<_r: bigint, c: array<struct<_r: string, _t: string, "
         f"v: string, `is`: {TEXT}>>>>>")
XML = {"ignoreSurroundingSpaces": "false", "nullValue": ""}
COLUMNS = ("timestamp", "patient", "room", "activity")


@F.pandas_udf(MapType(StringType(), StringType()))
def unpacked(contents: pd.Series) -> pd.Series:
    """The XML parts of Base64-encoded workbooks, by name."""
    def parts(content: str) -> dict[str, str]:
        with zipfile.ZipFile(io.BytesIO(base64.b64decode(content))) as book:
            return {name: book.read(name).decode("utf-8") for name in book.namelist()
                    if name.startswith("xl/") and name.endswith((".xml", ".rels"))}

    return contents.map(parts)


def _joined_text(item: Column) -> Column:
    """A text as it stands, or the runs it is formatted in."""
    return F.coalesce(item["t"], F.array_join(item["r"]["t"], ""))


def _counting_on(given: Column, position: str, within: list[str]) -> Column:
    """The given number, or where there is none the one after the item before."""
    before = Window.partitionBy(*within).orderBy(position)
    return F.col(position) + F.coalesce(
        F.last(given - F.col(position), ignorenulls=True).over(before), F.lit(1))


def _column_number(reference: Column) -> Column:
    letters = F.split(F.regexp_extract(reference, "^([A-Z]+)", 1), "")
    number = F.aggregate(letters, F.lit(0), lambda n, c: F.when(c == "", n).otherwise(
        n * 26 + F.ascii(c) - 64))
    return F.when(reference.isNotNull(), number)


def _serial_time(serial: Column) -> Column:
    """A day number of the 1900 date system as a time of whole seconds."""
    seconds = F.round(serial.try_cast("double") * 86400).cast("bigint")
    start = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    return F.date_format(start + F.make_dt_interval(secs=seconds), "yyyy-MM-dd HH:mm:ss")


def workbook_rows(workbooks: DataFrame, columns: tuple[str, ...] = COLUMNS,
                  times: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """(source_file, source_row, *columns) from each workbook's first sheet, all cells as text.

    Row 1 names the columns.  Rows without any text are left out.  A number in one of the columns
    ``times`` is a date serial.
    """
    books = workbooks.select(F.col("file_name").alias("source_file"), unpacked("content").alias("p"))
    first = F.from_xml(F.col("p")["xl/workbook.xml"], WORKBOOK)["sheets"]["sheet"][0]["_r:id"]
    targets = F.from_xml(F.col("p")["xl/_rels/workbook.xml.rels"], RELATIONS)["Relationship"]
    books = books.withColumn("first", first).withColumn("targets", targets).withColumn(
        "path", F.expr("filter(targets, t -> t._Id = first)[0]._Target"))
    path = F.when(F.col("path").startswith("/"), F.substring("path", 2, 1000)).otherwise(
        F.concat(F.lit("xl/"), F.col("path")))
    books = books.select("source_file", F.col("p")[path].alias("sheet"),
                         F.col("p")["xl/sharedStrings.xml"].alias("shared"))

    shared = (books.select("source_file", F.posexplode(F.from_xml("shared", SHARED, XML)["si"]))
              .select("source_file", F.col("pos").cast("string").alias("v"),
                      _joined_text(F.col("col")).alias("shared")))
    rows = books.select("source_file", F.posexplode(
        F.from_xml("sheet", SHEET, XML)["sheetData"]["row"]).alias("row_at", "row"))
    rows = rows.withColumn("source_row", _counting_on(F.col("row._r"), "row_at", ["source_file"]))
    place = ["source_file", "source_row"]
    cells = rows.select(*place, F.posexplode("row.c").alias("cell_at", "c")).select(
        *place, _counting_on(_column_number(F.col("c._r")), "cell_at", place).alias("place"),
        F.coalesce("c._t", F.lit("n")).alias("kind"), F.col("c.v").alias("v"),
        _joined_text(F.col("c.is")).alias("inline"))
    is_shared = F.col("kind") == "s"
    texts = (cells.withColumn("v", F.trim("v"))
             .join(shared, ["source_file", "v"], "left")
             .withColumn("text", F.when(is_shared, F.col("shared"))
                         .when(F.col("kind") == "inlineStr", F.col("inline")).otherwise(F.col("v")))
             .where(F.length("text") > 0))
    names = texts.where("source_row = 1").select("source_file", "place", F.col("text").alias("name"))
    named = texts.where("source_row > 1").join(names, ["source_file", "place"], "left")
    serial = F.col("name").isin(*times) & (F.col("kind") == "n")
    value = F.when(serial, F.coalesce(_serial_time(F.col("text")), "text")).otherwise(F.col("text"))
    return named.withColumn("value", value).groupBy(*place).agg(*[
        F.max(F.when(F.col("name") == column, F.col("value"))).alias(column) for column in columns])


def workbooks_in(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks of a folder and those below it: ``file_name`` and Base64 ``content``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.regexp_extract("path", "[^/]+$", 0).alias("file_name"),
                        F.base64("content").alias("content"))
