"""Workbook rows equal those of a plain reader, also without positions and from a folder."""

import base64
import datetime as dt
import io
import os
import re
import zipfile
from xml.etree import ElementTree

import pytest

from carelog.plans import sheet_loads
from carelog.plans.loads import open_store
from carelog.sources.batches import AlreadyLoaded
from carelog.sources.tables import read_table
from carelog.sources.workbooks import COLUMNS, workbook_rows, workbooks_in
from tests.conftest import data_root

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def plain_rows(name, content):
    book = zipfile.ZipFile(io.BytesIO(base64.b64decode(content)))

    def xml(part):
        return ElementTree.fromstring(book.read(part))

    def text(node):
        return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))

    link = next(xml("xl/workbook.xml").iter(f"{MAIN}sheet")).get(LINK)
    target = next(r.get("Target") for r in xml("xl/_rels/workbook.xml.rels") if r.get("Id") == link)
    shared = ([text(item) for item in xml("xl/sharedStrings.xml")]
              if "xl/sharedStrings.xml" in book.namelist() else [])
    header, rows, number = {}, [], 0
    for row in xml(f"xl/{target}").iter(f"{MAIN}row"):
        number = int(row.get("r") or number + 1)
        column, found = 0, {}
        for cell in row:
            letters = re.match("[A-Z]*", cell.get("r") or "")[0]
            column = ord(letters) - 64 if letters else column + 1
            kind, value = cell.get("t"), cell.findtext(f"{MAIN}v")
            value = shared[int(value)] if kind == "s" else text(cell) if kind == "inlineStr" else value
            if kind is None and value and header.get(column) == "timestamp":
                seconds = round(float(value) * 86400)
                value = str(dt.datetime(1899, 12, 30) + dt.timedelta(seconds=seconds))
            if value:
                found[column] = value
        if number == 1:
            header = found
        elif found:
            named = {header.get(column): value for column, value in found.items()}
            rows.append((name, number, *map(named.get, COLUMNS)))
    return rows


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_given_workbooks(spark, copy):
    books = read_table(spark, data_root(copy), "activity_workbooks")
    expected = [row for book in books.collect() for row in plain_rows(*book)]
    assert sorted(map(tuple, workbook_rows(books).collect()), key=repr) == sorted(expected, key=repr)


def made_workbook():
    """A workbook made up for the test: its first sheet is stored second, rows lack positions."""
    sheet = ('<row><c t="s"><v>0</v></c><c t="inlineStr"><is><t>timestamp</t></is></c></row><row/>'
             '<row><c><v>12</v></c><c><v>45000.5</v></c></row>'
             '<row r="9"><c r="B9" t="str"><v>soon</v></c></row>'
             '<row><c t="s"><v>1</v></c></row>')
    parts = {
        "workbook": '<sheets><sheet name="A" r:id="r2"/><sheet name="B" r:id="r1"/></sheets>',
        "sharedStrings": '<si><t>patient</t></si><si><r><t xml:space="preserve">a </t></r>'
                         '<r><t>b</t></r></si>',
        "worksheets/sheet1": "<sheetData/>", "worksheets/sheet2": f"<sheetData>{sheet}</sheetData>"}
    roots = {"workbook": "workbook", "sharedStrings": "sst"}
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as book:
        for name, xml in parts.items():
            root = roots.get(name, "worksheet")
            book.writestr(f"xl/{name}.xml", f'<{root} xmlns="{MAIN[1:-1]}" '
                                            f'xmlns:r="{LINK[1:-3]}">{xml}</{root}>')
        book.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{k}" Target="worksheets/sheet{k}.xml"/>' for k in (1, 2))
            + "</Relationships>")
    return data.getvalue()


def test_folder_of_workbooks(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(made_workbook())
    (tmp_path / "notes.txt").write_text("no workbook")
    rows = workbook_rows(workbooks_in(spark, str(tmp_path))).orderBy("source_row").collect()
    assert list(map(tuple, rows)) == [
        ("a.xlsx", 3, "2023-03-15 12:00:00", "12", None, None),
        ("a.xlsx", 9, "soon", None, None, None), ("a.xlsx", 10, None, "a b", None, None)]


def test_workbooks_are_appended_once(spark, tmp_path):
    root = data_root("sf0.001")
    tables = open_store(spark, os.path.join(tmp_path, "tables"))
    for name in ("patients", "rooms", "activity_log"):
        tables.write(name, read_table(spark, root, name), "given")
    books = read_table(spark, root, "activity_workbooks")
    last = max(r.log_id for r in tables.read("activity_log").collect())
    rows = sheet_loads.append_activity_workbooks(tables, books).collect()
    accepted = sorted((r for r in rows if r.reason is None), key=lambda r: (r.file_name, r.source_row))
    assert [r.log_id for r in accepted] == list(range(last + 1, last + 1 + len(accepted)))
    assert len(rows) > len(accepted) > 0 and all(r.log_id is None for r in rows if r.reason)
    assert tables.read("activity_log").where(f"log_id > {last}").count() == len(accepted)
    with pytest.raises(AlreadyLoaded):
        sheet_loads.append_activity_workbooks(tables, books)
