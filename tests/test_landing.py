"""Landed-file readers on small files written here: archives, ATOM XML, JSON pages, sheets."""

from __future__ import annotations

import io
import json
import os
import tracemalloc
import zipfile
from collections import Counter

import pyarrow as pa

from licita.plans import landing as jobs
from licita.sources import landing

ENTRY_SCHEMA = "entry_id string, title string, lots array<struct<ID:string,Name:string>>"

# Made-up feed documents for the tests.
FEED = ("<?xml version=\"1.0\"?>\n<feed>\n"
        "<entry><entry_id>e1</entry_id><title> padded </title><lots><ID>1</ID><Name>A &amp; B</Name></lots>"
        "<lots><ID>2</ID><Name>C</Name></lots></entry>\n"
        "<entry><entry_id>e2</entry_id><title>second</title></entry>\n</feed>\n")
CUT_FEED = "<feed><entry><entry_id>e3</entry_id></entry><entry><entry_id>e4</entry_id><lots><ID>"


def test_atom_files_skip_a_malformed_file_whole(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "good.atom"), "w", encoding="utf-8") as fh:
        fh.write(FEED)
    with open(os.path.join(tmp_dir, "cut.atom"), "w", encoding="utf-8") as fh:
        fh.write(CUT_FEED)
    entries, rejected = landing.read_atom_files(spark, tmp_dir, ENTRY_SCHEMA)
    rows = sorted(entries.select("entry_id", "title", "lots").collect())
    assert [r.entry_id for r in rows] == ["e1", "e2"]
    assert rows[0].title == " padded "
    assert [(lot.ID, lot.Name) for lot in rows[0].lots] == [("1", "A & B"), ("2", "C")]
    assert [r.source_file.endswith("cut.atom") for r in rejected.collect()] == [True]


def test_archives_list_members_and_reject_unreadable(spark, tmp_dir):
    with zipfile.ZipFile(os.path.join(tmp_dir, "feed_202403_p00.zip"), "w") as zf:
        zf.writestr("feed_202403_0.atom", FEED)
        zf.writestr("feed_202403_1.atom", CUT_FEED)
    with open(os.path.join(tmp_dir, "feed_202404_p00.zip"), "wb") as fh:
        fh.write(b"not a zip archive")  # made-up corrupt archive
    listing = sorted(jobs.scan_place_archives(spark, tmp_dir).collect(), key=lambda r: (r.archive, r.member or ""))
    assert [(r.archive, r.member) for r in listing] == [
        ("feed_202403_p00.zip", "feed_202403_0.atom"), ("feed_202403_p00.zip", "feed_202403_1.atom"),
        ("feed_202404_p00.zip", None)]
    assert listing[2].reject_reason.startswith("unreadable archive")
    texts = landing.archive_member_texts(spark, tmp_dir)
    entries = landing.entries_from_texts(texts, ENTRY_SCHEMA).collect()
    assert sorted((r.entry_id, r.entry_in_file, r.source_member) for r in entries) == [
        ("e1", 0, "feed_202403_0.atom"), ("e2", 1, "feed_202403_0.atom")]
    reasons = sorted(r.reject_reason.split(":")[0] for r in texts.where("reject_reason is not null").collect())
    assert reasons == ["malformed XML", "unreadable archive"]


def test_json_pages_in_three_shapes(spark, tmp_dir):
    pages = {
        "bare.json": [{"id": "1", "v": "a"}, {"id": "2"}],
        "results.json": {"results": [{"id": "3", "v": "c"}]},
        "notices.json": {"notices": [{"id": "4", "v": " d "}, {"id": "5", "v": None}], "total": 2},
        "empty.json": {"results": []},
    }
    for name, body in pages.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as fh:
            json.dump(body, fh, indent=1)
    got = landing.read_json_pages(spark, tmp_dir, "id string, v string").collect()
    assert sorted((r.id, r.v) for r in got) == [("1", "a"), ("2", None), ("3", "c"), ("4", " d "), ("5", None)]
    assert sorted(r.record_in_page for r in got if r.page_file.endswith("notices.json")) == [1, 2]


def test_sheets_by_name_and_by_position(spark, tmp_dir):
    a, b, c = (os.path.join(tmp_dir, n) for n in ("a", "b", "c"))
    for d in (a, b, c):
        os.makedirs(d)
    with open(os.path.join(a, "2023.csv"), "w", encoding="utf-8") as fh:
        fh.write('ID,Name,Price\n1,"Alfa, SA",10.5\n2,"multi\nline",\n')
    with open(os.path.join(b, "2024.csv"), "w", encoding="utf-8") as fh:
        fh.write('price,id,name\n7,3," padded "\nx,4,""\n')
    cols = {"id": "bigint", "name": "string", "price": "double"}
    got = sorted(landing.read_sheet_by_name(spark, [a, b], cols).collect())
    assert [tuple(r) for r in got] == [(1, "Alfa, SA", 10.5), (2, "multi\nline", None), (3, " padded ", 7.0),
                                      (4, "", None)]
    with open(os.path.join(c, "sheet.csv"), "w", encoding="utf-8") as fh:
        fh.write("Col A,Col B\n5,e\n6,\n")
    pos = landing.read_sheet_by_position(spark, c, [("n", "int"), ("s", "string")]).collect()
    assert sorted(tuple(r) for r in pos) == [(5, "e"), (6, None)]


def _workbook(path, shared, rows):
    """Write a minimal workbook: ``rows`` are lists of (ref, type, raw) cells."""
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    sheet_rows = []
    for n, cells in rows:
        cs = []
        for ref, t, raw in cells:
            if t == "inlineStr":
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{raw}</t></is></c>')
            elif t:
                cs.append(f'<c r="{ref}" s="1" t="{t}"><v>{raw}</v></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{raw}</v></c>')
        sheet_rows.append(f'<row r="{n}">{"".join(cs)}</row>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst count="{len(shared)}">{sst}</sst>')
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<?xml version="1.0"?><worksheet><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_xlsx_rows_by_header_name(spark, tmp_dir):
    # Made-up workbooks: the second lists its columns in another order and skips a cell.
    _workbook(os.path.join(tmp_dir, "2023.xlsx"), ["Id", "Name", "Price", "Alfa &amp; Beta", " padded "],
              [(1, [("A1", "s", 0), ("B1", "s", 1), ("C1", "s", 2)]),
               (2, [("A2", "", 1), ("B2", "s", 3), ("C2", "", 10.5)]),
               (3, [("A3", "", 2), ("B3", "s", 4), ("C3", "str", "n/a")])])
    _workbook(os.path.join(tmp_dir, "2024.xlsx"), ["price", "ID", "NAME"],
              [(1, [("A1", "s", 0), ("B1", "s", 1), ("AA1", "s", 2)]),
               (2, [("A2", "", 7), ("B2", "", 3), ("AA2", "inlineStr", "x &lt; y")]),
               (3, [("B3", "", 4)])])
    with open(os.path.join(tmp_dir, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a workbook")  # made-up corrupt file
    got = landing.read_xlsx_by_name(spark, tmp_dir, {"id": "bigint", "name": "string", "price": "double"})
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "Alfa & Beta", 10.5), (2, " padded ", None), (3, "x < y", 7.0), (4, None, None)]


def test_a_large_sheet_is_read_in_pieces():
    line = '<row><c r="A1" t="inlineStr"><is><t>é</t></is></c></row>'
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/sharedStrings.xml", "<sst>" + "<si><t>x</t></si>" * 100_000 + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet><sheetData>{line * 400_000}</sheetData></worksheet>")
    whole = book.getvalue()
    damaged = whole.replace(zipfile.ZipFile(book).infolist()[1].CRC.to_bytes(4, "little"), b"made")  # a made-up checksum
    books = pa.record_batch({"path": ["a/whole.xlsx", "a/damaged.xlsx"], "content": [whole, damaged]})
    found, before = Counter(), Counter()
    tracemalloc.start()
    for piece in landing._xlsx_parts("xl/worksheets/sheet1.xml")([books]):
        [row] = piece.to_pylist()
        of = row["workbook"], row["part"]
        assert row["first_index"] == before[of]
        before[of] += row["text"].count("</si>" if row["part"] == "strings" else "</row>")
        found[of] += row["text"].count("<c ")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {("whole.xlsx", "strings"): 0, ("whole.xlsx", "sheet"): 400_000, ("damaged.xlsx", "reject"): 0}
    assert before["whole.xlsx", "strings"] == 100_000
    assert peak < len(line) * 400_000 / 2


def test_landing_periods_against_a_calendar_walk(spark):
    import datetime as dt

    def walk(start, end, unit):
        out, d = [], start
        if unit == "week":
            while d <= end:
                out.append((d, min(d + dt.timedelta(days=6), end)))
                d += dt.timedelta(days=7)
            return out
        d = d.replace(day=1) if unit == "month" else d.replace(month=1, day=1)
        while d <= end:
            if unit == "month":
                nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            else:
                nxt = d.replace(year=d.year + 1)
            out.append((d, nxt - dt.timedelta(days=1)))
            d = nxt
        return out

    for start, end in (("2024-01-31", "2024-03-01"), ("2023-12-30", "2025-01-02"), ("2024-02-29", "2024-02-29")):
        a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        for unit in ("week", "month", "year"):
            got = [tuple(r) for r in jobs.landing_periods(spark, start, end, unit).orderBy("period_start").collect()]
            assert got == walk(a, b, unit), (start, end, unit)
