"""Readers of native file layouts on small files written by the tests (names and values made up)."""

import io
import os
import time
import zipfile

from pyspark.sql import functions as F

from rollcall.sources.exports import (read_pages, scan_csv_exports, scan_json_records,
                                      scan_pipe_reports, scan_positional_csv, skipped_exports)
from rollcall.operators.documents import page_rejects
from rollcall.sources.sinks import write_table


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(text)


def test_csv_exports_align_by_heading(spark, tmp_path):
    root = str(tmp_path / "outcomes")
    _write(f"{root}/school_id=7/Outcomes 2019.csv", "Surname,READING_nb\nLee,410.5\nNa,\n")
    _write(f"{root}/school_id=7/Outcomes 2023.csv", "READING, Surname ,Cases ID\n512,Ode,C1\n")
    _write(f"{root}/school_id=8/Outcomes 2023.csv", "READING, Surname ,Cases ID\n498,\"Ng, Jr\",C2\n")
    df = scan_csv_exports(spark, root, {"surname": "string", "reading": "double",
                                        "reading_nb": "double", "cases_id": "string"},
                          path_columns={"school_id": "bigint"})
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted([
        ("Lee", None, 410.5, None, 7, "Outcomes 2019.csv"),
        ("Na", None, None, None, 7, "Outcomes 2019.csv"),
        ("Ode", 512.0, None, "C1", 7, "Outcomes 2023.csv"),
        ("Ng, Jr", 498.0, None, "C2", 8, "Outcomes 2023.csv"),
    ])


def test_csv_exports_skip_files_and_keep_texts(spark, tmp_path):
    root = str(tmp_path / "mixed")
    _write(f"{root}/a b.csv", 'Name,Result\n" Ann ","NA"\n"Bo ""B"", x","two\nlines\\"\n,""\n')
    _write(f"{root}/c+d.csv", "Result,Extra,Name\nnull,1,Cy\n")
    _write(f"{root}/other.csv", "Name,Mark\nDee,5\n")
    wanted = {"name": "string", "result": "string"}
    df = scan_csv_exports(spark, root, wanted, required=list(wanted), literal=True)
    assert {tuple(r) for r in df.collect()} == {
        (" Ann ", "NA", "a b.csv"), ('Bo "B", x', "two\nlines\\", "a b.csv"), (None, "", "a b.csv"),
        ("Cy", "null", "c+d.csv")}
    skipped = skipped_exports(spark, root, list(wanted)).collect()
    assert [(os.path.basename(r["file_path"]), r["missing"]) for r in skipped] == [("other.csv", "result")]


def test_positional_csv_takes_folders(spark, tmp_path):
    root = str(tmp_path / "halfdays")
    _write(f"{root}/school_id=3/source_file=HalfDay 2023 T1.csv/part-0.csv",
           "Code,When,Level,AM,PM\nS1,2023-02-01,Year 7,100,200\nS2,2023-02-01,Year 8,,804\n")
    df = scan_positional_csv(spark, root, "student_code string, date string, year_level string, "
                                          "am int, pm int, school_id bigint, source_file string")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("S1", "2023-02-01", "Year 7", 100, 200, 3, "HalfDay 2023 T1.csv"),
                   ("S2", "2023-02-01", "Year 8", None, 804, 3, "HalfDay 2023 T1.csv")]


def test_pipe_reports_drop_header_and_footer(spark, tmp_path):
    root = str(tmp_path / "pipes")
    _write(f"{root}/a.txt", "Number|Name|Level\n1|Ann|12\n2||11\nEnd of report\n")
    _write(f"{root}/b.txt", "Number|Name|Level\n3|Bo|\n")
    kept = scan_pipe_reports(spark, root, ["number", "name", "level"], drop_footer=True,
                             fill_blanks=True)
    assert sorted((r["number"], r["name"], r["level"]) for r in kept.collect()) == [
        ("1", "Ann", "12"), ("2", "", "11")]
    body_only = scan_pipe_reports(spark, str(tmp_path / "pipes" / "b.txt"), ["number", "name", "level"])
    assert [(r["number"], r["name"], r["level"]) for r in body_only.collect()] == [("3", "Bo", None)]


def test_pipe_reports_keep_odd_line_ends(spark, tmp_path):
    bodies = ["H\r\nx\r\r\n\r\ny\r\n", "H\nx\n\n", "H\nx\n\n\n", "H\nx\ry", "H\n", ""]
    for i, body in enumerate(bodies):
        _write(str(tmp_path / "ends" / f"{i}.txt"), body)
    rows = scan_pipe_reports(spark, str(tmp_path / "ends"), ["text"]).collect()
    got = sorted((r["path"][-5], r["line"], r["text"]) for r in rows)
    assert [r[:2] for r in got] == [("0", 1), ("0", 2), ("0", 3), ("1", 1), ("2", 1), ("2", 2), ("3", 1)]
    assert [r[2] for r in got if r[1] == 1 and r[0] in "12"] == ["x", "x"]


def test_long_pipe_report_is_split_once(spark, tmp_path):
    lines = [f"{i}|Name {i}|12" for i in range(30_000)]
    _write(str(tmp_path / "long" / "a.txt"), "\n".join(["Number|Name|Level", *lines, "End of report"]) + "\n")
    began = time.monotonic()
    rows = scan_pipe_reports(spark, str(tmp_path / "long"), ["number", "name", "level"], drop_footer=True).collect()
    assert time.monotonic() - began < 20
    assert [r["number"] for r in rows] == [str(i) for i in range(30_000)]


def test_pages_are_whole_files(spark, tmp_path):
    _write(str(tmp_path / "pages" / "p1.html"), "<html>\n<h2>A</h2>\n</html>\n")
    _write(str(tmp_path / "pages" / "deep" / "p2.html"), "one line")
    rows = read_pages(spark, str(tmp_path / "pages")).collect()
    assert sorted(r["body"] for r in rows) == ["<html>\n<h2>A</h2>\n</html>\n", "one line"]


def test_json_arrays_become_rows(spark, tmp_path):
    _write(str(tmp_path / "json" / "a.json"), '[{"id": 1, "tags": ["x"]},\n {"id": 2, "tags": []}]')
    _write(str(tmp_path / "json" / "b 2024+1.json"), '[{"id": 3}]')
    df = scan_json_records(spark, str(tmp_path / "json"), "id bigint, tags array<string>")
    assert sorted((r["id"], r["tags"], r["source_file"]) for r in df.collect()) == [
        (1, ["x"], "a.json"), (2, [], "a.json"), (3, None, "b 2024+1.json")]


def _xlsx(cells_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="/xl/worksheets/first.xml"/></Relationships>')
        z.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{main}"><sheetData>{cells_xml}'
                                              '</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    return buf.getvalue()


def test_named_pipe_layouts(spark, tmp_path):
    from rollcall.sources.exports import PIPE_LAYOUTS, scan_pipe_report
    row = "EN034|ENGLISH 4|12ENGA|2|ABC|A Teacher|12|12A|S1|Lee Ann|F|S|S|A+|B|A|38|"
    _write(str(tmp_path / "ext" / "external.txt"), "heading line\n" + row + "\n" + row.replace("S1", "S2") + "\n")
    got = scan_pipe_report(spark, str(tmp_path / "ext"), "external_results").collect()
    assert len(PIPE_LAYOUTS["external_results"][0]) == 18
    assert sorted((r["student_number"], r["study_score"], r["blank"]) for r in got) == [
        ("S1", "38", None), ("S2", "38", None)]


def test_damaged_pages_are_listed(spark):
    page = '<html><xml id="reportData">\n<report MaxScore="5"><student name="A"/></report></xml></html>'
    pages = spark.createDataFrame([("good", page), ("empty", " "), ("none", None), ("bare", "<html></html>"),
                                   ("broken", page.replace("/>", ">"))], "path string, body string")
    assert {r["path"]: r["reason"] for r in page_rejects(pages).collect()} == {
        "empty": "empty page", "none": "empty page", "bare": "no data island", "broken": "data island is not well-formed"}


def test_partitioned_table_has_few_files_a_school(spark, tmp_path):
    rows = spark.range(0, 800, 1, 16).selectExpr("id % 5 AS school_id", "id")
    version, count = write_table(rows, str(tmp_path / "table"))
    files = [f for _, _, names in os.walk(version) for f in names if f.endswith(".parquet")]
    assert count == 800 and len(files) == 5
