"""Raw files in a landing folder: good ones are loaded, each bad one is listed with its reason."""

import io
import json
import os
import zipfile

from rollcall.operators import senior as sen
from rollcall.plans import jobs, senior
from rollcall.sources.sinks import read_published
from rollcall.sources.tables import Tables

from tests.helpers import data_dir

SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def zipped(members: dict[str, str]) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return content.getvalue()


def workbook(rows: list[list[str]]) -> bytes:
    cells = "".join(f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                    for r, row in enumerate(rows, 1) for c, v in enumerate(row))
    return zipped({
        "xl/workbook.xml": f'<workbook xmlns="{SHEET}" xmlns:r="{LINKS}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SHEET}"><sheetData>{cells}</sheetData></worksheet>'})


def test_external_results_from_pipe_reports(spark, tmp_path):
    heading = "Unit Code|Unit Name\n"
    # Made-up lines: code, name, class, semester, teacher code and name, level, form, number, name, ..., score, blank
    line = 'EN034|ENGLISH 4|A|2|{teacher}|"Lee ""Jo"" | Ann"|12||S1|Bo|M|S|S|A|B|C|{score}|'
    for part, lines in ((0, [("T1", "30")]), (1, [("T2", "40"), ('""', "41")])):
        folder = tmp_path / "external_results" / "school_id=7" / "source_file=external scores 2023.csv" / f"part={part}"
        folder.mkdir(parents=True)
        (folder / "report.txt").write_text(heading + "\n".join(line.format(teacher=t, score=s) for t, s in lines) + "\n")
    results = senior.portal_report(spark, str(tmp_path), "external_results")
    got = results.orderBy("line").collect()
    assert [(r["teacher_code"], r["study_score"]) for r in got] == [("T1", "30"), ("T2", "40"), ("", "41")]
    assert {(r["school_id"], r["source_file"], r["teacher_name"], r["form_group"]) for r in got} == {
        (7, "external scores 2023.csv", 'Lee "Jo" | Ann', None)}
    assert [(r["year"], r["study_score_value"]) for r in sen.study_scores(results).collect()] == [(2023, 30.0)]


def test_portal_report_works_once_for_each_file(spark, tmp_path):
    folder = tmp_path / "external_results" / "school_id=7" / "source_file=external scores 2023.csv"
    folder.mkdir(parents=True)
    (folder / "report.txt").write_text("Unit Code\nEN034\n")
    report = senior.portal_report(spark, str(tmp_path), "external_results")
    lines, files = report._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)
    assert "regexp_extract" not in lines  # paths
    assert files.count("split(") == 1


def test_questions_from_payload_scripts(spark, tmp_path):
    folder = data_dir("sf0.001")
    payloads = Tables(spark, folder).national_payloads
    scripts = str(tmp_path / "scripts")
    payloads.selectExpr("payload_id AS file", "'var data = ' || to_json(struct(*)) || '\nrender(data);' AS body").repartition(
        "file").write.partitionBy("file").text(scripts)
    out = str(tmp_path / "from_scripts")
    # No landed table is needed: the folder given for them does not exist.
    got = jobs.national_questions_job(spark, str(tmp_path / "none"), out, scripts_root=scripts)
    want = jobs.national_questions_job(spark, folder, str(tmp_path / "landed"))
    assert got.count() == want.count() > 0
    keys = ["payload_id", "question_id", "event_identifier", "count", "share_correct"]
    assert got.select(keys).exceptAll(want.select(keys)).isEmpty()
    assert read_published(spark, os.path.join(out, "payloads")).count() == payloads.count()
