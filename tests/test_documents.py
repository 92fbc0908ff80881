"""Saved portal pages, written by hand in the portal's layout (students and scores made up)."""

from rollcall.operators import documents as doc


def test_results_page(spark):
    cell = '<td align="left" style="width:150px;">{}</td>'
    row = "<tr>\r\n\t" + "".join(cell.format(c) for c in (
        "&nbsp;O'Brien &amp; Lee", "&nbsp;Ka", "12", "ENG1 ", "31.5", "{}")) + "\r\n\t</tr>"
    body = ("<span>English (EAL):&nbsp;&nbsp;Student Results by Study</span><table><tr><td>Notes</td></tr>"
            + row.format("N/A") + row.format("30") + "</table>")
    pages = spark.createDataFrame([("p", body)], "path string, body string")
    got = sorted(tuple(r)[1:] for r in doc.predicted_scores_from_html(pages).fillna(-1.0).collect())
    person = ("English (EAL)", "O'Brien & Lee", "Ka", "12", "ENG1", 31.5)
    assert got == [(*person, -1.0), (*person, 30.0)]


def test_school_score_page(spark):
    def rows(*cells):
        return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"

    body = "<table>" + "".join([
        rows("Assessment Year 2023"), rows("Unit: EN014 - MATHS: GENERAL MATHEMATICS 4"),
        rows("GA: &nbsp;1 - UNIT 3 COURSEWORK "), rows(""), rows(""),
        rows("Rank", "Number", "Name", "Total GA Score / 80", "Class"), rows(""),
        rows("1", "90X", "LEE, KA", "60", "A"), rows("2", "91Y", "ODE, BO", "NA", "A"),
    ]) + "</table><table><tr><td>other</td></tr></table>"
    pages = spark.createDataFrame([("p", body)], "path string, body string")
    assert [tuple(r)[1:] for r in doc.ranked_scores_from_html(pages).collect()] == [
        (2023, "MATHS: GENERAL MATHEMATICS", "1 - UNIT 3 COURSEWORK", "1", "90X", "LEE, KA", 0.75)]
