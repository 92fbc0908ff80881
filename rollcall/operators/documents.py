"""Tables from saved portal pages and text documents.

Pages are a ``(path, body)`` table, one row per saved file; every parser
here is built from Catalyst expressions (regular expressions, ``from_xml``,
array functions), so pages are parsed inside the executors with no Python
per row.  Positions are 0-based.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The XML data island of a report page.
XML_ISLAND = r'(?s)<xml id="reportData">(.*?)</xml>'
# Portal unit text: 4-character code, a unit number 3 or 4, ' - ', the name, the unit number again.
UNIT_PATTERN = r"^[A-Z]{2}[0-9]{2}[34] - ([A-Z :()]+) [34]"
ELSEWHERE_PARAM = "Students Assessed Elsewhere"

SCHOOL_SCORE_XML = (
    "_MaxScore string, _SIAR string, _SIARMaxScore string, "
    "param array<struct<_name: string, _value: string>>, "
    "student array<struct<_CandNum: string, _name: string, _focus_area: string, "
    "_class_cd: string, _result: string, _SIARScore: string>>")
GAT_XML = ("student array<struct<_CandNum: string, _name: string, "
           "_stdCOM: string, _stdAHU: string, _stdMST: string>>")

# Attribute values are kept exactly as the page holds them.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}

# Chart geometry of moderation pages: plot area edges in pixels.
CHART_LEFT, CHART_RIGHT, CHART_TOP, CHART_BOTTOM = 45, 666, 30, 364
MODERATED_SERIES = "1"

LOGIN_LABELS = ("Class", "Name", "Username", "Password")
LOGIN_INSTRUCTIONS = "Sign in with the username and password above, then choose a new password."


# Entities of the portal's pages; the ampersand comes last, so nothing is decoded twice.
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
            ("&amp;", "&"))


def xml_island(body: Column) -> Column:
    """The page's XML data island; the candidate-number attribute is read under either spelling."""
    island = F.trim(F.regexp_extract(body, XML_ISLAND, 1))
    return F.regexp_replace(island, r"(\s)candNum=", "$1CandNum=")


def school_scores_from_xml(pages: DataFrame) -> DataFrame:
    """One row per ``<student>`` of school-assessed score pages, with root attributes and parameters.

    Parameters become a map (less 'Students Assessed Elsewhere'); the unit
    code is the first four characters of the Unit parameter and the unit
    name the upper-case text between ' - ' and the closing unit number.
    Exact duplicate rows go.
    """
    doc = F.from_xml(xml_island(F.col("body")), SCHOOL_SCORE_XML, XML_OPTIONS)
    parsed = pages.select("path", doc.alias("d"))
    params = F.map_filter(
        F.map_from_entries(F.transform("d.param", lambda p: F.struct(p["_name"], p["_value"]))),
        lambda k, v: k != ELSEWHERE_PARAM)
    rows = parsed.select("path", F.col("d._MaxScore").alias("max_score"),
                         F.col("d._SIAR").alias("siar"),
                         F.col("d._SIARMaxScore").alias("siar_max_score"),
                         params.alias("params"), F.explode("d.student").alias("s"))
    unit = F.col("params")["Unit"]
    return rows.select(
        "path", F.col("s._CandNum").alias("student_number"),
        F.col("s._name").alias("student_name"), F.col("s._focus_area").alias("focus_area"),
        F.col("s._class_cd").alias("class"), F.col("s._result").alias("result"),
        F.col("s._SIARScore").alias("siar_score"), "max_score", "siar", "siar_max_score",
        unit.alias("unit"), F.col("params")["GA"].alias("ga"),
        F.substring(unit, 1, 4).alias("unit_code"),
        F.when(unit.rlike(UNIT_PATTERN), F.regexp_extract(unit, UNIT_PATTERN, 1)).alias("unit_name"),
    ).distinct()


def page_rejects(pages: DataFrame) -> DataFrame:
    """``path, kind, reason`` of each report page without a readable data island."""
    island = xml_island(F.col("body"))
    parsed = F.from_xml(island, "damaged string", {**XML_OPTIONS, "columnNameOfCorruptRecord": "damaged"})
    reason = (F.when(F.col("body").isNull() | (F.trim("body") == ""), "empty page").when(island == "", "no data island")
              .when(parsed["damaged"].isNotNull(), "data island is not well-formed"))
    return pages.select("path", F.lit("page").alias("kind"), reason.alias("reason")).where("reason IS NOT NULL")


def gat_scores_from_xml(pages: DataFrame) -> DataFrame:
    """One row per ``<student>`` of general-test pages, its attributes as columns.

    The candidate number is read under either spelling (``CandNum`` or ``candNum``).
    """
    doc = F.from_xml(xml_island(F.col("body")), GAT_XML, XML_OPTIONS)
    rows = pages.select("path", F.explode(doc["student"]).alias("s"))
    return rows.select("path", F.col("s._CandNum").alias("cand_num"),
                       F.col("s._name").alias("student_name"),
                       F.col("s._stdCOM").try_cast("double").alias("std_com"),
                       F.col("s._stdAHU").try_cast("double").alias("std_ahu"),
                       F.col("s._stdMST").try_cast("double").alias("std_mst"))


def script_array(body: Column, name: str, quote: str) -> Column:
    """The quoted items of ``name = [ ... ];`` in a page's script, in order."""
    listing = F.regexp_extract(body, r"(?s)" + name.strip() + r"[ \t]*= \[(.*?)\];", 1)
    return F.regexp_extract_all(listing, F.lit(quote + r"(.*?)" + quote), 1)


def assessment_catalog(pages: DataFrame, variables: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Zip parallel script arrays into rows, stopping at the shortest array.

    ``variables`` lists (script name, quote character, column name).
    """
    arrays = [script_array(F.col("body"), n, q).alias(c) for n, q, c in variables]
    cols = [c for _, _, c in variables]
    listed = pages.select("path", *arrays)
    shortest = F.least(*[F.size(c) for c in cols])
    zipped = F.slice(F.arrays_zip(*[F.col(c) for c in cols]), 1, shortest)
    return listed.select("path", F.inline(zipped))


def moderation_points(pages: DataFrame, max_score: Column) -> DataFrame:
    """School and moderated scores recovered from the circles of chart series 1.

    ``pages`` carries each chart's ``max_score`` (from the catalogue) beside
    its body.  With maximum M: school = ceil((x - 45) / 621 * M) and
    moderated = round((364 - y) / 334 * M, 1), half to even.
    """
    area = r'<area[^>]*?shape="circle"[^>]*?plot-' + MODERATED_SERIES + r'[^0-9][^>]*?coords="([0-9]+),([0-9]+),[0-9]+"'
    xs = F.regexp_extract_all("body", F.lit(area), 1)
    ys = F.regexp_extract_all("body", F.lit(area), 2)
    pts = pages.select("*", F.inline(F.arrays_zip(xs.alias("x"), ys.alias("y"))))
    m = max_score.cast("double")
    width, height = CHART_RIGHT - CHART_LEFT, CHART_BOTTOM - CHART_TOP
    return (pts.withColumn("school_score",
                           F.ceil((F.col("x").cast("int") - CHART_LEFT) / F.lit(width) * m).cast("int"))
            .withColumn("moderated_score",
                        F.bround((F.lit(CHART_BOTTOM) - F.col("y").cast("int")) / F.lit(height) * m, 1))
            .drop("x", "y", "body"))


def _page_text(html: Column) -> Column:
    """What a reader sees of a piece of a page: no tags, entities as characters, no outer spaces."""
    text = F.regexp_replace(html, r"<[^>]*>", "")
    for entity, character in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _cells(row: Column) -> Column:
    cells = F.regexp_extract_all(row, F.lit(r"(?s)<t[dh][^>]*>(.*?)</t[dh]>"), 1)
    return F.transform(cells, _page_text)


def _rows(html: Column) -> Column:
    return F.transform(F.regexp_extract_all(html, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1), _cells)


def predicted_scores_from_html(pages: DataFrame) -> DataFrame:
    """Predicted and achieved scores: every six-cell row of a results page.

    The subject stands before the words 'Student Results by Study' in the page's title.
    """
    title = F.regexp_extract("body", r">([^<>]+):(?:&nbsp;|\s)*Student Results by Study", 1)
    subject = _page_text(title)
    rows = pages.select("path", subject.alias("subject"), F.explode(_rows(F.col("body"))).alias("r"))
    six = rows.where((F.size("r") == 6) & (F.get("r", 4).rlike(r"^[0-9.]+$")))
    return six.select("path", "subject", F.get("r", 0).alias("surname"),
                      F.get("r", 1).alias("first_name"), F.get("r", 2).alias("year_level"),
                      F.get("r", 3).alias("class_group"),
                      F.get("r", 4).try_cast("double").alias("achieved"),
                      F.get("r", 5).try_cast("double").alias("predicted"))


def ranked_scores_from_html(pages: DataFrame) -> DataFrame:
    """Ranked graded-assessment scores from the first table of a score page.

    Rows 0-2 hold the year, the unit ('Unit: EN014 - ENGLISH 4', subject
    ENGLISH) and the assessment behind its label; row 5 is the heading row,
    whose score heading reads 'Total GA Score / n'; data starts at row 7.
    Four columns are kept (rank, student number, name, score); 'NA' scores
    are dropped and the rest divided by n.
    """
    table = F.regexp_extract("body", r"(?s)<table[^>]*>(.*?)</table>", 1)
    t = pages.select("path", _rows(table).alias("t"))
    header = F.get("t", 5)
    total = F.regexp_extract(F.array_join(header, "|"), r"Total GA Score / ([0-9.]+)", 1)
    data = F.slice("t", 8, 1 << 20)
    rows = t.select("path", F.regexp_extract(F.get(F.get("t", 0), 0), "[0-9]{4}", 0).try_cast("int").alias("year"),
                    F.regexp_extract(F.get(F.get("t", 1), 0), r"- (.+) [34]$", 1).alias("subject"),
                    F.regexp_extract(F.get(F.get("t", 2), 0), r"^[^:]*:\s*(.+)$", 1).alias("assessment"),
                    total.try_cast("double").alias("total"), F.explode(data).alias("r"))
    kept = rows.where(F.get("r", 3).isNotNull() & (F.get("r", 3) != "NA"))
    return kept.select("path", "year", "subject", "assessment",
                       F.get("r", 0).alias("rank"), F.get("r", 1).alias("student_number"),
                       F.get("r", 2).alias("student_name"),
                       F.try_divide(F.get("r", 3).try_cast("double"), F.col("total")).alias("score"))


def login_slip_records(documents: DataFrame) -> DataFrame:
    """Mail-merge records from login-slip text: the n-th value of each label forms record n.

    ``documents`` has ``path`` and ``text``; labels are 'Class:', 'Name:',
    'Username:' and 'Password:' at the start of a line.  Records stop at
    the shortest label list; each carries the fixed sign-in instructions.
    """
    arrays = [F.regexp_extract_all("text", F.lit(rf"(?m)^{label}:[ \t]*(.*?)[ \t]*$"), 1)
              .alias(label.lower()) for label in LOGIN_LABELS]
    listed = documents.select("path", *arrays)
    cols = [label.lower() for label in LOGIN_LABELS]
    shortest = F.least(*[F.size(c) for c in cols])
    zipped = F.slice(F.arrays_zip(*[F.col(c) for c in cols]), 1, shortest)
    return (listed.select("path", F.posexplode(zipped).alias("record", "z"))
            .select("path", "record", *[F.col(f"z.{c}").alias(c) for c in cols],
                    F.lit(LOGIN_INSTRUCTIONS).alias("instructions")))
