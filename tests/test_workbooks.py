"""The workbook reader on workbooks written here (made-up rows for the test)."""

import io
import zipfile

from pyspark.sql import types as T

from cohortwise.sources.workbooks import column_number, read_workbooks

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet_rows: str, strings: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{NS}"><sheetData>{sheet_rows}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_column_numbers():
    assert (column_number("A"), column_number("Z"), column_number("AA")) == (0, 25, 26)


def test_reads_shared_inline_blank_and_header_only(spark, tmp_path):
    header = '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t> Age </t></is></c></row>'
    body = '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>12</v></c><c r="C2"><v>4.5</v></c></row>' \
           '<row r="5"><c r="A5"><v>8</v></c><c r="C5"><v>9</v></c></row>'
    (tmp_path / "a.xlsx").write_bytes(workbook(header + body, ["A_Social"]))
    (tmp_path / "empty.xlsx").write_bytes(workbook(header, ["A_Social"]))
    cols = {"A_SOCIAL": ("a_social", T.DoubleType()), "age": ("age", T.DoubleType())}
    rows = read_workbooks(spark, str(tmp_path), cols, index_col=("subject_id", T.LongType())).collect()
    got = sorted((r["subject_id"], r["a_social"], r["age"], r["row_number"]) for r in rows)
    assert got == [(7, 12.0, 4.5, 2), (8, None, 9.0, 5)]
