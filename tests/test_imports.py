"""Import of uploaded workbooks, on small made-up files."""

import base64
import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from marginlens.operators.normalize import clean_sku_rows, collapse_skus
from tests.helpers import sku_row, table

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = [" Marketplace SKU ", "Date Range", "Total Gross Sale", "Total Profit", "Total Sold Units", "Seller Comment", "Category"]
APRIL = "04/01/2026 - 04/30/2026"
SUMMARY = [["Line", APRIL, "Note"], ["Total Profit", 5, None]]


def workbook(sheets: dict[str, list[list]]) -> str:
    """A minimal workbook as Base64 text; numbers become number cells, all else inline text."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{ns}">{rels}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            xml = ""
            for r, row in enumerate(rows, 1):
                cells = [
                    f'<c r="{chr(65 + c)}{r}"><v>{v}</v></c>' if isinstance(v, (int, float))
                    else f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                    for c, v in enumerate(row) if v is not None
                ]
                xml += f'<row r="{r}">{"".join(cells)}</row>'
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{xml}</sheetData></worksheet>")
    return base64.b64encode(out.getvalue()).decode()


def test_cells_keep_the_number_that_they_spell(spark):
    cells = ["12.34567891", "9300000000000", "1e30", " -0.1 ", "N/A", "1d", ""]
    rows = table(spark, "sku_sheet", [sku_row(1, i, str(i), c, "0", "1") for i, c in enumerate(cells)])
    numbers = [r["profit"] for r in clean_sku_rows(rows).orderBy("row_idx").collect()]
    assert numbers == [12.34567891, 9.3e12, 1e30, -0.1, 0.0, 0.0, 0.0]
    # Ten cents ten times make exactly one.
    rows = table(spark, "sku_sheet", [sku_row(1, i, "s", "0.1", "9300000000000", "1") for i in range(10)])
    total = collapse_skus(rows, spark.createDataFrame([(1, True)], "file_id long, ok boolean")).first()
    assert (total["profit"], total["gross"], total["units"]) == (1.0, 9.3e13, 10.0)
