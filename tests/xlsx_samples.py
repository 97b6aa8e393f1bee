"""Build and read xlsx files independently of the library under test."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from datetime import date
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _relations(*relationships: tuple[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{entries}</Relationships>'
    )


def make_raw_workbook(
    sheet_data: str, shared_strings: str = "", from_1904: bool = False
) -> bytes:
    """Build a workbook from raw XML, storing its first sheet as sheet2.xml after a dummy sheet1.xml."""
    dummy_row = '<row r="2"><c r="A2"><v>999</v></c></row>'
    parts = {
        "_rels/.rels": _relations(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Sales" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _relations(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{dummy_row}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/strings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(rows: Sequence[Sequence[object]], from_1904: bool = False) -> bytes:
    """Build a workbook from rows. Strings become text cells, numbers become numeric cells and None is omitted."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    xml_rows = (
        f'<row r="{row_number}">{"".join(render_cell(f"{letter}{row_number}", value) for letter, value in zip("ABCDEFGH", row))}</row>'
        for row_number, row in enumerate(rows, 1)
    )
    return make_raw_workbook("".join(xml_rows), from_1904=from_1904)


def get_workbook_epoch(content: bytes) -> date:
    workbook_xml = zipfile.ZipFile(io.BytesIO(content)).read("xl/workbook.xml")
    return (
        date(1904, 1, 1)
        if b'date1904="1"' in workbook_xml or b'date1904="true"' in workbook_xml
        else date(1899, 12, 30)
    )


def read_sheets(content: bytes) -> list[dict[tuple[int, int], tuple[str, str]]]:
    """Read each sheet into a mapping of (row, column) to (cell type, text) using a DOM parser.

    Return an empty list if the content is not a zip archive.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        name = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(name)).getElementsByTagName(tag)

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for node in element.getElementsByTagName(tag)
            for child in node.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute(key): rel.getAttribute("Target")
        for rel in relationships
        for key in ("Id", "Type")
    }
    strings_part = targets.get(f"{RELATIONSHIPS_NS}/sharedStrings")
    shared_strings = (
        [get_text(item, "t") for item in find_elements(strings_part, "si")]
        if strings_part
        else []
    )
    sheets = []
    for sheet in find_elements("workbook.xml", "sheet"):
        sheets.append({})
        for row_number, row in enumerate(
            find_elements(targets[sheet.getAttribute("r:id")], "row"), 1
        ):
            for column_number, cell in enumerate(row.getElementsByTagName("c"), 1):
                address = cell.getAttribute("r")
                cell_type = cell.getAttribute("t") or "n"
                pos = (
                    (int(address[1:]), ord(address[0]) - 64)
                    if address
                    else (row_number, column_number)
                )
                if cell_type == "inlineStr":
                    sheets[-1][pos] = "text", get_text(cell, "t")
                elif cell.getElementsByTagName("v"):
                    value = (
                        shared_strings[int(get_text(cell, "v"))]
                        if cell_type == "s"
                        else get_text(cell, "v")
                    )
                    sheets[-1][pos] = {"n": "number", "e": "error"}.get(
                        cell_type, "text"
                    ), value
    return sheets
