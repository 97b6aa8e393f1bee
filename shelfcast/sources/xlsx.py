"""Cell values out of, and into, a single xlsx file (ECMA-376). Runs inside tasks, a row at a time."""

from __future__ import annotations

import gzip
import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import chain
from typing import BinaryIO
from xml.etree import ElementTree

MAX_SHEET_ROWS = 1_048_576

# Day zero of the two date systems that a workbook can declare.
EPOCH_1900 = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)

# Namespaces and content types fixed by the file format.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# What a cut-off, garbled, encrypted or foreign file makes the zip and XML readers raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# A row maps column numbers to (kind, text), where kind is "number", "error" or "text".
Cells = dict[int, tuple[str, str]]


class Workbook:
    """An open xlsx file. Reading a damaged one raises one of `DAMAGE`, possibly after some good rows."""

    def __init__(self, source: BinaryIO):
        self._archive = zipfile.ZipFile(source)
        book_part = dict(self._relations("").values())["officeDocument"]
        book = ElementTree.fromstring(self._archive.read(book_part))
        self._space = book.tag.removesuffix("workbook")
        relations = self._relations(book_part)
        strings_part = dict(relations.values()).get("sharedStrings")
        self._strings = (
            [self._string(item) for item in self._elements(strings_part, "si")]
            if strings_part
            else []
        )
        links = (
            link
            for tab in book.iter(f"{self._space}sheet")
            for name, link in tab.items()
            if name.endswith("}id")
        )
        self._sheets = [
            part
            for kind, part in map(relations.__getitem__, links)
            if kind == "worksheet"
        ]
        from_1904 = any(
            setup.get("date1904") in ("1", "true")
            for setup in book.iter(f"{self._space}workbookPr")
        )
        self.epoch = EPOCH_1904 if from_1904 else EPOCH_1900

    def sheet(
        self, place: int = 1
    ) -> tuple[dict[int, str], Iterator[tuple[int, Cells]]]:
        """Row 1's texts by column, and the later rows that hold a value, each with its number."""
        rows = self._rows(self._sheets[place - 1])
        number, cells = next(rows, (1, {}))
        if number > 1:
            return {}, chain([(number, cells)], rows)
        return {column: text for column, (_, text) in sorted(cells.items())}, rows

    def cells(self, place: int = 1) -> Iterator[tuple[int, int, str | None, str, str]]:
        """The row, column, header, kind and text of every value below row 1."""
        headers, rows = self.sheet(place)
        return (
            (number, column, headers.get(column), *cell)
            for number, row in rows
            for column, cell in row.items()
        )

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """The (kind, path) of every part that `part` points to, by relation id."""
        folder, name = posixpath.split(part)
        listing = ElementTree.fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            link.attrib["Id"]: (
                posixpath.basename(link.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, link.attrib["Target"])
                ).lstrip("/"),
            )
            for link in listing
        }

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        tag = self._space + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _rows(self, part: str) -> Iterator[tuple[int, Cells]]:
        """Rows and cells may omit their address, and then follow the one before."""
        number = 0
        for row in self._elements(part, "row"):
            previous = number
            number = int(row.get("r", number + 1))
            if not previous < number <= MAX_SHEET_ROWS:
                raise ValueError(f"no sheet has a row {number} after row {previous}")
            cells, column = {}, 0
            for cell in row.iter(f"{self._space}c"):
                address = cell.get("r")
                column = _column_number(address) if address else column + 1
                if value := self._value(cell):
                    cells[column] = value
            if cells:
                yield number, cells

    def _value(self, cell: ElementTree.Element) -> tuple[str, str] | None:
        stored = cell.findtext(f"{self._space}v")
        match cell.get("t", "n"):
            case "n" if stored:
                return "number", stored
            case "s" if stored:
                return "text", self._strings[int(stored)]
            case "inlineStr" if (inline := cell.find(f"{self._space}is")) is not None:
                return "text", self._string(inline)
            case "e" if stored:
                return "error", stored
            case "b" if stored:
                return "text", "TRUE" if stored == "1" else "FALSE"
            case "str" | "d" if stored is not None:
                return "text", _unescape(stored)
        return None

    def _string(self, item: ElementTree.Element) -> str:
        """A plain or formatted string, without any phonetic guide."""
        runs = (item, *item.findall(f"{self._space}r"))
        return _unescape("".join(run.findtext(f"{self._space}t", "") for run in runs))


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"no sheet has a cell {address}")
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number


def _unescape(text: str) -> str:
    """Undo the `_xHHHH_` spelling of characters that XML cannot hold."""
    if "_x" not in text:
        return text
    units = re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
    return units.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def compress_sheet(rows: Iterable[str]) -> bytes:
    """Ready-made `<row>` elements as a gzipped worksheet."""
    packed = io.BytesIO()
    with gzip.open(
        packed, "wt", compresslevel=6, encoding="utf-8", newline=""
    ) as sheet:
        sheet.write(f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>')
        sheet.writelines(rows)
        sheet.write("</sheetData></worksheet>")
    return packed.getvalue()


def write_workbook(target: BinaryIO, packed_sheets: Iterable[bytes]) -> int:
    """Write the results of `pack_sheet` as one workbook, and return their number.

    Gzip and zip compress alike, so a sheet is copied as it is: the bytes between gzip's ten-byte header and
    its closing checksum and length.
    """
    members = []
    for place, packed in enumerate(packed_sheets, 1):
        member, body = zipfile.ZipInfo(f"xl/worksheets/sheet{place}.xml"), packed[10:-8]
        member.CRC, member.file_size = struct.unpack("<II", packed[-8:])
        member.compress_type, member.compress_size = zipfile.ZIP_DEFLATED, len(body)
        member.header_offset = target.tell()
        target.write(member.FileHeader() + body)
        members.append(member)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.filelist += members
        for name, xml in _build_package_parts(
            [member.filename.removeprefix("xl/") for member in members]
        ).items():
            archive.writestr(name, _XML_DECLARATION + xml)
    return len(members)


def _build_package_parts(sheets: list[str]) -> dict[str, str]:
    """The parts that declare `sheets` to be a workbook."""

    def relations(kind: str, targets: list[str]) -> str:
        links = "".join(
            f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for number, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{links}</Relationships>'

    tabs = "".join(
        f'<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>'
        for n in range(1, len(sheets) + 1)
    )
    kinds = {"workbook.xml": "sheet.main", **dict.fromkeys(sheets, "worksheet")}
    types = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{kind}+xml"/>'
        for part, kind in kinds.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{types}</Types>'
        ),
        "_rels/.rels": relations("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": relations("worksheet", sheets),
    }
