"""Streaming I/O for single-sheet Office Open XML (ECMA-376) files with text and numeric cells."""

import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc

# Excel limits: rows per sheet, characters per cell and significant digits per number.
MOST_ROWS = 1_048_576
MOST_CHARACTERS = 32_767
MOST_DIGITS = 15

# OOXML namespaces, content types, and the static parts included in every file alongside the sheet.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_STATIC_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/{_SHEET_PATH}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="2"><fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="gray125"/></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="4"><xf xfId="0"/><xf xfId="0" numFmtId="49" applyNumberFormat="1"/>
<xf xfId="0" numFmtId="1" applyNumberFormat="1"/><xf xfId="0" numFmtId="2" applyNumberFormat="1"/>
</cellXfs></styleSheet>""",
}

# Indexes into `cellXfs` above. The text style stops an edited cell becoming a number or formula.
_GENERAL, _TEXT, _WHOLE, _TWO_DECIMALS = range(4)

# XML disallows control characters and normalizes carriage returns, so both are escaped as
# `_xHHHH_`, as is any underscore that could be mistaken for the start of an escape sequence.
_UNSAFE_XML_CHARS = "[\x00-\x08\x0b-\x1f\ufffe\uffff]"
_ESCAPE_PATTERN = re.compile(f"{_UNSAFE_XML_CHARS}|_(?=x[0-9A-Fa-f]{{4}})")
_UNESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")

_CELL_TYPE = pa.struct(
    {"header": pa.string(), "type": pa.string(), "value": pa.string()}
)
_ROWS_PER_BATCH = 1000


def write(
    file: BinaryIO, headers: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> tuple[int, int]:
    """Write the sheet and return the counts of data rows and of cells exceeding Excel's limits."""
    num_rows = num_oversized = 0
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
        for name, content in _STATIC_PARTS.items():
            package.writestr(name, _XML_DECLARATION + content)
        with package.open(_SHEET_PATH, "w") as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            sheet.write(_rows([pa.array([header]) for header in headers], first=1))
            for batch in batches:
                sheet.write(_rows(batch.columns, first=num_rows + 2))
                num_rows, num_oversized = num_rows + len(batch), num_oversized + sum(
                    map(_count_oversized_values, batch.columns)
                )
            sheet.write(b"</sheetData></worksheet>")
    return num_rows, num_oversized


def read(file: BinaryIO) -> Iterator[pa.RecordBatch]:
    """Yield batches with the `row_no` and `cells` of each data row in a file created by `write`."""
    with zipfile.ZipFile(file) as package, package.open(_SHEET_PATH) as sheet:
        elements = (element for _, element in ElementTree.iterparse(sheet))
        rows = (
            _parse_row(element)
            for element in elements
            if element.tag == f"{{{_SPREADSHEET_NS}}}row"
        )
        headers = [value for _, value in next(rows)[1]]
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            cells = [
                [(name, *cell) for name, cell in zip(headers, row)] for _, row in chunk
            ]
            row_numbers = [row_number for row_number, _ in chunk]
            yield pa.record_batch(
                {"row_no": row_numbers, "cells": pa.array(cells, pa.list_(_CELL_TYPE))}
            )


def _rows(columns: Sequence[pa.Array], first: int) -> bytes:
    row_numbers = pa.array(range(first, first + len(columns[0]))).cast(pa.string())
    cells = [
        _concat(
            f'<c r="{_column_letters(col_index)}',
            row_numbers,
            '"',
            _serialize_cell_contents(values).fill_null("/>"),
        )
        for col_index, values in enumerate(columns)
    ]
    return "".join(
        _concat('<row r="', row_numbers, '">', *cells, "</row>").to_pylist()
    ).encode()


def _serialize_cell_contents(values: pa.Array) -> pa.Array:
    """Return the XML that follows the cell reference in each `<c>` element, or null if blank."""
    text = values.cast(pa.string())
    if _is_numeric(values):
        style = {0: _WHOLE, 2: _TWO_DECIMALS}.get(
            getattr(values.type, "scale", 0), _GENERAL
        )
        return _concat(f' s="{style}"><v>', text, "</v></c>")
    needs_escaping = pc.match_substring_regex(
        text, f"{_UNSAFE_XML_CHARS}|_x"
    ).fill_null(False)
    unsafe_values = text.filter(needs_escaping).to_pylist()
    escaped_values = [
        _ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", cell)
        for cell in unsafe_values
    ]
    text = pc.replace_with_mask(
        text, needs_escaping, pa.array(escaped_values, pa.string())
    )
    for character, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]:
        text = pc.replace_substring(text, character, entity)
    text = pc.if_else(pc.equal(text, ""), None, text)
    prefix = f' s="{_TEXT}" t="inlineStr"><is><t xml:space="preserve">'
    return _concat(prefix, text, "</t></is></c>")


def _count_oversized_values(values: pa.Array) -> int:
    text = values.cast(pa.string())
    max_length = MOST_CHARACTERS
    if _is_numeric(values):
        text = pc.utf8_trim(pc.replace_substring(text, ".", ""), "-0")
        max_length = MOST_DIGITS
    return pc.greater(pc.utf8_length(text), max_length).true_count


def _parse_row(row: ElementTree.Element) -> tuple[int, list[tuple[str, str | None]]]:
    cells = []
    for cell in row:
        if cell.get("t") == "inlineStr":
            cells.append(
                (
                    "text",
                    _UNESCAPE_PATTERN.sub(
                        lambda match: chr(int(match[1], 16)), cell[0][0].text
                    ),
                )
            )
        else:
            cells.append(("number", cell[0].text) if len(cell) else ("blank", None))
    row_number = int(row.get("r"))
    row.clear()
    return row_number, cells


def _column_letters(index: int) -> str:
    """Convert a zero-based column index to Excel letters: A to Z, then AA and so on."""
    return ("" if index < 26 else _column_letters(index // 26 - 1)) + chr(
        ord("A") + index % 26
    )


def _is_numeric(values: pa.Array) -> bool:
    return pa.types.is_integer(values.type) or pa.types.is_decimal(values.type)


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
