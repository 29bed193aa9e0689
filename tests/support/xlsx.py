"""Helpers for building XLSX workbooks in tests."""

from __future__ import annotations

import io
import zipfile
from datetime import date, datetime, time, timedelta
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """Raw cell XML: everything between the cell reference attribute and the closing tag."""


def _to_column_letters(column: int) -> str:
    return (_to_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )


def _text(value: str) -> str:
    return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'


def _build_cell_xml(value: object, string_table: list[str] | None) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str) and string_table is None:
        return f' t="inlineStr"><is>{_text(value)}</is>'
    if isinstance(value, str):
        string_table.append(value)
        return f' t="s"><v>{len(string_table) - 1}</v>'
    if isinstance(value, date):
        timestamp = (
            value if isinstance(value, datetime) else datetime.combine(value, time())
        )
        return (
            f' s="1"><v>{(timestamp - datetime(1899, 12, 30)) / timedelta(days=1)}</v>'
        )
    return f' s="2"><v>{value}</v>'


def _build_worksheet_xml(rows: list[list], string_table: list[str] | None) -> str:
    row_elements = []
    for row_number, row in enumerate(rows, 1):
        cells = (
            f'<c r="{_to_column_letters(column)}{row_number}"{_build_cell_xml(value, string_table)}</c>'
            for column, value in enumerate(row)
            if value is not None
        )
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def _links(**targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def build_workbook_parts(
    rows: list[list], shared_strings: bool = True
) -> dict[str, str]:
    """Build a workbook's XML parts. The sheet with ``rows`` is listed first but stored as ``sheet2.xml``."""
    string_table: list[str] = []
    data_sheet_xml = _build_worksheet_xml(
        rows, string_table if shared_strings else None
    )
    return {
        "_rels/.rels": _links(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _links(
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            notes=("worksheet", "worksheets/sheet1.xml"),
            looks=("styles", "styles.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _build_worksheet_xml(
            [["Notes"], ["not data"]], None
        ),
        "xl/worksheets/sheet2.xml": data_sheet_xml,
        "xl/styles.xml": (
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="4"/></cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": (
            f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{_text(text)}</si>" for text in string_table)}</sst>'
        ),
    }


def zip_parts(parts: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def workbook(rows: list[list], shared_strings: bool = True) -> bytes:
    """Build an XLSX file with the first row as its header. ``None`` cells are omitted."""
    return zip_parts(build_workbook_parts(rows, shared_strings))


def make_sheet_workbook(rows: list[dict], columns: tuple[str, ...]) -> bytes:
    """Build an XLSX file from ``rows`` with human-readable, title-case headers."""
    headers = [name.replace("_", " ").title() for name in columns]
    return workbook([headers, *([row.get(name) for name in columns] for row in rows)])


def make_workbook_record(
    file_id: int,
    content: bytes,
    subject: str = "trial_balance",
    name: str | None = None,
    loaded_at: datetime = datetime(2025, 1, 1),
) -> dict:
    """Build a row for the ``workbooks`` table."""
    return {
        "file_id": file_id,
        "file_name": name or f"{file_id}.xlsx",
        "subject": subject,
        "loaded_at": loaded_at,
        "file_bytes": content,
    }
