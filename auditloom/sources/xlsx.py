"""Parse cell values from an xlsx file's first worksheet. This is the only step that needs Python.

Formulas return their cached result. Styles are used only to distinguish dates from numbers.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from auditloom.functions.dates import SERIAL_EPOCH

# Ids of the built-in date and time number formats.
DATE_FORMATS = range(14, 23)

# Epoch for workbooks that use the 1904 date system.
_EPOCH_1904 = date(1904, 1, 1)

# Parts of a custom number format that do not render the value: literals, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?")

# Zero-based column index, cell kind and cell text.
Cell = tuple[int, str, str]


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target[1:]
        )
    return targets


def _format_date_serial(serial: str, epoch: date) -> str | None:
    """Format a date serial to the nearest second, or return ``None`` if it is invalid or out of range."""
    try:
        seconds = math.floor(float(serial) * 86_400 + 0.5)
        timestamp = datetime.combine(epoch, time()) + timedelta(seconds=seconds)
    except (OverflowError, ValueError):
        return None
    return timestamp.isoformat(" ").removesuffix(" 00:00:00")


def _format_plain_number(raw_value: str) -> str:
    """Format a number in fixed-point notation, omitting the decimal point for integers."""
    if not _NUMBER_PATTERN.fullmatch(raw_value):
        return raw_value
    number = Decimal(raw_value)
    return format(
        number.to_integral_value() if number == number.to_integral_value() else number,
        "f",
    )


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= 16_384:
        raise ValueError(f"No such cell: {address}")
    return column_number - 1


class FirstSheet:
    """Reader for the first worksheet in workbook order, which may differ from archive order.

    Numbers with a built-in or custom date format are read as dates. Other numbers are returned as
    stored, or in plain decimal notation if ``plain_numbers`` is set.
    """

    def __init__(self, content: bytes, plain_numbers: bool = False) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = _links(self._archive, "")["officeDocument"]
        self._parts = _links(self._archive, workbook_part)
        workbook = ElementTree.fromstring(self._archive.read(workbook_part))
        namespace = workbook.tag.removesuffix("workbook")
        self._tags = {
            name: namespace + name for name in ("row", "c", "v", "is", "r", "t")
        }
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._sheet = self._parts[
            [v for k, v in first_sheet.items() if k.endswith("}id")][0]
        ]
        self._strings = [
            self._text(item) for item in self._find("sharedStrings", "{*}si")
        ]
        self._plain_numbers = plain_numbers
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self._epoch = _EPOCH_1904 if uses_1904_epoch else SERIAL_EPOCH
        date_formats = {*DATE_FORMATS, *self._custom_date_formats()}
        self._date_styles = {
            str(style_index)
            for style_index, style in enumerate(
                self._find("styles", "{*}cellXfs/{*}xf")
            )
            if int(style.get("numFmtId", 0)) in date_formats
        }

    def rows(self) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the one-based row number and the cells of each non-empty row."""
        row_tag, row_number = self._tags["row"], 0
        for _, element in ElementTree.iterparse(self._archive.open(self._sheet)):
            if element.tag != row_tag:
                continue
            row_number = int(element.get("r", row_number + 1))
            cells, column_index = [], -1
            for cell in element.findall(self._tags["c"]):
                address = cell.get("r")
                column_index = (
                    _parse_column_index(address) if address else column_index + 1
                )
                if value := self._value(cell):
                    cells.append((column_index, *value))
            element.clear()
            if cells:
                yield row_number, cells

    def _find(self, part_type: str, path: str) -> list[Element]:
        if part_type not in self._parts:
            return []
        return ElementTree.fromstring(
            self._archive.read(self._parts[part_type])
        ).findall(path)

    def _custom_date_formats(self) -> Iterator[int]:
        for num_fmt in self._find("styles", "{*}numFmts/{*}numFmt"):
            if re.search(
                "[dmyhs]",
                _FORMAT_LITERAL_PATTERN.sub("", num_fmt.attrib["formatCode"]),
                re.IGNORECASE,
            ):
                yield int(num_fmt.attrib["numFmtId"])

    def _text(self, item: Element) -> str:
        runs = [item, *item.findall(self._tags["r"])]
        return "".join([run.findtext(self._tags["t"], "") for run in runs])

    def _value(self, cell: Element) -> tuple[str, str] | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._tags["is"])
            return None if item is None else ("text", self._text(item))
        raw_value = cell.findtext(self._tags["v"])
        if raw_value is not None and cell_type in ("str", "d"):
            return "text", raw_value
        if not raw_value:
            return None
        if cell_type == "s":
            return "text", self._strings[int(raw_value)]
        if cell_type == "e":
            return "error", raw_value
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            if date_text := _format_date_serial(raw_value, self._epoch):
                return "date", date_text
        return "number", (
            _format_plain_number(raw_value) if self._plain_numbers else raw_value
        )
