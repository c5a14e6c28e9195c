"""Build small workbooks and word-vector files."""

import io
import struct
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from xml.sax.saxutils import escape

NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
HEADER = ("hotel_code", "review_title", "review_text", "rating", "review_date")


def build_xlsx_archive(
    sheets: Mapping[int, str], shared_strings: str | None = None
) -> bytes:
    """Build an XLSX archive from each sheet's row XML and optional shared-string XML."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_number, rows_xml in sheets.items():
            sheet_xml = f'<worksheet xmlns="{NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{sheet_number}.xml", sheet_xml)
        if shared_strings is not None:
            shared_strings_xml = f'<sst xmlns="{NAMESPACE}">{shared_strings}</sst>'
            archive.writestr("xl/sharedStrings.xml", shared_strings_xml)
    return buffer.getvalue()


def build_inline_rows_xml(rows: Iterable[Sequence[str | None]]) -> str:
    def build_cell(address: str, value: str | None) -> str:
        if value is None:
            return f'<c r="{address}"/>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    return "".join(
        f'<row r="{row_num}">'
        + "".join(
            build_cell(f"{chr(ord('A') + i)}{row_num}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_num, row in enumerate(rows, 1)
    )


def build_workbook(
    *rows: Sequence[str | None], header: Sequence[str | None] = HEADER
) -> bytes:
    return build_xlsx_archive({1: build_inline_rows_xml([header, *rows])})


def build_vector_file(
    vectors: Sequence[tuple[str, Sequence[float]]], line_end: bytes = b"\n"
) -> bytes:
    dim = len(vectors[0][1])
    body = (
        w.encode() + b" " + struct.pack(f"<{dim}f", *v) + line_end for w, v in vectors
    )
    return f"{len(vectors)} {dim}\n".encode() + b"".join(body)
