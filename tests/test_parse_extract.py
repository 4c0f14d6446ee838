"""Parsing and extraction: hand-written documents rendered by the test into
PDF, DOCX and PPTX, parsed, classified and extracted back."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.decoders import decode
from ledgerlake.operators import headers
from ledgerlake.operators.intake import register_documents

# A made-up invoice for the test: every name, number and amount is invented.
INVOICE_LINES = [
    "Tax Invoice", "Example Supply GmbH", "1 Sample Street, Testville 12345, Germany",
    "Invoice No: INV-7", "Document Date: 04.03.2024", "Due Date: March 29, 2024",
    "Customer PO: PO-7", "Customer: Demo Buyer Ltd",
]
INVOICE_TABLE = [["Line", "Description", "Qty", "Unit Price", "Amount"],
                 ["1", "small ring", "4", "25", "100.00"],
                 ["2", "large ring", "1", "8.5", "8.50"]]
INVOICE_TAIL = ["Subtotal: €108.50", "VAT: 8,68 €", "Discount: -10.00", "Amount Due: 107,18 €",
                "Payment Terms: Net 30"]


def pdf_bytes(lines: list[str], compress: bool = True) -> bytes:
    ops = ["BT /F1 9 Tf 11 TL 50 800 Td"]
    for line in lines:
        esc = line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        ops.append(f"({esc}) Tj T*")
    ops.append("ET")
    content = "\n".join(ops).encode("cp1252", errors="replace")
    body = zlib.compress(content) if compress else content
    filt = " /Filter /FlateDecode" if compress else ""
    objs = [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [4 0 R] /Count 1 >>",
            b"<< /Length %d%s >>\nstream\n" % (len(body), filt.encode()) + body + b"\nendstream",
            b"<< /Type /Page /Parent 2 0 R /Contents 3 0 R >>"]
    out = b"%PDF-1.4\n"
    for i, o in enumerate(objs, start=1):
        out += b"%d 0 obj\n" % i + o + b"\nendobj\n"
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def docx_bytes(lines: list[str], table: list[list[str]], tail: list[str]) -> bytes:
    w = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
    para = lambda t: f"<w:p><w:r><w:t>{t}</w:t></w:r></w:p>"
    rows = "".join("<w:tr>" + "".join(f"<w:tc>{para(c)}</w:tc>" for c in r) + "</w:tr>" for r in table)
    xml = (f'<?xml version="1.0" encoding="UTF-8"?><w:document {w}><w:body>'
           + "".join(para(t) for t in lines) + f"<w:tbl>{rows}</w:tbl>"
           + "".join(para(t) for t in tail) + "</w:body></w:document>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def pptx_bytes(lines: list[str]) -> bytes:
    ns = ('xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main" '
          'xmlns:p="http://schemas.openxmlformats.org/presentationml/2006/main"')
    paras = "".join(f"<a:p><a:r><a:t>{t}</a:t></a:r></a:p>" for t in lines)
    xml = f'<?xml version="1.0"?><p:sld {ns}><p:cSld><p:spTree><p:sp><p:txBody>{paras}</p:txBody></p:sp></p:spTree></p:cSld></p:sld>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("ppt/slides/slide1.xml", xml)
    return buf.getvalue()


def _table_lines(table):
    return ["    ".join(r) for r in table]


def test_decoders_recover_elements():
    pages, elements, error = decode("pdf", pdf_bytes(INVOICE_LINES + _table_lines(INVOICE_TABLE)))
    assert error is None and pages == 1
    assert elements[0] == (1, "text", "Tax Invoice")
    assert (1, "table_row", "1\tsmall ring\t4\t25\t100.00") in elements
    pages, elements, error = decode("docx", docx_bytes(INVOICE_LINES, INVOICE_TABLE, INVOICE_TAIL))
    assert error is None and (1, "table_row", "Line\tDescription\tQty\tUnit Price\tAmount") in elements
    pages, elements, error = decode("pptx", pptx_bytes(["RECEIPT", "Shop", "1  a  2  3  6"]))
    assert error is None and elements[-1] == (1, "table_row", "1\ta\t2\t3\t6")


@pytest.mark.parametrize("ext,data,reason", [
    ("pdf", pdf_bytes(["x"])[:60], "corrupt file"),
    ("docx", b"PK\x03\x04garbage", "corrupt file"),
    ("png", b"\x89PNG....", "no decoder for image content"),
    ("doc", b"\xd0\xcf\x11\xe0....", "no decoder for legacy office format"),
    ("pdf", b"", "empty file"),
])
def test_undecodable_files_give_error_rows(ext, data, reason):
    pages, elements, error = decode(ext, data)
    assert pages is None and elements == [] and error.startswith(reason)


def _files(spark, items):
    ts = dt.datetime(2024, 3, 5, 12, 0, 0)
    rows = [(f"/in/{name}", ts, len(data), bytearray(data)) for name, data in items]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_stamp_stage_uses_given_clock(spark):
    from ledgerlake.operators.intake import stamp_stage
    df = spark.createDataFrame([(1,)], "x int")
    clock = F.lit("2024-05-01 00:00:00").cast("timestamp")
    assert stamp_stage(df, "parsed_at", clock).first().parsed_at == dt.datetime(2024, 5, 1)
    with pytest.raises(ValueError):
        stamp_stage(df, "loaded_at")


def test_pdf_strings_and_page_trees():
    """Hex strings, inner parentheses and a page tree with inner nodes; pages stay in order."""
    def stream(ops):
        return b"<< /Length %d >>\nstream\n" % len(ops) + ops + b"\nendstream"
    objs = [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [3 0 R 5 0 R] >>",
            b"<< /Type /Pages /Parent 2 0 R /Kids [4 0 R] >>", b"<< /Type /Page /Parent 3 0 R /Contents 6 0 R >>",
            b"<< /Type /Page /Parent 2 0 R /Contents 7 0 R >>",
            stream(b"BT (Total \\(net\\) of (all)) Tj T* <546f 74616c> Tj T* [<0041> -20 (b)] TJ ET"), stream(b"BT /F1 9 Tf (second) Tj ET")]
    body = b"".join(b"%d 0 obj\n" % i + o + b"\nendobj\n" for i, o in enumerate(objs, 1))
    pages, elements, error = decode("pdf", b"%PDF-1.4\n" + body + b"%%EOF")
    assert (pages, error) == (2, None)
    assert [(p, t) for p, _, t in elements] == [(1, "Total (net) of (all)"), (1, "Total"), (1, "Ab"), (2, "second")]


def test_a_file_without_text_has_an_error():
    assert decode("pdf", pdf_bytes([]))[2] == "no text found"
    assert decode("docx", docx_bytes([], [], []))[2] == "no text found"
