"""Per-file decoders: bytes to ordered text and table-row elements.

Small, dependency-free readers for text-layer PDF, DOCX and PPTX. They run
inside Arrow batches on the executors (see ``operators.parse``). Each
returns ``(page_count, elements)`` where an element is ``(page, kind, text)``
with ``kind`` ``text`` or ``table_row`` (cells joined by tabs), or raises
:class:`DecodeError` with a short reason.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from xml.etree import ElementTree

IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "tif", "tiff")
LEGACY_OFFICE_EXTENSIONS = ("doc", "ppt")


class DecodeError(Exception):
    pass


def _cells(line: str) -> list[str]:
    return [c for c in re.split(r"\t| {2,}", line.strip()) if c != ""]


def classify_line(line: str) -> tuple[str, str]:
    """A line with three or more cells separated by tabs or runs of spaces is a table row."""
    cells = _cells(line)
    if len(cells) >= 3:
        return "table_row", "\t".join(cells)
    return "text", line.strip()


# -- PDF --------------------------------------------------------------------

_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)\bendobj", re.S)
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\n?endstream", re.S)
_REF = re.compile(rb"(\d+)\s+\d+\s+R")


_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(.))", re.S)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


def _unescaped(m: re.Match) -> bytes:
    octal, char = m.groups()
    return bytes([int(octal, 8) & 0xFF]) if octal else _ESCAPED.get(char, char)


def _pdf_string(raw: bytes) -> str:
    return _ESCAPE.sub(_unescaped, raw).decode("cp1252", errors="replace")


# What matters in a content stream: strings in parentheses or as hex digits, operators that show them,
# and operators that end a line.
_TOKEN = re.compile(rb"(?P<open>\()|<(?P<hex>[0-9A-Fa-f\s]*)>|(?<![A-Za-z/])(?:(?P<show>Tj|TJ|'|\")|(?P<line>T\*|Td|TD|ET))(?![A-Za-z])")
_PARENTHESIS = re.compile(rb"\\.|[()]", re.S)


def _string_end(data: bytes, start: int) -> int:
    """Position of the parenthesis that closes the string whose text begins at ``start``."""
    depth = 1
    for m in _PARENTHESIS.finditer(data, start):
        depth += {b"(": 1, b")": -1}.get(m.group(0), 0)
        if not depth:
            return m.start()
    return len(data)


def _hex_string(digits: bytes) -> str:
    digits = b"".join(digits.split())
    raw = bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode("ascii"))
    two_byte = len(raw) > 1 and len(raw) % 2 == 0 and not any(raw[::2])
    return raw.decode("utf-16-be" if two_byte else "cp1252", errors="replace")


def _pdf_lines(content: bytes) -> list[str]:
    lines, current, strings, at = [], [], [], 0
    while m := _TOKEN.search(content, at):
        at = m.end()
        if m.lastgroup == "open":
            end = _string_end(content, at)
            strings.append(_pdf_string(content[at:end]))
            at = end + 1
        elif m.lastgroup == "hex":
            strings.append(_hex_string(m.group("hex")))
        else:
            if current and m.group(0) not in (b"Tj", b"TJ"):
                lines.append("".join(current))
                current = []
            if m.lastgroup == "show":
                current += strings
            strings = []
    if current:
        lines.append("".join(current))
    return lines


def _page_ids(objects: dict[int, bytes], node: int, seen: set[int]) -> list[int]:
    """The pages below a node of the page tree, in order; a node met before is left out."""
    pages, waiting = [], [node]
    while waiting:
        node = waiting.pop()
        kids = re.search(rb"/Kids\s*\[(.*?)\]", objects.get(node, b""), re.S)
        if node in seen:
            continue
        seen.add(node)
        if kids:
            waiting += [int(x) for x in reversed(_REF.findall(kids.group(1)))]
        else:
            pages.append(node)
    return pages


def decode_pdf(data: bytes, max_decompressed: int | None = None):
    if not data.startswith(b"%PDF"):
        raise DecodeError("corrupt file: not a PDF")
    if b"%%EOF" not in data:
        raise DecodeError("corrupt file: unexpected end of stream")
    if re.search(rb"/Encrypt\b", data):
        raise DecodeError("encrypted document")
    objects = {int(m.group(1)): m.group(3) for m in _OBJ.finditer(data)}
    trees = [n for n, body in objects.items() if re.search(rb"/Type\s*/Pages\b", body)]
    if not trees:
        raise DecodeError("corrupt file: no page tree")
    root = next((n for n in trees if b"/Parent" not in objects[n]), trees[0])
    page_ids = _page_ids(objects, root, set())
    total = 0
    elements = []
    for page_no, pid in enumerate(page_ids, start=1):
        page = objects.get(pid, b"")
        contents = re.search(rb"/Contents\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", page)
        refs = [int(x) for x in _REF.findall(contents.group(1))] if contents else []
        for ref in refs:
            body = objects.get(ref)
            if body is None:
                raise DecodeError("corrupt file: missing content stream")
            sm = _STREAM.search(body)
            if not sm:
                raise DecodeError("corrupt file: unexpected end of stream")
            raw = sm.group(1)
            if b"/FlateDecode" in body:
                try:
                    inflater = zlib.decompressobj()
                    raw = inflater.decompress(raw, max_decompressed + 1 if max_decompressed else 0)
                except zlib.error as exc:
                    raise DecodeError("corrupt file: unexpected end of stream") from exc
                if max_decompressed and len(raw) > max_decompressed:
                    raise DecodeError("decompressed size limit exceeded")
                if not inflater.eof:
                    raise DecodeError("corrupt file: unexpected end of stream")
            total += len(raw)
            if max_decompressed and total > max_decompressed:
                raise DecodeError("decompressed size limit exceeded")
            for line in _pdf_lines(raw):
                if line.strip():
                    kind, text = classify_line(line)
                    elements.append((page_no, kind, text))
    return len(page_ids), elements


# -- Office Open XML ----------------------------------------------------------

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
A = "{http://schemas.openxmlformats.org/drawingml/2006/main}"


def _open_zip(data: bytes, max_decompressed: int | None) -> zipfile.ZipFile:
    if data.startswith(b"\xd0\xcf\x11\xe0"):
        raise DecodeError("encrypted document")
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile as exc:
        raise DecodeError("corrupt file: unexpected end of stream") from exc
    if max_decompressed and sum(i.file_size for i in archive.infolist()) > max_decompressed:
        raise DecodeError("decompressed size limit exceeded")
    return archive


def _read_xml(archive: zipfile.ZipFile, name: str):
    try:
        return ElementTree.fromstring(archive.read(name))
    except (KeyError, zipfile.BadZipFile, zlib.error, EOFError) as exc:
        raise DecodeError("corrupt file: unexpected end of stream") from exc
    except ElementTree.ParseError as exc:
        raise DecodeError("corrupt file: malformed XML") from exc


def _w_text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{W}t"))


def decode_docx(data: bytes, max_decompressed: int | None = None):
    archive = _open_zip(data, max_decompressed)
    root = _read_xml(archive, "word/document.xml")
    body = root.find(f"{W}body")
    if body is None:
        raise DecodeError("corrupt file: no document body")
    elements = []
    for block in body:
        if block.tag == f"{W}p":
            text = _w_text(block).strip()
            if text:
                elements.append((1, "text", text))
        elif block.tag == f"{W}tbl":
            for row in block.iter(f"{W}tr"):
                cells = [_w_text(c).strip() for c in row.iter(f"{W}tc")]
                if any(cells):
                    elements.append((1, "table_row", "\t".join(cells)))
    return 1, elements


def decode_pptx(data: bytes, max_decompressed: int | None = None):
    archive = _open_zip(data, max_decompressed)
    slides = sorted((n for n in archive.namelist() if re.match(r"ppt/slides/slide\d+\.xml$", n)),
                    key=lambda n: int(re.search(r"(\d+)\.xml$", n).group(1)))
    if not slides:
        raise DecodeError("corrupt file: no slides")
    elements = []
    for page_no, name in enumerate(slides, start=1):
        root = _read_xml(archive, name)
        for para in root.iter(f"{A}p"):
            text = "".join(t.text or "" for t in para.iter(f"{A}t"))
            if text.strip():
                kind, value = classify_line(text)
                elements.append((page_no, kind, value))
    return len(slides), elements


BUILTIN_DECODERS = {"pdf": decode_pdf, "docx": decode_docx, "pptx": decode_pptx}


def decode(extension: str, data: bytes | None, decoders=None,
           max_decompressed: int | None = None):
    """Decode one file; returns (page_count, elements, error)."""
    decoders = {**BUILTIN_DECODERS, **(decoders or {})}
    try:
        if not data:
            raise DecodeError("empty file")
        fn = decoders.get(extension)
        if fn is None:
            if extension in IMAGE_EXTENSIONS:
                raise DecodeError("no decoder for image content")
            if extension in LEGACY_OFFICE_EXTENSIONS:
                raise DecodeError("no decoder for legacy office format")
            raise DecodeError("unsupported file type")
        if fn in BUILTIN_DECODERS.values():
            pages, elements = fn(data, max_decompressed)
        else:
            pages, elements = fn(data)
        if not elements:
            raise DecodeError("no text found")
        return pages, elements, None
    except DecodeError as exc:
        return None, [], str(exc)
    except Exception as exc:  # a hostile file must never fail the job
        return None, [], f"corrupt file: {type(exc).__name__}"
