"""XLSX deliveries: the first sheet of each workbook, first row as header.

Workbooks are zip archives of XML parts and cannot be split, so the unit of
parallelism is one workbook: the files are read with the ``binaryFile``
source, spread one per partition, and decoded row by row by a small step with
``zipfile`` and ``xml.etree``, so only the compressed file and its shared
strings are held in memory.  Shared and inline strings, sparse cells and formula
strings are read as the text stored in the workbook; a workbook that cannot be
decoded yields one row with its ``error`` set.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterator
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas

_UNREADABLE = schemas.ERR_UNREADABLE
#: Marks the row that every decoded workbook gives besides its own rows, of which it may have none.
READ = "read"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_MAIN = "{" + _NS["m"] + "}"
_CELL, _VALUE, _INLINE = _MAIN + "c", _MAIN + "v", _MAIN + "is"
#: Rows of a workbook that are held as Python values at a time.
_ROWS_AT_ONCE = 10_000
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


class _Texts:
    """A workbook's shared strings, kept as one run of bytes because there may be millions."""

    def __init__(self):
        self.data, self.ends = bytearray(), array("q", [0])

    def add(self, text: str) -> None:
        self.data += text.encode()
        self.ends.append(len(self.data))

    def __getitem__(self, i: int) -> str:
        if not 0 <= i < len(self.ends) - 1:
            raise IndexError(i)
        return self.data[self.ends[i]:self.ends[i + 1]].decode()


def _elements(part, parent: str, child: str):
    """Each ``child`` of ``parent`` in an XML part, dropped once it has been read."""
    from xml.etree import ElementTree as ET

    above, depth = None, 0
    for event, element in ET.iterparse(part, ("start", "end")):
        if event == "start":
            depth += above is not None
            if above is None and element.tag == _MAIN + parent:
                above = element
        elif element is above:
            above = None
        elif above is not None:
            depth -= 1
            if depth == 0:
                if element.tag == _MAIN + child:
                    yield element
                above.clear()


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_MAIN + "t"))


def workbook_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet, one by one, as lists of cell text (None for empty cells)."""
    import posixpath
    import zipfile
    from xml.etree import ElementTree as ET

    import pyarrow as pa

    zf = zipfile.ZipFile(pa.BufferReader(content))
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(_REL)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == rel_id)
    sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))

    shared = _Texts()
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as part:
            for si in _elements(part, "sst", "si"):
                shared.add(_text(si))

    with zf.open(sheet_path) as part:
        for row in _elements(part, "sheetData", "row"):
            cells: list[str | None] = []
            position = 0
            for c in row:
                if c.tag != _CELL:
                    continue
                ref = c.get("r")
                idx = _column_index(ref) if ref else position
                position = idx + 1
                kind = c.get("t")
                parts = {node.tag: node for node in reversed(c)}
                v = parts.get(_VALUE)
                if kind == "s":
                    text = shared[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "inlineStr":
                    text = _text(parts[_INLINE]) if _INLINE in parts else None
                else:
                    text = v.text if v is not None else None
                cells.extend([None] * (position - len(cells)))
                cells[idx] = text
            yield cells


def _decoder(columns: list[str]):
    out_names = [*columns, "file_name", "error"]

    def decode(batches):
        import tempfile

        import pyarrow as pa

        schema = pa.schema([(n, pa.string()) for n in out_names])

        def outcome(name, error):
            return pa.RecordBatch.from_pylist([{"file_name": name, "error": error}], schema=schema)

        def tables(name, content):
            rows = workbook_rows(content)
            header = [h if h is not None else "" for h in next(rows, [])]
            positions = {h: i for i, h in reversed(list(enumerate(header)))}
            places = [positions.get(n) for n in columns]
            while chunk := list(islice(rows, _ROWS_AT_ONCE)):
                data = [[r[i] if i is not None and i < len(r) else None for r in chunk] for i in places]
                data += [[name] * len(chunk), [None] * len(chunk)]
                yield pa.RecordBatch.from_arrays([pa.array(d, pa.string()) for d in data], schema=schema)

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name = path.as_py().rstrip("/").rsplit("/", 1)[-1]
                # A workbook may break off after many rows and then gives none,
                # so its rows wait in a temporary file until the last one is read.
                with tempfile.TemporaryFile() as waiting:
                    try:
                        with pa.ipc.new_stream(waiting, schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
                            for table in tables(name, content.as_buffer()):
                                out.write_batch(table)
                    except Exception:
                        yield outcome(name, _UNREADABLE)
                        continue
                    yield outcome(name, READ)
                    waiting.seek(0)
                    yield from pa.ipc.open_stream(waiting)

    return decode


def read_workbooks(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Rows of the first sheet of every workbook in ``paths`` with ``file_name`` and ``error``."""
    return decoded_workbooks(spark, paths, columns).filter(F.coalesce(F.col("error") != READ, F.lit(True)))


def decoded_workbooks(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """As :func:`read_workbooks`, with one more row per workbook that was read, its ``error`` being ``READ``.

    Columns bind by header name; columns a workbook lacks are NULL.  An
    unreadable workbook gives one row with ``error`` 'unreadable'.  Zero-byte
    files are not returned by the ``binaryFile`` source; callers that list the
    folder report them.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "file_name", "error"]])
    if not paths:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    # Each workbook has a task of its own.
    names = F.array(*[F.lit(p.rstrip("/").rsplit("/", 1)[-1]) for p in paths])
    number = F.array_position(names, F.substring_index("path", "/", -1)) - 1
    spread = files.repartitionById(len(paths), number.cast("int"))
    return spread.mapInArrow(_decoder(columns), schema)


# Executors receive the decoder with this module's helpers by value, so they
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
