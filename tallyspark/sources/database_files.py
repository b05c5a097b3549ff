"""Tables inside SQLite 3 files that are held in a binary column, one file per row.

No database engine is started: a table's pages are found from the file's own schema and
unpacked by Spark's tasks. The task that holds a file only looks up the pages. They are then
dealt out in slices of the row number, so one large file is unpacked by many tasks.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

INTERIOR, LEAF = 5, 13
#: Bytes of the integers with record codes 0 to 6; code 7 is a double, 8 and 9 are 0 and 1.
INTEGER_BYTES = (0, 1, 2, 3, 4, 6, 8)
ENCODINGS = {0: "utf-8", 1: "utf-8", 2: "utf-16-le", 3: "utf-16-be"}
CONSTRAINTS = r"(?i)\s*(constraint|primary|unique|check|foreign)\b"


@dataclass
class Definition:
    """A base table: its first page, columns with declared types, and the one that is the row number."""

    root: int
    columns: list[tuple[str, str]] = field(default_factory=list)
    row_number: int = -1


def varint(data: bytes, at: int) -> tuple[int, int]:
    """Integer of one to nine bytes at ``at``, and the place after it."""
    value = 0
    for i in range(8):
        byte = data[at + i]
        value = value << 7 | byte & 0x7F
        if byte < 0x80:
            return value, at + i + 1
    return value << 8 | data[at + 8], at + 9


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def record(payload: bytes, encoding: str) -> list:
    """Values of a row: None, int, float, str or bytes."""
    end, at = varint(payload, 0)
    place, values = end, []
    while at < end:
        code, at = varint(payload, at)
        if code < 7:
            size = INTEGER_BYTES[code]
            value = int.from_bytes(payload[place : place + size], "big", signed=True) if code else None
        elif code == 7:
            size, (value,) = 8, struct.unpack_from(">d", payload, place)
        elif code < 10:
            size, value = 0, code - 8
        else:
            size = (code - 12) // 2
            value = payload[place : place + size]
            value = value.decode(encoding, "replace") if code % 2 else value
        place += size
        values.append(value)
    return values


def split_columns(definition: str) -> list[str]:
    """The parts between the outer brackets of a table's definition, split at its own commas."""
    parts, depth, quote = [""], 0, ""
    for c in definition:
        if quote:
            quote = "" if c == quote else quote
        elif c in "\"'`[":
            quote = "]" if c == "[" else c
        elif c == ")":
            depth -= 1
        if depth == 1 and c == "," and not quote:
            parts.append("")
        elif depth > 0:
            parts[-1] += c
        depth += c == "(" and not quote
    return parts


def define(root: int, sql: str) -> Definition:
    """A table's columns from the text that defines it."""
    if re.search(r"(?i)\)\s*(strict\s*,\s*)?without\s+rowid", sql):
        raise ValueError(f"tables without row numbers can't be read: {sql[:80]}")
    found, key = Definition(root), None
    for part in split_columns(re.sub(r"--[^\n]*|(?s:/\*.*?\*/)", " ", sql)):
        if re.match(CONSTRAINTS, part):
            alone = re.search(r"(?i)primary\s+key\s*\(\s*[\"'`\[]?([^\"'`\],]+?)[\"'`\]]?\s*\)", part)
            key = alone[1].lower() if alone else key
            continue
        name, rest = re.match(r"\s*(\"[^\"]*\"|'[^']*'|`[^`]*`|\[[^\]]*\]|[^\s(]+)(.*)", part, re.S).groups()
        kind = re.split(r"(?i)\b(constraint|primary|not|null|unique|check|default|collate|references|generated|as)\b", rest)[0].strip()
        if re.match(r"(?i)\s*integer\s+primary\s+key(?!\s+desc)", rest):
            key = name.strip("\"'`[]").lower()
        found.columns.append((name.strip("\"'`[]"), kind))
    names = [n.lower() for n, _ in found.columns]
    if key in names and found.columns[names.index(key)][1].lower() == "integer":
        found.row_number = names.index(key)
    return found


class DatabaseFile:
    """Looks up tables and their pages in the bytes of one file."""

    def __init__(self, content: bytes | None):
        self.data = content or b""
        if self.data and self.data[:16] != b"SQLite format 3\0":
            raise ValueError("this isn't an SQLite 3 file")
        self.page_size = int.from_bytes(self.data[16:18], "big") or 4096
        self.page_size = 65536 if self.page_size == 1 else self.page_size
        self.usable = self.page_size - (self.data[20] if self.data else 0)
        self.encoding = ENCODINGS[int.from_bytes(self.data[56:60], "big")]

    def page(self, number: int) -> bytes:
        """A page, without the file's header if it is the first one."""
        page = self.data[(number - 1) * self.page_size : number * self.page_size]
        if number < 1 or len(page) < self.page_size:
            raise ValueError(f"page {number} is missing")
        return page

    def leaves(self, root: int) -> Iterator[tuple[int, int]]:
        """Pages with a table's rows in the order of their row numbers, and where each begins."""
        todo = [root]
        while todo:
            number = todo.pop()
            page, start = self.page(number), 100 if number == 1 else 0
            if page[start] == LEAF:
                yield number, start
                continue
            if page[start] != INTERIOR:
                raise ValueError(f"page {number} isn't part of a table")
            (cells,) = struct.unpack_from(">H", page, start + 3)
            places = struct.unpack_from(f">{cells}H", page, start + 12)
            below = [struct.unpack_from(">I", page, at)[0] for at in places] + list(struct.unpack_from(">I", page, start + 8))
            todo += reversed(below)

    def tails(self, page: bytes, start: int) -> dict[int, bytes]:
        """What the page's long rows hold on pages of their own, by the row's place in the page."""
        data, found = np.frombuffer(page, np.uint8), {}
        places = cell_places(page, start).astype(np.int64)
        first, second = data[places].astype(np.int64), data[np.minimum(places + 1, len(data) - 1)].astype(np.int64)
        size = np.where(first < 0x80, first, np.where(second < 0x80, (first & 0x7F) << 7 | second, self.page_size))
        for at in places[size > self.usable - 35].tolist():
            total, after = varint(page, at)
            held = local_size(total, self.usable)
            if held == total:
                continue
            _, after = varint(page, after)
            (following,) = struct.unpack_from(">I", page, after + held)
            parts, missing = [], total - held
            while missing > 0:
                more = self.page(following)
                (following,) = struct.unpack_from(">I", more)
                parts.append(more[4 : min(self.usable, 4 + missing)])
                missing -= len(parts[-1])
            found[at] = b"".join(parts)
        return found

    def tables(self) -> dict[str, Definition]:
        """The base tables by name; views and the file's own tables are left out."""
        found = {}
        for number, start in self.leaves(1) if self.data else ():
            page = self.page(number)
            for _, (kind, name, _, root, sql) in rows(page, start, self.tails(page, start), self.usable, self.encoding):
                if kind == "table" and not name.lower().startswith("sqlite_") and root:
                    found[name] = define(root, sql)
        return found


def cell_places(page: bytes, start: int) -> np.ndarray:
    return np.frombuffer(page, ">u2", struct.unpack_from(">H", page, start + 3)[0], start + 8)


def local_size(total: int, usable: int) -> int:
    """Bytes of a row of ``total`` bytes that lie in its page itself."""
    if total <= usable - 35:
        return total
    least = (usable - 12) * 32 // 255 - 23
    held = least + (total - least) % (usable - 4)
    return held if held <= usable - 35 else least


def rows(page: bytes, start: int, tails: dict[int, bytes], usable: int, encoding: str) -> Iterator[tuple[int, list]]:
    """Row number and values of each row of a page."""
    for at in cell_places(page, start).tolist():
        total, after = varint(page, at)
        number, after = varint(page, after)
        payload = page[after : after + local_size(total, usable)] + tails.get(at, b"")
        yield signed(number), record(payload, encoding)


def _visit(files: DataFrame, content: str, visit, schema: str) -> DataFrame:
    """The rows that ``visit`` makes of each file."""

    kind = to_arrow_schema(files.sparkSession.createDataFrame([], schema).schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                for some in batched(visit(DatabaseFile(data.as_py())), 1024):
                    yield pa.RecordBatch.from_pylist(some, kind)

    return files.select(content).mapInArrow(read, schema)


def list_columns(files: DataFrame, content: str = "content") -> DataFrame:
    """Columns of the base tables in all files: ``table_name, place, column, type``, each once.

    A null or empty content is a database without tables.
    """

    def visit(file: DatabaseFile) -> Iterator[dict]:
        for name, table in file.tables().items():
            for i, (column, kind) in enumerate(table.columns):
                yield {"table_name": name, "place": i, "column": column, "type": kind}

    return _visit(files, content, visit, "table_name string, place int, column string, type string").distinct()


def spark_type(declared: str) -> T.DataType:
    """The type that values of a declared column type fit in."""
    kind = declared.lower()
    if exact := re.fullmatch(r"(?:decimal|numeric)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", kind):
        return T.DecimalType(min(int(exact[1]), 38), int(exact[2] or 0))
    for words, fits in ((("int",), T.LongType()), (("char", "clob", "text"), T.StringType()), (("blob",), T.BinaryType())):
        if any(w in kind for w in words):
            return fits
    return T.DoubleType() if re.search("real|floa|doub|num|dec", kind) else T.StringType()


def table_schemas(files: DataFrame, content: str = "content") -> dict[str, T.StructType]:
    """Schema of every base table. Files may lack a table or some of its columns.

    Where files declare different types for a column, it is text.
    """
    first = F.struct(F.min("place").alias("place"), F.min("column").alias("column"))
    by_name = F.lower("table_name").alias("table"), F.lower("column").alias("name")
    columns = list_columns(files, content).groupBy(*by_name).agg(first.alias("first"), F.min("table_name").alias("table_name"), F.collect_set("type").alias("types"))
    found: dict[str, T.StructType] = {}
    # One row for each column of each table, not for each file.
    for row in sorted(columns.collect(), key=lambda r: (r.table, r.first.place, r["name"])):
        types = {spark_type(t) for t in row.types}
        kind = types.pop() if len(types) == 1 else T.StringType()
        found.setdefault(row.table, T.StructType()).add(row.first.column, kind)
    return found


def scan_table(files: DataFrame, table: str, schema: T.StructType, slices: int | None = None, content: str = "content") -> DataFrame:
    """Every row of ``table`` in all files, once, whatever the number of ``slices``.

    A slice holds the pages of a range of row numbers (the integer primary key, if there is
    one), so it is at least a page long. Names ignore case. A column that a file lacks is
    null, as is a value that its type in ``schema`` can't hold.
    """
    if slices is not None and slices < 1:
        raise ValueError("slices must be at least 1")

    def pages(file: DatabaseFile) -> Iterator[dict]:
        own = next((t for name, t in file.tables().items() if name.lower() == table.lower()), None)
        for number, start in file.leaves(own.root) if own else ():
            page = file.page(number)
            places = cell_places(page, start)
            if len(places):
                tails = file.tails(page, start)
                yield {
                    "row_number": signed(varint(page, varint(page, int(places[0]))[1])[0]), "page": page, "start": start, "usable": file.usable,
                    "encoding": file.encoding, "columns": [c.lower() for c, _ in own.columns], "key": own.row_number,
                    "places": list(tails), "tails": list(tails.values()),
                }

    names = [f.name.lower() for f in schema]
    text = pa.schema([(f.name, pa.binary() if f.dataType == T.BinaryType() else pa.string()) for f in schema])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                tails = dict(zip(page["places"], page["tails"], strict=True))
                wanted = [page["columns"].index(n) if n in page["columns"] else -1 for n in names]
                found = []
                for number, values in rows(page["page"], page["start"], tails, page["usable"], page["encoding"]):
                    values += [None] * (len(page["columns"]) + 1 - len(values))  # columns added later, and one that is missing
                    if page["key"] >= 0:
                        values[page["key"]] = number
                    found.append([values[i] for i in wanted])
                columns = [pa.array([_stored(v, f.type) for v in c], f.type) for c, f in zip(zip(*found, strict=True), text, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=text)

    found = _visit(
        files, content, pages,
        "row_number long, page binary, start int, usable int, encoding string, columns array<string>, key int, places array<int>, tails array<binary>",
    )
    found = found.repartitionByRange(slices, "row_number") if slices else found.repartitionByRange("row_number")
    plain = T.StructType([T.StructField(f.name, f.dataType if f.dataType == T.BinaryType() else T.StringType()) for f in schema])
    return found.mapInArrow(unpack, plain).select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])


def _stored(value, kind: pa.DataType):
    """A value as the text that Spark casts to the column's type, or as bytes."""
    if value is None:
        return None
    if kind == pa.binary():
        return value if isinstance(value, bytes) else str(value).encode()
    return value.decode(errors="replace") if isinstance(value, bytes) else str(value)


def attach_tables(spark: SparkSession, files: DataFrame, prefix: str = "", content: str = "content") -> DataFrame:
    """Make every base table a temporary view named ``prefix + table`` over all files.

    Returns ``table_name, row_count``, counted through the views.
    """
    counts = []
    for table, schema in table_schemas(files, content).items():
        scan_table(files, table, schema, content=content).createOrReplaceTempView(prefix + table)
        counts.append(spark.table(f"`{prefix}{table}`").agg(F.lit(table).alias("table_name"), F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "table_name string, row_count bigint")
