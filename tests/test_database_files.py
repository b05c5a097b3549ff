"""Tables read from SQLite files that the tests put together byte by byte."""

import struct

import pytest
from pyspark.sql import functions as F

from tallyspark.sources.database_files import attach_tables, record, scan_table, signed, table_schemas, varint

PAGE = 512


def put_varint(n):
    n &= (1 << 64) - 1
    if n >> 56:
        return bytes([n >> (8 + 7 * i) & 0x7F | 0x80 for i in range(7, -1, -1)]) + bytes([n & 0xFF])
    parts = [n & 0x7F]
    while n := n >> 7:
        parts.append(n & 0x7F | 0x80)
    return bytes(reversed(parts))


def put_record(values):
    codes, data = b"", b""
    for v in values:
        if v is None:
            codes += put_varint(0)
        elif isinstance(v, int):
            size = next(i for i, n in enumerate((0, 1, 2, 3, 4, 6, 8)) if i and -(1 << 8 * n - 1) <= v < 1 << 8 * n - 1)
            codes += put_varint(size)
            data += v.to_bytes((0, 1, 2, 3, 4, 6, 8)[size], "big", signed=True)
        elif isinstance(v, float):
            codes, data = codes + put_varint(7), data + struct.pack(">d", v)
        else:
            raw = v.encode() if isinstance(v, str) else v
            codes, data = codes + put_varint(12 + 2 * len(raw) + isinstance(v, str)), data + raw
    return put_varint(len(codes) + 1) + codes + data


class Pages:
    """Pages of a file under construction; page 1 is filled last."""

    def __init__(self):
        self.pages = [b""]

    def add(self, page):
        self.pages.append(page.ljust(PAGE, b"\0"))
        return len(self.pages)

    def cell(self, number, values):
        payload = put_record(values)
        head, held, limit = put_varint(len(payload)) + put_varint(number), len(payload), PAGE - 35
        if held > limit:
            least = (PAGE - 12) * 32 // 255 - 23
            held = least + (len(payload) - least) % (PAGE - 4)
            held = held if held <= limit else least
            rest, following = payload[held:], 0
            for at in reversed(range(0, len(rest), PAGE - 4)):
                following = self.add(struct.pack(">I", following) + rest[at : at + PAGE - 4])
            return head + payload[:held] + struct.pack(">I", following)
        return head + payload

    @staticmethod
    def tree_page(kind, cells, start=0, right=b""):
        body, places = b"", []
        for c in cells:
            body = c + body
            places.append(PAGE - len(body))
        head = struct.pack(">BHHHB", kind, 0, len(cells), PAGE - len(body), 0) + right + struct.pack(f">{len(cells)}H", *places)
        return head + b"\0" * (PAGE - start - len(head) - len(body)) + body

    def table(self, rows):
        """Write rows of (number, values) as a tree; returns its first page."""
        leaves, cells = [], []
        for number, values in rows:
            c = self.cell(number, values)
            if sum(map(len, cells)) + len(c) + 2 * len(cells) + 10 > PAGE:
                leaves.append((self.add(self.tree_page(13, cells)), last))
                cells = []
            cells.append(c)
            last = number
        leaves.append((self.add(self.tree_page(13, cells)), last if rows else 0))
        while len(leaves) > 1:
            above = []
            for i in range(0, len(leaves), 20):
                *some, (right, last) = leaves[i : i + 20]
                inner = [struct.pack(">I", page) + put_varint(key) for page, key in some]
                above.append((self.add(self.tree_page(5, inner, right=struct.pack(">I", right))), last))
            leaves = above
        return leaves[0][0]


def database(tables, views=()):
    """A file with ``tables``: name to definition and rows."""
    pages = Pages()
    schema = [("view", v, v, 0, f"CREATE VIEW {v} AS SELECT 1") for v in views]
    schema += [("table", name, name, pages.table(rows), sql) for name, (sql, rows) in tables.items()]
    cells = [pages.cell(i + 1, row) for i, row in enumerate(schema)]
    head = b"SQLite format 3\0" + struct.pack(">H", PAGE) + bytes([1, 1, 0, 64, 32, 32]) + struct.pack(">II", 1, len(pages.pages))
    head = head.ljust(56, b"\0") + struct.pack(">I", 1)
    pages.pages[0] = head.ljust(100, b"\0") + pages.tree_page(13, cells, start=100)
    assert all(len(p) == PAGE for p in pages.pages)
    return b"".join(pages.pages)


BILLS = "CREATE TABLE bills (bill_id INTEGER PRIMARY KEY, qty DECIMAL(12,3), note TEXT, \"odd, name\" BLOB)"


def bills(start, n):
    text = lambda i: None if i % 7 == 0 else "é" * (i * 37 % 3000 if i % 5 == 0 else i % 11)
    return [(i, (None, (None, i % 1000, i % 1000 + 0.125)[i % 4 % 3], text(i), bytes([i % 256]))) for i in range(start, start + 3 * n, 3)]


@pytest.fixture(scope="module")
def files(spark):
    first, second = bills(-30, 400), bills(1 << 33, 40)
    contents = [
        database({"bills": (BILLS, first), "stock": ("create table stock(code text, n int)", [(1, ("a", 1)), (2, ("b",))])}, views=["daily"]),
        database({"BILLS": (BILLS.replace("bills", "BILLS"), second), "empty": ("CREATE TABLE empty (x REAL)", [])}),
        b"",
        None,
    ]
    return spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "page int, content binary"), first + second


@pytest.mark.parametrize("slices", [None, 1, 7])
def test_every_row_comes_once(files, slices):
    table, rows = files
    schema = table_schemas(table)["bills"]
    assert schema.simpleString() == "struct<bill_id:bigint,qty:decimal(12,3),note:string,odd, name:binary>"
    found = scan_table(table, "Bills", schema, slices)
    if slices:
        assert found.rdd.getNumPartitions() == slices
    got = sorted((r[0], r[1] and float(r[1]), r[2], bytes(r[3])) for r in found.collect())
    assert got == sorted((i, q and float(q), note, raw) for i, (_, q, note, raw) in rows)


def test_slices_share_one_large_file(files):
    table, _ = files
    found = scan_table(table.where("page = 0"), "bills", table_schemas(table)["bills"], 4)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 200


def test_attached_tables_are_views(spark, files):
    table, rows = files
    counts = {r.table_name: r.row_count for r in attach_tables(spark, table, "shop_").collect()}
    assert counts == {"bills": len(rows), "stock": 2, "empty": 0}
    assert spark.sql("SELECT code FROM shop_stock WHERE n IS NULL").collect() == [("b",)]
    assert attach_tables(spark, table.where("page > 1")).collect() == []


def test_numbers():
    for n in (0, 1, 127, 128, 16383, 16384, 1 << 33, (1 << 56) - 1, 1 << 56, (1 << 63) - 1, -1, -(1 << 63)):
        assert (lambda found: (signed(found[0]), found[1]))(varint(put_varint(n), 0)) == (n, len(put_varint(n)))
    row = [None, 0, -1, 200, 1 << 20, -(1 << 31), 1 << 40, 1 << 60, 0.5, "text", b"raw", ""]
    assert record(put_record(row), "utf-8") == row


@pytest.mark.parametrize("content", [b"no database", database({"t": ("CREATE TABLE t (x TEXT)", [(i, ("x" * 400,)) for i in range(9)])})[: 3 * PAGE]])
def test_damaged_files_are_refused(spark, content):
    from pyspark.errors import PythonException

    table = spark.createDataFrame([(content,)], "content binary")
    with pytest.raises(PythonException, match="SQLite 3 file|is missing"):
        scan_table(table, "t", table_schemas(spark.createDataFrame([], "content binary")).get("t") or table.schema).collect()
