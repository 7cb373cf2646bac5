"""Helpers for building test snapshots and running the library's SQL statements on any snapshot.

All data is synthetic, and much of it is intentionally malformed.
"""

import csv
import io
import json
import random
from collections import namedtuple
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from orderlake import schemas, sql_files
from tests.support.frames import arrow_table

SCHEMAS = {
    "order_messages": schemas.ENVELOPE_SCHEMA,
    "item_messages": schemas.ENVELOPE_SCHEMA,
    "customer_csv_lines": schemas.CSV_LINES_SCHEMA,
    **schemas.EXPORT_SCHEMAS,
    **schemas.EXTRACT_SCHEMAS,
}

NAN = float("nan")

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "\uff21",
    "\U0001f600",
]
STATUSES = [
    None,
    "",
    "Shipped",
    " created",
    "a/b=c%2F",
    "01",
    "__HIVE_DEFAULT_PARTITION__",
    "\u00e9",
    "s" * 300,
]
BAD_TIMES = [
    None,
    "",
    "NaN",
    "2025-02-30",
    "01/06/2025",
    "2025-06-01 24:00:00",
    "2025-06-01 10:00",
]
AMOUNTS = [
    "10",
    "10.0",
    "19.99",
    "0.1",
    "0.2",
    " 7.5 ",
    "+1e2",
    ".5",
    "2500.00",
    "0.005",
    "0",
    "-3.25",
]
BAD_AMOUNTS = [None, "", "n/a", "NaN", "Infinity", "12,50", "$9.90", "1d", "0x10"]
LINE_NUMBERS = [None, "", "01", " 2 ", "+3", "-1", "1.0", "2147483648", "x"]

# In New York, the first time falls in a DST gap (nonexistent) and the second in a DST overlap (ambiguous).
DST_TRANSITION_TIMES = [datetime(2025, 3, 9, 2, 30), datetime(2024, 11, 3, 1, 30)]


def write(folder, tables):
    """Write the tables as a Parquet snapshot. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement, snapshot):
    """Run a SQL statement on a snapshot in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{snapshot}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def sql_result(name, snapshot):
    """Run the named library SQL statement and return the column names and rows."""
    return run_sql(sql_files.statement(name), snapshot)


def sql_rows(name, snapshot):
    """Run the named library SQL statement and return the rows as named tuples."""
    columns, rows = sql_result(name, snapshot)
    return list(map(namedtuple(name, columns)._make, rows))


def make_edge_case_tables(seed):
    """Generate small tables with low-cardinality ids and many ties, duplicates, conflicts, nulls and malformed values."""
    generator = _EdgeCaseDataGenerator(seed)
    return {
        "order_messages": generator.topic(schemas.ORDER_TOPIC, generator.order, 600),
        "item_messages": generator.topic(schemas.ITEM_TOPIC, generator.line, 400),
        "raw_orders": generator.export(generator.order, 120),
        "raw_order_items": generator.export(generator.line, 300),
        "raw_customers": generator.export(generator.customer, 40),
        "raw_customer_deltas": generator.export(generator.extracted_customer, 80),
        "raw_sellers": generator.export(generator.seller, 15),
        "raw_products": generator.export(generator.product, 40),
        "raw_products_next": generator.export(generator.product, 40),
        "raw_categories": generator.export(generator.category, 8),
        "customer_csv_lines": [
            line
            for number in range(6)
            for line in generator.customer_file(f"file{number}.csv")
        ],
    }


class _EdgeCaseDataGenerator:
    def __init__(self, seed):
        self._random = random.Random(seed)

    def export(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + self._random.sample(rows, count // 8)

    def topic(self, name, make_payload, count):
        payloads = self.export(lambda: self._encoded(make_payload()), count)
        self._random.shuffle(payloads)
        offsets = sorted(
            self._random.sample(range(2**32 - count, 2**32 + count), len(payloads))
        )
        return [
            (key, value, name, self._random.randrange(3), offset, self._moment())
            for (key, value), offset in zip(payloads, offsets)
        ]

    def order(self):
        values = (
            self._id("o", 70),
            self._id("c", 25),
            self._pick(schemas.ORDER_STATUSES, STATUSES),
        )
        return dict(
            zip(
                schemas.ORDER_COLUMNS,
                (*values, *(self._time() for _ in schemas.ORDER_TIMESTAMP_COLUMNS)),
            )
        )

    def line(self):
        ids = (
            self._id("o", 80),
            self._pick(["1", "2", "3"], LINE_NUMBERS),
            self._id("p", 25),
            self._id("s", 8),
        )
        return dict(zip(schemas.ITEM_COLUMNS, (*ids, self._amount(), self._amount())))

    def customer(self):
        return self._id("c", 25), self._id("b", 150), *self._address()

    def extracted_customer(self):
        return *self.customer(), self._pick(
            [self._moment().date()], [date(2025, 6, 30), date(2025, 7, 1)]
        )

    def seller(self):
        return self._id("s", 8), *self._address()

    def product(self):
        return (
            self._id("p", 25),
            self._category_name(),
            *(self._amount() for _ in schemas.PRODUCT_MEASURES),
        )

    def category(self):
        return self._category_name(), self._pick(
            ["toys", "tools", "books"], [None, "", "l" * 101]
        )

    def customer_file(self, name):
        header = self._random.sample([*schemas.CUSTOMER_COLUMNS, "note"], 5)
        lines = [self._pick([""], ["\ufeff"]) + ",".join(header)]
        for _ in range(self._random.randrange(25)):
            buffer = io.StringIO()
            csv.writer(buffer).writerow(self.customer())
            line = "".join(buffer.getvalue().splitlines())
            lines.append(
                self._pick(
                    [line],
                    [
                        "",
                        " ",
                        f"{line},extra",
                        "a,b",
                        'a,b,c,d,"open',
                        '"","",,"a""b",',
                    ],
                )
            )
        return [(name, 5 + 2 * number, line) for number, line in enumerate(lines)]

    def _pick(self, typical_values, edge_cases):
        return self._random.choice(
            typical_values if self._random.random() < 0.8 else edge_cases
        )

    def _id(self, prefix, cardinality):
        """Return a random id. About a fifth of the typical ids are a single hot key."""
        typical_id = f"{prefix}{self._pick(range(cardinality), [0])}"
        edge_cases = [
            None,
            "",
            f"{typical_id} ",
            typical_id.upper(),
            "7",
            "\uff21",
            "\U0001f600" * 50,
            prefix * 51,
        ]
        return self._pick([typical_id], edge_cases)

    def _address(self):
        zip_code = self._pick(["01409", "20000"], [None, "", "z" * 11])
        city = self._pick(
            ["north town"], [None, "c" * 100, "c" * 101, "e\u0301", "\u00e9", *TEXTS]
        )
        return (
            zip_code,
            city,
            self._pick(
                ["AA", "BB"], [None, "", "aa", "AA ", "\U0001f600" * 5, "TOO LONG"]
            ),
        )

    def _category_name(self):
        return self._pick(["one", "two", "three"], [None, "", "ONE", "one ", "n" * 101])

    def _amount(self):
        return self._pick(AMOUNTS, BAD_AMOUNTS)

    def _moment(self):
        near_cutoff = datetime(2025, 7, 1) + timedelta(
            hours=self._random.randint(-2, 2)
        )
        shifted = near_cutoff + timedelta(days=7 * self._random.randint(-8, 10))
        return self._pick(
            [near_cutoff, shifted, shifted],
            [*DST_TRANSITION_TIMES, near_cutoff + timedelta(microseconds=1)],
        )

    def _time(self):
        timestamp = self._moment()
        return self._pick(
            [str(timestamp), timestamp.isoformat(), f" {timestamp.date()} "], BAD_TIMES
        )

    def _encoded(self, fields):
        key = self._pick([fields["order_id"]], [None, "", "other"])
        fields = {
            name: self._as_json(value)
            for name, value in self._random.sample(list(fields.items()), len(fields))
        }
        fields |= self._pick(
            [{}], [{"extra": {"order_id": 1.5}}, {"Order_Id": "x"}, {"source": None}]
        )
        text = json.dumps(
            fields,
            ensure_ascii=self._random.random() < 0.5,
            indent=self._pick([None], [1]),
        )
        malformed = [
            None,
            "",
            " ",
            "{}",
            "[]",
            "null",
            "7",
            "not json",
            f"[{text}]",
            text[:-1],
            text[: len(text) // 2],
        ]
        value = self._pick([text], [text] * len(malformed) + malformed)
        return tuple(None if part is None else part.encode() for part in (key, value))

    def _as_json(self, value):
        if value is None:
            return self._random.choice([None, NAN])
        return (
            self._random.choice([value, json.loads(value)])
            if value in ("1", "2", "7", "1.0", "19.99")
            else value
        )
