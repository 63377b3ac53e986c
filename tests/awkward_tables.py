"""Generate a small edge-case dataset with many nulls, duplicates, hot keys and malformed strings.

All values, including the corrupt CSV records, are synthetic test data.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast import schemas

NAN = float("nan")
WALK_IN_CUSTOMER_ID = 7

LABELS = [
    *["Norvia"] * 6,
    *["norvia", " Norvia ", "K\u00e9l", "Ke\u0301l", "\U0001f34e", "\uff5e", "#1"],
    *["a,b", 'say "hi"', '"', "back\\", '\\"', "tab\there", "two\nlines", "cr\rlf\r\n"],
    *[None, None, "", " ", "0", "N/A", "None"],
    *["\U0001f34e" * 255, "x" * 256, "y" * 250 + " " * 10],
]
INVALID_DATES = [
    *[
        None,
        "",
        "0",
        "N/A",
        "pending",
        "2023-02-29",
        "20231301",
        "0000-01-01",
        "2023-1-5",
    ],
    *[
        "2023-01-5 ",
        " 2023-01-05",
        "2023-01-05T",
        "+023-01-05",
        "2023-0105",
        "2023/01/05",
    ],
]
PRICES = [None, NAN, 0.0, -0.0, -12.5, 0.1, 0.2, 0.3, 12345678.9]
QUANTITIES = [None, 0, 1, 1, 2, 3, -1, 2**31 - 1, 2**31, -(2**31) - 1, 2**63 - 1]
NUMERIC_STRINGS = [
    "two",
    " 7",
    "7.0",
    "+7",
    "1e3",
    ".5",
    "30d",
    "inf",
    "1e999",
    "9" * 20,
    "NA",
    '"4"',
]

HEADERS = {
    "data/original_data.csv": (
        ",customer_id,date,quantity,price,product_id,product_category,country"
    ),
    "data/sales.csv": "customer_id,country,date,product_id",
    "data/products.csv": "product_id,quantity,price,category",
    "lake/clv_data.csv": "customer_id,date,quantity,price",
    "extra/cards.csv": "Unnamed: 0,card,active,closed,country",
    "extra/unused.csv": "card,amount",
}
MANIFEST = [
    ("load_raw", 1, "data/", "original_data", "csv"),
    ("load_refined", 2, "data/", "products", "csv"),
    ("load_refined", 1, "data/", "sales", "csv"),
    ("Cards & more", 1, "extra/", "cards", "csv"),
    ("Cards & more", 5, "extra/", "unused", "csv"),
    ("Cards & more", 9, "extra/", "lost", "csv"),
    ("Cards & more", 10, "lake/", "clv_data", "csv"),
    ("roundabout", 1, "./data/", "sales", "csv"),
]
EXPORT_TARGETS = [
    ("lake", 1, "s3", "bucket", "in/folder.csv", None, None),
    ("lake_again", 1, "s3", "bucket", "in/folder.csv", "unused", "unused"),
    ("board", 7, "s3", "bucket", "unused.csv", None, None),
    ("board", 3, "gsheet", None, None, "Book-1", "Q1 `sales`"),
    ("shouted", 1, "S3", "bucket", "a.csv", None, None),
    ("nowhere", 1, None, None, None, None, None),
    ("unnamed", 1, "s3", "bucket", "", None, None),
    ("rooted", 1, "s3", "bucket", "/x.csv", None, None),
]
WEIGHTS = [
    ("country", "Norvia", 0.6),
    ("country", 'K\u00e9l, "the Isles"', 0.3),
    ("country", "Never", 0.0),
    ("category", "dairy", 1.0),
    ("category", " tea ", 0.5),
]


def _random_line_item(rng: random.Random, index: int) -> dict:
    day = datetime.date(2023, 1, 1) + datetime.timedelta(days=7 * rng.randrange(70))
    valid_date = rng.choice([day.isoformat(), f"{day:%Y%m%d}"])
    customer_ids = [
        *[WALK_IN_CUSTOMER_ID] * 40,
        *[None] * 8,
        0,
        -3,
        2**40,
        *range(10, 80),
    ]
    category = rng.choice(LABELS)
    return {
        "customer_id": rng.choice(customer_ids),
        "country": rng.choice(LABELS),
        "date": rng.choice([valid_date] * 60 + INVALID_DATES),
        "product_id": rng.choice([index] * 14 + [None, 0, 5, index // 2]),
        "quantity": rng.choice(QUANTITIES),
        "price": rng.choice([rng.randrange(1, 9000) / 100] * 12 + PRICES),
        "product_category": category,
        "category": category,
        "card": index,
        "active": rng.choice(["True", "false", "TRUE"]),
    }


def _lines(rng: random.Random, count: int) -> list[dict]:
    lines = [_random_line_item(rng, index) for index in range(count)]
    return lines + rng.sample(lines, count // 8)


def _feed(rng: random.Random, count: int) -> list[dict]:
    # This timestamp falls in the DST gap of the test session's time zone.
    start = datetime.datetime(2024, 3, 10, 2, 30)
    week = datetime.timedelta(days=7)
    microsecond = datetime.timedelta(microseconds=1)
    lines = []
    for index in range(count):
        event_time = start + datetime.timedelta(
            hours=rng.choice([0, rng.randrange(-1500, 3000)])
        )
        purchased_at = rng.choice([event_time] * 8 + [event_time + microsecond, None])
        lines.append(
            _random_line_item(rng, index + count // 2) | {"purchased_at": purchased_at}
        )
    lines += rng.choices(lines, k=count // 4) if lines else []
    delays = [week * 0, week * 0, -microsecond, week, week + microsecond, week * 9]
    return [
        line
        | {
            "feed_id": feed_id,
            "arrived_at": (line["purchased_at"] or start) + rng.choice(delays),
        }
        for line, feed_id in zip(
            lines, rng.sample(range(10**6), len(lines)), strict=True
        )
    ]


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def _random_csv_record(rng: random.Random, header: str, line_item: dict) -> str:
    columns = header.split(",")
    fields = [_format_csv_field(line_item.get(name)) for name in columns]
    for name in ("customer_id", "quantity", "price"):
        if name in columns and rng.random() < 0.04:
            fields[columns.index(name)] = rng.choice(NUMERIC_STRINGS)
    text = ",".join(fields)
    malformed = [
        text + ",extra",
        text + ",",
        text + "\nmore",
        '"a"b,' + ",".join(fields[1:]),
    ]
    truncated = (
        [text[: rng.randrange(len(text))], " ", '""'] if "card" not in columns else []
    )
    return rng.choice([text] * 50 + ["", *malformed, *truncated])


def _write(output_dir: Path, name: str, rows: list, schema: pa.Schema) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    (output_dir / f"{name}.parquet").mkdir()
    for part in range(2):
        table = pa.Table.from_pylist(records[part::2], schema)
        pq.write_table(table, output_dir / f"{name}.parquet" / f"part-{part}.parquet")


def _build_schema(string_columns: str = "", **column_types: pa.DataType) -> pa.Schema:
    """Build a schema from space-separated ``string_columns``, followed by ``column_types``.

    A column named in both keeps its position and takes its type from ``column_types``.
    """
    return pa.schema(dict.fromkeys(string_columns.split(), pa.string()) | column_types)


def write_edge_case_tables(output_dir: Path, rows: int = 400, seed: int = 1) -> None:
    """Write all dataset tables to ``output_dir``. Large tables get roughly ``rows`` rows."""
    rng, long = random.Random(seed), pa.int64()
    for name, schema in [
        ("purchase_lines", schemas.PURCHASE_LINES),
        ("refined_sales", schemas.SALES),
        ("refined_products", schemas.PRODUCTS),
    ]:
        _write(output_dir, name, _lines(rng, rows), to_arrow_schema(schema))
    _write(
        output_dir,
        "purchase_feed",
        _feed(rng, rows),
        to_arrow_schema(schemas.PURCHASE_FEED),
    )
    customer_countries = [
        (customer_id, rng.choice(LABELS))
        for customer_id in range(0, rows // 4)
        if customer_id % 9
    ]
    _write(
        output_dir,
        "customer_countries",
        customer_countries,
        _build_schema(customer_id=long, country=pa.string()),
    )

    csv_rows = [
        (path, _random_csv_record(rng, header, line))
        for path, header in HEADERS.items()
        for line in _lines(rng, 0 if "unused" in path else rows)
    ]
    records = [(*csv_row, record_id) for record_id, csv_row in enumerate(csv_rows)]
    _write(
        output_dir,
        "csv_records",
        records,
        _build_schema("file_path record_text", record_id=long),
    )
    _write(
        output_dir,
        "csv_files",
        list(HEADERS.items()),
        _build_schema("file_path header_text"),
    )

    orders = [
        (order_key, line["customer_id"], line["purchased_at"])
        for order_key, line in enumerate(_feed(rng, rows // 2))
    ]
    order_schema = _build_schema(
        o_orderkey=long, o_custkey=long, o_orderdate=pa.timestamp("us")
    )
    _write(output_dir, "orders", orders, order_schema)
    items = [(line["product_id"] or 1, line["price"]) for line in _lines(rng, rows)]
    _write(
        output_dir,
        "lineitem",
        items,
        _build_schema(l_orderkey=long, l_extendedprice=pa.float64()),
    )

    manifest_columns = "task entry_no dirpath prefix_filename file_extension"
    _write(
        output_dir,
        "load_manifest",
        MANIFEST,
        _build_schema(manifest_columns, entry_no=long),
    )
    target_columns = (
        "task entry_no host bucket_name object_name spread_sheet_id worksheet_name"
    )
    _write(
        output_dir,
        "export_targets",
        EXPORT_TARGETS,
        _build_schema(target_columns, entry_no=long),
    )
    _write(
        output_dir,
        "label_weights",
        WEIGHTS,
        _build_schema("kind label_name", weight=pa.float64()),
    )
