"""Small input tables for tests. All data is synthetic, including the malformed text."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockcast.operators.history import build_sales_series
from stockcast.schemas import INPUT_TABLES, to_ddl
from stockcast.session import create_literal_df

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
NAN, INF = float("nan"), float("inf")
# A Sunday.
LAST_DAY = datetime(2024, 3, 31)
ANCHOR = LAST_DAY.date()
# Falls in the daylight saving time gap of the test time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in INPUT_TABLES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUT_TABLES[table_name])
    )


def history(spark, **sales):
    """Build a daily revenue history for 2024 from ``CODE={"month-day": amount}``. A None key gives a null date."""
    rows = [
        (code, day and date.fromisoformat(f"2024-{day}"), float(amount))
        for code, amounts_by_day in sales.items()
        for day, amount in amounts_by_day.items()
    ]
    return create_literal_df(
        spark, rows, "stock_code string, tbl_dt date, daily_sales double"
    )


def make_products(spark, **sales):
    return build_sales_series(history(spark, **sales))


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def make_line(
    code,
    sold_at,
    price=1.0,
    quantity=1,
    *,
    invoice="1",
    text="item",
    customer="K",
    country="X",
    loaded=None,
):
    return (
        invoice,
        code,
        text,
        quantity,
        sold_at,
        price,
        customer,
        country,
        loaded or LAST_DAY,
        "day.csv",
    )


def make_reading(reading_id, code, counted_on, balance, received_at=None):
    return (
        reading_id,
        code,
        counted_on,
        balance,
        received_at or LAST_DAY + timedelta(minutes=reading_id),
    )


def make_csv_line(
    code="A",
    quantity="1",
    time="2024-03-30 10:00:00",
    price="2.5",
    text="item",
    tail="K,X",
):
    return f"7,{code},{text},{quantity},{time},{price},{tail}"


def write_landing_file(folder, file_name, *lines, header=HEADER):
    path = Path(folder) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return path


CODES = [f"P{number}" for number in range(24)]
EDGE_CASE_CODES = [
    "p1",
    " P1 ",
    "P1\t",
    "P1\u00a0",
    "é2",
    "É2",
    "O'B",
    "L" * 21,
    "\U0001f9fa" * 20,
    "",
    "  ",
    None,
]
COUNTRIES = ["X", "X", "X", "Y", "x", "X ", "", "C" * 51, "\uffee", "\U0001f30d", None]
TEXTS = [
    "plain",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
    "#小",
    "",
    None,
]


def _make_edge_case_lines(rng):
    lines = []
    for _ in range(2500):
        sold_at = LAST_DAY - timedelta(
            days=int(rng.expovariate(1 / 25)), hours=-rng.choice([0, 9, 9, 23])
        )
        lines.append(
            make_line(
                rng.choice(["HOT"] * 18 + CODES + EDGE_CASE_CODES),
                sold_at if rng.random() < 0.96 else None,
                rng.choice(
                    [0.1, 0.35, 1.005, 2.5, 8.0, 30.0] * 5
                    + [0.0, -1.0, NAN, INF, -INF, None]
                ),
                rng.choice([1, 1, 1, 2, 3, 12] * 3 + [-1, -2, 0, None]),
                invoice=rng.choice(["1", "2", "C3", "#4", "", None]),
                text=rng.choice(TEXTS),
                customer=rng.choice(["K1", "K1", "K2", "k1", "", None]),
                country=rng.choice(COUNTRIES),
                loaded=min(
                    sold_at + timedelta(days=rng.choice([-1, 0, 1, 1, 1, 40])),
                    LAST_DAY + timedelta(days=1),
                ),
            )
        )
    week_before = LAST_DAY - timedelta(days=7)
    lines += [
        make_line("UNDATED", None, 12.0),
        make_line("RETURNED", LAST_DAY + timedelta(days=9), quantity=-1),
        make_line(" ", LAST_DAY + timedelta(days=5)),
        make_line("NEW", LAST_DAY - timedelta(days=6), 12.0, country=None),
        make_line("DUST", LAST_DAY, 1e-9),
        make_line("DUST", week_before, 1e-9),
        make_line("CRASH", week_before, 2000.0),
        make_line("CRASH", LAST_DAY, 1.0),
        make_line("HUGE", LAST_DAY, 2.0**24, 1000),
        make_line("LAST_YEAR", datetime(2023, 3, 15, 1, 2, 3, 456789), 30.0),
        make_line("SKIPPED", DST_GAP_TIME, 8.0),
        make_line("SKIPPED", DST_GAP_TIME + timedelta(minutes=45), 8.0, -1),
        *(
            make_line("FLAT", LAST_DAY - timedelta(days=days_ago), 0.1)
            for days_ago in range(30)
        ),
        *(
            make_line("PAUSED", LAST_DAY - timedelta(days=days_ago), 9.0)
            for days_ago in range(5, 47)
        ),
    ]
    return lines + rng.sample(lines, 200)


def _make_edge_case_counts(rng):
    counts = []
    for reading_id in rng.sample(range(5000), 900):
        counted_at = LAST_DAY - timedelta(days=rng.randrange(-2, 45))
        counts.append(
            make_reading(
                reading_id,
                rng.choice(["HOT"] * 18 + CODES + EDGE_CASE_CODES + ["UNSOLD"]),
                counted_at.date() if rng.random() < 0.97 else None,
                rng.choice(
                    [
                        0.0,
                        0.0,
                        -3.0,
                        4.99,
                        5.0,
                        24.995,
                        25.0,
                        79.9999999,
                        80.0,
                        400.0,
                        NAN,
                        INF,
                        None,
                    ]
                ),
                counted_at
                + timedelta(
                    days=rng.choice([0, 0, 0, 4]), hours=rng.choice([0, 9, 23])
                ),
            )
        )
    latest = {
        "UNDATED": 1.0,
        "CRASH": 5.0,
        "HUGE": 0.0,
        "DUST": 9999999999.995,
        "NEW": 9999999999.994,
        "FLAT": 0.3,
    }
    counts += [
        make_reading(5000 + index, code, date(2024, 3, 31), latest[code])
        for index, code in enumerate(latest)
    ]
    counts.append(
        make_reading(
            6000, "SKIPPED", date(2024, 3, 9), 0.0, DST_GAP_TIME - timedelta(hours=24)
        )
    )
    counts.append(
        make_reading(
            6001,
            "SKIPPED",
            date(2024, 3, 10),
            0.0,
            DST_GAP_TIME + timedelta(minutes=40),
        )
    )
    return counts + rng.sample(counts, 60)


def _make_edge_case_deliveries(rng):
    rows = []
    for delivery_id in range(400):
        ordered_at = LAST_DAY - timedelta(
            days=rng.randrange(-2, 60), hours=-rng.choice([0, 23])
        )
        delivered_at = ordered_at + timedelta(
            days=rng.choice([-2, 0, 1, 3, 5, 12, 40]), hours=rng.choice([-1, 2])
        )
        timestamps = [
            ts if rng.random() < 0.9 else None for ts in (ordered_at, delivered_at)
        ]
        amount = rng.choice([0.1, 2.5, 7.0] * 4 + [0.0, -5.0, NAN, INF, None])
        rows.append(
            (
                delivery_id,
                rng.choice(["HOT"] * 18 + CODES + EDGE_CASE_CODES + ["UNSOLD"]),
                *timestamps,
                amount,
            )
        )
    return [
        *rows,
        *rng.sample(rows, 40),
        (400, "FLAT", LAST_DAY - timedelta(days=400), LAST_DAY, 1.0),
    ]


def _make_edge_case_uploads(rng):
    file_names = [
        "a.csv",
        "b b.csv",
        "_hidden.csv",
        "../up.csv",
        "50%+x:[1].csv",
        "%41.csv",
        "é.csv",
        "c.csv.gz",
        "d.csv",
    ]
    uploads = [
        (
            upload_id,
            file_names[upload_id % len(file_names)],
            LAST_DAY + timedelta(days=rng.randrange(4), hours=rng.randrange(2)),
            HEADER + rng.choice(["", ",SalesChannel"]),
        )
        for upload_id in range(16)
    ]
    uploads.append((40, "no lines.csv", LAST_DAY, HEADER))
    quantities = [
        "+3",
        "-2",
        "007",
        "2147483647",
        "2147483648",
        "1.5",
        " 1",
        "1e2",
        '"4"',
        "n/a",
        "٣",
        "",
    ]
    times = [
        "2024-02-30 10:00:00",
        "2024-03-30",
        "2024-03-30T10:00:00",
        "2024-03-30 24:00:00",
        str(DST_GAP_TIME),
        "",
    ]
    prices = [
        "+1.25",
        "-1",
        ".5",
        "5.",
        "1e3",
        "NaN",
        "Infinity",
        "2d",
        '"1,75"',
        "£2",
        "",
    ]
    texts = ['"a,b"', '"say ""hi"""', "back\\", '"back\\"', " padded ", '""', "#小"]
    trailing_fields = ["K", "K,X,web", "K,X,", "K,X, app ,extra", ",", 'K,"X,Y"']
    texts = [
        *(make_csv_line(quantity=quantity, price="0") for quantity in quantities),
        *(make_csv_line(time=time) for time in times),
        *(make_csv_line(price=price) for price in prices),
        *(make_csv_line(text=text) for text in texts),
        *(make_csv_line(tail=tail) for tail in trailing_fields),
        *(
            make_csv_line(code, time=f"2024-03-{day:02} 09:00:00")
            for code in CODES[:4]
            for day in (3, 17, 24, 31)
        ),
        *("", "   ", ",,,,,,,", "lonely", "#" + make_csv_line(), HEADER),
    ]
    rows = [
        (upload_id, text)
        for upload_id in range(17)
        for text in rng.choices(texts, k=45)
    ]
    line_ids = rng.sample(range(-500, 5000), len(rows))
    return uploads, [(line_id, *row) for line_id, row in zip(line_ids, rows)]


def _make_edge_case_logs(rng):
    def sample_timestamp():
        return DST_GAP_TIME + timedelta(
            hours=rng.choice([-200, -168, -144, -24, -1, 0, 0.75, 5, 24])
        )

    statuses = [
        "Queued",
        "Succeeded",
        "Succeeded",
        "Failed",
        "Cancelled",
        "failed",
        None,
    ]
    jobs = ["a", "a", "B", None]
    runs = [
        (rng.randrange(60), rng.choice(jobs), rng.choice(statuses), sample_timestamp())
        for _ in range(150)
    ]
    messages = [
        f"x rows={n_rows} rows=1"
        for n_rows in (0, 4, 5, 10, 11, "0" * 30 + "7", 2**63 - 1, 2**62, 2**63)
    ]
    messages += ["rows= rows=3", "ROWS=9", "rows=-4", "error", None]
    steps = [
        (
            rng.randrange(70),
            rng.choice(["s", "S", None]),
            sample_timestamp(),
            rng.choice([1.5, 40.0, None]),
            message,
        )
        for message in rng.choices(messages, k=300)
    ]
    return runs + runs[:20], steps + steps[:20]


def make_edge_case_tables(seed=1):
    """Generate all input tables with many nulls, ties, duplicates and boundary values, skewed towards one product."""
    rng = random.Random(seed)
    uploads, uploaded_lines = _make_edge_case_uploads(rng)
    runs, steps = _make_edge_case_logs(rng)
    return {
        "invoice_lines": _make_edge_case_lines(rng),
        "stock_counts": _make_edge_case_counts(rng),
        "landing_uploads": uploads,
        "landing_lines": uploaded_lines,
        "run_log": runs,
        "step_log": steps,
        "deliveries": _make_edge_case_deliveries(rng),
    }
