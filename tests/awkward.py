"""Generate a small synthetic dataset of edge cases that the table schemas allow.

Values are sampled from short lists, so ties, name collisions and duplicates are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from orderloom.schemas import EXPORT_HEADERS

NAMES = [
    *(
        "Orvane Teskwholt",
        "Ilveth dul Marrowisk",
        "Al Ng",
        "al  ng",
        "Al Ng ",
        "Al Nig",
        "Al Ngg",
    ),
    *(
        "Al! Ng",
        "Al\tB Ng",
        "Ｚed Öl",
        "𝐙ed Öl",
        "Zed Öl",
        " Lead",
        "Trail ",
        " ",
        "  ",
        "Mono",
    ),
]
ADDRESSES = [
    "1 Main St",
    "1  MAIN st",
    "2 Quay",
    '9" \\ pipe, "B"',
    "a\nb",
    " ",
    "",
    "NA",
    None,
]
COUNTRIES = ["UK", "USA", "Uganda", "uk", "", None]
PRODUCTS = [
    "Tea",
    "tea",
    "Jam",
    'Rub 9" tin',
    " Pad ",
    "",
    "𝐙est",
    "Ｚest",
    "NA",
    "Oil",
]
PRICES = ["2.5", "1.15", " 0.0050 ", "+7", "-3.5", "0", "2.50", "999999999.9999"]
QUANTITIES = ["1", "2", " 50 ", "+3", "-1", "0", "007", "999999999"]
DATES = [
    "20200105",
    "20200229",
    "20231231xx",
    "00010101",
    "15821010",
    "99991231 noon",
    "20000229",
]
BAD_VALUES = [
    "",
    "7.0.",
    "1e3",
    "1234567890",
    ".5",
    "5.",
    "1.23456",
    "٣",
    "\t4",
    "4\n",
    "19000229",
]
REPLY_PARTS = [
    *(
        "```sql",
        "```SQL",
        "`",
        "``",
        "sql ",
        "SQL\n",
        "sQl",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x1f",
    ),
    *(
        ";",
        ";;",
        "\u200b",
        "SELECT",
        "with",
        "COUNT(id)",
        "count(id)",
        "Count(id)",
        "éid",
        "_id",
    ),
    *("ORDER_ID", "\u2003", "ſql ", "\x85", "𝐙"),
]

CUSTOMER_IDS = [-7, 0, *range(1, 25), 2**40, 2**40 + 1]
PRODUCT_IDS = [-1, 0, *range(1, 150), 2**35]
ORDER_DAYS = [date(2021, 12, 31) + timedelta(days=step * 15) for step in range(49)]


def make_edge_case_tables(seed):
    rng = Random(seed)
    lines = _make_order_lines(rng)
    return _make_dimensions(rng) | {
        "order_details": lines,
        "export_records": [
            (record_no, *_make_record(rng)) for record_no in _make_ids(rng, 150)
        ],
        "export_lines": _make_export_lines(rng),
        "flat_orders": [_make_flat_order(rng) for _ in range(300)] + [(None,) * 11] * 2,
        "order_feed": _make_feed(rng, [line[0] for line in lines]),
        "target_lines": _make_target_lines(rng),
        "sql_replies": _make_replies(rng),
        "sales_questions": [(1, None), (2, " ?"), (3, "sales in UK by city")],
    }


def _make_ids(rng, count):
    return [number * 2**27 for number in rng.sample(range(-20, 3 * count), count)]


def _make_dimensions(rng):
    choice = rng.choice
    names = [name.split(" ", 1) for name in NAMES if " " in name]
    prices = ["0", "0.5", "0.005", "1.15", "2.5", "2.5", "-1", "12.3456"]
    return {
        "model_regions": [
            (1, "North"),
            (2, "North"),
            (3, ""),
            (2**33, "𝐙one"),
            (9, "Unused"),
        ],
        "model_countries": [
            (country_id, choice(COUNTRIES[:5]), region_id)
            for country_id, region_id in enumerate([1, 1, 2, 2, 3, 2**33, 404])
        ],
        "model_categories": [
            (1, "A;B", "x;y"),
            (2, "Drinks", ""),
            (3, "Drinks", "Hot"),
        ],
        "model_customers": [
            (
                customer_id,
                *names[i % len(names)],
                choice(ADDRESSES[:-1]),
                "Cork",
                rng.randrange(8),
            )
            for i, customer_id in enumerate(CUSTOMER_IDS)
        ],
        "model_products": [
            (
                product_id,
                choice([*PRODUCTS, "Salt; fine"]),
                Decimal(choice(prices)),
                choice([1, 2, 3, 404]),
            )
            for product_id in PRODUCT_IDS
        ],
    }


def _make_order_line(rng):
    return (
        rng.choice([*CUSTOMER_IDS[:-1], 404]),
        rng.choice([*PRODUCT_IDS[:12], 2**35, 404]),
        rng.choice(ORDER_DAYS),
        rng.choice([1, 1, 1, 2, 3, 50, 0, -1, -2]),
    )


def _make_order_lines(rng):
    lines = [_make_order_line(rng) for _ in range(500)]
    large_baskets = [
        (3, product_id, day, 1)
        for day, size in zip(ORDER_DAYS[::9], (140, 130, 90, 70, 20, 20))
        for product_id in rng.sample(PRODUCT_IDS, size)
    ]
    tied_top_customers = [
        (customer_id, 5, date(2019, 1, 1), 1) for customer_id in range(1, 9)
    ]
    single_day_customers = [
        (500, 1, date(1, 1, 1), 1),
        *[(501, 1, date(2023, 3, 3), 1)] * 2,
    ]
    lines += large_baskets + tied_top_customers + single_day_customers
    return [
        (order_id, *line) for order_id, line in zip(_make_ids(rng, len(lines)), lines)
    ]


def _make_record(rng):
    size = rng.choice([1, 1, 2, 3, 6])

    def make_packed_list(values, typed=False):
        length = size + rng.choice([0] * 14 + [-1, 1, 2])
        elements = [rng.choice(values) for _ in range(length)]
        if typed and elements and rng.random() < 0.08:
            elements[rng.randrange(length)] = rng.choice(BAD_VALUES)
        return ";".join(elements) if elements else None

    return (
        rng.choice([*NAMES, "", None, *(f"Kim {letter}" for letter in "abcdefghijkl")]),
        rng.choice(ADDRESSES),
        rng.choice(["Cork", "Cork", "cork", "", None]),
        rng.choice(COUNTRIES),
        rng.choice(["North", "north", "South ", "", None]),
        make_packed_list(PRODUCTS),
        make_packed_list(["Drinks", "Spreads", "", f"Rare {rng.randrange(40)}"]),
        make_packed_list(["Hot", "Cold", ""]),
        make_packed_list(PRICES, typed=True),
        make_packed_list(QUANTITIES, typed=True),
        make_packed_list(DATES, typed=True),
    )


def _make_export_line(rng, header):
    values = dict(zip(EXPORT_HEADERS.values(), _make_record(rng)))
    fields = [(values.get(name) or "").replace("\n", " ") for name in header]
    fields = [
        '"' + field.replace('"', '""') + '"' if rng.random() < 0.2 else field
        for field in fields
    ]
    line = "\t".join(fields)
    malformed = [
        "",
        "\t\t",
        " ",
        line[:20],
        line + "\textra",
        '"' + line,
        '"a"b' + line,
        line + '\t"',
    ]
    return rng.choice(malformed) if rng.random() < 0.2 else line


def _make_export_lines(rng):
    default_header = list(EXPORT_HEADERS.values())
    headers = {
        "b 100%+.tsv": default_header,
        "a/é.tsv": ["Channel", *reversed(default_header), "City"],
        "007": [name for name in default_header if name != "Region"],
        "headless": [""],
        "": default_header,
        "f._COPYING_": default_header,
        "f": ['"Name"', '"a\tb"', *default_header[1:]],
        "malformed header": [*default_header, '"'],
    }
    lines = [(name, "\t".join(header)) for name, header in headers.items()]
    for name in rng.choices(list(headers), k=200):
        lines.append(
            (
                name,
                _make_export_line(
                    rng, default_header if name == "headless" else headers[name]
                ),
            )
        )
    lines.append(("only header", "\t".join(default_header)))
    return rng.sample([(3 * i - 9, *line) for i, line in enumerate(lines)], len(lines))


def _make_flat_order(rng):
    choice = rng.choice
    return (
        choice([*NAMES, "Nobody Known", "#1", None]),
        choice([*ADDRESSES, "x\r\ny", "end\r", '"', "\\"]),
        choice(["Cork", "NA", "null", "", None]),
        choice(COUNTRIES),
        choice(["North", "", None]),
        choice([*PRODUCTS, None]),
        choice(["Drinks", "", None]),
        choice(["Hot", None]),
        choice([Decimal("2.5"), Decimal("2.5"), Decimal("0.0001"), Decimal(0), None]),
        choice([1, 1, 2, -1, None]),
        choice([*ORDER_DAYS[::2], date(1, 1, 1), date(9999, 12, 31), None]),
    )


def _make_feed(rng, order_ids):
    messages = []
    for message_id in _make_ids(rng, 150):
        line = [rng.choice([*order_ids[:40], *range(1, 20)]), *_make_order_line(rng)]
        if rng.random() < 0.15:
            line[rng.randrange(5)] = None
        sent_at = datetime(2023, 3, 26, 1, 59, 59) + timedelta(
            hours=rng.choice([0, 1, 200])
        )
        messages.append((message_id, sent_at, *line))
    return messages + rng.choices(messages, k=30)


def _make_target_lines(rng):
    choice = rng.choice

    def make_line():
        fields = [
            choice(["Q1", "Q2", "Q4", "Q1", "q1", " Q1", "", "Q5"]),
            choice(["2022", " 2023 ", "02022", "2022", "-2022", "9" * 18, "9" * 19]),
            choice(["1", "2", "3", "404", str(2**40), "+1", ""]),
            choice([*PRICES, "1e3", '"5"']),
        ]
        return ",".join(choice([fields] * 8 + [fields[:3], [*fields, ""], []]))

    first_lines = [(-2, "a.csv", "Q1,2022,1,5"), (-1, "b.csv", "")]
    return first_lines + [
        (i, choice(["a.csv", "b.csv"]), make_line()) for i in range(200)
    ]


def _make_replies(rng):
    def make_reply():
        return "".join(rng.choices(REPLY_PARTS, k=rng.randrange(8)))

    asked_at = datetime(2024, 1, 1, 23, 59, 59)
    return [
        (i, asked_at + timedelta(hours=i), "?", make_reply() if i % 50 else None)
        for i in range(2000)
    ]
