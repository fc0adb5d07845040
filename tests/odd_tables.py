"""Generate a small snapshot of edge-case rows that conform to the table schemas.

All values, including the deliberately corrupted JSON and CSV, are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.brute_force import ORDER_COLUMNS

NAMES = [
    *(
        "Whole Milk",
        "WHOLE MILK",
        "Whole Mlk",
        "Wohle Milk",
        "Rye Bread",
        "Rye Bred",
        "Cola A",
    ),
    *(
        "Cola B",
        "Cola C",
        "Weißwurst",
        "WEISSWURST",
        'Crème™, 9" tray',
        "1\\2 Case",
        "tide",
    ),
    *(
        "diet",
        "Tea \U0001f375",
        "Tea Ａ",
        "Чай",
        "x",
        "NA",
        "a" * 200,
        "a" * 201,
        "",
        None,
    ),
]
AISLES = [
    "milk",
    "MILK",
    "bread",
    "soda",
    "soda",
    "straße",
    "deli",
    "b" * 101,
    "",
    None,
]
DEPARTMENTS = [
    "bakery",
    "Bakery",
    "canned goods",
    "pets",
    "snacks",
    "produce",
    " pets",
    "",
    None,
]
PADDING = ["", "", "", "", " ", "\t", "\xa0", "\n", "　"]
NUMERIC_STRINGS = [
    *(
        "1",
        "2",
        "3",
        "7",
        "10",
        "20",
        "-7.0",
        "7.5",
        " 8 ",
        "+3",
        ".5",
        "5.",
        "1e1",
        "0.005",
        "",
    ),
    *(
        "9999.994",
        "9999.995",
        "2147483647.4",
        "2147483647.5",
        "1e-30",
        "1e30",
        "٣",
        "NaN",
        "1,5",
    ),
]
QUANTITIES = [
    *map(Decimal, ("0", "0.5", "1", "1", "2", "3", "5", "-2", "9999.99")),
    None,
]
USERS = ["1", "2", "3", "4", "5", "6", "7", "007", " 7", "", None]
ORDER_NUMBERS = [
    "1",
    "2",
    "3",
    "3.0",
    "5",
    "08",
    "40000",
    "999999999",
    "0",
    "-1",
    "2\n",
    "x",
    None,
]
START_TIME = datetime(2024, 3, 10, 22)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)

    def sample_keys(count):
        return sorted(rng.sample(range(-50, 1 << rng.choice([12, 40])), count))

    def random_product():
        return (
            rng.choice(NAMES[:2] + NAMES[4:]),
            rng.choice(AISLES),
            rng.choice(DEPARTMENTS),
        )

    def random_user_id():
        return rng.choice([*USERS, "gone", "u" * 101])

    fact_rows = _generate_lines(rng, 60)
    fact_rows += [(*line[:-1], 9) for line in fact_rows[:25]]
    return {
        "catalog_responses": _generate_responses(rng),
        "order_files": _generate_files(rng),
        "db_orders": _generate_deliveries(rng),
        "product_details": [(key, *random_product()) for key in sample_keys(25)],
        "staging_product_details": [
            (key, *random_product()) for key in sample_keys(90)
        ],
        "order_details": [
            (key, *line) for key, line in zip(sample_keys(len(fact_rows)), fact_rows)
        ],
        "staging_order_details": [
            (key, *line[:-1], rng.choice(["SQL SERVER", "a.csv", "s" * 51, "", None]))
            for key, line in zip(sample_keys(500), _generate_lines(rng, 25))
        ],
        "staging_user_category": [
            (key, random_user_id(), *rng.choices(QUANTITIES, k=5), None)
            for key in sample_keys(25)
        ],
        "user_category": [
            (
                key,
                random_user_id(),
                rng.choice(["Mom", "mom", "A complete mystery", None]),
            )
            for key in sample_keys(14)
        ],
    }


def _add_random_padding(rng, text):
    return text and rng.choice(PADDING) + text + rng.choice(PADDING)


def _random_timestamp(rng):
    return START_TIME + timedelta(minutes=30 * rng.randrange(8))


def _generate_lines(rng, n_orders):
    lines = []
    for _ in range(n_orders):
        header = (
            rng.choice([*map(str, range(70)), None, None, None]),
            rng.choice(USERS),
            rng.choice(ORDER_NUMBERS),
            rng.choice(["0", "0", "0", "1.0", None]),
            rng.choice([9, 24, None]),
            rng.choice([-1, 7, 7, 7, 8, 9, 10, 10, 19, 20, 20, None]),
        )
        load_id = rng.choice([1, 2, 5])
        for _ in range(rng.choice([1, 1, 2, 4, 12])):
            product_fields = map(
                rng.choice, ([*NAMES, "a|b"], [*AISLES, "a~b"], DEPARTMENTS)
            )
            lines += [
                (*header, *product_fields, rng.choice(QUANTITIES), load_id)
            ] * rng.choice([1, 1, 2])
    return lines


def _generate_basket(rng):
    def generate_item():
        quantity = rng.choice(
            NUMERIC_STRINGS[:5] if rng.random() < 0.6 else NUMERIC_STRINGS
        )
        fields = [rng.choice(NAMES), rng.choice(AISLES), quantity, "extra"]
        included_fields = fields[: rng.choice([1, 2, 3, 3, 4])]
        return "|".join(
            _add_random_padding(rng, field) or "" for field in included_fields
        )

    return (
        "~".join(generate_item() for _ in range(rng.randrange(9)))
        if rng.random() < 0.95
        else None
    )


def _generate_order(rng):
    ids = [rng.choice([*range(size), None]) for size in (40, 8, 4, 2)]
    numbers = (
        rng.choice(
            NUMERIC_STRINGS[:8] if rng.random() < 0.7 else [*NUMERIC_STRINGS, None]
        )
        for _ in "hd"
    )
    return *ids, *numbers, _generate_basket(rng)


def _generate_deliveries(rng):
    orders = [_generate_order(rng) for _ in range(70)]
    orders += [
        (99, 1, 1, 0, "1", "1", ""),
        *rng.choices(orders, k=20),
        *[(None,) * 7] * 2,
    ]
    return [
        (*order, _random_timestamp(rng) if rng.random() < 0.9 else None)
        for order in orders
    ]


def _generate_csv(rng, columns):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(
        rng.choice([str.upper, str.lower, str.title])(name) for name in columns
    )
    for _ in range(15):
        order = dict(zip(ORDER_COLUMNS, _generate_order(rng)))
        order[rng.choice(columns)] = rng.choice(
            ["007", " 7", "NA", "n/a", "Null", '"', "9" * 101]
        )
        record = [order.get(name) for name in columns]
        writer.writerow(
            rng.choice([record] * 9 + [record[:-1], [*record, ""], [], [""], [" "]])
        )
    return buffer.getvalue().encode("cp1252", errors="replace")


def _generate_files(rng):
    header = ",".join(ORDER_COLUMNS).encode()
    contents = {
        "plain.csv": _generate_csv(rng, ORDER_COLUMNS),
        "shuffled (1).csv": _generate_csv(rng, rng.sample(ORDER_COLUMNS, 7)),
        "extra [2] 100%.csv": b"\r\n\n"
        + _generate_csv(rng, ["channel", *ORDER_COLUMNS, "channel"]),
        "_größe/a:b.csv": _generate_csv(rng, ORDER_COLUMNS[::-1]).rstrip(b"\r\n"),
        "l" * 51: _generate_csv(rng, ORDER_COLUMNS),
        "lacks a column.csv": _generate_csv(rng, ORDER_COLUMNS[1:]),
        "repeats a column.csv": _generate_csv(rng, [*ORDER_COLUMNS, "user_id"]),
        "agrees.csv.gz": header + b"\n99,1,,,,,\n,,,,,,",
        "header only.csv": header,
        "blank.csv": b"\r\n\r\n",
        "no bytes.csv": b"",
        "no bytes either.csv": b"",
    }
    contents["copy.csv"] = contents["Copy.csv"] = contents["plain.csv"]
    return [
        (name, _random_timestamp(rng), content) for name, content in contents.items()
    ]


def _generate_responses(rng):
    def generate_item():
        values = {
            "product_name": rng.choice(NAMES),
            "aisle": rng.choice(AISLES),
            "department": rng.choice(DEPARTMENTS),
        }
        if rng.random() < 0.3:
            values |= {"product_name": "Cola A", "aisle": "soda"}
        convert_case = rng.choice([str.upper, str.lower, str.title])
        fields = {
            convert_case(key): _add_random_padding(rng, text)
            for key, text in values.items()
            if rng.random() < 0.95
        }
        return {"shelf": {"aisle": [1, None]}, **fields}

    def generate_body():
        extra_results = rng.choice([[], [{"items": [generate_item()]}], ["junk", 3]])
        results = [
            {"page": 1, "items": [generate_item() for _ in range(rng.randrange(14))]},
            *extra_results,
        ]
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps({"results": results, "status": "ok"}, **json_options)

    valid = json.dumps(
        {"results": [{"items": [{"product_name": "Lost", "aisle": "nowhere"}]}]}
    )
    single_quoted = valid.replace('"', "'")
    malformed = [
        valid[:-1],
        valid[:-3],
        valid + "}",
        valid + " x",
        f"[{valid}]",
        single_quoted,
    ]
    missing_items = [
        None,
        "",
        "null",
        "<html>",
        '{"results": []}',
        '{"results": [{"items": null}]}',
    ]
    bodies = [*(generate_body() for _ in range(20)), *malformed, *missing_items]
    rng.shuffle(bodies)
    return [
        (index, _random_timestamp(rng), body)
        for index, body in enumerate([*bodies, *bodies[:3]])
    ]
