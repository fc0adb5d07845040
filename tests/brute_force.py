"""The rules of a load in plain Python, row by row, for the jobs to be compared with."""

import csv
import difflib
import io
import json
import re
from collections import defaultdict, namedtuple
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache

HEADER_COLUMNS = "order_id user_id order_number order_dow order_hour_of_day days_since_prior_order".split()
ORDER_COLUMNS = [*HEADER_COLUMNS, "order_detail"]
NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"}

Line = namedtuple(
    "Line", [*HEADER_COLUMNS, "product", "aisle", "department", "quantity", "source"]
)


def upper(text):
    return None if text is None else text.upper()


def fits(text, limit):
    return text is None or len(text) <= limit


def total(values):
    present = [value for value in values if value is not None]
    return sum(present) if present else None


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def to_product_tuples(catalog_rows):
    return [
        (row["product_name"], row["aisle"], row["department"]) for row in catalog_rows
    ]


def parse_response_items(response):
    """The stripped products of a response, or None if it is unreadable."""
    try:
        items = list(json.loads(response["body"])["results"][0]["items"])
    except (TypeError, ValueError, LookupError):
        return None
    lowered = ({key.lower(): value for key, value in item.items()} for item in items)
    names = ("product_name", "aisle", "department")
    return [
        tuple(item.get(name) and item[name].strip() for name in names)
        for item in lowered
    ]


def fits_catalog(product):
    return all(map(fits, product, (200, 100, 100)))


def kept_items(responses):
    kept = {}
    for response in sorted(responses, key=lambda row: row["response_id"]):
        for product in filter(fits_catalog, parse_response_items(response) or []):
            kept.setdefault(tuple(map(upper, product)), product)
    return list(kept.values())


def parse_order_file(file):
    """The status of a file, its accepted records as packed orders, and how many were rejected."""
    text = io.StringIO(file["content"].decode("cp1252"), newline="")
    csv.field_size_limit(1 << 30)
    records = [record for record in csv.reader(text) if record]
    if not records:
        return "empty", [], 0
    header = [name.lower() for name in records[0]]
    if any(header.count(name) != 1 for name in ORDER_COLUMNS):
        return "bad_header", [], 0
    whole = [
        dict(zip(header, record))
        for record in records[1:]
        if len(record) == len(header)
    ]
    orders = [
        (
            file["file_name"],
            *(
                None if row[name] in NULL_TOKENS else row[name]
                for name in ORDER_COLUMNS
            ),
        )
        for row in whole
    ]
    return "ok", orders, len(records) - 1 - len(orders)


def file_orders(files):
    return [order for file in files for order in parse_order_file(file)[1]]


def database_orders(rows):
    return [
        (
            "SQL SERVER",
            *(None if row[name] is None else str(row[name]) for name in ORDER_COLUMNS),
        )
        for row in rows
    ]


def parse_abs_decimal(text, step, limit):
    text = (text or "").strip()
    if not text:
        return None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        raise ValueError(text)
    value = Decimal(text).copy_abs()
    if value >= Decimal(limit) + Decimal(step) / 2:
        raise ValueError(text)
    return value.quantize(Decimal(step), ROUND_HALF_UP)


def unpack_order(order):
    """One Line, or None if it is invalid, for each item of a packed order."""
    source, *ids, hour, days, basket = order
    for item in (basket or "").split("~"):
        product, aisle, quantity = (
            field.strip() or None for field in f"{item}||".split("|")[:3]
        )
        try:
            whole = [parse_abs_decimal(text, "1", 2**31 - 1) for text in (hour, days)]
            amount = parse_abs_decimal(quantity, "0.01", "9999.99")
        except ValueError:
            yield None
            continue
        numbers = [None if value is None else int(value) for value in whole]
        valid = (
            fits(source, 50)
            and fits(product, 200)
            and all(fits(x, 100) for x in [*ids, aisle])
        )
        yield (
            Line(*ids, *numbers, product, aisle, None, amount, source)
            if valid
            else None
        )


@cache
def close_names(name, candidates: frozenset, cutoff=0.6):
    """All candidates from the cutoff on, as (score, candidate), best first."""
    matcher = difflib.SequenceMatcher(None, "", name, autojunk=False)
    scored = []
    for candidate in candidates:
        matcher.set_seq1(candidate)
        if matcher.real_quick_ratio() >= cutoff and matcher.quick_ratio() >= cutoff:
            scored.append((matcher.ratio(), candidate))
    return sorted((pair for pair in scored if pair[0] >= cutoff), reverse=True)


class Catalog:
    def __init__(self, products):
        self.names = frozenset(name for name, _, _ in products if name is not None)
        matchable = [product for product in products if None not in product[:2]]
        self.entries = group_by(
            matchable, lambda product: (upper(product[0]), upper(product[1]))
        )

    def matches(self, product, aisle):
        return self.entries.get((upper(product), upper(aisle)), [])

    def best_name(self, product):
        if product is None or product in self.names:
            return product
        close = close_names(product, self.names)
        return close[0][1] if close else None

    def resolve(self, line):
        """The outcome for a valid line, and the staged lines that it becomes."""
        if exact := self.matches(line.product, line.aisle):
            return "exact", [
                line._replace(aisle=row[1], department=row[2]) for row in exact
            ]
        name = self.best_name(line.product)
        if name is None:
            return "unknown", [line]
        line = line._replace(product=name)
        if repaired := self.matches(name, line.aisle):
            return "repaired", [line._replace(department=row[2]) for row in repaired]
        return "wrong_aisle", [line]


def build_staged_lines(orders, products):
    catalog = Catalog(products)
    valid = (line for order in orders for line in unpack_order(order) if line)
    return [staged for line in valid for staged in catalog.resolve(line)[1]]


# Label, share threshold and departments of each category, in the order in which they are tested.
CATEGORIES = [
    ("Mom", "0.5", {"dairy eggs", "bakery", "household", "babies"}),
    (
        "Single",
        "0.6",
        {"canned goods", "meat seafood", "alcohol", "snacks", "beverages"},
    ),
    ("Pet Friendly", "0.3", {"canned goods", "pets", "frozen"}),
]


def compute_bucket_totals(lines):
    """(user, mom, single, pet, total) for each user."""
    return [
        (
            user,
            *(
                total(
                    line.quantity
                    for line in own
                    if (line.department or "").lower() in members
                )
                for _, _, members in CATEGORIES
            ),
            total(line.quantity for line in own),
        )
        for user, own in group_by(lines, lambda line: line.user_id).items()
    ]


def categories(history):
    labels = {}
    for user, rows in group_by(history, lambda row: row[0]).items():
        *buckets, whole = (total(column) for column in list(zip(*rows))[1:])
        passed = (
            label
            for bucket, (label, threshold, _) in zip(buckets, CATEGORIES)
            if whole and Fraction(bucket or 0) / Fraction(whole) > Fraction(threshold)
        )
        labels[user] = next(passed, "A complete mystery")
    return labels


def quantile(values, p):
    values = sorted(map(Fraction, values))
    below, part = divmod((len(values) - 1) * Fraction(p), 1)
    return values[below] + (part and part * (values[below + 1] - values[below]))


def compute_segments(lines):
    """(user, label) for each user and slot."""
    published = []
    slots = group_by(lines, lambda line: (line.order_dow, line.days_since_prior_order))
    for (weekday, days), members in slots.items():
        if days in (None, 8, 9):
            continue
        if days <= 7:
            p, label = 0.75, "You've Got a Friend in Me"
        else:
            p, label = (
                (0.5, "Baby come Back") if days < 20 else (0.25, "Special Offers")
            )
        orders = group_by(members, lambda line: line.order_id).values()
        sizes = [total(line.quantity for line in order) for order in orders]
        sizes = [size for size in sizes if size is not None]
        bar = quantile(sizes, p) if sizes and weekday is not None else None
        for user, own in group_by(members, lambda line: line.user_id).items():
            bought = total(line.quantity for line in own)
            above = bar is not None and bought is not None and Fraction(bought) > bar
            published.append((user, label if above else ""))
    return published


def to_lines(rows):
    columns = [
        *HEADER_COLUMNS,
        "product",
        "aisle",
        "department",
        "add_to_cart_order",
        "source",
    ]
    return [Line(*(row.get(name) for name in columns)) for row in rows]


def to_history_rows(rows):
    columns = [
        "user_id",
        "buy_mom_qty",
        "buy_single_qty",
        "buy_pet_friendly_qty",
        "buy_total",
    ]
    return [tuple(row[name] for name in columns) for row in rows]


def upsert_labels(stored, labels):
    """(user, label, action) for each row of the table after the upsert."""
    known = {user for user, _ in stored if user is not None}
    rows = [
        (
            (user, labels[user], "updated")
            if user in known & labels.keys()
            else (user, old, "kept")
        )
        for user, old in stored
    ]
    return rows + [
        (user, label, "inserted") for user, label in labels.items() if user not in known
    ]


def load(tables, responses, files, database_rows):
    """The seven tables, without keys, after one load on top of ``tables``."""
    kept = kept_items(responses)
    listed = set(kept)
    products = [
        row for row in tables.get("product_details", []) if row not in listed
    ] + kept
    staged = build_staged_lines(
        file_orders(files) + database_orders(database_rows), products
    )
    history = tables.get("staging_user_category", []) + compute_bucket_totals(staged)
    labels = upsert_labels(tables.get("user_category", []), categories(history))
    facts = tables.get("order_details", []) + staged
    return {
        "product_details": products,
        "staging_product_details": kept,
        "order_details": facts,
        "staging_order_details": staged,
        "staging_user_category": history,
        "user_category": [row[:2] for row in labels],
        "user_segmentation": compute_segments(facts),
    }


def compute_control_totals(tables):
    """Rows and summed quantity by table name."""
    quantities = {
        "order_details": total(line.quantity for line in tables["order_details"]),
        "staging_order_details": total(
            line.quantity for line in tables["staging_order_details"]
        ),
        "staging_user_category": total(
            row[-1] for row in tables["staging_user_category"]
        ),
    }
    return {name: (len(rows), quantities.get(name)) for name, rows in tables.items()}
