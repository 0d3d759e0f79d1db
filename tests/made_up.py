"""Small shop datasets with edge cases. All names, addresses and malformed text are synthetic."""

from __future__ import annotations

import io
import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from urllib.parse import parse_qsl, urlsplit

from tests.support import export_lines

EDGE_CASE_NAMES = [
    "Alex",
    "Alex",
    "",
    "  padded ",
    "NULL",
    'Jo "J", Jr.',
    "Noé",
    "李雷",
    "🙂",
]

VALID_EXPORT = {
    "countries": "population,code,name,region\n4294967295,QM,Quorm,North\n0,qé,Quelle,South",
    "categories": '"id","slug","name"\n1,tools,Tools\n\n2,garden,"Garden, ""outdoor"""',
    "users": (
        "id,name,email,remark,country_code,created_at\n"
        "1,Noé,noe@example.com,ignored,QM,2024-02-29\n"
        "+2,,sam@example.com,,ZZ,0001-01-01,surplus"
    ),
    "products": (
        "id,name,price,category_id\n"
        "1,Saw,10,1\n2,NULL,19.995,2\n003,Hose, 2.5 ,2\n4,Stray,1.00,9\n5,Unsold,1.00,1"
    ),
    "orders": "id,user_id,order_date,total_amount\n1,1,2024-01-01,40\n2,77,2024-12-31,-0.005",
    "order_items": (
        "id,order_id,product_id,quantity,unit_price\n"
        "1,1,1,2,10\n2,1,2,1,20\n3,9,2,-1,20\n4,2,3,0,2.50\n5,2,4,7,1"
    ),
    "shipping_regions": "country_code,region,shipping_zone,estimated_days",
}

INVALID_FILES = [
    ("countries", "code,name,region,population\nQE,Twin,South,1\nABC,Long,North,-1"),
    (
        "categories",
        "id,slug,name\n3,TÖOLS,Twin\n1,fresh,Same id\n4,Fresh,Kept\nid,slug,name",
    ),
    (
        "users",
        "id,name,email,country_code,created_at\n"
        "3,Twin,NOÉ@example.com,QM,2024-01-01\n"
        "4,Spaced,noe@example.com ,QM,2024-01-01\n"
        "5,Undated,kim@example.com,QM,2024-02-30\n"
        '6,Half"quoted,half@example.com,QM,2024-01-01\n'
        "7,Short",
    ),
    (
        "products",
        "price,id,name,category_id,price\nx,001,Saw II,1,11\n1,6,Dear,1,99999999.995",
    ),
    ("orders", "id,user_id,order_date,Total\n3,1,2024-01-01,1"),
    (
        "orders",
        'id,user_id,order_date,total_amount\n4,,2024,"12,50"\n5,1.0,2024-01-01,NaN',
    ),
    ("order_items", "\n6,1,1,1,1"),
    ("order_items", "\ufeffid,order_id,product_id,quantity,unit_price\n7,1,1,1,1"),
    ("order_items", "id,order_id,product_id,quantity,unit_price\n8,1,1,1,1\r"),
    ("gift_cards", "id,balance\n1,5"),
]


def build_sample_exports() -> list[tuple]:
    """Build four exports: valid, invalid, missing a table, and valid with updated rows."""
    valid_files = list(VALID_EXPORT.items())
    updated_export = VALID_EXPORT | {
        "products": VALID_EXPORT["products"].replace("Saw,10,1", "saw,10.00,2"),
        "orders": "total_amount,order_date,user_id,id\n40.00,2024-01-01,1,1\n5,2025-01-01,2,8",
    }
    return export_lines(
        {
            1: valid_files,
            2: valid_files + INVALID_FILES,
            4: valid_files[1:],
            7: list(updated_export.items()),
        }
    )


def build_feed_page(total: object, *records: object) -> str:
    return json.dumps({"products": list(records), "total": total})


def make_fake_urlopen() -> Callable:
    """Return a fake ``urlopen`` that serves ``/<behaviour>/<total>`` without network access."""
    requested_urls = set()

    def fake_urlopen(request, timeout):
        url = urlsplit(request.full_url)
        query = dict(parse_qsl(url.query))
        assert (timeout, query["limit"], query["select"]) == (
            30,
            "30",
            "id,stock,rating,weight",
        )
        _, behaviour, size = url.path.split("/")
        skip = int(query["skip"])
        is_first_attempt = request.full_url not in requested_urls
        requested_urls.add(request.full_url)
        if {"down": True, "flaky": is_first_attempt and skip, "gap": skip == 30}.get(
            behaviour
        ):
            raise TimeoutError("timed out")
        if behaviour == "flaky" and is_first_attempt:
            return io.BytesIO(b'{"products": [{"id"')
        total = int(size) * (2 if behaviour == "grows" and skip else 1)
        total = 1_000_000 if behaviour == "shrinks" and not skip else total
        product_ids = range(skip + 1, min(skip + 30, total) + 1)
        products = [
            {"id": product_id, "stock": product_id, "rating": 4.495}
            for product_id in product_ids
        ]
        return io.BytesIO(json.dumps({"products": products, "total": total}).encode())

    return fake_urlopen


def generate_edge_case_shop(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all twelve tables with orphaned rows, ties, extreme values and skewed keys.

    In a skewed column, one hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    orders, order_items = _generate_orders_and_lines(rng)
    country_codes = ["QM", "qm", "QE", "qé", "XA", "ZZ", "", "Q "]
    return {
        "countries": [
            ("QM", "Quorm", "North", 4_294_967_295),
            ("QÉ", "Quelle", "north", 0),
            ("XA", "Xantha", "North", 7),
            ("XB", "Nobody orders here", "ALL", 1000),
        ],
        "shipping_regions": [
            ("qm", "N", "NEAR", 2),
            ("QE", "N", "near", 0),
            ("ZZ", "", "FAR", -1),
        ],
        "categories": [
            (1, "tools", "Tools"),
            (2, "more", "Tools"),
            (3, "toys", ""),
            (4, "", "-"),
        ],
        "users": [
            (
                user_id,
                rng.choice(EDGE_CASE_NAMES),
                f"usér{user_id}@example.com",
                rng.choice(country_codes),
                _random_date(rng),
            )
            for user_id in range(-1, 40)
        ],
        "products": [
            (
                product_id,
                rng.choice(EDGE_CASE_NAMES),
                _random_price(rng),
                rng.choice([1, 1, 1, 2, 3, 9]),
            )
            for product_id in range(-1, 44)
        ],
        "product_details": [
            (
                product_id,
                _random_stock(rng),
                _random_rating(rng),
                rng.choice(["0", "1.25", "999999.99"]),
            )
            for product_id in range(2, 47)
        ],
        "orders": orders,
        "order_items": order_items,
        "export_lines": build_sample_exports(),
        "feed_pages": _generate_feed_pages(rng),
        "incoming_orders": _simulate_redeliveries(
            rng, [_generate_order_message(rng) for _ in range(90)]
        ),
        "incoming_users": _simulate_redeliveries(
            rng, [_generate_user_message(rng) for _ in range(90)]
        ),
    }


def generate_repeat_buyer_shop(seed: int = 12) -> dict[str, list[tuple]]:
    """Generate buyers, each with their own purchase rate, lifetime and preferred category.

    The data also includes returns and orphaned rows.
    """
    rng = random.Random(seed)
    nouns = [
        "Saw",
        "Hose",
        "Kite",
        "Mug",
        "Lamp",
        "Sock",
        "Tent",
        "Drum",
        "Comb",
        "Pen",
    ]
    products = [
        (
            product_id,
            f"{rng.choice(EDGE_CASE_NAMES)} {nouns[product_id % 10]}",
            _random_price(rng),
            product_id % 10,
        )
        for product_id in range(290)
    ]
    orders, order_items = [], []
    for user_id in range(310):
        day = rng.uniform(0, 600)
        mean_interval_days = rng.choice([15, 40, 200])
        last_day = min(day + rng.uniform(0, 900), 800)
        while day <= last_day:
            total = rng.choice([-5, 0, *range(20, 90)])
            orders.append(
                (len(orders), user_id, date(2023, 1, 1) + timedelta(int(day)), total)
            )
            for _ in range(rng.randrange(4)):
                category_id = user_id % 10 if rng.random() < 0.7 else rng.randrange(10)
                product_id = 10 * int(30 * rng.random() ** 2) + category_id
                quantity = rng.choice([-1, 0, 1, 1, 1, 1, 2, 2])
                order_items.append(
                    (len(order_items), len(orders) - 1, product_id, quantity, 5)
                )
            day += rng.expovariate(1 / mean_interval_days)
    return {
        "categories": [
            (category_id, f"slug-{category_id}", "") for category_id in range(9)
        ],
        "users": [
            (user_id, "", f"u{user_id}@example.com", "QM", "2023-01-01")
            for user_id in range(300)
        ],
        "products": products,
        "product_details": [
            (product_id, _random_stock(rng), 4, 1) for product_id in range(0, 300, 2)
        ],
        "orders": orders[5:],
        "order_items": order_items,
    }


def _random_date(rng: random.Random) -> date:
    return date(2023, 1, 1) + timedelta(rng.randrange(800))


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 7, 1) + timedelta(days=10 * rng.randrange(8))


def _random_price(rng: random.Random) -> Decimal:
    return Decimal(rng.choice(["0", "2.50", "5", "7.50", "10", "19.99", "99999999.99"]))


def _random_stock(rng: random.Random) -> int:
    return rng.choice([-3, 0, 9, 10, 29, 30, 30, 2**31 - 1])


def _random_rating(rng: random.Random) -> float:
    return rng.choice([0, 2.99, 3, 3.99, 4, 4, 4.49, 4.5, 9.99])


def _skewed_key(rng: random.Random, hot_key: int, n_keys: int) -> int:
    return hot_key if rng.random() < 1 / 3 else rng.randrange(n_keys)


def _inject_nulls(rng: random.Random, *values: object) -> tuple:
    return tuple(None if rng.random() < 0.05 else value for value in values)


def _generate_orders_and_lines(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    baskets = []
    for _ in range(130):
        pair_start_id = rng.randrange(48)
        product_ids = [_skewed_key(rng, 3, 50) for _ in range(rng.randrange(4))]
        product_ids += rng.choice(
            [[], [pair_start_id, pair_start_id + 1], [2, 9, 10, 11, 30]]
        )
        lines = [
            (product_id, rng.choice([-2, 0, 1, 1, 2, 3]), _random_price(rng))
            for product_id in product_ids
        ]
        total = sum(quantity * price for _, quantity, price in lines)
        header = (
            _skewed_key(rng, 5, 45),
            _random_date(rng),
            total + rng.choice([0, 0, 0, Decimal("0.01"), -7]),
        )
        baskets.append((header, lines))
    baskets += [(header, lines[::-1]) for header, lines in baskets[:8] + baskets[:3]]
    baskets += [(header, lines + lines[:1]) for header, lines in baskets[8:12]]
    baskets.append(((5, date(2024, 6, 1), 1), [(4, 2**31 - 1, Decimal("99999999.99"))]))
    baskets.append(((6, date(2024, 6, 2), 10_000), [(3, 1_000_000, Decimal("0.01"))]))
    orders = [
        (order_id, *header)
        for order_id, (header, _) in enumerate(baskets)
        if order_id % 40 != 39
    ]
    lines = [
        (order_id, *line)
        for order_id, (_, order_lines) in enumerate(baskets)
        for line in order_lines
    ]
    return orders, [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_feed_record(rng: random.Random) -> object:
    record = {
        "id": _skewed_key(rng, 2, 50),
        "stock": _random_stock(rng),
        "rating": _random_rating(rng),
        "weight": 1.005,
    }
    if rng.random() < 0.06:
        invalid_records = [record | {"stock": None}, record | {"rating": "4"}]
        return rng.choice([None, 7, {"stock": 1}, *invalid_records])
    return {
        key: value for key, value in record.items() if key == "id" or rng.random() < 0.9
    }


def _generate_feed_pages(rng: random.Random) -> list[tuple]:
    responses = []
    for fetch_no in range(16):
        total = rng.choice([0, 30, 31, 75])
        for skip in [0, 30, 60, 90, *rng.choices([-30, 0, 15, 30], k=2)]:
            records = [_generate_feed_record(rng) for _ in range(rng.randrange(6))]
            body = build_feed_page(rng.choice([total] * 9 + [40]), *records)
            if rng.random() < 0.15:
                body = rng.choice(
                    [None, "", body[:-9], "<html>busy</html>", build_feed_page("3")]
                )
            responses.append((fetch_no, skip, _random_timestamp(rng), body))
    low_stock_records = [
        {"id": product_id, "stock": 3 * product_id, "rating": 3.995}
        for product_id in range(1, 6)
    ]
    responses.append(
        (99, 0, datetime(2025, 12, 1), build_feed_page(5, *low_stock_records))
    )
    rng.shuffle(responses)
    return [(page_id, *response) for page_id, response in enumerate(responses)]


def _generate_order_message(rng: random.Random) -> tuple:
    order_date = date(2025, rng.choice([1, 7, 8]), rng.randrange(1, 4))
    return _inject_nulls(
        rng,
        _skewed_key(rng, 150, 200),
        rng.randrange(45),
        order_date,
        _random_price(rng) - 5,
    )


def _generate_user_message(rng: random.Random) -> tuple:
    user_id = rng.choice([0, None, rng.randrange(30, 90), rng.randrange(-5, 200)])
    email_template = rng.choice(
        ["usér{}@example.com", "USER{}@example.com", "user{}@example.com "]
    )
    email = rng.choice(
        [email_template.format(_skewed_key(rng, 99, 120))] * 12 + ["", "x" * 256]
    )
    name = rng.choice([*EDGE_CASE_NAMES, "🙂" * 150, "🙂" * 151])
    return user_id, *_inject_nulls(
        rng, name, email, rng.choice(["QM"] * 9 + ["", "QMX"]), _random_date(rng)
    )


def _simulate_redeliveries(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    messages = [
        (message_id, _random_timestamp(rng), *payload)
        for message_id, payload in enumerate(payloads)
    ]
    deliveries = messages + rng.choices(messages, k=15) + [messages[0]] * 40
    rng.shuffle(deliveries)
    return deliveries
