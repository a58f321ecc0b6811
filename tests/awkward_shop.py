"""A small synthetic retail dataset with a high rate of edge cases.

Values are drawn from short lists and timestamps from a coarse grid, so nulls, ties, duplicates, empty strings, negative
amounts and boundary timestamps all occur frequently. Keys are skewed: one user, session and product each account for
about a third of the rows. The malformed JSON and CSV lines are intentional.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, timedelta, timezone

from tests.support import at
from tillwise.schemas import EVENT_TYPES, PRODUCTS, WIRE_EVENT

# The last two values sort differently in code point order and UTF-16 order.
_PRODUCT_ID_VALUES = [
    *(f"SKU-{i:02d}" for i in range(22)),
    "sku-01",
    "SKU-01 ",
    "",
    "～",
    "\U0001f600",
]
_CATEGORIES = ["Toys", "toys", " Toys", "Cables, Docks & Hubs", "", "whole shop", None]
_NAMES = [
    "Lamp",
    'Screen 27"',
    "a,b",
    "in\\out",
    "two\nlines",
    " padded ",
    "Größe M",
    "",
    None,
]
_SOURCES = ["email", "Email", "social", "direct", "", "友達", None]
_EVENT_TYPE_VALUES = [
    *EVENT_TYPES,
    *["product_view", "add_to_cart", "purchase"] * 3,
    "Purchase",
    "purchase ",
    "wishlist_add",
]
_PRICES = [0.0, 0.1, 0.2, 0.3, 9.99, 10.0, 19.99, 250.5, -5.0, None]
_QUANTITIES = [1, 1, 1, 2, 3, 0, -1, 12, None]
_EVENT_GAPS = [timedelta(minutes=minutes) for minutes in (0, 0, 15, 30, 60, 90)] + [
    timedelta(hours=1, microseconds=1)
]
_ARRIVAL_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0, 0.5, 1, 1.5, 24, 25, 120, -48)
]
_MALFORMED_JSON = [
    "",
    "[1, 2]",
    '{"event_id": "evt-x", "event_ty',
    "gateway timeout",
    "null",
    '"text"',
    "{} {}",
]
_INVALID_FIELD_OVERRIDES = [
    {"quantity": "two"},
    {"quantity": 1.5},
    {"user_id": 7},
    {"on_sale": "true"},
    {"event_id": None},
    {"event_timestamp": "2025-02-30T10:00:00Z"},
    {"event_timestamp": "2025-06-01T10:00:00"},
]
_MALFORMED_CSV = [
    "",
    "SKU-01,Lamp",
    ",Lamp,Toys,1.0,4.0,3,True",
    "SKU-01,Lamp,Toys,1e3,4.0,3,True",
    "SKU-01,a,b,1,4,3,yes",
]


def _choose_skewed_key(rng: random.Random, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _generate_events(rng: random.Random, sessions: int) -> list[dict]:
    events = []
    for session_index in range(sessions):
        day = at("2025-06-18") + timedelta(
            days=_choose_skewed_key(rng, 0, [*range(-60, 10), -14, -7, -3, -1, 1, 7])
        )
        session_start = day + timedelta(hours=rng.choice([0, 17, 18, 19, 23]))
        user_id = _choose_skewed_key(
            rng, "user-0", [*(f"user-{i}" for i in range(12)), "", None]
        )
        session_id = _choose_skewed_key(
            rng, "session-0", [f"session-{session_index}"] * 15 + ["", None]
        )
        product_ids = [
            _choose_skewed_key(rng, "SKU-00", [*_PRODUCT_ID_VALUES, None])
            for _ in range(3)
        ]
        for _ in range(rng.randint(1, 12)):
            event_time = session_start + rng.choice(_EVENT_GAPS)
            row = {
                "event_id": f"evt-{rng.getrandbits(48):012x}",
                "event_timestamp": event_time,
                "event_type": rng.choice(_EVENT_TYPE_VALUES),
                "user_id": rng.choice([user_id] * 8 + ["user-1", None]),
                "session_id": session_id,
                "product_id": rng.choice(product_ids),
                "on_sale": rng.choice([True, False, False, None]),
                "sale_price": rng.choice(
                    [*_PRICES, *(rng.randint(1, 9999) / 100 for _ in range(20))]
                ),
                "quantity": rng.choice(_QUANTITIES),
                "rating": rng.choice([0, 1, 2, 3, 5, 6, None]),
                "source": rng.choice(_SOURCES),
                "received_at": event_time + rng.choice(_ARRIVAL_DELAYS),
            }
            events += [row] * rng.choice([1] * 8 + [2, 5])
    rng.shuffle(events)
    return events


def _generate_products(rng: random.Random, count: int) -> list[dict]:
    products = [
        {
            "product_id": rng.choice(_PRODUCT_ID_VALUES),
            "product_name": rng.choice(_NAMES),
            "category": rng.choice(_CATEGORIES),
            "regular_price": rng.choice([*_PRICES, 12345678.9]),
            "avg_rating": rng.choice([2.5, 3.0, 3.5, 3.6, 4.3, 4.6, 4.9, 5.0, None]),
            "review_count": rng.choice([0, 50, 800, 1000, 4000, 7500, 7501, None]),
            "in_stock": rng.choice([True, False, None]),
        }
        for _ in range(count)
    ]
    return [
        *products,
        products[0],
        products[1] | {"product_id": "SKU-00"},
        products[2] | {"product_id": "SKU-IDLE"},
    ]


def _generate_list_price(rng: random.Random, price_id: int) -> dict:
    start, end = (
        date(2025, 6, 18) + timedelta(days=rng.choice([-90, -14, -1, 0, 0, 1, 30]))
        for _ in range(2)
    )
    return {
        "price_id": price_id,
        "product_id": _choose_skewed_key(rng, "SKU-00", _PRODUCT_ID_VALUES),
        "valid_from": start,
        "valid_to": rng.choice([end, end, None]),
        "list_price": rng.choice([*_PRICES, 50.0, 99.9, 100.0]),
    }


def _to_json_line(rng: random.Random, event: dict) -> str:
    if rng.random() < 0.05:
        return rng.choice(_MALFORMED_JSON)
    payload = {
        name: event[name]
        for name in WIRE_EVENT.names
        if event[name] is not None or rng.random() < 0.3
    }
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -420])))
    payload["event_timestamp"] = event["event_timestamp"].astimezone(tz).isoformat()
    payload |= rng.choice(
        [{}] * 40
        + _INVALID_FIELD_OVERRIDES
        + [{"client": {"quantity": "n/a"}}, {"sale_price": 7}] * 3
    )
    return json.dumps(
        dict(rng.sample(list(payload.items()), len(payload))),
        ensure_ascii=rng.random() < 0.5,
    )


def _to_csv_line(product: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(product.values())
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng, sessions=220)
    backfill_events = [*_generate_events(rng, sessions=30), *events[:20]]
    messages = [
        {
            "message_id": i,
            "publish_time": event["received_at"],
            "payload": _to_json_line(rng, event),
        }
        for i, event in enumerate(_generate_events(rng, sessions=30))
    ]
    catalog_lines = [
        ",".join(PRODUCTS.names),
        *map(_to_csv_line, _generate_products(rng, 30)),
        *_MALFORMED_CSV,
    ]
    periods = [
        (None, date(2025, 6, 18), date(2025, 6, 18)),
        ("Toys", date(2025, 4, 28), date(2025, 6, 2)),
        ("", date(2025, 6, 1), date(2025, 6, 30)),
        ("toys", date(2025, 6, 20), date(2025, 6, 15)),
        ("Fax Machines", date(2025, 5, 1), date(2025, 5, 31)),
        (None, date(2025, 5, 31), date(2099, 12, 31)),
    ]
    return {
        "live_events": events,
        "products": _generate_products(rng, 36),
        "event_messages": [*messages, *messages[:15]],
        "backfill_lines": [
            {
                "line_id": i,
                "file_name": f"week-{i // 100}.ndjson",
                "line": _to_json_line(rng, event),
            }
            for i, event in enumerate(backfill_events)
        ],
        "catalog_lines": [
            {
                "line_id": i,
                "file_name": "products.csv",
                "exported_on": date(2025, 7, rng.randint(1, 3)),
                "line": line,
            }
            for i, line in enumerate(catalog_lines)
        ],
        "discount_periods": [
            {
                "period_id": i,
                "period_name": "Sale",
                "category": category,
                "start_date": start,
                "end_date": end,
            }
            for i, (category, start, end) in enumerate(periods)
        ],
        "list_prices": [_generate_list_price(rng, price_id) for price_id in range(120)],
    }
