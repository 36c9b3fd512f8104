"""Test dataset for a small shop, with edge cases in every table. All names and records are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from starloom.sources.product_feed import HEADER_LINE

EDGE_CASE_TEXTS = (
    None,
    "",
    "   ",
    "\t Padded\u00a0\u3000",
    "\x1cFiled\x1f",
    'Tent 12", "Duo"',
    '""',
    "back\\slash\\",
    "two\r\nlines\nand\rmore",
    "#1 Légère 🏕",
    "An overlong name that fits none of the declared text columns",
)
CITIES = (
    None,
    *"| |Elm|elm|Elm  | ELM|Elm\t|Zoë|Zoe\u0308|Ash|\uff21sh|🏕ville".split("|"),
    "L" * 31,
)
CARD_TYPES = (
    "Corvane",
    " Corvane",
    "corvane",
    "Quill\u00a0",
    "None",
    "",
    None,
    "A purchasing card with a long name",
)

BEST_SELLER_ID = 1
GUEST_CUSTOMER_ID = 1
LARGEST_ORDER_ID = 100
SNAPSHOT_DAY = datetime(2025, 1, 1)

# Falls in a daylight saving gap, so this local time doesn't exist in the tests' session time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


def make_edge_case_shop() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "lookup_member": make_lookup_members(),
        **_make_product_tables(rng),
        **_make_customer_tables(rng),
        **_make_order_tables(rng),
        "order_changes": _make_change_events(rng),
        "product_csv": _make_product_csv_lines(rng),
    }


def make_member(
    member_id, list_name, name, parent=None, country=None, code=None
) -> dict:
    return {
        "member_id": member_id,
        "list_name": list_name,
        "member_code": code or str(member_id),
        "member_name": name,
        "parent_id": parent,
        "country_region_code": country,
    }


def make_lookup_members() -> list[dict]:
    return [
        make_member(1, "product_category", " Shelter "),
        make_member(2, "product_category", None),
        make_member(11, "product_subcategory", "Tents ", parent=1),
        make_member(12, "product_subcategory", None, parent=2),
        make_member(13, "product_subcategory", "Orphans", parent=21),
        make_member(21, "ship_method", " Barge\u00a0"),
        make_member(22, "ship_method", None),
        make_member(40_000, "ship_method", "Beyond a short key"),
        make_member(31, "sales_territory", " Coast ", country="XB"),
        make_member(32, "sales_territory", None, country="XC"),
        make_member(33, "sales_territory", "Nowhere", country="xb"),
        make_member(41, "country_region", " Ardenholm", code="XA"),
        make_member(42, "country_region", "Vesk, Republic of", code="XB"),
        make_member(43, "country_region", None, code="XC"),
        make_member(51, "state_province", "North", parent=31, country="XB"),
        make_member(52, "state_province", "South", parent=39, country="XB"),
        make_member(53, "state_province", "Isle", country="XA"),
        make_member(54, "state_province", "Lost", parent=31, country="ZZ"),
    ]


def order(order_id: int, **overrides) -> dict:
    order_date = overrides.get("order_date", datetime(2024, 5, 15))
    defaults = {
        "sales_order_number": f"SO{order_id}",
        "online_order_flag": True,
        "order_date": order_date,
    }
    return {
        "sales_order_id": order_id,
        **defaults,
        "modified_date": order_date,
        **overrides,
    }


def make_order_line(line_id: int, order_id: int, **overrides) -> dict:
    defaults = {
        "product_id": BEST_SELLER_ID,
        "order_qty": 1,
        "modified_date": datetime(2024, 5, 15),
    }
    return {
        "sales_order_detail_id": line_id,
        "sales_order_id": order_id,
        **defaults,
        **overrides,
    }


def make_change_event(
    change_id: int, table: str, change_type: str, payload: dict, hours: float = 0
) -> dict:
    changed_at = SNAPSHOT_DAY + timedelta(hours=hours)
    metadata = {
        "change_id": change_id,
        "source_table": table,
        "change_type": change_type,
    }
    return {**payload, **metadata, "changed_at": changed_at, "landed_at": changed_at}


def make_csv_lines(*lines: str | None, first_id: int = 1) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "file_name": "products.csv",
            "received_at": SNAPSHOT_DAY,
            "csv_line": line,
        }
        for line_id, line in enumerate(lines, start=first_id)
    ]


def _random_day(rng: random.Random) -> datetime:
    """Pick from a small set of dates, so that orders often fall exactly on cost period boundaries."""
    return datetime(2022, 11, 1) + timedelta(
        days=13 * rng.randrange(60), hours=rng.choice((0, 0, 9))
    )


def _random_amount(rng: random.Random) -> Decimal | None:
    text = rng.choice(
        (
            None,
            "0",
            "2.675",
            "2.665",
            "0.125",
            "1.005",
            "19.99",
            "45.5",
            "310.4550",
            "100000.5",
        )
    )
    return text and Decimal(text)


def _make_product_tables(rng: random.Random) -> dict[str, list[dict]]:
    products = [
        {
            "product_id": product_id,
            "product_number": rng.choice(
                (f"P-{product_id}", " P-1 ", rng.choice(EDGE_CASE_TEXTS))
            ),
            "product_name": EDGE_CASE_TEXTS[product_id % len(EDGE_CASE_TEXTS)],
            "product_subcategory_id": rng.choice((11, 11, 12, 13, 1, None)),
            "standard_cost": _random_amount(rng),
            "list_price": _random_amount(rng),
            "modified_date": _random_day(rng),
        }
        for product_id in (*range(1, 23), -5, 2**40)
    ]
    history = []
    for product_id in [BEST_SELLER_ID] * 25 + rng.choices((*range(2, 12), 99), k=40):
        start = _random_day(rng)
        duration = timedelta(
            days=rng.choice((-13, 0, 12, 13, 130)), microseconds=rng.choice((0, -1))
        )
        version = {
            "product_id": product_id,
            "start_date": start,
            "standard_cost": _random_amount(rng),
        }
        history += [
            version | {"end_date": rng.choice((None, *[start + duration] * 4))}
        ] * rng.choice((1, 1, 2))
    return {"product": products, "product_cost_history": history}


def _make_customer_tables(rng: random.Random) -> dict[str, list[dict]]:
    address_links = [
        {
            "business_entity_id": rng.randrange(45),
            "address_id": rng.randrange(70),
            "address_type_id": rng.randrange(3),
        }
        for _ in range(55)
    ]
    return {
        "sales_customer": [
            {
                "customer_id": customer_id,
                "person_id": rng.choice((None, *[rng.randrange(45)] * 4)),
            }
            for customer_id in (*range(1, 40), 2**62)
        ],
        "person": [
            {
                "business_entity_id": person_id,
                "first_name": rng.choice(EDGE_CASE_TEXTS),
                "last_name": rng.choice(EDGE_CASE_TEXTS),
            }
            for person_id in range(38)
        ],
        "business_entity_address": address_links + address_links[:5],
        "postal_address": [
            {
                "address_id": address_id,
                "address_line": rng.choice(EDGE_CASE_TEXTS),
                "city": rng.choice(CITIES),
                "state_province_id": rng.choice((51, 51, 52, 52, 53, 54, 31, None)),
                "modified_date": _random_day(rng),
            }
            for address_id in range(60)
        ],
        "credit_card": [
            {"credit_card_id": card_id, "card_type": CARD_TYPES[card_id % 8]}
            for card_id in range(1, 36)
        ],
    }


def _make_order_header(rng: random.Random, order_id: int) -> dict:
    order_date = _random_day(rng)
    customer_id = rng.choice(
        (GUEST_CUSTOMER_ID, None, 777, *[rng.randrange(1, 40)] * 4)
    )
    return order(
        order_id,
        customer_id=customer_id,
        online_order_flag=rng.random() < 0.85,
        territory_id=rng.choice((31, 31, 32, 33, None)),
        ship_method_id=rng.choice((21, 21, 22, 22, 40_000, 29, None)),
        credit_card_id=rng.choice((None, 99, *[customer_id] * 20, 2)),
        order_date=order_date,
        ship_date=rng.choice(
            (None, *[order_date + timedelta(days=rng.randrange(-2, 40))] * 4)
        ),
        sub_total=_random_amount(rng),
        freight=_random_amount(rng),
        order_note=rng.choice(EDGE_CASE_TEXTS),
    )


def _make_order_detail(rng: random.Random, line_id: int, order_id: int) -> dict:
    return make_order_line(
        line_id,
        order_id,
        product_id=rng.choice(
            (
                BEST_SELLER_ID,
                BEST_SELLER_ID,
                2,
                3,
                rng.randrange(1, 23),
                rng.choice((4, 98, 99, 2**40)),
            )
        ),
        order_qty=rng.choice((1, 1, 1, 2, 3, 0, -1)),
        unit_price=_random_amount(rng),
        unit_price_discount=rng.choice(
            (None, "0", "0", "0.1", "0.125", "0.135", "0.145")
        ),
        line_total=rng.choice(
            (_random_amount(rng), _random_amount(rng), _random_amount(rng), "-7.25")
        ),
        modified_date=_random_day(rng),
    )


def _make_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    headers = [_make_order_header(rng, order_id) for order_id in range(101, 220)]
    headers.append(
        order(
            LARGEST_ORDER_ID,
            customer_id=GUEST_CUSTOMER_ID,
            order_date=DST_GAP_TIMESTAMP,
            freight="500",
        )
    )
    headers.append(order(2**45, freight="10", customer_id=2**62))
    line_order_ids = (
        [LARGEST_ORDER_ID] * 150 + rng.choices(range(105, 224), k=520) + [2**45]
    )
    rng.shuffle(line_order_ids)
    details = [
        _make_order_detail(rng, line_id, order_id)
        for line_id, order_id in enumerate(line_order_ids)
    ]
    return {"sales_order_header": headers, "sales_order_detail": details}


def _make_change_events(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in range(1, 260):
        order_id = rng.choice((LARGEST_ORDER_ID, *[rng.randrange(205, 235)] * 5))
        table = rng.choice(("header", "detail") * 12 + ("Header",))
        change_type = rng.choice(
            ("insert", "insert", "update", "delete") * 6 + ("UPDATE",)
        )
        payload = (
            _make_order_detail(rng, rng.randrange(640, 700), order_id)
            if table == "detail"
            else _make_order_header(rng, order_id)
        )
        if rng.random() < 0.6:
            payload["ship_date"] = None
        if rng.random() < 0.15:
            payload[
                rng.choice(
                    (
                        "sales_order_detail_id",
                        "product_id",
                        "order_date",
                        "online_order_flag",
                    )
                )
            ] = None
        if change_type == "delete":
            payload = {
                name: payload.get(name)
                for name in ("sales_order_id", "sales_order_detail_id")
            }
        event = make_change_event(
            change_id,
            table,
            change_type,
            payload,
            hours=rng.choice((0, 24, 168, 192, 300)) + rng.randrange(5) / 2,
        )
        event["landed_at"] += timedelta(
            seconds=rng.choice((0.25, 300, 300.000001, 400_000))
        )
        changes += [event] * rng.choice((1, 1, 1, 2))
    rng.shuffle(changes)
    return changes


def _make_product_csv_lines(rng: random.Random) -> list[dict]:
    names = ("Tarp", '" Tarp\t"', '"Pan, 12"""', '""', "", "C:\\")
    updates = [
        f"{rng.choice((1, rng.randrange(1, 30)))},P,{rng.choice(names)},{rng.choice((11, 11, 77, ''))},1.5,{_random_day(rng)}"
        for _ in range(90)
    ]
    # Deliberately corrupted lines.
    corrupted = [
        "1,P",
        '1,P,"Tarp,11,1,2025-01-01 00:00:00',
        ",P,Tarp,11,1,2025-01-01 00:00:00",
        "1,P,Tarp,11,1,soon",
    ]
    return make_csv_lines(HEADER_LINE, None, "", *updates, *corrupted, *updates[:10])
