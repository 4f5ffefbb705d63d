"""Random test data drawn from low-cardinality domains to make ties, duplicates, nulls and collisions common.

All names and codes are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import timestamp_at

DATES = [
    None,
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
]
# Depot ZZ1 with product 0ZZ1 gives the same key as depot ZZ10 with product ZZ1.
DEPOTS = ["ZZ10", "ZZ20", "ZZ1", " ZZ10", ""]
PRODUCTS = ["0ZZ1", "ZZ1 ", "ZZ02", "zz02", "é😀->"]
SHADES = ["ZS01", "ZS02"]
PACKS = ["Z01", "Z02", ""]
GROUP_KEYS = ["ops", "OPS", "ops ", "o'_%\\", "é😀", "lab", "spare"]
USER_IDS = ["kim", "KIM", "kim ", "lee", "ray", "sam", "é😀", "\uffee"]
BLANKS = [None, "", " \t "]
EVENT_KINDS = ["failure"] * 9 + [
    "success",
    "success",
    "service_error",
    "blank",
    "view",
    "view",
    "logout",
    "VIEW",
    None,
]


def generate_prices(rng: Random, count: int = 60) -> list[tuple]:
    rows = []
    for _ in range(count):
        sku = rng.choice(PRODUCTS) + rng.choice(SHADES) + rng.choice(PACKS)
        rows.append(
            (
                rng.choice([*DEPOTS, None]),
                rng.choice([sku] * 8 + [None, sku[:2], f"{sku} (old)"]),
                rng.choice(DATES),
                rng.choice(
                    [None, Decimal("0.00"), Decimal("9.95"), Decimal("99999999.99")]
                ),
                rng.choice([None, -3, 7, 2**31 - 1]),
            )
        )
    return rows + rows[:5]


def rules(rng: Random, count: int = 40) -> list[tuple]:
    domains = [[*values, "ZNEW"] for values in (DEPOTS, PRODUCTS, SHADES, PACKS)]
    rows = []
    for _ in range(count):
        condition_indices = rng.sample(range(4), rng.randint(1, 4))
        conditions = [
            rng.choice(values) if i in condition_indices else None
            for i, values in enumerate(domains)
        ]
        targets = [
            rng.choice(values) if rng.random() < 0.4 else None for values in domains
        ]
        rows.append((*conditions, *targets, rng.choice(DATES)))
    conflicting_rules = [
        (*row[:4], *other[4:8], row[8]) for row, other in zip(rows[:8], reversed(rows))
    ]
    return rows + conflicting_rules + rows[:3]


def groups(first_id: int = 0) -> list[tuple]:
    return [
        (key, [None, "", "/home\nß"][n % 3], "in,out", first_id + n)
        for n, key in enumerate(GROUP_KEYS[:5])
    ]


def users(first_id: int = 0) -> list[tuple]:
    memberships = [
        ("kim", "ops"),
        ("KIM", None),
        ("kim ", "ops "),
        ("lee", "lab"),
        ("é😀", "é😀"),
        ("\uffee", "ops"),
    ]
    return [(user, group, first_id + n) for n, (user, group) in enumerate(memberships)]


def generate_edits(
    rng: Random, keys: list[str], *value_domains: list, first_id: int = 0
) -> list[tuple]:
    numeric_inputs = [
        f"{first_id}",
        f" {first_id + 1}\t",
        f"+{first_id + 2}.00",
        "7.5",
        "1e3",
        "٣",
        "9" * 19,
        *BLANKS,
    ]
    return [
        (
            first_id + n,
            rng.choice(numeric_inputs),
            rng.choice(keys[1:] + BLANKS),
            *map(rng.choice, value_domains),
        )
        for n in range(16)
    ]


def generate_change_requests(
    rng: Random, count: int = 150, first_id: int = 0
) -> list[dict]:
    actions = [
        "add_group",
        "update_group",
        "delete_groups",
        "add_user",
        "update_user",
        "delete_users",
    ] * 4
    rows = []
    for n in range(count):
        action = rng.choice([*actions, "ADD_USER", None])
        keys = (GROUP_KEYS if action == "delete_groups" else USER_IDS) + BLANKS
        rows.append(
            {
                "request_id": first_id + n,
                "ts": timestamp_at(5 * rng.randrange(40)),
                "principal": rng.choice(USER_IDS + BLANKS),
                "action": action,
                "group_key": rng.choice(GROUP_KEYS * 2 + BLANKS + ["g" * 129]),
                "home_dir": rng.choice([*BLANKS, " /a ", "😀" * 512, "😀" * 513]),
                "folder_names": rng.choice([*BLANKS, "in"]),
                "user_id": rng.choice(USER_IDS * 2 + BLANKS),
                "user_group": rng.choice(GROUP_KEYS * 2 + BLANKS),
                "delete_keys": rng.choice([None, [], *[rng.choices(keys, k=4)] * 5]),
            }
        )
    return rows


def generate_searches(rng: Random, count: int = 80, first_id: int = 0) -> list[tuple]:
    terms = [
        *BLANKS,
        "%",
        "_",
        "\\",
        "_%\\",
        "o%s",
        "O_S",
        "É_",
        "e_",
        ".*",
        "(",
        "$0",
        "\u3000kim",
        "e\n",
        "e%%_",
    ]
    numeric_inputs = [
        *BLANKS,
        "1",
        "1",
        " 2 ",
        "+5",
        "020",
        "50",
        "0",
        "-3",
        "2.0",
        "two",
        "9" * 15,
        "9" * 16,
    ]
    listings = ["users", "groups", "apps"] * 3 + ["Users", None]
    return [
        (
            first_id + n,
            timestamp_at(n),
            None,
            *map(rng.choice, (listings, terms, numeric_inputs, numeric_inputs)),
        )
        for n in range(count)
    ]


def login_events(rng: Random, count: int = 400, first_id: int = 0) -> list[tuple]:
    """Generate login events on a five-minute grid, with one-microsecond jitter to cover boundary conditions."""
    rows = []
    for n in range(count):
        ts = timestamp_at(5 * rng.randrange(count // 4), rng.choice([0, 0, 0, 1, -1]))
        delay = timedelta(
            minutes=rng.choice([0, 0, 0, 20, 60, 60]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        principal = rng.choice(
            ["kim"] * 6 + ["kim ", "KIM", "lee", "lee", "lee", *BLANKS]
        )
        rows.append(
            (
                first_id + n,
                ts,
                principal,
                rng.choice(EVENT_KINDS),
                rng.choice([-1, -1, -2, None]),
                ts + delay,
            )
        )
    return rows + rng.choices(rows, k=count // 10)


def generate_all_tables(rng: Random, first_id: int) -> dict[str, list]:
    """Generate rows for every input table, with IDs starting at ``first_id``."""
    texts = [None, "", "/home\nß", "in,out"]
    return {
        "price_data": generate_prices(rng),
        "flip_rules": rules(rng),
        "group_master": groups(first_id),
        "user_master": users(first_id),
        "group_edits": generate_edits(rng, GROUP_KEYS, texts, texts, first_id=first_id),
        "user_edits": generate_edits(
            rng, USER_IDS, GROUP_KEYS + BLANKS, first_id=first_id
        ),
        "admin_requests": generate_change_requests(rng, first_id=first_id),
        "browse_requests": generate_searches(rng, first_id=first_id),
        "login_events": login_events(rng, first_id=first_id),
        "allow_list": [("kim",), ("kim",), (" lee",), ("",), (None,)],
        "app_catalog": [
            ("Ops_%\\", None, None, "/a"),
            ("Ops_%\\", "É😀", None, "/a"),
            ("", "", None, "/b"),
        ],
    }
