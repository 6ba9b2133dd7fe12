"""Generate small source tables of schema-valid edge cases. All names and addresses are synthetic.

Values are sampled from small pools so that nulls, ties, duplicates, name collisions and orphan keys often co-occur.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

IDS = [-(2**63), -7, 0, 1, 2, 3, 4, 5, 6, 2**31, 2**53 + 1, 2**63 - 1]
UNKNOWN_ID = 404

PLAIN_TEXTS = ["Oak", "Elm", "Ash"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "OAK",
    " Oak ",
    "é",
    "é",
    "￮",
    "\U0001f600" * 100,
    'a "b", c\\',
    "line\r\nbreak\n",
    "x" * 100 + "   ",
    "x" * 100 + "\t",
    "y" * 256,
]
TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 3, 1),
    datetime(2024, 2, 29, 12),
    # DST in New York: this local time does not exist, and the last one in the list is ambiguous.
    datetime(2024, 3, 10, 2, 30, 0, 7),
    datetime(2024, 4, 30, 23, 45),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 8, 1),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
]
TIME_GAPS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice

    def pick_text() -> str | None:
        return pick(EDGE_CASE_TEXTS if rng.random() < 0.2 else PLAIN_TEXTS)

    def pick_fk() -> int | None:
        return pick([None, UNKNOWN_ID] if rng.random() < 0.06 else IDS)

    def pick_int() -> int | None:
        return pick([None, 0, *range(90, 93), *range(90, 93)])

    def pick_timestamp() -> datetime:
        return pick(TIMESTAMPS) + pick([timedelta(0), *TIME_GAPS])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10)

    def pick_attributes() -> list | None:
        entries = [
            None,
            (None, "v"),
            ("k", None),
            ("k", "1"),
            ("k", "2"),
            ("K", ""),
            ("", "3"),
        ]
        return pick([None, rng.choices(entries, k=rng.randrange(4))])

    checkouts = [
        (pick([pick_timestamp()] * 15 + [None]), pick_fk(), pick_fk())
        for _ in range(200)
    ]
    rentals = [
        (
            pick([None] * 20 + list(range(300))),
            rented_at,
            pick_fk(),
            staff_id,
            customer_id,
            pick_timestamp(),
        )
        for rented_at, staff_id, customer_id in rng.choices(checkouts, k=600)
    ]
    node_keys = sorted({(pick(IDS[1:]), pick(IDS[:4])) for _ in range(25)})
    return {
        "rentals": add_duplicates(rentals),
        "renters": add_duplicates(
            [
                (
                    key,
                    pick_text(),
                    pick_text(),
                    pick_text(),
                    pick_fk(),
                    pick(TIMESTAMPS),
                )
                for key in IDS + rng.choices(IDS[:4], k=30)
            ]
        ),
        "staff": add_duplicates(
            [
                (key, pick_text(), pick_text(), pick_text(), pick(TIMESTAMPS))
                for key in IDS + IDS[:3] + IDS[:2]
            ]
        ),
        "stores": [(key, pick_fk(), pick_fk()) for key in IDS],
        "inventory": [(key, pick_fk(), pick_fk()) for key in [*IDS, 77]],
        "films": [
            (key, pick_text(), pick_int(), 3, pick_fk(), pick_int(), pick_text())
            for key in IDS
        ],
        "addresses": [(key, pick_text(), pick_fk(), pick_text()) for key in IDS],
        "cities": [(key, pick_text(), pick_fk()) for key in IDS],
        "countries": [(key, pick_text()) for key in IDS],
        "languages": [(key, pick_text()) for key in IDS],
        "dep_nodes": add_duplicates(
            [
                (
                    *node,
                    pick_text(),
                    pick([None, "Failed", "failed", "Completed"]),
                    pick_attributes(),
                )
                for node in node_keys
            ]
        ),
        "dep_edges": add_duplicates(
            [
                (pick(IDS), pick(IDS), pick([None, "a", "A"]), pick(IDS[1:5]))
                for _ in range(40)
            ]
        ),
        "lineitem": add_duplicates(
            [
                (pick([*IDS, UNKNOWN_ID]), pick_fk(), pick_fk(), pick_int())
                for _ in range(200)
            ]
        ),
        "orders": [
            (key, pick_fk(), pick([pick_timestamp()] * 5 + [None])) for key in IDS
        ],
        "customer": [(key, pick_text()) for key in IDS],
        "part": [(key, pick_text()) for key in IDS],
        "supplier": [(key, None) for key in IDS],
    }
