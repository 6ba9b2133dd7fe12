from __future__ import annotations

from datetime import datetime
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from starloom.quality import duplicates
from tests.brute_force import SmallGraph, edit_distance
from tests.support import collect_rows, sql_rows, write_tables


def normalize_accounts(source_dir: str) -> list[tuple]:
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    records = sql_rows(
        source_dir,
        "SELECT customer_id, email, first_name, last_name, address_id FROM renters",
    )
    return [
        tuple(
            v.strip(" ").translate(lowercase_map) if isinstance(v, str) else v
            for v in row
        )
        for row in records
    ]


def test_duplicate_groups_match_brute_force(spark, source_dir):
    accounts = normalize_accounts(source_dir)
    edges = [
        (left[0], right[0])
        for left, right in combinations(accounts, 2)
        for match_fields in (slice(1, 2), slice(2, 5))
        if left[match_fields] == right[match_fields]
        and not {None, ""} & set(left[match_fields])
    ]
    expected = SmallGraph((account[0] for account in accounts), edges).components()
    assert collect_rows(
        duplicates.duplicate_customer_groups(spark, source_dir)
    ) == collect_rows(expected)


def test_long_chain_of_transitive_matches_forms_one_group(spark, tmp_path, any_layout):
    # Synthetic accounts, each matching one neighbour on email and the other on name and address.
    accounts = [
        (
            n * 37 % 301,
            "A",
            f"B{(n + 1) // 2}",
            f"{n // 2}@x.test",
            1,
            datetime(2024, 1, 1),
        )
        for n in range(301)
    ]
    groups_df = duplicates.duplicate_customer_groups(
        spark, write_tables(tmp_path, renters=accounts)
    )
    assert collect_rows(groups_df) == collect_rows((n, 0, 301) for n in range(301))


def test_similar_pairs_match_brute_force(spark, source_dir):
    accounts = [
        (customer_id, f"{first_name} {last_name}", address_id)
        for customer_id, _, first_name, last_name, address_id in normalize_accounts(
            source_dir
        )
        if None not in (first_name, last_name, address_id)
    ]
    distances_by_pair = {}
    for (left_id, left_name, left_address), (
        right_id,
        right_name,
        right_address,
    ) in combinations(sorted(accounts), 2):
        if left_address == right_address and left_id != right_id:
            distances_by_pair.setdefault((left_id, right_id), []).append(
                edit_distance(left_name, right_name)
            )
    expected = [
        (*pair, min(distances))
        for pair, distances in distances_by_pair.items()
        if min(distances) <= 2
    ]
    assert collect_rows(
        duplicates.similar_customer_pairs(spark, source_dir)
    ) == collect_rows(expected)
