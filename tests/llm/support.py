"""Small corpora with edge-case rows. All texts here are synthetic test data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import SmallGraph

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size quality document words draw copies score spans old new identity place fingerprint text_hash component_id "
    "training token_ids n_tokens lines scope license digest node bucket norm group is_query rank kept _lane"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO",
    " leading and trailing  ",
    "It's I'LL we've  'd 're\n\n\nend.\nÉté, à×. ß! İ ΟΔΟΣ J̌ é ́",
    "no break  em 　wide \u0085next \x1cfile \x00nul   \x7f",
    "日本語のテキスト 😀👩‍👩‍👧 привет мир ١٢٣ 12345 <|endoftext|> ,<|startoftext|>",
    "a" * 30_001,
    "ab" * 9_000 + " " * 700 + "!?" * 300,
    " ".join(f"w{n * n % 977}" for n in range(40_000)),
]


def make_edge_case_documents(extra_texts: Iterable[str] = ()) -> list[tuple]:
    """Build rows with every edge-case text, a duplicate row, a duplicate ID, null and extreme IDs, and null sources."""
    texts = [*EDGE_CASE_TEXTS, *extra_texts]
    docs = [
        (100 + n, text, ["b", None, "a", "É"][n % 4]) for n, text in enumerate(texts)
    ]
    duplicate_row = (7, "the same row twice over", "a")
    duplicate_id_rows = [
        (8, "first text of an id", "a"),
        (8, "quite another wording here", "b"),
    ]
    boundary_rows = [
        (None, "a row without any id", "b"),
        (-(2**63), "lowest", "empty"),
        (2**63 - 1, "", "nothing"),
    ]
    return [*docs, duplicate_row, duplicate_row, *duplicate_id_rows, *boundary_rows]


def write_corpus(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the three corpus tables, each with extra columns that have conflicting names. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, types in SCHEMAS.items():
        extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        records = [
            dict(zip(types, row, strict=True)) | extra_columns
            for row in tables.get(name, [])
        ]
        schema = pa.schema(types | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def table_rows(folder: str, name: str) -> list[tuple]:
    columns = pq.read_table(
        f"{folder}/{name}.parquet", columns=list(SCHEMAS[name])
    ).to_pydict()
    return list(zip(*columns.values()))


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def min_id_per_component(
    n_rows: int, edges: Iterable[tuple[int, int]], ids: Sequence[int | None]
) -> list[int | None]:
    """Return, for each row, the minimum ID in its connected component."""
    components = {
        node: component
        for node, component, _ in SmallGraph(range(n_rows), edges).components()
    }
    min_ids = {}
    for row_id, index in sorted(
        (row_id, index) for index, row_id in enumerate(ids) if row_id is not None
    ):
        min_ids.setdefault(components[index], row_id)
    return [min_ids.get(components[index]) for index in range(n_rows)]
