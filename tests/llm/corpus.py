"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
    ),
    "labels": pa.schema({"doc_id": _ID, "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
}
DOCS_SCHEMA = "doc_id bigint, text string"


def random_text(
    seed: int, n_words: int, syllables: str = "ba ke di mo lu sa te ni ro fu"
) -> str:
    """Generate text from random pseudo-words, so that word trigrams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls in every column, empty and very long texts, special characters, duplicate rows and IDs."""
    base_text = random_text(1, 80)
    passage = random_text(2, 20)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "ONE ",
        "12 34",
        "\ufeffÉté\u00a0ÉTÉ\0 İ \U0001f600 e\u0301 日本語 <s> ▁x",
        "\u0301",
        base_text,
        base_text,
        base_text.upper().replace(" ", "\n"),
        f"{base_text} more",
        f"{random_text(3, 30)} {passage.title()}, {random_text(4, 30)}",
        f"{random_text(5, 30)} short item {random_text(6, 30)}",
        "same line here\n\n \nsame line here\n \n" * 9,
        f"{random_text(7, 30)} \U0001f600 a@b.example +1 202 555 0100 password = made-up-value #|$",
        random_text(8, 20_000),
        "x" * 100_000,
    ]
    documents = [
        (n, text, ("xx", "yy", None)[n % 3], ("a", None)[n % 2], None)
        for n, text in enumerate(texts)
    ]
    documents += [
        documents[8],
        documents[0],
        (3, random_text(9, 40), "xx", "a", 1),
        (None, base_text, "xx", "b", 1),
    ]
    documents += [(None, random_text(10, 40), None, None, None), (None,) * 5]
    urls = [
        None,
        "",
        "no-scheme.com/",
        "://",
        "HTTP://WWW.Example.COM/en/x?y",
        "http://É.net/es/#f",
        "x://com?/",
    ]
    return {
        "documents": documents,
        "labels": [
            (8, 1),
            (8, 0),
            (9, 0),
            (12, 0),
            (0, 1),
            (1, None),
            (None, 1),
            (999, 1),
        ],
        "benchmark": [
            (1, passage),
            (1, passage),
            (10, passage),
            (2, "Short, item"),
            (3, None),
            (4, ""),
            (None, "one"),
        ],
        "pages": [
            (n or None, url, (None, "<a href='//spam.org'>")[n % 2])
            for n, url in enumerate(urls)
        ]
        * 2,
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Return ``(doc_id, text)`` for each document, replacing null text with an empty string."""
    table = run_sql("SELECT doc_id, coalesce(text, '') FROM documents", data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def count_packed_chunks(sequences: list[Row], pad_id: int = 0) -> Counter:
    """Count each ``(doc_id, token_start, tokens)`` chunk in packed sequences and assert that the rest is padding."""
    chunk_counts = Counter()
    for sequence in sequences:
        offsets = [0, *accumulate(sequence.piece_lengths)]
        tokens = [
            tuple(sequence.token_ids[start:end]) for start, end in pairwise(offsets)
        ]
        chunk_counts.update(zip(sequence.doc_ids, sequence.token_starts, tokens))
        assert set(sequence.token_ids[offsets[-1] :]) <= {pad_id}
    return chunk_counts
