"""Helpers for building test corpora. All texts, pages and benchmark items are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import literal_table

# Column names that the operators use internally.
CLASHING_NAMES = """
    id key digest size bucket label count content handle page payload score row parts directory license
    copies sources variant place n_tokens n_shingles component_id kept item_id text_hash start
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Ünï ☃ 漢字 🙂   é ×÷",
    "\x00\x1f",
    "<|endoftext|> </s>",
    "x" * 5000,
]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1, "uvwxyz")
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_df_with_clashing_columns(
    spark: SparkSession, rows: Iterable, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = literal_table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("clash") for name in CLASHING_NAMES if name not in df.columns}
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder: Path, template_dir: str, **tables: list[dict]) -> str:
    """Write a corpus to ``folder`` using the schemas in ``template_dir``. Omitted tables are written empty."""
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
