"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row node rank piece length fingerprint group block path found overlap masked identity".split()


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame from `rows`, adding any `CONFLICTING_COLUMNS` missing from `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name in CONFLICTING_COLUMNS:
        if name not in arrow_schema.names:
            table = table.append_column(
                name, pa.array(["other"] * len(rows), pa.string())
            )
    return spark.createDataFrame(table).coalesce(2)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "aktesirulm"))
        for word_id in word_ids
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_components(
    n_nodes: int, edges: set[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return (node, degree, smallest node in its connected component) for each node."""
    neighbors: list[set[int]] = [set() for _ in range(n_nodes)]
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids: dict[int, int] = {}
    for node in range(n_nodes):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = node
                stack += neighbors[current]
    return [
        (node, len(neighbors[node]), component_ids[node]) for node in range(n_nodes)
    ]
