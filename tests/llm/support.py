"""Helpers for small synthetic corpora, and pure Python reference implementations shared by the operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.llm.frames import BROADCAST_ROWS_SETTING

# Disable broadcast joins so that small inputs use the same join strategies as large ones.
NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    *"id row row_id rest salt count col line site positions rate identity filler text_hash id_hash source_key".split(),
    *"block bucket copies root pool place label tile other with.dot".split(),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and a string column for each name in `extra_columns`."""
    string_fields = ", ".join(f"{name} string" for name in ("text", *extra_columns))
    return spark.createDataFrame(list(rows), f"doc_id long, {string_fields}")


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a column for each name in `INTERNAL_COLUMN_NAMES` and `extra_columns`, with the name as its value."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)),
    )


def preserves_conflicting_columns(rows: Sequence[dict]) -> bool:
    return all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first().plan


def uses_python_udf(df: DataFrame) -> bool:
    return re.search("Python|Pandas|Arrow", get_query_plan(df)) is not None


def generate_random_words(
    count: int, seed: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
