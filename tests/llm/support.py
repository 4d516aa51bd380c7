"""Small synthetic corpora and pure-Python reference implementations for the operator tests."""

import itertools
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.sources.tables import create_small_df
from tests.support import get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  ONE\none",
    "Ünï ünï no\u00a0break\u2003em \x1c \x85",
    "nul\x00byte \U0001f600 \u2581 <unk> <|endoftext|>",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = "row key node group size score shard copy copies target content first weight a.b c`d".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def prose(rng: random.Random, length: int, vocabulary: int = 5000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of `doc_id`, `text` and an optional `source`."""
    padded_rows = ((*row, "web")[:3] for row in rows)
    df = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    )
    return df.repartition(partitions)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of `vec_id`, `embedding` and an optional `label`."""
    padded_rows = ((*row, 0)[:3] for row in rows)
    return create_small_df(
        spark, padded_rows, "vec_id bigint, embedding array<float>, label int"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("notes")
    )


def preserves_conflicting_columns(df: DataFrame, changed: Iterable[str] = ()) -> bool:
    row = df.first()
    return all(
        row[name] == f"my {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in changed
    )


def reference_connected_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each node's component. `edges` are pairs of indexes into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    """Compute the expected output of `find_near_duplicates` for `(id, text)` rows."""
    ids = [row[0] for row in rows]
    shingle_sets = [reference_shingles(row[1], width) for row in rows]
    edges = (
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    )
    min_ids = reference_connected_components(ids, edges)
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Arrow|Pandas", get_query_plan(df)))
