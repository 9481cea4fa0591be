"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
SYLLABLES = (
    "ba be di do fa fu ga ke ki la lo ma mi na nu pa ro sa se ta tu va ze".split()
)
# Column names that the operators use internally, plus some that need escaping.
CLASHING_COLUMNS = """node parent left tile bucket key _key words plan cut digest record row others place chunk lot label count
              consensus host paths range weight first kind ids a.b `q`""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def words(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(words(rng, num_words, syllables))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def check_and_drop_clashing_columns(result: DataFrame) -> list[dict]:
    """Assert that the clashing columns are unchanged, and return the rows without them."""
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CLASHING_COLUMNS)
    return table.drop_columns(CLASHING_COLUMNS).to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
