"""Synthetic texts and small test DataFrames. Nothing here is real prose or a real credential."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = {
    "north": "sk vo rin hal bjo ur tve ld gra nn".split(),
    "south": "mi ca llo ña que ri do sa ción be".split(),
    "east": "ши ка то ми на зу ко ра ве ду".split(),
}

# Names that the operators use for their output or intermediate columns.
CLASHING_NAMES = (
    "text_key document count kept score spans ranges variant parent family buckets cluster shape "
    "lines cleaned dropped line tokens words seed position item_id alignments salt salts hot_key "
    "secrets n_words n_tokens quality rejected turn owner_id component_id families a.b runs terms "
    "tfs n_terms rank segment window place limit number chat shown turns is_copy"
).split()


def generate_text(n_words: int, seed: int, language: str = "north") -> str:
    """Generate a text of random three- to five-syllable words, which rarely repeat."""
    rng = random.Random(f"{language}{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(3, 5)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_words(text: str, positions: Iterable[int], suffix: str = "zz") -> str:
    """Change the words at the given positions by appending a suffix."""
    words = text.split(" ")
    for position in positions:
        words[position] += suffix
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with the rows spread over several partitions."""
    spark_schema = DataType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each clashing name, using a map type that can't be hashed or sorted."""
    return docs.select(
        "*", *(create_map(lit(n), lit(1)).alias(n) for n in CLASHING_NAMES)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9004, "one"),
    (9005, "Ünï códe  \x00 🧿 é ▁ <s> \x1c İ"),
    (9006, "la " * 300),
    (9007, "x" * 30_000),
    (9008, generate_text(150_000, seed=9008)),
    (9009, generate_text(70, seed=1)),
    (9009, generate_text(70, seed=2)),
    (None, generate_text(70, seed=1)),
    (None, None),
    (-(2**63), generate_text(70, seed=2)),
    (2**63 - 1, "12 345 !!"),
]
