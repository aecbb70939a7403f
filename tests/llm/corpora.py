"""Generators for small test corpora. All words and texts are synthetic."""

from itertools import product
from random import Random

import pyarrow as pa

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
SHORT_WORDS = "a an as at in is it of on to".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block count cuts draw group host kept label node owner rare root row start".split()
)


def words(seed, count):
    rng = Random(seed)
    return [
        rng.choice(SHORT_WORDS if rng.random() < 0.3 else WORDS) for _ in range(count)
    ]


def generate_prose(seed, count=120, words_per_line=12):
    """Generate `count` words of seeded random text, with one sentence per line."""
    tokens = words(seed, count)
    lines = (
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, count, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts using their index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


LONG_TEXT = generate_prose("long", 150_000)
EDGE_CASE_ROWS = [
    (None, generate_prose("no id")),
    (-(2**63), None),
    (1, ""),
    (2, " \n\t\n"),
    (3, generate_prose("twice")),
    (3, generate_prose("twice")),
    (4, "\0𠮷 é" * 40),
    (5, "x" * 300_000),
    (2**63 - 1, LONG_TEXT),
]
EDGE_CASE_ROWS_WITH_ID = EDGE_CASE_ROWS[1:]


def make_edge_case_documents(spark):
    """Create documents with nulls, blank and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
