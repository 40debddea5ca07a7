"""Helpers for building small test corpora from a synthetic vocabulary."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import frame
from twinsift.llm.tables import SCHEMAS

_SYLLABLES = "an be co da el fi go hu in jo ka lu me no or pa".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "key row id size words count place range node value label _fields _part _best _salt a.b".split()


def generate_text(seed, length):
    """Return a seeded random list of words, skewed towards shorter ones."""
    rng = random.Random(seed)
    return [WORDS[int(len(WORDS) * rng.random() ** 3)] for _ in range(length)]


def text(seed, length):
    return " ".join(generate_text(seed, length))


def create_docs_df(spark, rows):
    return frame(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df):
    """Add a column for each internal column name, with that name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_clashing_columns_preserved(df):
    assert {
        tuple(row[name] for name in INTERNAL_COLUMN_NAMES) for row in df.collect()
    } == {tuple(INTERNAL_COLUMN_NAMES)}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def write_corpus(output_dir, **tables):
    """Write every corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
