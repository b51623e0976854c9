"""Synthetic edge-case documents and helpers for building test DataFrames."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import SCHEMAS
from gridcast.sources.literals import create_literal_df

_COMMON_WORDS = """
the of and to in a is that for it as was with be by on not he this are or his from at which but have an had
they you were their one all we can her has there been if more when will would who so no river garden window
mountain teacher music winter market letter bridge evening journey kitchen doctor station island forest paper
walked opened carried painted listened waited answered crossed found brought quiet bright narrow heavy early
green distant careful simple warm slowly often never again together across behind during village harbour
""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic text by sampling common English words with the given seed."""
    return " ".join(random.Random(seed).choices(_COMMON_WORDS, k=num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "it's  we'll\n\n  they'RE 12345 3.14 ... \x00\x1c\x1f\x85\xa0 end  ",
    "ÉCOLE école ΟΔΟΣ İstanbul ² \U0001f3c1\U0001f3c1 \ua7cb \U00031350",
    "日本語の文章\u3000です हिन्दी 각",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "x" * 3_000,
    "same line #1\nsame line #1\n \n \nother & line\nsame line #1\r\n" * 3,
    generate_text(1),
    generate_text(1),
    generate_text(2, 30_000),
]
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "en", "src0", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, generate_text(3), None, None, None),
    (None, generate_text(4), "de", None, 0),
    (None, None, None, None, None),
    *[(2**62, generate_text(5), None, "src13", -1)] * 2,
    (2**62, generate_text(6), "xx", "elsewhere", 1),
    (-(2**62), generate_text(7), "fr", "src19", 1),
]


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a documents DataFrame with the given extra columns and a map column whose name needs escaping."""
    df = create_literal_df(spark, rows, SCHEMAS["documents"]).coalesce(2)
    extra_columns = {name: F.lit("clash") for name in conflicting_columns}
    return df.withColumns(
        {**extra_columns, "odd.`name": F.create_map(F.lit(1), F.lit(2))}
    )


def create_documents_df(
    spark: SparkSession, texts: list[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return documents(
        spark, [(doc_id, text, lang, "src0", 0) for doc_id, text in enumerate(texts)]
    )
