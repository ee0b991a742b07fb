"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiplag.operators.frames import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "It's what they'll say:  DON'T   go\n\n\nthere ",
    "a<|endoftext|>b <|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "café cafe\u0301 İstanbul ΟΔΟΣ straße ﬁn",
    "数字 １２３ ٣ ² 12345 🙂🙂 \U0001f9d1\u200d\U0001f680",
    "nul\x00 and \x1c\x1f \x85\xa0\u2028\u3000\ufeff spaces",
    "unassigned \u0378 and new \u088f\ua7ce letters",
    "a" * 5_000,
    "long text goes on " * 20_000,
]

TEXT_STRATEGY = st.lists(
    st.text(max_size=6)
    | st.sampled_from([" ", "  ", "\n", "'s", "the", "Σ", "<|endoftext|>"])
).map("".join)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, parts: int = 1
) -> DataFrame:
    """Create a DataFrame from ``rows``, repartitioning it if ``parts`` is greater than 1."""
    df = literal_frame(spark, rows, StructType.fromDDL(schema))
    return df.repartition(parts) if parts > 1 else df


def documents(
    spark: SparkSession, rows: Iterable[Sequence], parts: int = 1
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, rows, "doc_id long, text string", parts)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
