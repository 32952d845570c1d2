"""Small test corpora and assertion helpers. All texts and addresses are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from matchlake.frames import create_small_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\v\f ",
    "one",
    "One",
    " one",
    "one ",
    "one  two",
    "one\ntwo",
    "one\u00a0two",
    "one\x00two",
    "one\x1ctwo\x85three",
    "ÉCOLE İstanbul ẞ \u212a",
    "école 😀 漢字 e\u0301",
]

# Column names that the operators use internally, and names that need quoting.
CLASHING_COLUMNS = """
    row document id content range run place last leads arc point rank parcel key number end before
    words keys best gated counts seeds copy left vote likelihoods fingerprint count a.b `c
""".split()


def make_documents(spark, texts, first_id: int = 0) -> DataFrame:
    """Create a documents DataFrame with sequential IDs and three partitions."""
    return create_small_df(spark, enumerate(texts, first_id), DOCS_SCHEMA).repartition(
        3, "doc_id"
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus a map column."""
    extra_columns = (lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    return docs.select(
        "*", *extra_columns, create_map(lit("k"), lit(1)).alias("attributes")
    )


def assert_clashing_columns_kept(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CLASHING_COLUMNS
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assert_jvm_only_plan(df: DataFrame) -> str:
    """Assert that the physical plan has no Python operators, and return the plan string."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
    return plan


def count_text_shuffles(df: DataFrame) -> int:
    """Count the Exchange nodes in the physical plan whose schema contains ``text``."""

    def count_exchanges(node) -> int:
        children = node.children()
        child_total = sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            node.nodeName() == "Exchange" and "text" in node.schema().catalogString()
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan().initialPlan())
