"""Allow or block URLs by host and path rules, without joining pages to rules.

Each URL generates a few candidate rule keys, each a host suffix with a path prefix. The candidate
keys of all pages form the universe of a Bloom filter cascade, which gives an exact membership test
against the rules. No Python code runs on the executors.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    struct,
    transform,
)

from matchlake.llm.bloom_cascade import Cascade
from matchlake.llm.columns import ascii_lower, collection_literal, or_empty
from matchlake.llm.rows import pack_rows, unpack_rows

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?`` or ``#``.

    The result is empty if there is no ``://``.
    """
    return ascii_lower(regexp_extract(or_empty(url), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to a ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(or_empty(url), _HOST_PATH_PATTERN, 2)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules for ``apply_url_rules`` from a short list of ``(verdict, host, path)``."""
    records = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rules_array = collection_literal(
        records, "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each page's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may have millions of rows. A rule
    matches its host and all subdomains if its path is a prefix of the page's path. The longest rule
    takes precedence, with ties going to block rules. Unmatched pages get ``default``.

    A null URL, or one without ``://``, has an empty host and path. A rule with a null path matches
    all paths; one with a null host or verdict is ignored. Duplicate pages each get a verdict.
    Empty input gives empty output. Other columns are preserved unless they share a name with an
    output column.
    """
    rule_keys = rules.dropna(subset=["verdict", "host"]).select(
        _rule_key(col("verdict"), ascii_lower(col("host")), or_empty("path")).alias(
            "key"
        )
    )
    packed = pack_rows(pages, host=extract_host(url_col), path=extract_path(url_col))
    packed = packed.withColumn("keys", _candidate_keys(_rule_key_shapes(rule_keys)))
    cascade = Cascade.of(rule_keys, packed.select(explode("keys").alias("key")))

    packed = packed.withColumn("best", array_max(F.filter("keys", cascade.contains)))
    return unpack_rows(
        packed,
        host=col("host"),
        path=col("path"),
        rule=concat("best.host", "best.path"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    """Encode a rule as a struct that sorts by precedence."""
    length = F.length(host) + F.length(path)
    return struct(
        length.alias("length"),
        verdict.alias("verdict"),
        host.alias("host"),
        path.alias("path"),
    )


def _rule_key_shapes(rule_keys: DataFrame) -> Column:
    """Collect the distinct (verdict, host label count, path length) shapes as an array literal.

    The number of shapes is bounded only by the length of the longest rule.
    """
    shapes_df = rule_keys.selectExpr(
        "key.verdict",
        "size(split(key.host, '[.]')) AS labels",
        "length(key.path) AS characters",
    )
    shapes = [shape.asDict() for shape in shapes_df.distinct().collect()]
    if invalid_verdicts := {shape["verdict"] for shape in shapes} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is {ALLOW} or {BLOCK}, not {min(invalid_verdicts)!r}."
        )
    return collection_literal(
        shapes, "ARRAY<STRUCT<verdict: STRING, labels: INT, characters: INT>>"
    )


def _candidate_keys(shapes: Column) -> Column:
    host, path = col("host"), col("path")

    def build_key(shape: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -shape["labels"])
        return _rule_key(shape["verdict"], host_suffix, left(path, shape["characters"]))

    return transform(
        F.filter(shapes, lambda shape: shape["characters"] <= F.length(path)), build_key
    )
