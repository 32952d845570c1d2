"""Detect license statements using ordered signature rules.

Texts are tokenized into words, so matching ignores case, punctuation and line breaks. A rule is
only evaluated if one of its keywords appears among those words. Overlapping detections are resolved
by rule priority. At equal priority, a detection suppresses any that it contains, and the earlier
rule takes precedence for identical spans.

Everything runs per row with built-in functions, so there is no shuffle and no Python on executors.
"""

from collections import defaultdict
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    col,
    exists,
    expr,
    flatten,
    lit,
    map_keys,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from matchlake.llm.columns import (
    ascii_lower,
    bind,
    collection_literal,
    bisect_right,
    or_empty,
)
from matchlake.llm.rows import pack_rows, unpack_rows

# Confidence for each rule kind, ordered from lowest to highest priority.
CONFIDENCE_BY_KIND = {
    "clue": 0.2,
    "name": 0.6,
    "notice": 0.85,
    "text": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = """ARRAY<STRUCT<
    signature: STRING, pattern: STRING, label: STRING, priority: INT, confidence: DOUBLE>>"""


class Rule(NamedTuple):
    """A regex rule over lowercase, single-spaced words, where ``\\w+`` matches any word.

    Every match must contain one of the keywords as a whole word. Denial rules have no label and
    only suppress other detections.
    """

    kind: str
    label: str | None
    keywords: Sequence[str]
    signature: str


def load_default_rules() -> list[Rule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    rules, kind = [], ""
    for line in (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    ):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, signature = line.split(maxsplit=2)
            license_label = None if kind == "denial" else label
            rules.append(Rule(kind, license_label, keywords.split(","), signature))
    return rules


def scan_licenses(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan each text and add ``n_words``, ``detections``, ``licenses`` and ``score`` columns.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Each
    detection holds the rule's ``signature``, ``label`` and ``confidence``, a zero-based word span
    from ``start`` to ``end`` (exclusive), and a ``suppressed`` flag. ``licenses`` holds the sorted
    labels of the unsuppressed detections, and ``score`` is their highest confidence.

    Null or empty texts have no words, no detections and a score of 0. Long texts are never
    truncated, and duplicate rows are preserved. Empty input returns no rows. Other columns pass
    through unless their names collide with an output column.
    """
    rules = load_default_rules() if rules is None else rules
    df = pack_rows(
        docs,
        words=regexp_extract_all(ascii_lower(or_empty(text)), lit(_WORD_PATTERN), 0),
    )
    df = df.withColumn("gated", _candidate_rule_ids(rules))
    df = df.withColumn("detections", bind(_find_detections(rules), _resolve_overlaps))
    df = df.withColumn(
        "standing", expr("filter(detections, found -> NOT found.suppressed)")
    )
    return unpack_rows(
        df,
        n_words=size("words").cast("bigint"),
        detections=col("detections"),
        licenses=sort_array(array_distinct(array_compact("standing.label"))),
        score=zeroifnull(array_max("standing.confidence")),
    )


def _candidate_rule_ids(rules: Sequence[Rule]) -> Column:
    """Return the ids of the rules with at least one keyword among the row's words."""
    ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            ids_by_keyword[keyword].append(rule_id)
    keyword_index = collection_literal(ids_by_keyword, "MAP<STRING, ARRAY<INT>>")
    matched = array_intersect("words", map_keys(keyword_index))
    return array_distinct(
        flatten(transform(matched, lambda keyword: keyword_index[keyword]))
    )


def _find_detections(rules: Sequence[Rule]) -> Column:
    """Return all matches of the candidate rules, sorted by start position.

    The text is encoded as ``<0>first<1>second<`` so that each match includes its start position.
    """
    compiled = collection_literal(
        [_compile_rule(rule) for rule in rules], _RULES_SCHEMA
    )
    indexed_text = expr(
        "concat_ws('', transform(words, (word, n) -> '<' || n || '>' || word), '<')"
    )

    def apply_rules(text: Column) -> Column:
        def apply_rule(rule_id: Column) -> Column:
            matches = regexp_extract_all(text, compiled[rule_id]["pattern"], 0)
            return transform(
                matches,
                lambda match: _build_detection(match, rule_id, compiled[rule_id]),
            )

        return flatten(transform("gated", apply_rule))

    return sort_array(bind(when(size("gated") > 0, indexed_text), apply_rules))


def _compile_rule(rule: Rule) -> dict:
    body = rule.signature.replace(r"\w", "[^<>]").replace(" ", r"(?:<\d++>)")
    return {
        "signature": rule.signature,
        "pattern": rf"<\d++>(?:{body})(?=<)",
        "label": rule.label,
        "priority": list(CONFIDENCE_BY_KIND).index(rule.kind),
        "confidence": CONFIDENCE_BY_KIND[rule.kind],
    }


def _build_detection(match: Column, rule_id: Column, rule: Column) -> Column:
    start = regexp_extract(match, r"\d+", 0).cast("int")
    end = start + regexp_count(match, lit("<"))
    fields = (
        rule[name].alias(name)
        for name in ("priority", "signature", "label", "confidence")
    )
    return struct(
        start.alias("start"), end.alias("end"), rule_id.alias("rule"), *fields
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Flag suppressed detections, comparing each only with those close enough to overlap it."""
    max_length = array_max(transform(detections, lambda d: d["end"] - d["start"]))

    def resolve(span_index: Column) -> Column:
        def mark_suppressed(detection: Column) -> Column:
            low = bisect_right(
                span_index["starts"], detection["start"] - span_index["longest"]
            )
            high = bisect_right(span_index["starts"], detection["end"] - 1)
            candidates = F.slice(detections, low + 1, high - low)
            is_suppressed = exists(
                candidates, lambda other: _suppresses(other, detection)
            )
            return detection.withField("suppressed", is_suppressed)

        return transform(detections, mark_suppressed)

    return bind(
        struct(detections["start"].alias("starts"), max_length.alias("longest")),
        resolve,
    )


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["start"] < detection["end"]) & (detection["start"] < other["end"])
    contains = (other["start"] <= detection["start"]) & (
        detection["end"] <= other["end"]
    )
    same_span = (other["start"] == detection["start"]) & (
        detection["end"] == other["end"]
    )
    has_precedence = contains & (~same_span | (other["rule"] < detection["rule"]))
    return when(other["priority"] == detection["priority"], has_precedence).otherwise(
        overlaps & (other["priority"] > detection["priority"])
    )
