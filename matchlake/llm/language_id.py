"""Bayesian language identification from a document's text and metadata.

The posterior of a language is the product of three terms:

- the likelihood of the text under a naive Bayes model of byte trigrams;
- the likelihood of the language declared in the markup, estimated from how often declarations
  agree with the text across the corpus;
- a hierarchical URL prior, refined from corpus to suffix to domain to host. Each level is smoothed
  towards its parent.

The text likelihood dominates for long texts; the other terms disambiguate short and mixed-language
ones. Priors and agreement rates are estimated over all rows from each row's text-only prediction,
called its *vote*.
"""

import string
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from matchlake.llm import arrays
from matchlake.llm.columns import bind, collection_literal, to_valid_utf8, or_empty
from matchlake.llm.rows import document_key, pack_rows, unpack_rows, exclude_documents
from matchlake.llm.url_filter import extract_host
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's probability mass reserved for trigrams not seen in training.
_UNSEEN_PROBABILITY_MASS = 0.02
# Prior probability that a declared language is correct, before observing the corpus.
_DECLARED_LANGUAGE_CONFIDENCE = 0.9
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_LETTERS = np.array(
    [0 if byte in _SEPARATORS else byte for byte in range(256)], np.uint32
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}]"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)"""


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, one row per language. Row 0 (``UNDETERMINED``) is uniform."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 2000,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model on the most frequent labels, sampling about ``sample_rows`` rows per label.

    Sampling is by text hash, so it does not depend on partitioning. Unlabelled rows are ignored.
    If no rows are labelled, the model classifies every text as undetermined.
    """
    df = labelled_docs.select(to_valid_utf8(text), col(label).cast("string")).toDF(
        "text", "label"
    )
    label_counts = df.filter(col("label") != UNDETERMINED).groupBy("label").count()
    top_counts = dict(
        sorted(label_counts.orderBy(desc("count"), "label").take(max_languages))
    )
    languages = [UNDETERMINED, *top_counts]
    fractions = collection_literal(
        [0, *(sample_rows / count for count in top_counts.values())], "ARRAY<DOUBLE>"
    )
    indexed = df.select(
        "text", _language_index(col("label"), languages).alias("language")
    )
    sample = indexed.filter(
        pmod(xxhash64("text"), 2**53) / 2**53 < fractions[col("language")]
    )

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in batches:
            for chunk in arrays.batch_slices(batch["text"]):
                for buckets, offsets in _trigrams(batch["text"][chunk]):
                    language_ids = np.repeat(
                        batch["language"][chunk].to_numpy(), np.diff(offsets)
                    )
                    np.add.at(counts, language_ids * _BUCKETS + buckets, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = sample.mapInArrow(count_trigrams, "cell BIGINT, seen BIGINT")
    flat_indices, totals = partial_counts.groupBy("cell").sum("seen").toArrow().columns
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    counts += (
        _UNSEEN_PROBABILITY_MASS * counts.sum(axis=1, keepdims=True) + 1
    ) / _BUCKETS
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def extract_page_features(url: str = "url", html: str = "html") -> dict[str, Column]:
    """Return columns for a web page's visible ``text``, ``host`` and ``declared`` language."""
    return {
        "text": regexp_replace(or_empty(html), _MARKUP_PATTERN, " "),
        "host": regexp_replace(extract_host(url), r"^.*@|:\d*$", ""),
        "declared": lower(regexp_extract(or_empty(html), _HTML_LANG_PATTERN, 1)),
    }


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    host: str | None = None,
    declared: str | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.9,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict the language of each row.

    Returns the ``keep`` columns plus ``language``, ``confidence``, ``text_language`` and
    ``accepted``. ``host`` can be any column that identifies a row's origin, such as its source.
    ``smoothing`` is the pseudo-count, in rows, that each level of the prior gives to its parent. A
    row is accepted if its language is in ``wanted`` (by default, any language the model knows) and
    has a posterior of at least ``min_confidence``.

    Texts that are null, have no letters or fit no language are undetermined and rejected. Long
    texts are never truncated. Null hosts are grouped as one host, and an unknown declared language
    is treated as missing. Ties are broken by language order in the model. Duplicate rows are each
    counted and returned. Empty input returns no rows. Other columns are ignored, regardless of
    their names.
    """
    features = docs.select(
        struct(*keep).alias("row"),
        or_empty(host or lit("")).alias("host"),
        _language_index(or_empty(declared or lit("")), model.languages).alias(
            "declared"
        ),
        _text_log_likelihoods(to_valid_utf8(text), model).alias("likelihoods"),
    )
    scored = materialize(features.withColumn("vote", _argmax(col("likelihoods"))))
    num_languages = len(model.languages)
    agreement_matrix = _declaration_log_likelihoods(scored, num_languages, smoothing)
    declared_scores = collection_literal(agreement_matrix, "ARRAY<ARRAY<DOUBLE>>")
    with_priors = lookup_join(
        scored, _host_priors(scored, num_languages, smoothing), ["host"]
    )

    # Leave-one-out: exclude the row's own vote from its host's so its text is not counted twice.
    votes = expr(
        "transform(votes, (votes, language) -> votes - int(language <=> vote))"
    )
    log_prior = transform(
        _smooth_with_prior(votes, col("prior"), smoothing), lambda p: log(p)
    )
    log_joint = _add_arrays(
        _add_arrays(log_prior, declared_scores[col("declared")]), col("likelihoods")
    )
    predictions = with_priors.withColumn("joint", log_joint).withColumn(
        "best", zeroifnull(_argmax(col("joint")))
    )

    labels = collection_literal(model.languages, "ARRAY<STRING>")
    predictions = predictions.withColumns(
        {
            "language": labels[col("best")],
            "confidence": zeroifnull(_max_softmax(col("joint"))),
        }
    )
    is_wanted = col("language").isin(
        list(model.languages[1:] if wanted is None else wanted)
    )
    return unpack_rows(
        predictions,
        language=col("language"),
        confidence=col("confidence"),
        text_language=labels[zeroifnull("vote")],
        accepted=is_wanted & (col("confidence") >= min_confidence),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text: str = "text",
    host: str = "source",
    **options: Collection[str] | float,
) -> DataFrame:
    """Return the rows accepted by ``identify_languages`` with the given options, unchanged."""
    doc_key = document_key(id_column, text, host)
    packed = pack_rows(docs, document=doc_key, text=col(text), host=col(host))
    predictions = identify_languages(
        packed, model, ["document"], host="host", **options
    )
    return exclude_documents(docs, doc_key, predictions.filter("NOT accepted"))


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's trigram hash buckets (one per letter byte) and per-text offsets."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    for block, bounds in arrays.text_blocks(normalized, _SEPARATORS):
        data = _LETTERS.take(block)
        letter_positions = np.flatnonzero(data[1:-1] != 0)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).take(letter_positions)
        buckets = codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
        yield buckets.astype(np.intp), np.searchsorted(letter_positions, bounds)


def _text_log_likelihoods(text: Column, model: LanguageModel) -> Column:
    """Return the text's log-likelihood under each language, or null if it has no letters."""

    def score_texts(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), len(model.languages)))
        for buckets, offsets in _trigrams(texts):
            non_empty = np.diff(offsets) > 0
            for i, log_probs in enumerate(model.log_probabilities):
                sums[non_empty, i] += np.add.reduceat(
                    log_probs.take(buckets), offsets[:-1][non_empty]
                )
        # Divide by 3: each byte appears in three trigrams, which are not independent observations.
        scores = arrays.lists(
            np.arange(len(texts) + 1) * sums.shape[1], sums.ravel() / 3
        )
        return pc.if_else(sums.any(axis=1), scores, None)

    @arrow_udf("ARRAY<DOUBLE>")
    def log_likelihoods_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_texts(texts[chunk]) for chunk in arrays.batch_slices(texts)]
        )

    return log_likelihoods_udf(text)


def _declaration_log_likelihoods(
    scored: DataFrame, num_languages: int, smoothing: float
) -> list[list[float]]:
    """Estimate the log P(declared | language) matrix. A missing declaration is uninformative."""
    mismatch_prob = (1 - _DECLARED_LANGUAGE_CONFIDENCE) / num_languages
    counts = (
        smoothing
        * np.where(np.eye(num_languages), _DECLARED_LANGUAGE_CONFIDENCE, mismatch_prob)[
            1:
        ]
    )
    pairs = (
        scored.filter("declared > 0 AND vote IS NOT NULL")
        .groupBy("declared", "vote")
        .count()
    )
    for declared, vote, count in pairs.collect():
        counts[declared - 1, vote] += count
    return [[0.0] * num_languages, *np.log(counts / counts.sum(axis=0)).tolist()]


def _host_priors(scored: DataFrame, num_languages: int, smoothing: float) -> DataFrame:
    """Return each host's ``votes`` and a ``prior`` estimated from the rows of all other hosts."""
    votes = array(*(count_if(col("vote") == i) for i in range(num_languages)))
    levels = {
        "corpus": lit(""),
        "suffix": substring_index("host", ".", -1),
        "domain": substring_index("host", ".", -2),
    }
    hosts = materialize(
        scored.groupBy("host").agg(votes.alias("votes")).withColumns(levels)
    )
    vote_totals = array(*(F.sum(col("votes")[i]) for i in range(num_languages)))

    joined = hosts
    prior = array_repeat(lit(1 / num_languages), num_languages)
    for level, child_votes in zip(
        levels, ("suffix_votes", "domain_votes", "votes"), strict=True
    ):
        joined = lookup_join(
            joined,
            hosts.groupBy(level).agg(vote_totals.alias(f"{level}_votes")),
            [level],
        )
        # Subtract the child level's votes so that no row is counted twice.
        other_votes = zip_with(
            f"{level}_votes", child_votes, lambda total, child: total - child
        )
        prior = _smooth_with_prior(other_votes, prior, smoothing)
    return materialize(joined.select("host", "votes", prior.alias("prior")))


def _smooth_with_prior(votes: Column, prior: Column, smoothing: float) -> Column:
    def normalize(weights: Column) -> Column:
        return bind(
            _array_sum(weights), lambda total: transform(weights, lambda w: w / total)
        )

    return bind(
        zip_with(votes, prior, lambda count, p: count + smoothing * p), normalize
    )


def _max_softmax(logits: Column) -> Column:
    def shifted_exp(max_logit: Column) -> Column:
        return transform(logits, lambda logit: exp(logit - max_logit))

    return 1 / _array_sum(bind(array_max(logits), shifted_exp))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _argmax(scores: Column) -> Column:
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _language_index(language: Column, languages: list[str]) -> Column:
    index = array_position(collection_literal(languages, "ARRAY<STRING>"), language) - 1
    return greatest(index, lit(0)).cast("int")
