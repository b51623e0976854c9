"""Evaluate text quality using length and repetition heuristics, then token metrics from a public vocabulary.

Prose has a predictable number of characters per token. Encoded data and mojibake need far more tokens, often
byte-fallback tokens, while separator lines and padding need fewer. Lists, menus and decorated text repeat a
few tokens, which lowers their entropy. Normal ranges vary by language and script, so each has its own
thresholds.
"""

import re
from array import array
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridcast.llm.batches import apply_udf_with_setup
from gridcast.llm.columns import text_or_empty, with_struct_fields
from gridcast.llm.vocabularies import BoundedCache, broadcast_vocabulary

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# The entropy of a short text is bounded by its length; long texts are normalized against this vocabulary size.
_EFFECTIVE_VOCAB_SIZE = 256
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, n_tokens bigint, n_fallback_tokens bigint, token_entropy double"
)


class QualityThresholds(NamedTuple):
    """Inclusive bounds on the token metrics of an accepted text."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback_share: float
    least_relative_entropy: float


# Thresholds for a 32,000-token vocabulary trained mostly on English, keyed by language code or script name.
THRESHOLDS_BY_LANGUAGE = {
    "en": QualityThresholds(1.5, 7.0, 0.05, 0.80),
    "de": QualityThresholds(1.4, 6.5, 0.05, 0.80),
    "es": QualityThresholds(1.4, 6.5, 0.05, 0.80),
    "fr": QualityThresholds(1.4, 6.5, 0.05, 0.80),
    "Latin": QualityThresholds(1.3, 7.0, 0.25, 0.75),
    "Cyrillic": QualityThresholds(1.3, 6.0, 0.15, 0.75),
    "Greek": QualityThresholds(0.7, 3.0, 0.40, 0.45),
    "Arabic": QualityThresholds(0.7, 3.0, 0.40, 0.42),
    "Hebrew": QualityThresholds(0.7, 3.0, 0.40, 0.42),
    "Devanagari": QualityThresholds(0.5, 3.0, 0.50, 0.45),
    "Thai": QualityThresholds(0.5, 3.0, 0.50, 0.45),
    "Han": QualityThresholds(0.4, 3.0, 0.80, 0.60),
    "Hiragana": QualityThresholds(0.4, 3.0, 0.70, 0.60),
    "Hangul": QualityThresholds(0.4, 3.0, 0.80, 0.55),
}
# Unlisted scripts may be encoded entirely as byte-fallback tokens.
DEFAULT_THRESHOLDS = QualityThresholds(0.2, 7.0, 1.0, 0.30)


def evaluate_quality(
    docs: DataFrame,
    model_file: str,
    thresholds: Mapping[str, QualityThresholds] = THRESHOLDS_BY_LANGUAGE,
) -> DataFrame:
    """Add quality metrics for each full text, `base_failed`, the first matching `rejection` reason, and `kept`.

    `model_file` is a SentencePiece model with byte fallback, applied to whitespace-normalized text.
    Thresholds are looked up by `lang`; if that is null or unlisted, they fall back to the dominant script and
    then to DEFAULT_THRESHOLDS. Bounds are inclusive. Null and empty texts have no words, so they are rejected
    with null ratios. Rows are evaluated independently, without a shuffle, so duplicates get the same result.
    Existing columns are preserved unless an added column has the same name. Empty input returns an empty
    DataFrame.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_file)
    scripts = [name for name in thresholds if name.istitle()]

    def setup() -> Callable[[str], tuple]:
        compute_token_metrics = _make_token_metrics_fn(model.value)
        detect_script = _make_script_detector(scripts)

        def compute_metrics(text: str) -> tuple:
            encoded = text.encode()
            words = encoded.split()
            return (
                *_compute_text_metrics(text, encoded, words),
                detect_script(text),
                *compute_token_metrics(words),
            )

        return compute_metrics

    token_count = F.nullif(F.col("n_tokens"), F.lit(0))
    word_count = F.col("n_words")
    reference_entropy = F.log2(
        1 + token_count * _EFFECTIVE_VOCAB_SIZE / (token_count + _EFFECTIVE_VOCAB_SIZE)
    )
    is_too_short = word_count < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    with_metrics = with_struct_fields(
        docs, apply_udf_with_setup(setup, _METRICS_SCHEMA, text_or_empty())
    ).withColumns(
        {
            "chars_per_token": (F.col("word_chars") + word_count - 1) / token_count,
            "fallback_share": F.col("n_fallback_tokens") / token_count,
            "relative_entropy": F.col("token_entropy") / reference_entropy,
            "base_failed": is_too_short | is_repetitive,
        }
    )
    row_thresholds = _threshold_columns(thresholds)
    rejection_reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            F.col("fallback_share") > row_thresholds.most_fallback_share,
            "byte_fallback",
        )
        .when(
            F.col("chars_per_token") < row_thresholds.least_chars_per_token,
            "too_many_tokens",
        )
        .when(
            F.col("chars_per_token") > row_thresholds.most_chars_per_token,
            "too_few_tokens",
        )
        .when(
            F.col("relative_entropy") < row_thresholds.least_relative_entropy,
            "low_entropy",
        )
    )
    return with_metrics.withColumn("rejection", rejection_reason).withColumn(
        "kept", F.col("rejection").isNull()
    )


def filter_by_quality(
    docs: DataFrame,
    model_file: str,
    thresholds: Mapping[str, QualityThresholds] = THRESHOLDS_BY_LANGUAGE,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", "lang", F.struct("*").alias("row")), model_file, thresholds
    )
    return evaluated.filter("kept").select("row.*")


def _threshold_columns(
    thresholds: Mapping[str, QualityThresholds],
) -> QualityThresholds:
    """Return the thresholds that apply to each row as column expressions."""

    def lookup_threshold(index: int) -> Column:
        values = F.lit([float(bounds[index]) for bounds in thresholds.values()]).cast(
            "array<double>"
        )
        by_name = F.map_from_arrays(
            F.lit(list(thresholds)).cast("array<string>"), values
        )
        candidates = [
            F.try_element_at(by_name, F.col(name)) for name in ("lang", "script")
        ]
        return F.coalesce(*candidates, F.lit(DEFAULT_THRESHOLDS[index]))

    return QualityThresholds(*map(lookup_threshold, range(len(DEFAULT_THRESHOLDS))))


def _compute_text_metrics(
    text: str, encoded: bytes, words: list[bytes]
) -> tuple[int, ...]:
    whitespace_count = len(encoded) - sum(map(len, words))
    symbol_count = len(encoded) - len(encoded.translate(None, SYMBOLS))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - whitespace_count,
        symbol_count,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram of REPEAT_WINDOW words that occurs more than once."""
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def _make_token_metrics_fn(
    model: bytes,
) -> Callable[[list[bytes]], tuple[int, int, float]]:
    """Return a function that maps words to their token count, byte-fallback count and token entropy in bits."""
    processor = SentencePieceProcessor(model_proto=model)
    is_byte = np.array(processor.is_byte(list(range(len(processor)))))
    token_id_cache = BoundedCache(
        lambda word: array("i", processor.encode(word)).tobytes()
    )

    def compute_token_metrics(words: list[bytes]) -> tuple[int, int, float]:
        ids = np.frombuffer(
            b"".join(map(token_id_cache.__getitem__, words)), dtype=np.intc
        )
        unique_ids, counts = np.unique(ids, return_counts=True)
        probabilities = counts / len(ids)
        return (
            len(ids),
            int(counts[is_byte[unique_ids]].sum()),
            float(probabilities @ np.log2(1 / probabilities)),
        )

    return compute_token_metrics


def _make_script_detector(scripts: list[str]) -> Callable[[str], str]:
    """Return a function that detects a text's dominant script. Latin wins ties; unlisted scripts are Other."""
    non_latin_regex = re.compile(r"[^\x00-\u02ff\u2000-\u20ff]")
    char_classes = {name: rf"\p{{Script={name}}}" for name in ["Latin", *scripts]}
    char_classes["Other"] = rf"[^\P{{L}}{''.join(char_classes.values())}]"
    script_regexes = {
        name: regex.compile(f"{char_class}+")
        for name, char_class in char_classes.items()
    }

    def detect_script(text: str) -> str:
        if not non_latin_regex.search(text):
            return "Latin"
        return max(
            script_regexes,
            key=lambda name: sum(map(len, script_regexes[name].findall(text))),
        )

    return detect_script
