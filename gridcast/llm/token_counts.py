"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

from collections.abc import Callable
from itertools import filterfalse

from pyspark.sql import DataFrame

from gridcast.llm.batches import apply_udf_with_setup
from gridcast.llm.columns import text_or_empty, with_struct_fields
from gridcast.llm.vocabularies import (
    BytePairTokenizer,
    BoundedCache,
    broadcast_vocabulary,
)


def find_single_token_strings(tokenizer: BytePairTokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode as exactly one token.

    Vocabulary membership is not enough, since a higher-priority merge can prevent an entry's parts from being
    merged. Each entry is therefore verified by running BPE on it once, before any text is read.
    """
    return frozenset(
        entry for entry in tokenizer.strings() if len(tokenizer.merge(entry)) == 1
    )


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add `n_tokens` and `n_whole_tokens` (the tokens that needed no BPE merging), without a shuffle.

    Counts match the `tokenizers` library on the full text, excluding BOS and EOS tokens. A special token in
    the text counts as one token, and null or empty texts have zero tokens. Each row is counted independently,
    including duplicates. Existing columns are preserved unless an output column has the same name. Empty input
    produces empty output.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)
    single_tokens = docs.sparkSession.sparkContext.broadcast(
        find_single_token_strings(BytePairTokenizer(vocabulary.value))
    )

    def build_counter() -> Callable[[str], tuple[int, int]]:
        tokenizer = BytePairTokenizer(vocabulary.value)
        is_single_token = single_tokens.value.__contains__
        token_count_cache = BoundedCache(
            lambda pre_token: len(tokenizer.merge(pre_token))
        )

        def count_text_tokens(text: str) -> tuple[int, int]:
            pre_tokens = tokenizer.pre_tokens(text)
            to_merge = list(filterfalse(is_single_token, pre_tokens))
            num_single = len(pre_tokens) - len(to_merge)
            return (
                num_single + sum(map(token_count_cache.__getitem__, to_merge)),
                num_single,
            )

        return count_text_tokens

    counts = apply_udf_with_setup(
        build_counter, "n_tokens bigint, n_whole_tokens bigint", text_or_empty()
    )
    return with_struct_fields(docs, counts)
