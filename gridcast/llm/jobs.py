"""Jobs that apply the text operators, with standard settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import packing, secret_scan
from gridcast.llm.columns import WORD_PATTERN, text_or_empty
from gridcast.llm.mixing import WILDCARD, MixtureConfig, plan_mixture, sample_mixture
from gridcast.llm.ngram_model import NgramModel
from gridcast.llm.quality import MIN_WORDS, evaluate_quality
from gridcast.llm.simhash import group_near_duplicates
from gridcast.llm.tables import read_table
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_host_reputation,
    classify_urls,
)
from gridcast.llm.vocabularies import vocabulary_path
from gridcast.scratch import materialize

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "word_bpe_49k.json"
QUALITY_VOCABULARY = "piece_bpe_32k.model"

TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 4096
END_ID = 1
HOLDOUT_MODULUS = 10

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_SOURCE_IDS_BY_DOMAIN = {
    "web": range(12),
    "news": range(12, 17),
    "books": range(17, 20),
}
STANDARD_MIXTURE = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, ids in _SOURCE_IDS_BY_DOMAIN.items()
        for source_id in ids
    },
    weights={("web",): 5, ("news",): 3, ("books",): 2, (WILDCARD, "en"): 3},
    share=0.8,
    max_epochs=2,
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to its host's junk page rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages.drop("html"), compute_host_reputation(pages, is_junk_page()), URL_RULES
    ).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the standard mixture, returning one row per sampled document and epoch."""
    sizes = compute_training_sizes(read_table(spark, data_dir, "documents"))
    return sample_mixture(
        sizes, plan_mixture(sizes, STANDARD_MIXTURE), STANDARD_MIXTURE
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition and token fertility metrics, filter result and rejection reason."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), vocabulary_path(QUALITY_VOCABULARY)
    )
    base_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    ratio_cols = [
        "chars_per_token",
        "fallback_share",
        "token_entropy",
        "relative_entropy",
    ]
    return evaluated.select(*base_cols, "rejection", "script", "n_tokens", *ratio_cols)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values in the output."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its direct or transitive near duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the token limit."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path(COUNTING_VOCABULARY)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_whole_tokens",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on 90% of the documents, then score all of them with it and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS
    ).eqNullSafe(0)
    model = NgramModel.train(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in a training sequence, with its token ids replaced by a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, vocabulary_path(TRAINING_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def compute_training_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `lang`, `source` and `n_tokens`, the packed length including the end token."""
    token_counts = count_tokens(docs, vocabulary_path(TRAINING_VOCABULARY))
    return materialize(
        token_counts.select(
            "doc_id", "lang", "source", (F.col("n_tokens") + 1).alias("n_tokens")
        )
    )


def is_junk_page() -> Column:
    """Flag pages whose visible text has too few words or over one symbol per ten words; null if `html` is null."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    visible_text = F.regexp_replace("html", markup_pattern, " ")
    n_words, n_symbols = (
        F.regexp_count(visible_text, F.lit(pattern))
        for pattern in (WORD_PATTERN, "[#*$%|]")
    )
    return (n_words < MIN_WORDS) | (n_symbols > n_words / 10)
