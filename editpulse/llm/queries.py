"""Jobs that run each operator on a full table in a data directory, with default parameters.

Large outputs, such as token ids, are reported as digests, which makes runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm import packing, tokens
from editpulse.llm.boilerplate import drop_boilerplate, host_of, visible_text
from editpulse.llm.corpus import DOCUMENTS, LABELS, PAGES
from editpulse.llm.credentials import ROLES, STRONG_KINDS, find_secrets
from editpulse.llm.exact_dedup import exact_duplicates
from editpulse.llm.jaccard_join import similar_documents
from editpulse.llm.quality_classifier import score_quality, train_quality_model
from editpulse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from editpulse.llm.substring_dedup import remove_repeated_passages
from editpulse.llm.surrogates import replace_personal_data
from editpulse.storage.workspace import materialize

# The token id that ends each document in a training sequence.
SEPARATOR_ID = 1

# The Spark config key for the secret used to generate surrogates.
SURROGATE_SECRET = "spark.editpulse.surrogates.secret"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `kept` flag, from a model trained on the corpus."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, train_quality_model(docs)).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-gram Jaccard, 0.8)."""
    return similar_documents(DOCUMENTS.read(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = tokens.load_vocabulary()
    encoded_df = tokens.encode(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return tokens.decode(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack(
        DOCUMENTS.read(spark, data_dir), tokens.load_vocabulary(), SEPARATOR_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    Set `SURROGATE_SECRET` before publishing the result: the default key is public.
    """
    key = spark.conf.get(SURROGATE_SECRET, "editpulse").encode()
    return replace_personal_data(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), key
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for `STRONG_KINDS`.

    A span of kind `assign` covers the whole assignment, from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_span(secret: Column) -> Column:
        start = F.coalesce(secret.name_start, secret.start).alias("start")
        order = F.array_position(F.lit(list(ROLES)), secret.kind).alias("order")
        return F.struct(
            start, order, secret.end.alias("end"), secret.kind.alias("kind")
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.sort_array(F.transform(secrets, to_span))
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove the lines that are common on its host."""
    pages = PAGES.read(spark, data_dir).select(
        F.col("page_id").alias("doc_id"),
        host_of(F.col("url")).alias("host"),
        visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(materialize(pages, "pages")).withColumnRenamed(
        "doc_id", "page_id"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    return exact_duplicates(DOCUMENTS.read(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document statistics and results for the base rules and those learned from `labels`."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, LABELS.read(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return removal counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*|\x20\s+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        quality_rule_verdicts,
        exact_copies,
        near_copies,
        repeated_passages,
        pages_without_boilerplate,
        pseudonymised_texts,
        secret_spans,
        token_round_trip,
        packed_pieces,
    )
}
