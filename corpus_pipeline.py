"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return only the columns of `documents`. The first stage drops null, empty and blank texts.
The second drops rows without an id and deduplicates by id.
An empty corpus produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.corpus import DOCUMENTS, deduplicate_by_id, exclude_documents
from editpulse.llm.credentials import redact_secrets
from editpulse.llm.exact_dedup import exact_duplicates
from editpulse.llm.jaccard_join import similarity_classes
from editpulse.llm.packing import pack
from editpulse.llm.quality_classifier import score_quality, train_quality_model
from editpulse.llm.queries import SEPARATOR_ID
from editpulse.llm.tokens import load_vocabulary
from editpulse.session import build_session
from editpulse.storage.workspace import materialize, materialize_step

COLUMNS = DOCUMENTS.schema.fieldNames()


def _filter_by_verdict(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return exclude_documents(
        docs, materialize(verdicts.filter(~F.col("kept")).select("doc_id"), "dropped")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the weak-label quality classifier on the documents and drop those it rejects."""
    docs = docs.select(*COLUMNS)
    return (
        score_quality(docs, train_quality_model(docs)).filter("kept").select(*COLUMNS)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the document with the largest id."""
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    return _filter_by_verdict(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the smallest id in each cluster."""
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    return _filter_by_verdict(docs, similarity_classes(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact all parts of credentials and recompute `n_chars` for the modified texts."""
    n_chars = F.when(F.col("n_redacted") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        redact_secrets(docs.select(*COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2,048-token sequences, one row per segment."""
    return pack(docs, load_vocabulary(), SEPARATOR_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    Each stage's output is materialized in the shared directory and read by the next stage. Once
    that stage has written its output, the previous output and all intermediate tables are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return DOCUMENTS.read(spark, data_dir)
        *upstream, (name, stage) = stages
        return materialize_step(
            spark, lambda: stage(spark, run_stages(upstream), data_dir), name
        )

    return run_stages(STAGES)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
