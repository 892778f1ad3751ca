"""Encode texts as token ids and decode them, without a shuffle.

A document's ids are stored as one binary value of little-endian unsigned 32-bit integers, the
format that a trainer memory-maps: `numpy.frombuffer(token_ids, "<u4")`.
"""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import apply_arrow_udf
from editpulse.llm.bpe import Vocabulary
from editpulse.llm.corpus import sanitize_text

ID_BYTES = 4


def load_vocabulary(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Vocabulary:
    """Load the tokenizer file `name` from `folder`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`.

    The ids match the tokenizers library, with no special tokens added and no truncation. Null and
    empty texts have no ids. Every row is encoded independently, including duplicates. Other
    columns pass through unless they share a name with one of the two new columns.
    """
    encoded = docs.withColumn(
        "token_ids", apply_arrow_udf(vocabulary.encode, sanitize_text(), "binary")
    )
    return encoded.withColumn(
        "n_tokens", (F.octet_length("token_ids") / ID_BYTES).cast("bigint")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `text` with the decoded `token_ids`, including special tokens.

    Null decodes to an empty string. Incomplete UTF-8 sequences are replaced with U+FFFD.
    """
    decoded = apply_arrow_udf(
        vocabulary.decode, F.coalesce("token_ids", F.lit(b"")), "binary"
    )
    return df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))
