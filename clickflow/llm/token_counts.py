"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus
from clickflow.llm.tokens import default_tokenizer, length_encoder, slices

CONTEXT_TOKENS = 512


def _length(text: str, encode: Callable[[str], list[int]]) -> int:
    return sum(sum(encode(part)) for part in slices(text))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    Returns (doc_id, n_bytes, n_tokens, over_limit), one row per input row, repeated ids
    included.  Null and empty texts have 0 bytes and 0 tokens.  Nothing is shuffled and only
    lengths leave the Arrow function.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = length_encoder(tokenizer).encode
        for batch in batches:
            sizes, tokens = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                sizes.append(value.as_buffer().size if text else 0)
                tokens.append(_length(text, encode))
            n = pa.array(tokens, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), n,
                 pa.array([t > limit for t in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Tokens of each text, 0 for null and empty ones."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = length_encoder(tokenizer).encode
        return pa.array([_length(t.as_py() or "", encode) for t in texts], pa.int64())

    return count(text)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts(read_corpus(spark, data_dir, "documents"), default_tokenizer())
