"""Count tokens once per distinct text, and remember the counts in a table.

The cache is a Parquet folder of ``(version, digest, n_tokens)``. A digest covers the text, a
version covers the tokenizer file, so a changed tokenizer never reads stale counts. Texts are
normalised only as far as it can't change their tokens: null counts as empty. A run looks up the
digests of all texts, encodes one text for each digest that is missing, and appends those counts.
A rerun over the same corpus encodes nothing.

Tokenizers that never join a word with the space after it, as byte-level ones do, see each distinct
word of a task once: texts are cut before single spaces, and their counts are sums over the pieces.

Repeated texts share one count. An empty text has 0 tokens. Extra columns pass through, except
that a column ``n_tokens`` is replaced and names starting with an underscore are reserved for working columns.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.session import scratch_path

CACHE_SCHEMA = "version string, digest binary, n_tokens long"
BATCH_CHARS = 1_000_000  # texts are encoded in batches of about this size, to bound memory
KNOWN_CHARS = 20_000_000  # total length of the pieces whose counts a task remembers

_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _tokenizer_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _separable(definition: bytes) -> bool:
    """Whether a text's tokens are those of its pieces, each from a single space up to the next.

    That holds where words are split by the byte-level pattern, nothing rewrites the text before,
    and added tokens neither hold nor swallow white space.
    """
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not parts.get("normalizer")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"])
    )


def _encoder(definition: bytes):
    """A function from batches of texts to batches of their token counts."""
    separable = _separable(definition)

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        held = 0

        def count(texts: list[str]) -> list[int]:
            nonlocal held
            if not separable:
                return list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))
            if held > KNOWN_CHARS:
                known.clear()
                held = 0
            pieces = [_BEFORE_WORD.split(t) for t in texts]
            new = list({p for own in pieces for p in own if p not in known})
            known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            held += sum(map(len, new))
            return [sum(map(known.__getitem__, own)) for own in pieces]

        for part in parts:
            counts: list[int] = []
            batch, size = [], 0
            for text in [*part["_text"], None]:
                if text is not None:
                    batch.append(text)
                    size += len(text)
                if batch and (text is None or size >= BATCH_CHARS):
                    counts += count(batch)
                    batch, size = [], 0
            yield pd.DataFrame({"digest": part["digest"], "n_tokens": counts})

    return encode


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """The stored counts; empty if there are none yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``n_tokens``, encoding only texts whose digest the cache lacks.

    The tokenizer file is read where this runs and sent along; executors need not see its path.
    """
    spark = docs.sparkSession
    definition = _tokenizer_bytes(tokenizer_path)
    version = hashlib.sha256(definition).hexdigest()
    read = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))

    known = read_cache(spark, cache_path).where(F.col("version") == version).select("digest")
    missing = read.select(_digest(F.col("_text")).alias("digest"), "_text").join(known, "digest", "left_anti")
    counted = missing.dropDuplicates(["digest"]).mapInPandas(_encoder(definition), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    # Two runs at once can both append a digest; their counts are equal.
    stored = read_cache(spark, cache_path).where(F.col("version") == version).groupBy(
        F.col("digest").alias("_digest")
    ).agg(F.first("n_tokens").alias("n_tokens"))
    marked = read.withColumn("_digest", _digest(F.col("_text"))).drop("_text")
    return marked.drop("n_tokens").join(stored, "_digest").drop("_digest")


def token_report(docs: DataFrame, tokenizer_path: str, limit: int = 1024, cache_path: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``limit`` tokens."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    cache_path = cache_path or scratch_path(docs.sparkSession, "token-counts")
    return count_tokens(sized, tokenizer_path, cache_path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
