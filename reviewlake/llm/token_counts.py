"""Token counts of documents, kept in a cache by content.

The cache is a Parquet table of content digests and counts, one part per
tokenizer version. Only texts whose digest it lacks are encoded, each once, and
appended. Counts equal those of the tokenizer file's own library.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.text import read_documents
from reviewlake.session import run_folder
from reviewlake.sources.paths import path_exists

#: A model that reads more tokens than this at once doesn't take the document whole.
CONTEXT_TOKENS = 1024
_CACHE_SCHEMA = "digest binary, n_tokens long"
#: How byte-level BPE files of this kind cut a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_counters: dict[str, Callable[[str], int]] = {}


def _printed_bytes() -> dict[str, int]:
    """The character by which a vocabulary file writes each byte: printable
    Latin-1 characters stand for themselves, the others for U+0100 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def build_encoder(tokenizer_json: str):
    """An encoder for a byte-level BPE tokenizer file, given as its text."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _printed_bytes()
    ranks = {bytes(map(to_byte.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def build_counter(tokenizer_json: str) -> Callable[[str], int]:
    """A function that gives the number of a text's tokens. The quick encoder gives up
    on white space of several hundred thousand characters in a row; the tokenizer file's own library counts such texts."""
    encoder, whole = build_encoder(tokenizer_json), []

    def count(text: str) -> int:
        try:
            return len(encoder.encode(text, allowed_special="all"))
        except ValueError:
            if not whole:
                from tokenizers import Tokenizer

                whole.append(Tokenizer.from_str(tokenizer_json))
                whole[0].no_truncation()
                whole[0].no_padding()
            return len(whole[0].encode(text, add_special_tokens=False))

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, cache_dir: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes and n_tokens. Null texts are empty, and
    texts of any length are counted whole.

    Special tokens are counted where a text spells them out, and none are
    added. One job at a time may append to a cache.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    table = f"{cache_dir}/tokenizer={version}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if version not in _counters:
            _counters[version] = build_counter(tokenizer_json)
        for frame in frames:
            yield pd.DataFrame({"digest": frame["digest"], "n_tokens": [_counters[version](t) for t in frame["text"]]})

    misses = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    if path_exists(spark, table):
        misses = misses.join(spark.read.schema(_CACHE_SCHEMA).parquet(table), "digest", "left_anti")
    misses.mapInPandas(encode, _CACHE_SCHEMA).write.mode("append").parquet(table)
    stored = spark.read.schema(_CACHE_SCHEMA).parquet(table)
    members = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return members.join(stored, "digest").select("doc_id", "n_bytes", "n_tokens")


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                     cache_dir: str | None = None) -> DataFrame:
    """Every document's tokens. Without a ``cache_dir``, the run starts a new cache."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_json, cache_dir or run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
