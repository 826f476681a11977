"""Token counts of whole texts, without keeping any token.

Texts are cut at gaps between words, where the tokenizer would cut them too, so
that the counts of the pieces add up to the text's own. Equal pieces are
encoded once, in batches of about equal bytes, whether they come from many
short texts or one long text. Only the counts come back to Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cornerman.llm.bpe import tokenizer_file
from cornerman.llm.tables import read_corpus
from cornerman.llm.text import chunks
from cornerman.session import ship_package

#: Bytes of texts whose pieces are compared with each other, and of a batch.
TEXTS, BATCH = 1 << 23, 1 << 18

#: Bytes that begin a character other than white space. Characters from a block
#: that also has white space (by first byte: C2, E1, E2, E3) are left out.
_LEAD = np.zeros(256, bool)
_LEAD[33:127] = _LEAD[0xC3:0xE1] = _LEAD[0xE4:0xF5] = True


def gaps(data: np.ndarray) -> np.ndarray:
    """Positions of single spaces and line breaks between two words."""
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[(at > 0) & (at < len(data) - 1)]
    # The character before may begin up to four bytes back.
    back = at - 1
    for _ in range(3):
        back = np.where((data[back] & 0xC0 == 0x80) & (back > 0), back - 1, back)
    return at[_LEAD[data[back]] & _LEAD[data[at + 1]]]


def counts(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Tokens of each text; a null counts as empty."""
    total = np.zeros(len(texts), np.int64)
    for first, at, data in chunks(texts, TEXTS):
        # Without a first split into words, a token may hold white space.
        cuts = gaps(data) if tokenizer.pre_tokenizer else np.zeros(0, np.int64)
        starts = np.unique(np.concatenate([at[:-1], cuts]))
        starts = starts[starts < len(data)]
        ends = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data))
        pieces = pieces.dictionary_encode()
        tokens = np.array(lengths(tokenizer, pieces.dictionary), np.int64)
        row = np.searchsorted(at, starts, "right") - 1
        np.add.at(total, first + row, tokens[pieces.indices.to_numpy()])
    return total


def lengths(tokenizer: Tokenizer, pieces: pa.Array) -> list[int]:
    """Tokens of each piece, encoded in batches of about equal bytes."""
    found: list[int] = []
    for first, at, _ in chunks(pieces, BATCH):
        batch = pieces.slice(first, len(at) - 1).to_pylist()
        found += map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
    return found


def token_count(text: Column | str, vocabulary_path: str) -> Column:
    """The number of tokens of a text under a ``tokenizers`` file, without
    special tokens at its ends, truncation or padding.

    A null or empty text has none. The file is read where the job is
    submitted and travels with it.
    """
    ship_package(SparkSession.active())
    with open(vocabulary_path, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task has one core, so the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            yield pa.array(counts(tokenizer, texts))

    return count(text)


def with_token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether a
    text has more than ``limit`` tokens. A null text counts as empty; input
    columns of these names are replaced, all others stay."""
    return docs.withColumn("n_tokens", token_count("text", vocabulary_path)).withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "over_limit": F.col("n_tokens") > limit,
        }
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every stored document, and which exceed a context of 2,048."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
