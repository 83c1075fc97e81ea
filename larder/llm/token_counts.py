"""Token counts of whole texts by a two-tier lookup, without shuffling words.

Most words of a corpus are few and short. Their token counts are computed once
from the tokenizer's own vocabulary, which lists frequent words by
construction, and broadcast: at most one entry per vocabulary id. Words that
miss the table are encoded once per worker and remembered in a bounded cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tokenizer import Encoder, TokenizerFile, encoder, read_tokenizer
from larder.sources.files import read_table

CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
TOKEN_LIMIT = 512

# A word and the space before it are encoded alike in any context, unless that
# space stands between other white space or after it at the end of the text.
CONTEXT_DEPENDENT = re.compile(r"\s \s|\s \Z")


def frequent_word_counts(source: TokenizerFile) -> dict[str, int]:
    """Token counts of the vocabulary's own words, each encoded with a space before it."""
    tokens = encoder(source)
    if tokens.ranks is None:
        return {}
    words = (t[1:] for t in tokens.ranks.token_byte_values() if t[:1] == b" ")
    texts = (w.decode("utf-8", "replace") for w in words)
    return {w: len(tokens.ids(" " + w)) for w in texts if w and "�" not in w and " " not in w}


class WordCounts(dict):
    """Token counts by word: the frequent words, and a bounded number of others as they are met."""

    def __init__(self, frequent: dict[str, int], tokens: Encoder, cached_words: int):
        super().__init__(frequent)
        self.frequent, self.tokens, self.most = frequent, tokens, len(frequent) + cached_words

    def __missing__(self, word: str) -> int:
        count = len(self.tokens.ids(" " + word))
        if len(word) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self.clear()
                self.update(self.frequent)
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        if self.tokens.ranks is None or self.tokens.special and self.tokens.special_strings.search(text) \
                or CONTEXT_DEPENDENT.search(text):
            return len(self.tokens.ids(text))
        first, *words = text.split(" ")
        return len(self.tokens.ids(first)) + sum(map(self.__getitem__, words))


def with_token_counts(docs: DataFrame, text_col: str = "text", tokenizer_path: str | None = None,
                      count_col: str = "n_tokens", cached_words: int = CACHED_WORDS) -> DataFrame:
    """``docs`` with the exact number of tokens of each text in ``count_col``.

    Null counts as empty text, which has no tokens. A column already named
    ``count_col`` is replaced. ``tokenizer_path`` is read by the driver process;
    files other than byte-level BPE are counted by their library alone.
    """
    source = read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((source, frequent_word_counts(source)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        source, frequent = shared.value
        counts = WordCounts(frequent, encoder(source), cached_words)
        for texts in batches:
            yield texts.fillna("").map(counts.of_text).astype("int64")

    return docs.withColumn(count_col, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                          token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 size and token count of every document, and whether it exceeds ``token_limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_path=tokenizer_path).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > token_limit).alias("over_limit"),
    )
