"""Token counts of whole texts by byte-pair merging, without producing token ids.

A text's count is the number of its first symbols (characters, or the UTF-8
bytes of characters that the vocabulary lacks) minus the number of merges. No
piece of the vocabulary spans the start of a word, so a text's count is the sum
of its words' counts, and each task merges a repeated word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from grantwatch.llm.settings import tokenizer_file

SPACE = "▁"  # stands for a blank in the vocabulary's pieces
# Bounds of a worker's memory for counted words: about 150 MB.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 40
_UNUSUAL = re.compile(f"  |^ |{SPACE}")
_UNITS = re.compile(f"{SPACE}+[^{SPACE}]*")


class PairMerger(dict):
    """Token counts by word, merged on first use by a table of piece ranks (lowest rank first)."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        count = self.count_unit(SPACE + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count_unit(self, unit: str) -> int:
        """Merge one unit: pop the lowest-ranked adjacent pair until none is left."""
        ranks, size = self.ranks, len(unit)
        # Symbol i is unit[i:after[i]]; ``before`` and ``after`` link the living symbols.
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(rank, i, i + 2) for i in range(size - 1)
                 if (rank := ranks.get(unit[i:i + 2])) is not None]
        heapify(pairs)
        merges = 0
        while pairs:
            _, left, end = heappop(pairs)
            middle = after[left]
            if middle >= size or middle < 0 or after[middle] != end:
                continue  # one of the two symbols has changed since
            merges += 1
            after[left], after[middle] = end, -1
            if end < size:
                before[end] = left
                rank = ranks.get(unit[left:after[end]])
                if rank is not None:
                    heappush(pairs, (rank, left, after[end]))
            previous = before[left]
            if previous >= 0:
                rank = ranks.get(unit[previous:end])
                if rank is not None:
                    heappush(pairs, (rank, previous, end))
        symbols = size
        for character in unit:
            if character not in ranks:
                symbols += len(character.encode()) - 1
        return symbols - merges

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; NULL and the empty text have none."""
        if not text:
            return 0
        if _UNUSUAL.search(text):
            text = text.replace(" ", SPACE)
            return sum(map(self.count_unit, _UNITS.findall(SPACE + text)))
        return sum(map(self.__getitem__, text.split(" ")))


@cache
def piece_merger(model_file: str) -> PairMerger:
    """Read the piece ranks of a SentencePiece byte-pair model (once per worker)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return PairMerger({model.id_to_piece(i): -model.get_score(i) for i in range(len(model))
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))})


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Token count of every row's whole ``text``.

    ``model_file`` is a SentencePiece byte-pair model with byte fallback that
    puts a blank before the text and keeps all blanks; Spark copies it to the executors. Returns ``doc_id``,
    ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each input row; NULL
    counts as an empty text, repeated rows are counted each, other columns are ignored.
    """
    name = tokenizer_file(docs.sparkSession, model_file)

    @F.pandas_udf(LongType())
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = piece_merger(SparkFiles.get(name))
        for batch in texts:
            yield batch.map(merger.count, na_action=None).astype("int64")

    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document in the 32,000-piece vocabulary."""
    from grantwatch.llm.settings import tokenizer_path

    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
