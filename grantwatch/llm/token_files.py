"""Token-id files: every document's ids in ascending doc_id order, in packed blocks.

A file set is a Parquet folder with a row for each document: ``part`` and
``start_in_part`` (its place in the order), ``doc_id``, ``n_tokens``, ``blocks``
(see ``packed_blocks``) and ``block_starts``, the index into them. A reader can
fetch single documents or blocks without decoding the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantwatch.llm.packed_blocks import pack_documents, unpack_document
from grantwatch.llm.settings import tokenizer_file, tokenizer_path
from grantwatch.session import scratch_path

END_ID = 0
# Bounds of a worker's memory for encoded words: about 120 MB, which it keeps for later tasks.
CACHED_WORDS, CACHED_LENGTH = 600_000, 40
BYTES_AT_ONCE = 8 << 20
# Two characters of white space in a row, for Arrow's regular expressions.
_BLANKS = r"[\s\v\x1c-\x1f\x{85}\pZ]{2}"


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BYTES_AT_ONCE`` of text (column 1), a row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that starts a new unit at each single blank.

    Such a tokenizer gives a text the ids of its blank-led words one after another,
    so repeated words are encoded once. Texts with runs of blanks or with special
    tokens, to which that does not apply, are encoded whole.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(file)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_BLANKS, *special])
        self.known: dict[str, bytes] = {}
        self.marks = dict(zip(".,", self._encode([".", ","])))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each with the blank before it."""
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        known = self.known
        fresh = {word for word in words if word not in known}
        # A mark after a letter is a unit of its own, so "word," needs no entry but "word".
        marked = {word for word in fresh if word[-1:] in self.marks and word[-2:-1].isalpha()}
        fresh = fresh - marked | {word[:-1] for word in marked if word[:-1] not in known}
        plain = list(fresh)
        known.update(zip(plain, self._encode([" " + word for word in plain])))
        known.update({word: known[word[:-1]] + self.marks[word[-1]] for word in marked})
        coded = [known[word] for word in words]
        for word in fresh | marked:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return coded

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; NULL counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, self.whole)
        found = np.empty(len(texts), object)
        for row, coded in zip(np.flatnonzero(whole), self._encode(texts.filter(whole).to_pylist())):
            found[row] = np.frombuffer(coded, np.uint32)
        plain = pc.split_pattern(texts.filter(pc.invert(whole)), " ")
        if len(plain):
            words, bounds = plain.flatten().dictionary_encode(), plain.offsets.to_numpy()
            bounds = bounds - bounds[0]
            # The first word of a text has no blank before it and gets an entry of its own.
            heads = words.take(pa.array(bounds[:-1])).dictionary_decode().dictionary_encode()
            entries = (self._encode_words(words.dictionary.to_pylist())
                       + self._encode(heads.dictionary.to_pylist()))
            entry = words.indices.to_numpy().copy()
            entry[bounds[:-1]] = len(words.dictionary) + heads.indices.to_numpy()
            sizes = np.array([len(coded) // 4 for coded in entries])
            starts, length = np.cumsum(sizes) - sizes, sizes[entry]
            ends = np.cumsum(length)
            place = np.repeat(starts[entry] - ends + length, length) + np.arange(ends[-1])
            ids = np.frombuffer(b"".join(entries), np.uint32)[place]
            cuts = np.concatenate([[0], ends])[bounds]
            for row, first, last in zip(np.flatnonzero(~np.asarray(whole)), cuts[:-1], cuts[1:]):
                found[row] = ids[first:last]
        return list(found)


@cache
def word_encoder(file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(file)


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of every row's whole ``text``, each followed by ``END_ID``, to a new folder.

    ``tokenizer`` is a byte-level tokenizer file; no special tokens are added. NULL
    counts as an empty text. Rows without doc_id come first; rows that repeat one
    are all written, ordered by a hash of their text.
    """
    name = tokenizer_file(docs.sparkSession, tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(SparkFiles.get(name))
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            for rows in _parts(batch):
                ids = [np.concatenate([coded, end]) for coded in encoder.encode(rows.column(1))]
                sizes = np.array([len(x) for x in ids])
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                blocks, index = zip(*pack_documents(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), pa.array(starts), rows.column(0),
                     pa.array(sizes), pa.array(blocks, pa.binary()),
                     pa.array(index, pa.list_(pa.int32()))],
                    ["part", "start_in_part", "doc_id", "n_tokens", "blocks", "block_starts"])

    order = F.xxhash64("text")
    (docs.select("doc_id", "text").repartitionByRange("doc_id", order)
     .sortWithinPartitions("doc_id", order)
     .mapInArrow(encode, f"part int, start_in_part bigint, doc_id {kind}, n_tokens bigint, "
                         "blocks binary, block_starts array<int>")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: doc_id, ``start`` (ids of all documents before it), n_tokens, ids_crc32."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [unpack_document(blocks.as_py(), starts.as_py())
                   for blocks, starts in zip(batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64())],
                ["part", "start_in_part", "doc_id", "n_tokens", "ids_crc32"])

    # One row for each part, so this window is as small as the list of files.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size"))
                          .alias("before"))
    return (files.select("part", "start_in_part", "doc_id", "blocks", "block_starts")
            .mapInArrow(decode, f"part int, start_in_part bigint, doc_id {kind}, n_tokens bigint, "
                                "ids_crc32 bigint")
            .join(before, "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
                    "n_tokens", "ids_crc32"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and return what they hold."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(docs.sparkSession, path)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all ``documents``, read back."""
    return tokenize_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
