"""Tokenise documents into files of directly addressable codes.

A file holds the token ids of consecutive documents.  Each id is split into
bytes: the lowest byte of every id lies on level 0; a bitmap tells which ids go
on, and these have their next byte on level 1, and so on.  A directory of
ranks counts the set bits before each block of the bitmap, so the place of any
id's next byte is known at once: one id is read without decoding its
neighbours.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomscope.session import reliable_checkpoint, run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# A file is closed once it has this many ids; a document is never split.
IDS_PER_FILE = 1 << 22
# Bits of a bitmap between two entries of its rank directory.
RANK_BLOCK = 512
MAGIC = b"DAC1"
# Distinct words whose ids a Python worker remembers for later texts.
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 128
# Marks that may follow a word and are encoded apart from it; those that begin
# a contraction or a special token aren't among them.
PUNCTUATION = b"!#$%&()*+,-./:;=?@[]^_{}~"


def encode_file(partition: int, number: int, doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """The bytes of one file: its place in the order, the documents' ids and
    borders, and the levels."""
    ids = np.concatenate(documents).astype(np.uint32) if documents else np.zeros(0, np.uint32)
    borders = np.cumsum([0] + [len(d) for d in documents]).astype("<u8")
    levels = []
    while True:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(ids), RANK_BLOCK), dtype=np.int64))])
        levels += [(ids & 255).astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<u8").tobytes()]
        ids = ids[more] >> 8
        if not len(ids):
            break
    missing = np.array([i is None for i in doc_ids], dtype=np.uint8)
    parts = [missing.tobytes(), np.array([i or 0 for i in doc_ids], dtype="<i8").tobytes(), borders.tobytes(), *levels]
    head = struct.pack("<4sQQQ", MAGIC, partition, number, len(parts))
    return b"".join([head, np.array([len(p) for p in parts], dtype="<u8").tobytes(), *parts])


class TokenFile:
    """Read access to one file's bytes, such as a memory-mapped file."""

    def __init__(self, data) -> None:
        magic, self.partition, self.number, n_parts = struct.unpack_from("<4sQQQ", data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize("<4sQQQ")
        sizes = np.frombuffer(data, "<u8", n_parts, at)
        starts = at + 8 * n_parts + np.concatenate([[0], np.cumsum(sizes)])

        def part(i: int, kind: str) -> np.ndarray:
            return np.frombuffer(data, kind, int(sizes[i]) // np.dtype(kind).itemsize, int(starts[i]))

        self.missing, self.doc_ids, self.borders = part(0, "u1"), part(1, "<i8"), part(2, "<u8")
        self.levels = [(part(i, "u1"), part(i + 1, "u1"), part(i + 2, "<u8")) for i in range(3, n_parts, 3)]

    def __len__(self) -> int:
        return int(self.borders[-1])

    def __getitem__(self, position: int) -> int:
        """One id, from one byte and one rank on each of its levels."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = 0
        for level, (codes, bits, ranks) in enumerate(self.levels):
            value |= int(codes[position]) << (8 * level)
            if not bits[position >> 3] >> (position & 7) & 1:
                break
            block = position // RANK_BLOCK
            before = np.unpackbits(bits[block * RANK_BLOCK // 8:position // 8 + 1], bitorder="little")
            position = int(ranks[block]) + int(before[:position - block * RANK_BLOCK].sum())
        return value

    def ids(self) -> np.ndarray:
        """All ids, for reading a file from end to end."""
        out = self.levels[0][0].astype(np.uint32)
        at = None  # the places of a level's ids; on level 0 they are all ids
        for level in range(1, len(self.levels)):
            bits, codes = self.levels[level - 1][1], self.levels[level][0]
            more = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
            at = more if at is None else at[more]
            out[at] |= codes.astype(np.uint32) << np.uint32(8 * level)
        return out


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in small letters where this can't change their ids.

    Some capitals form one character with a combining mark only once they are
    small, and special tokens are told apart by case.
    """
    # The first bytes of all marks that combine with A to Z.
    if b"\xcc" not in text and b"\xcd" not in text and b"<|" not in text:
        return text.lower().split()
    return [w.lower() if w.isascii() and b"<|" not in w else w for w in text.split()]


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    This equals encoding whole texts for tokenizers that drop white space, never
    join words across it, separate letters from punctuation and ignore case,
    and whose last token of a run of letters carries the suffix of a word's end.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        suffix = json.loads(tokenizer)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of words; runs of letters are encoded together."""
        split = {w: (stem, w[len(stem):]) for w in words
                 if (stem := w.rstrip(PUNCTUATION)) != w and stem and stem.decode()[-1].isalnum()}
        whole = (words.difference(split).union(*split.values()) if split else words).difference(self.known)
        letters, others = [], []
        for word in whole:
            text = word.decode()
            (letters if text.isalpha() else others).append((word, text))
        for start in range(0, len(letters), 64):
            part = letters[start:start + 64]
            ids = np.array(self._ids([" ".join(text for _, text in part)])[0], dtype="<u4")
            borders = [0, *(np.flatnonzero(self.ends_word[ids]) + 1).tolist()]
            if len(borders) != len(part) + 1:
                others += part
                continue
            data = ids.tobytes()
            self.known.update((w, data[4 * a:4 * b]) for (w, _), a, b in zip(part, borders, borders[1:]))
        self.known.update((w, np.array(ids, dtype="<u4").tobytes())
                          for (w, _), ids in zip(others, self._ids([text for _, text in others])))
        self.known.update((w, self.known[stem] + self.known[rest]) for w, (stem, rest) in split.items())

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """The ids of each UTF-8 text.  New words are learnt for many texts at once;
        when enough are known, they are forgotten after use."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            split = [split_words(t or b"") for t in texts[start:start + TEXTS_AT_ONCE]]
            before = len(self.known)
            self._learn(set().union(*split).difference(self.known))
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4")
            while len(self.known) > max(before, CACHED_WORDS):
                self.known.popitem()


    def count(self, texts: list[bytes | None]) -> list[int]:
        """The number of ids of each UTF-8 text."""
        return [len(ids) for ids in self.encode(texts)]


@cache
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share."""
    return WordEncoder(tokenizer)


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_count(text: Column, tokenizer_path: str | None = None) -> Column:
    """Each text's number of token ids, without an end id; none for a null text."""
    with open(tokenizer_path or _tokenizer_path(), encoding="utf-8") as f:
        tokenizer = SparkSession.active().sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return pd.Series(word_encoder(tokenizer.value).count(texts.tolist()), dtype="int64")

    return count(text.cast("binary"))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; a plain path is local."""
    local = re.fullmatch(r"(?:file:/*)?(/?[^:]*)", folder)
    if local:
        return fs.LocalFileSystem(), "/" + local[1].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                      order: list[Column] | None = None) -> DataFrame:
    """Write the ids of all texts to ``folder``, in ascending order of
    ``doc_id`` or of other columns, each document closed by ``end_id``.  Returns a
    row per file: ``partition``, ``number``, ``n_ids`` and ``start``, the ids before it.

    Null texts count as empty.  Rows without an id come first, and rows with
    one id follow each other by text.  A file appears under its name only when
    it is complete, so a repeated task replaces it by an equal one.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        encoder, partition, number = word_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        documents: list[np.ndarray] = []
        n_ids = 0

        def close() -> pd.DataFrame:
            name = f"tokens-{partition:06d}-{number:06d}.dac"
            hidden = f"{path}/_{uuid.uuid4().hex}"
            with store.open_output_stream(hidden) as out:
                out.write(encode_file(partition, number, doc_ids, documents))
            store.move(hidden, f"{path}/{name}")
            return pd.DataFrame({"partition": [partition], "number": [number], "n_ids": [n_ids]})

        for batch in batches:
            missing = batch["missing"].to_numpy()
            for i, (doc_id, ids) in enumerate(zip(batch["doc_id"].tolist(), encoder.encode(batch["text"].tolist()))):
                doc_ids.append(None if missing[i] else doc_id)
                documents.append(np.append(ids, np.uint32(end_id)))
                n_ids += len(ids) + 1
                if n_ids >= IDS_PER_FILE:
                    yield close()
                    number, n_ids, doc_ids, documents = number + 1, 0, [], []
        if documents:
            yield close()

    missing = F.col("doc_id").isNull()
    rows = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), missing.alias("missing"),
                       F.col("text").cast("binary").alias("text"),
                       F.struct(*(order or [~missing, F.col("doc_id")])).alias("place"))
    ordered = rows.repartitionByRange("place").sortWithinPartitions("place", "text").drop("place")
    files = reliable_checkpoint(ordered.mapInPandas(write, "partition long, number long, n_ids long"))
    # One row a file of millions of ids, so one task can add them up.
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """A row per document in the files of ``folder``: ``doc_id``, ``start`` and
    ``n_tokens`` in the whole sequence, and ``ids_crc32`` over its ids."""
    columns = "partition long, number long, doc_id long, offset long, n_tokens long, ids_crc32 long"
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content)
                ids, borders = file.ids().astype("<u4"), file.borders.astype(np.int64)
                yield pd.DataFrame({
                    "partition": file.partition, "number": file.number,
                    "doc_id": pd.array(file.doc_ids, dtype="Int64").copy() if not file.missing.any()
                    else pd.Series(file.doc_ids, dtype="Int64").mask(file.missing.astype(bool)),
                    "offset": borders[:-1], "n_tokens": np.diff(borders),
                    "ids_crc32": [crc32(ids[a:b].tobytes()) for a, b in zip(borders, borders[1:])]})

    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.dac").load(folder).select("content")
    return stored.mapInPandas(read, columns).join(files, ["partition", "number"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenise(docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Write ``docs`` as token files below the shared folder and read them back."""
    spark = docs.sparkSession
    folder = run_dir(spark, "tokens")
    files = write_token_files(docs, _tokenizer_path(), folder, order=order)
    return read_token_files(spark, folder, files)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every stored document's token ids."""
    return tokenise(spark.read.parquet(f"{tables}/documents.parquet"))
