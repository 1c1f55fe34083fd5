"""Token ids of documents in compressed, searchable files.

A shard holds the documents of one id range as a wavelet matrix: sixteen bit-planes, one for each
bit of a token id from the highest down, each plane in the order that sorting by the planes above
leaves. With the number of set bits before every 512th position stored beside them, one file gives any
token by position, counts a token up to a position, and finds its occurrences, without being unpacked.
Shards are rows of Parquet files, so any storage that Spark reaches can hold them.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from hazecast.llm.common import BLANKS, documents, id_block
from hazecast.session import job_dir

LEVELS = 16
STEP = 512
END = 2
"""Token id that closes each document."""
NO_ID = -(1 << 63)
"""Stands for a null doc_id in a shard; such documents come first."""
ONE_BLANK = bytes.maketrans(BLANKS.encode(), b" " * len(BLANKS))
SHARD = "shard long, doc_ids binary, lengths binary, planes array<binary>, ranks array<binary>"


class WordEncoder:
    """Encodes texts by their distinct words.

    It gives what the tokenizer gives for the whole text if that drops white space, lower-cases, and never
    joins letters with other characters, as ``word_bpe_49k.json`` does. Special tokens are found before it lower-cases,
    so a word keeps its case if lower-casing would make one of it.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        latin = filter(str.isalpha, map(chr, range(0x80, 0x250)))
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in latin if c == c.lower()}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def words(self, text: str | None) -> list[str]:
        """The text's words in lower case, as far as that leaves their ids the same."""
        plain = (text or "").encode().translate(ONE_BLANK)
        lower = plain.lower().decode()
        words, special = lower.split(" "), [s for s in self.special if s in lower]
        if special:
            words = [own if any(s in w for s in special) else w for w, own in zip(words, plain.decode().split(" "), strict=True)]
        return words

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, END after each; number of ids per text)."""
        known, end = KnownWords(self), np.uint16(END).tobytes()
        found = [b"".join(map(known.__getitem__, self.words(text))) + end for text in texts]
        return np.frombuffer(b"".join(found), np.uint16), np.array([len(x) // 2 for x in found], np.int64)


class KnownWords(dict):
    """Ids of words as bytes, 16 bits each, found when a word is first asked for."""

    def __init__(self, encoder: WordEncoder) -> None:
        self.encoder, self.merge = encoder, encoder.tokenizer.model.tokenize
        self.letters: dict[str, bytes | None] = {}  # of small Latin letters without the marks after them, which many words share

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        if not letters or (ids := self.letter_ids(letters)) is None:
            ids = array("H", self.encoder.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif len(letters) < len(word):
            ids += self[word[len(letters) :]]
        self[word] = ids
        return ids

    def letter_ids(self, letters: str) -> bytes | None:
        """Ids of a word of small Latin letters, straight from the model; None for any other."""
        if letters not in self.letters:
            plain = letters if letters.isascii() else letters.translate(self.encoder.letters)
            is_plain = letters.isalpha() and letters.islower() and len(plain) == len(letters.encode())
            self.letters[letters] = array("H", [t.id for t in self.merge(plain)]).tobytes() if is_plain else None
        return self.letters[letters]


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class WaveletMatrix:
    """Token ids as bit-planes with rank, select and access."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]) -> None:
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]
        self.zeros = [n - self._ones(k, n) for k in range(LEVELS)]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Planes, and set bits before each STEP positions of each plane."""
        planes, ranks = [], []
        for level in range(LEVELS):
            bit = (ids >> np.uint16(LEVELS - 1 - level)) & 1 == 1
            packed = np.packbits(bit)
            padded = np.pad(packed, (0, -len(packed) % (STEP // 8))).reshape(-1, STEP // 8)
            ones = np.bitwise_count(padded).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32).tobytes())
            ids = np.concatenate([ids[~bit], ids[bit]])
        return planes, ranks

    def _ones(self, level: int, end: int) -> int:
        """Set bits before position ``end``."""
        block, plane = end // STEP, self.planes[level]
        part = plane[block * STEP // 8 : end // 8]
        last = int(plane[end // 8]) >> (8 - end % 8) if end % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(part).sum()) + last.bit_count()

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for level in range(LEVELS):
            bit, ones = self._bit(level, at), self._ones(level, at)
            token = 2 * token + bit
            at = self.zeros[level] + ones if bit else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        start = 0
        for level in range(LEVELS):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> (LEVELS - 1 - level) & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def rank(self, token: int, end: int) -> int:
        """Occurrences of a token before position ``end``."""
        start, end = self._range(token, end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """Position of the occurrence number ``k``, from 0; -1 if there are fewer."""
        start, end = self._range(token, self.n)
        at = start + k
        if not 0 <= k < end - start:
            return -1
        for level in reversed(range(LEVELS)):
            bit = token >> (LEVELS - 1 - level) & 1
            wanted = at - self.zeros[level] if bit else at
            low, high = 0, self.n - 1  # the last position with as many equal bits before it
            while low < high:
                middle = (low + high + 1) // 2
                ones = self._ones(level, middle)
                low, high = (middle, high) if (ones if bit else middle - ones) <= wanted else (low, middle - 1)
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        ids = np.zeros(self.n, np.uint16)
        for level in reversed(range(LEVELS)):
            bit = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[: self.zeros[level]]
            above[bit] = ids[self.zeros[level] :] | np.uint16(1 << (LEVELS - 1 - level))
            ids = above
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode all texts and write one compressed shard for each range of 4,096 doc_ids.

    Documents lie in ascending order of doc_id, rows that share one in order of their text, and each ends
    with ``END``. Null texts are empty. Documents without doc_id come first.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, lengths = word_encoder(tokenizer).encode(rows.column("text").to_pylist())
        planes, ranks = WaveletMatrix.build(ids)
        doc_ids = rows.column("doc_id").to_numpy().astype(np.int64)
        shard = [rows.column("shard")[0].as_py()], [doc_ids.tobytes()], [lengths.astype(np.uint32).tobytes()], [planes], [ranks]
        types = pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(shard, types, strict=True)], ["shard", "doc_ids", "lengths", "planes", "ranks"])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = docs.select(id_block(doc_id).alias("shard"), doc_id.alias("doc_id"), "text")
    rows.groupBy("shard").applyInArrow(build, SHARD).write.option("compression", "zstd").parquet(path)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, WaveletMatrix]]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard, doc_ids, lengths, planes, ranks = (c[i].as_py() for c in batch.columns)
            lengths = np.frombuffer(lengths, np.uint32).astype(np.int64)
            yield shard, np.frombuffer(doc_ids, np.int64), lengths, WaveletMatrix(int(lengths.sum()), planes, ranks)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of each document in the files at ``path``.

    ``start`` is the number of tokens before the document in all shards, and ``tokens`` has its ids as
    little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, doc_ids, lengths, matrix in _shards(batches):
            ids, starts = matrix.decode().astype("<u4"), np.cumsum(lengths) - lengths
            for some in np.array_split(np.arange(len(doc_ids)), len(doc_ids) // 256 + 1):
                tokens = [ids[starts[i] : starts[i] + lengths[i]].tobytes() for i in some]
                columns = np.full(len(some), shard), doc_ids[some], starts[some], lengths[some], tokens
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "doc_id", "start", "n_tokens", "tokens"])

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(np.frombuffer(x, np.uint32).sum(dtype=np.int64)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["shard", "size"])

    stored = spark.read.schema(SHARD).parquet(path)
    sizes = stored.select("shard", "lengths").mapInArrow(size, "shard long, size long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    parts = stored.mapInArrow(unpack, "shard long, doc_id long, start long, n_tokens long, tokens binary")
    offsets = F.broadcast(offsets)  # 16 bytes for 4,096 documents
    return parts.join(offsets, "shard").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "tokens"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, at) for each occurrence of a token, ``at`` counted within its document."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, lengths, matrix in _shards(batches):
            at = np.array([matrix.select(token, k) for k in range(matrix.rank(token, matrix.n))], np.int64)
            ends = np.cumsum(lengths)
            which = np.searchsorted(ends, at, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[which]), pa.array(at - (ends - lengths)[which])], ["doc_id", "at"])

    found = spark.read.schema(SHARD).parquet(path).mapInArrow(look, "doc_id long, at long")
    return found.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "at")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, and describe each one's tokens as the written files give them back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(documents(spark, folder), path := job_dir(spark, "tokens"), tokenizer)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
