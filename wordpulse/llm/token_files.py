"""Token ids of texts in binary files with compressed document boundaries.

A file holds the ids of many documents in one array of 2- or 4-byte numbers, and
two Elias-Fano sequences: where each document ends, and its doc_id. Such a
sequence of n ascending numbers up to u takes about 2 + log2(u / n) bits for each:
the low bits of every number as they are, the high ones in unary. Sampled places
in the unary part let `select` find one number without reading all.

Layout, little-endian: 8 bytes `IDSEF001`; id width and number of documents as
64-bit numbers; both sequences; the ids. A sequence: its first number, largest
number less the first, low bits for each, lengths in bytes of the low and high
part, all 64 bits wide; the low part, the high part.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordpulse.llm.files import created, opened, text_slices
from wordpulse.llm.tables import partitions, read, saved
from wordpulse.session import run_dir

MARK = b"IDSEF001"
SAMPLE = 512
SIGNS = string.punctuation.encode()


class EliasFano:
    """An ascending sequence of whole numbers, repeats allowed."""

    def __init__(self, first: int, most: int, low_bits: int, n: int, low: bytes, high: bytes) -> None:
        self.first, self.most, self.low_bits, self.n, self.low, self.high = first, most, low_bits, n, low, high
        samples, seen = [], 0
        for at in range(0, len(high), 1 << 16):
            ones = self._ones(at, at + (1 << 16))
            samples.append(ones[-seen % SAMPLE :: SAMPLE])
            seen += len(ones)
        self.samples = np.concatenate([*samples, [8 * len(high)]]).astype(np.int64)

    def _ones(self, start: int, end: int) -> np.ndarray:
        """Places of the ones in some bytes of the unary part."""
        return np.flatnonzero(np.unpackbits(np.frombuffer(self.high[start:end], np.uint8), bitorder="little")) + 8 * start

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """The sequence of `values`, which are ascending."""
        values = np.asarray(values, np.int64)
        n, first = len(values), int(values[0]) if len(values) else 0
        rest = values - first
        most = int(rest[-1]) if n else 0
        low_bits = max(0, (most // max(n, 1)).bit_length() - 1)
        low = np.packbits(((rest[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros(n + (most >> low_bits) + 1, np.uint8)
        high[(rest >> low_bits) + np.arange(n)] = 1
        return cls(first, most, low_bits, n, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """Number i."""
        return int(self.stretch(i // SAMPLE)[i % SAMPLE])

    def stretch(self, k: int) -> np.ndarray:
        """The numbers from one sampled place, k, to the next."""
        start, end = self.samples[k : k + 2].tolist()
        ones = self._ones(start // 8, -(-end // 8))
        ones = ones[(ones >= start) & (ones < end)]
        at = k * SAMPLE
        low = np.frombuffer(self.low[at * self.low_bits // 8 : -(-(at + len(ones)) * self.low_bits // 8)], np.uint8)
        bits = np.unpackbits(low, bitorder="little")[: len(ones) * self.low_bits].reshape(len(ones), self.low_bits)
        return self.first + ((ones - np.arange(at, at + len(ones))) << self.low_bits) + bits @ (np.int64(1) << np.arange(self.low_bits))

    def __iter__(self) -> Iterator[int]:
        """Every number, a stretch of them at a time."""
        for k in range(len(self.samples) - 1):
            yield from self.stretch(k).tolist()

    def to_bytes(self) -> bytes:
        """As it stands in a file."""
        return np.array([self.first, self.most, self.low_bits, len(self.low), len(self.high)], "<i8").tobytes() + self.low + self.high

    @classmethod
    def from_file(cls, file: pa.NativeFile, n: int) -> EliasFano:
        """The sequence of n numbers that starts at the file's place."""
        first, most, low_bits, low, high = np.frombuffer(file.read(40), "<i8").tolist()
        return cls(first, most, low_bits, n, file.read(low), file.read(high))


def write_file(file: pa.NativeFile, doc_ids: np.ndarray | None, lengths: np.ndarray, ids: bytes, width: int) -> None:
    """Documents in ascending doc_id order; `ids` holds those of all of them, `width` bytes each.

    Without `doc_ids`, those of all documents are null, and the width is written as a negative number.
    """
    file.write(MARK + np.array([-width if doc_ids is None else width, len(lengths)], "<i8").tobytes())
    file.write(EliasFano.of(np.cumsum(lengths)).to_bytes())
    if doc_ids is not None:
        file.write(EliasFano.of(doc_ids).to_bytes())
    file.write(ids)


def read_file(file: pa.NativeFile) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of each document of a file, in order."""
    if file.read(8) != MARK:
        raise ValueError("not a file of token ids")
    width, n = np.frombuffer(file.read(16), "<i8").tolist()
    ends = EliasFano.from_file(file, n)
    doc_ids = EliasFano.from_file(file, n) if width > 0 else repeat(None, n)
    width, start = abs(width), 0
    for doc_id, end in zip(doc_ids, ends, strict=True):
        yield doc_id, np.frombuffer(file.read((end - start) * width), f"<u{width}")
        start = end


def only_letters(word: str) -> bool:
    """Whether a word has letters alone, also once a tokenizer has composed them and made them small."""
    return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())


class WordIds(dict):
    """Ids of each word seen lately, as bytes of `width` for each id.

    For tokenizers that never join text across white space, nor letters with signs: a
    text's ids are then those of its words in turn, and each word needs the tokenizer
    once only. So do words that differ by case, if it ignores that, or by signs at the
    end. When too many are known, those not seen since the last such time are forgotten.
    """

    MOST = 400_000

    def __init__(self, tokenizer: Tokenizer, width: int) -> None:
        super().__init__()
        self.tokenizer, self.kind = tokenizer, f"<u{width}"
        self.old: dict[bytes, bytes] = {}
        self.any_case = tokenizer.encode("Aa", add_special_tokens=False).ids == tokenizer.encode("aa", add_special_tokens=False).ids

    def stem(self, word: bytes) -> bytes:
        """The letters of a word that has only signs behind them, small if case is ignored; else the word."""
        letters = word.rstrip(SIGNS)
        if letters.isalpha():  # of ASCII alone
            return letters.lower() if self.any_case else letters
        return letters if only_letters(letters.decode()) else word

    def unknown(self, words: Iterable[bytes]) -> set[bytes]:
        """Those of `words` that need the tokenizer; ones that were forgotten last are known again."""
        new = {w for w in words if w not in self}
        again = {w: self.old[w] for w in new if w in self.old}
        self.update(again)
        return new - again.keys() if again else new

    def learn(self, words: list[bytes]) -> None:
        """Encode all new words at once, those of letters alone as one text."""
        if len(self) >= self.MOST:
            self.old = dict(self)
            self.clear()
        new = self.unknown(map(self.stem, self.unknown(words)))
        plain = [w for w in (x.decode() for x in new) if only_letters(w)]
        found = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
        word = np.array(found.word_ids, np.int64)
        if len(plain) and word[-1] + 1 == len(plain):
            ids = np.array(found.ids, self.kind)
            ends = np.searchsorted(word, np.arange(len(plain) + 1))
            self.update((w.encode(), ids[a:b].tobytes()) for w, a, b in zip(plain, ends, ends[1:], strict=False))

    def __missing__(self, word: bytes) -> bytes:
        stem = self.stem(word)
        if stem != word:
            signs = word[len(stem) :]
            value = self[stem] + self[signs] if signs else self[stem]
        else:
            value = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.kind).tobytes()
        self[word] = value
        return value

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one behind the other, and where each text's ids end. A null text has none."""
        split = compute.ascii_split_whitespace(compute.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        different = compute.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")[0].as_py().encode().split(b" ")
        self.learn(different)
        found = [self[w] for w in different]
        ids = np.frombuffer(b"".join(found), self.kind)
        size = np.fromiter(map(len, found), np.int64, len(found)) // ids.itemsize
        word = words.indices.to_numpy()
        sizes = size[word]
        ends = np.cumsum(sizes)
        at = np.repeat((np.cumsum(size) - size)[word] - (ends - sizes), sizes) + np.arange(sizes.sum())
        last = np.cumsum(compute.list_value_length(split).to_numpy())
        return ids[at], np.concatenate([[0], ends])[last]


@lru_cache(maxsize=2)
def word_ids(definition: str, width: int) -> WordIds:
    """The ids known to this process, which its tasks share."""
    return WordIds(Tokenizer.from_str(definition), width)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, file_bytes: int = 64_000_000) -> DataFrame:
    """Encode the whole text of each row of `docs` and write files to `folder`.

    Returns one row for each file: place (their order), address, documents and
    tokens. Files hold documents in ascending doc_id order, rows that share a doc_id one
    behind the other; `end_id` closes each document. A file ends with the document that
    fills `file_bytes`. A null text counts as empty. Documents with a null doc_id are in
    files of their own behind all others. The tokenizer, a file of the
    tokenizers library, must drop white space and split texts at it.
    """
    definition = Tokenizer.from_file(tokenizer_file).to_str()
    width = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        known = word_ids(definition, width)
        end = np.array([end_id], f"<u{width}").tobytes()
        for batch in chain.from_iterable(map(text_slices, batches)):
            ids, ends = known.encode(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), [0, *ends], ends, strict=False):
                yield doc_id, ids[a:b].tobytes() + end

    def written(doc_ids: list[int | None], ids: list[bytes], place: int) -> pa.RecordBatch:
        lengths = np.array([len(x) // width for x in ids])
        address, file = created(folder, ".ids")
        with file:
            write_file(file, None if doc_ids[0] is None else np.array(doc_ids), lengths, b"".join(ids), width)
        return pa.RecordBatch.from_pydict({"place": [place], "address": [address], "documents": [len(ids)], "tokens": [int(lengths.sum())]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        doc_ids, ids, size = [], [], 0
        for doc_id, found in encoded(batches):
            if ids and (size >= file_bytes or (doc_id is None) != (doc_ids[0] is None)):
                yield written(doc_ids, ids, place)
                doc_ids, ids, size, place = [], [], 0, place + 1
            doc_ids.append(doc_id)
            ids.append(found)
            size += len(found)
        if ids:
            yield written(doc_ids, ids, place)

    # The hash deals rows without a doc_id, or with one that many share, to several tasks.
    order = [F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    return saved(ordered.mapInArrow(write, "place long, address string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each document in the files."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, start in zip(batch.column("address").to_pylist(), batch.column("start").to_pylist(), strict=True):
                rows = []
                with opened(address) as file:
                    for doc_id, ids in read_file(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.sum("tokens").over(Window.orderBy("place")) - F.col("tokens")
    placed = files.select("place", "address", before.alias("start")).repartition(partitions(files.sparkSession), "place")
    return placed.mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token ids in binary files, read back from them."""
    folder = run_dir(spark, "ids")
    files = write_token_files(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, folder)
    return read_token_files(files)
