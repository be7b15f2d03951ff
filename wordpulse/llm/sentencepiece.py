"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer. Its pieces, scores and settings are read
here and rebuilt as a pipeline of the tokenizers library: spaces become the
marker U+2581, one marker goes before the text, and characters outside the
vocabulary fall back to their bytes.

Where pieces hold the marker at their start only, a text's ids are those of its
words in turn, each with the spaces before it, and distinct words are encoded once.
Models with pieces that reach across spaces get whole texts.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, normalizers
from tokenizers.models import BPE, Unigram

from wordpulse.llm.files import text_slices
from wordpulse.llm.tables import read

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, PAIRS = 1, 2


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        length = {1: 8, 5: 4}.get(kind) or number()
        yield tag >> 3, message[at : at + length]
        at += length


@dataclass
class Model:
    """What a model file says."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    method: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    space_before: bool = True
    single_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        """The model in the bytes of its file."""
        model = cls()
        for part, value in fields(data):
            if part == 1:
                piece = dict(fields(value))
                model.pieces.append(piece.get(1, b"").decode())
                model.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                model.kinds.append(piece.get(3, NORMAL))
            elif part == 2:
                trainer = dict(fields(value))
                model.method, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif part == 3:
                rules = dict(fields(value))
                model.charsmap = rules.get(2, b"")
                model.space_before, model.single_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make a piece, those of the best score first."""
        known = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds, strict=True)) if k == NORMAL}
        ranked = sorted(known, key=lambda p: (-self.scores[known[p]], known[p]))
        return [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in known and p[i:] in known]

    def tokenizer(self) -> Tokenizer:
        """The same model for the tokenizers library, for texts whose spaces are in place."""
        unknown = self.kinds.index(UNKNOWN)
        if self.method == PAIRS:
            model = BPE({p: i for i, p in enumerate(self.pieces)}, self.merges(), unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=self.byte_fallback)
        elif self.method == UNIGRAM:
            model = Unigram(list(zip(self.pieces, self.scores, strict=True)), unk_id=unknown, byte_fallback=self.byte_fallback)
        else:
            raise ValueError("only unigram and pair-merging models are supported")
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
        return tokenizer


class Codec:
    """Encodes and decodes texts; words seen lately are kept."""

    MOST = 150_000
    LOT = 500  # new words encoded at once; the library holds far more for each than its ids
    WORDS = re.compile(" +[^ ]*|[^ ]+")

    def __init__(self, data: bytes) -> None:
        """`data`: the bytes of a model file."""
        self.model = Model.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.spelled = [
            bytes([int(p[3:5], 16)]) if k == BYTE else p.replace(MARKER, " ").encode()
            for p, k in zip(self.model.pieces, self.model.kinds, strict=True)
        ]
        self.across = any(MARKER in p.lstrip(MARKER) for p in self.model.pieces)
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}  # those not needed since `known` last grew too large

    def spaced(self, text: str) -> str:
        """The text with its characters and spaces as the model wants them."""
        if self.model.charsmap:
            text = normalizers.Precompiled(self.model.charsmap).normalize_str(text)
        if self.model.single_spaces:
            text = " ".join(x for x in text.split(" ") if x)
        return " " * bool(text and self.model.space_before) + text

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        spaced = [self.spaced(t or "") for t in texts]
        if self.across:
            return [np.array(x.ids, "<i4") for x in self.tokenizer.encode_batch_fast(spaced, add_special_tokens=False)]
        parts = [self.WORDS.findall(t) for t in spaced]
        if len(self.known) > self.MOST:
            self.known, self.old = {}, self.known
        new = set().union(*parts) - self.known.keys()
        self.known.update((w, self.old[w]) for w in new & self.old.keys())
        new = list(new - self.known.keys())
        for at in range(0, len(new), self.LOT):
            lot = new[at : at + self.LOT]
            for word, found in zip(lot, self.tokenizer.encode_batch_fast(lot, add_special_tokens=False), strict=True):
                self.known[word] = np.array(found.ids, "<i4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), "<i4") for p in parts]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each row of ids."""
        found = [self._joined(x.tolist()) for x in ids]
        return [t[1:] if self.model.space_before and t.startswith(" ") else t for t in found]

    def _joined(self, ids: list[int]) -> str:
        """The pieces' bytes in turn; the library decodes ids whose bytes are not UTF-8."""
        try:
            return b"".join(map(self.spelled.__getitem__, ids)).decode()
        except UnicodeDecodeError:
            return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec_of(data: bytes) -> Codec:
    """The codec of this process, whose known words its tasks share."""
    return Codec(data)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """`docs` with columns ids, n_tokens and decoded_text added.

    The whole text is encoded; decoded_text is made from the ids alone. A null
    text counts as empty and has no ids. U+2581 in a text comes back as a space. Columns of `docs` with the added names
    are replaced.
    """
    with open(model_file, "rb") as file:
        data = file.read()
    docs = docs.drop("ids", "n_tokens", "decoded_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core, and threads keep memory of their own
        codec = codec_of(data)
        for batch in (part for whole in batches for part in text_slices(whole, 1_000_000)):
            ids = codec.encode(batch.column("text").to_pylist())
            lengths = np.array([len(x) for x in ids], np.int32)
            flat = np.concatenate(ids) if len(ids) else np.empty(0, np.int32)
            column = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column, pa.array(lengths), pa.array(codec.decode(ids), pa.string())], [*batch.schema.names, "ids", "n_tokens", "decoded_text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, ids array<int>, n_tokens int, decoded_text string")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of every document under the 32,000-piece model, and whether they give the text back."""
    found = encoded(read(spark, tables, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", "ids", "n_tokens", F.expr("decoded_text = coalesce(text, '')").alias("round_trip"))
