"""Packing documents into training sequences: concatenate and cut.

All documents' tokens form one long line, which is cut every 4096 tokens.  The
first pass turns texts into token ids and sums them up by partition; a prefix
sum over these totals gives every document its place in the line.  The second
pass cuts each document where windows end, so only the last sequence has room.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from starloom.llm.staging import Batches, running_total

SEQUENCE_TOKENS = 4096
#: The id that closes every document.
END_ID = 2
#: Words whose ids a worker remembers.
REMEMBERED = 300_000
#: Ids that one output batch holds, about.
_BATCH_IDS = 1 << 21


#: Lower-case letters of Western European alphabets, and all of ASCII but letters.
_LETTERS = "a-zß-öø-ÿœ"
_OTHER = re.compile(rf"[^\s!-@\[-`{{-~{_LETTERS}]|[^\S \t\n\r\f\v]")
#: How such text falls into tokens' words: contractions, letters, single digits, signs.
_PLAIN = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others from 256 on."""
    hidden = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Token ids of texts for vocabularies that never join tokens across white space.

    Maps words to their ids, as little-endian unsigned 32-bit numbers, and learns
    them when first asked.  Words of plain characters go straight to the
    vocabulary's model, all others through the full tokenizer; the ids are those
    of ``Tokenizer.encode`` either way.
    """

    def __init__(self, path: str):
        super().__init__()
        self._full = Tokenizer.from_file(path)
        #: Texts that hold one of the vocabulary's markers, such as an end-of-text sign, are encoded as a whole.
        self._markers = re.compile("|".join(re.escape(t.content.lower()) for t in self._full.get_added_tokens_decoder().values()) or r"(?!)")
        self._model = self._full.model
        self._ids = [i.to_bytes(4, "little") for i in range(self._full.get_vocab_size())]
        self._letters = _byte_letters()
        # The model may be called by itself only where the tokenizer's other
        # steps do what is assumed of them here.
        sample = "Hello zq*** a1b22. &&&. Éête, ciónñ straßeüö œuvre\t(x|y) x_y don't !'s 'lla\n"
        self._direct = True
        self._direct = self.encode(sample) == self._slow(sample)

    def _slow(self, text: str) -> bytes:
        return b"".join([self._ids[i] for i in self._full.encode(text, add_special_tokens=False).ids])

    def __missing__(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        self[word] = ids = b"".join([self._ids[t.id] for t in self._model.tokenize(letters)])
        return ids

    def encode(self, text: str) -> bytes:
        if not self._direct:
            return self._slow(text)
        if len(self) > REMEMBERED:
            self.clear()
        lower = text.lower()
        if self._markers.search(lower):
            return self._slow(text)
        if not _OTHER.search(lower):
            return b"".join(map(self.__getitem__, _PLAIN.findall(lower)))
        ids = []
        for word in text.replace("\n", " ").split(" "):
            if _OTHER.search(lower := word.lower()):
                ids.append(self._slow(word))
            else:
                ids += map(self.__getitem__, _PLAIN.findall(lower))
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's own encoder, which keeps its words from task to task."""
    return WordEncoder(path)


def _tokens(kind: T.DataType, tokenizer: str) -> tuple[Batches, T.StructType]:
    """The step from batches of ids (of type ``kind``) and texts to tokens, and the schema of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for some in range(0, batch.num_rows, 500):
                part = batch.slice(some, 500)
                ids = [encode(x or "") + end for x in part.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(sizes)], names=["doc_id", "ids", "doc_tokens"])

    return run, T.StructType().add("doc_id", kind).add("ids", T.BinaryType()).add("doc_tokens", T.LongType())


def tokenize(docs: DataFrame, doc_id: str, text: str, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, doc_tokens)``: each document's ids, closed by ``END_ID``; null text is empty.

    ``ids`` holds little-endian unsigned 32-bit numbers.  ``tokenizer`` is the
    path of a tokenizer file that every executor can open.
    """
    return docs.select(doc_id, text).mapInArrow(*_tokens(docs.schema[doc_id].dataType, tokenizer))


def pack_texts(docs: DataFrame, doc_id: str, text: str, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """What :func:`pack` gives for the tokens of ``docs``, with one Python worker for each task instead of two."""
    made_by = _tokens(docs.schema[doc_id].dataType, tokenizer)
    return _cut(running_total(docs.select(doc_id, text), "doc_tokens", "place", "tokens", made_by), length)


def pack(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut ``tokens(doc_id, ids, doc_tokens)`` into pieces of sequences.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence), ``padded_length`` of the sequence and the piece's ``ids``.  Every
    sequence is full but the last; that one is padded to ``length`` as well,
    unless its ids are a power of two in number.  An empty table gives no rows.
    """
    return _cut(running_total(tokens, "doc_tokens", "place", "tokens"), length)


def _cut(line: DataFrame, length: int) -> DataFrame:
    """The pieces of a line of documents, each with its ``place`` there."""
    kind = line.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            sizes, places = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            cuts = (places + sizes - 1) // length - places // length + 1
            groups = np.searchsorted(np.cumsum(sizes), np.arange(_BATCH_IDS, sizes.sum() + _BATCH_IDS, _BATCH_IDS), side="right") if len(sizes) else []
            bounds = np.unique(np.concatenate([[0], groups, [len(sizes)]])).astype(int)
            for a, b in zip(bounds[:-1], bounds[1:]):
                row = np.repeat(np.arange(a, b), cuts[a:b])
                nth = np.arange(len(row)) - np.repeat(np.cumsum(cuts[a:b]) - cuts[a:b], cuts[a:b])
                sequence = places[row] // length + nth
                begin = np.maximum(sequence * length, places[row])
                end = np.minimum((sequence + 1) * length, places[row] + sizes[row])
                start = begin - places[row]
                texts = batch.column(1).slice(a, b - a).to_pylist()
                ids = [texts[r - a][4 * x : 4 * y] for r, x, y in zip(row, start, start + end - begin)]
                numbers = [start, end - begin, sizes[row], sequence, begin - sequence * length]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, numbers), pa.array(ids, pa.binary())], names=names)

    total = line.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    pieces = line.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    rest = total % length
    last = rest if rest & (rest - 1) == 0 and rest else length
    padded = F.when(F.col("sequence_id") == total // length, last).otherwise(length).cast("long")
    return pieces.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", padded.alias("padded_length"), "ids")


def sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """``(sequence_id, input_ids)``: whole sequences as binary ids, padded with ``pad_id``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"), F.first("padded_length").alias("n"))
    body = F.concat_ws("", F.transform("parts", lambda p: p["ids"]))
    pad = pad_id.to_bytes(4, "little").hex().upper()
    room = (F.col("n") - F.length(body) / 8).cast("int")
    return joined.select("sequence_id", F.unhex(F.concat(body, F.repeat(F.lit(pad), room))).alias("input_ids"))


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
