"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

The text is normalised by the model's compiled character map: at each place the
longest prefix found in the map is replaced, and every byte of the result
remembers the source byte it came from. Piece boundaries in the normalised text
are then projected through that alignment, so that piece i covers the source
bytes from starts[i] up to starts[i + 1] (the last one up to the end).

Nulls and odd rows: a null text is encoded like an empty one, to the end id only;
null ids and repeated rows are kept as they are.
"""

from __future__ import annotations

import os
from typing import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from acbflow.llm.common import text_or_empty

SPACE = "▁"
ROWS_AT_ONCE = 256


class CharacterMap:
    """The compiled map: a double-array trie of source prefixes, and the texts that replace them."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest prefix in the map at this place, and its replacement."""
        found, node = None, 0
        node ^= self._offset(self.units[0])
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[start : self.texts.index(b"\0", start)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class Codec:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto.FromString(model)
        self.spec, kind = proto.normalizer_spec, model_format.ModelProto.SentencePiece
        self.map = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        sizes = {kind.CONTROL: lambda p: 0, kind.BYTE: lambda p: 1}
        self.sizes = np.array([sizes.get(p.type, lambda p: len(p.piece.encode()))(p) for p in proto.pieces], np.int64)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix

    def alignment(self, source: bytes) -> np.ndarray:
        """The source byte behind each byte of the normalised text, and the end."""
        wide = len(SPACE.encode()) if self.spec.escape_whitespaces else 1
        if self.map is None and not self.spec.remove_extra_whitespaces:
            repeats = np.where(np.frombuffer(source, np.uint8) == 0x20, wide, 1)
            body = np.repeat(np.arange(len(source)), repeats)
        else:
            body = np.array(self._mapped(source, wide), np.int64)
        extra = np.full(wide if self.spec.add_dummy_prefix and len(body) else 0, 0 if not self.suffix else len(source))
        if not self.suffix and len(body):
            extra[:] = body[0]
        return np.concatenate((body, extra, [len(source)]) if self.suffix else (extra, body, [len(source)]))

    def _mapped(self, source: bytes, wide: int) -> list[int]:
        """Longest-prefix replacement, place by place; runs of spaces shrink to one where the model asks for it."""
        at, out, spaces, shrink = 0, [], [], self.spec.remove_extra_whitespaces
        while at < len(source):
            found = self.map and self.map.longest(source, at)
            if not found:
                size = next(i for i in range(1, 5) if at + i == len(source) or source[at + i] & 0xC0 != 0x80)
                found = size, source[at : at + size]
            for byte in found[1]:
                if byte != 0x20:
                    out += spaces[: wide if shrink else None] if out or not shrink else []
                    spaces = []
                    out.append(at)
                else:
                    spaces += [at] * wide
            at += found[0]
        return out + (spaces if not shrink else [])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids without the end id, and the source byte at which each piece starts."""
        ids, source = np.array(self.library.encode(text), np.int32), text.encode()
        sizes, unknown = self.sizes[ids], ids == self.library.unk_id()
        if unknown.any():
            surfaces = self.library.encode(text, out_type=str)
            sizes[unknown] = [len(surfaces[i].encode()) for i in np.flatnonzero(unknown)]
        ends, aligned = np.cumsum(sizes), self.alignment(source)
        if len(ends) and ends[-1] != len(aligned) - 1:
            raise ValueError("the pieces do not cover the normalised text")
        return ids, aligned[ends - sizes]


def encode_documents(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ids (with the end id), starts (source byte of each id) and decoded of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one model file, well below a megabyte

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        end = codec.library.eos_id()
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                texts = part.column(1).to_pylist()
                ids, starts = [], []
                for t in texts:
                    own, begin = codec.encode(t)
                    ids.append(np.append(own, np.int32(end)))
                    starts.append(np.append(begin, len(t.encode())).astype(np.int32))
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (ids, starts)]
                decoded = pa.array([codec.library.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *lists, decoded], ["doc_id", "ids", "starts", "decoded"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>, starts array<int>, decoded string")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The bytes of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
