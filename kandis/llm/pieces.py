"""SentencePiece ids of texts, with the bytes of the original text that each piece covers.

A text is normalised first: the model's compiled character map replaces the longest prefix it
knows at each place, white space is tidied as the model asks, and every byte of the result
remembers which bytes of the source it came from.  The pieces found in the normalised text
are then projected back to the source through that record.  Which pieces those are is left to
the library's own merging.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from kandis.llm.arrow import slices

_SPACE = "▁"


class CharacterMap:
    """The compiled map of a model: a double-array trie from byte strings to replacements.

    Each unit of the trie holds the label that leads to it, whether a key ends below it, and
    the offset of its children.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self._texts = compiled[4 + size:]
        firsts = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x110000)]) if self._units and self._leads(c.encode())]
        self.starts = re.compile("[" + "".join(map(re.escape, firsts)) + "]") if firsts else None

    def _children(self, unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _leads(self, key: bytes) -> bool:
        """Whether any key of the map starts with these bytes."""
        at = self._children(self._units[0])
        for byte in key:
            at ^= byte
            unit = self._units[at]
            if unit & 0x800000FF != byte:
                return False
            at ^= self._children(unit)
        return True

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """The length of the longest key at ``start``, and what replaces it."""
        found, at = None, self._children(self._units[0])
        for i in range(start, len(data)):
            at ^= data[i]
            unit = self._units[at]
            if unit & 0x800000FF != data[i]:
                break
            at ^= self._children(unit)
            if unit >> 8 & 1:
                text = self._units[at] & 0x7FFFFFFF
                found = i + 1 - start, self._texts[text:self._texts.index(b"\0", text)]
        return found


class Normalised(NamedTuple):
    text: str
    first: np.ndarray
    """For every byte of ``text``, where the source bytes it came from start."""
    last: np.ndarray
    """And where they end."""


class PieceModel:
    """A SentencePiece model file, split into its normalisation and its merging."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            proto = ModelProto.FromString(file.read())
        self.library = SentencePieceProcessor(model_file=path)
        spec = proto.normalizer_spec
        self._map = CharacterMap(spec.precompiled_charsmap)
        self._prefix, self._tidy, self._escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self._suffix = proto.trainer_spec.treat_whitespace_as_suffix
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self._merges = SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = ModelProto.SentencePiece
        self._bytes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self._unknown = next((i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN), -1)

    def normalise(self, text: str) -> Normalised:
        """The text as the merging sees it, with the source of every byte."""
        data = text.encode()
        out, first, last = [], [], []
        done = 0

        def keep(end: int) -> None:
            out.append(data[done:end])
            first.append(np.arange(done, end))
            last.append(np.arange(done + 1, end + 1))

        if self._map.starts:
            at = seen = 0
            for m in self._map.starts.finditer(text):
                at, seen = at + len(text[seen:m.start()].encode()), m.start()
                if at < done or not (found := self._map.longest(data, at)):
                    continue
                keep(at)
                size, new = found
                out.append(new)
                first.append(np.full(len(new), at))
                last.append(np.full(len(new), at + size))
                done = at + size
        keep(len(data))
        raw = np.frombuffer(b"".join(out), np.uint8)
        first, last = np.concatenate(first), np.concatenate(last)
        if self._tidy:
            space = raw == 32
            use = ~(space & np.concatenate([[True], space[:-1]])[:len(space)])
            if use.any() and space[end := np.flatnonzero(use)[-1]]:
                use[end] = False
            raw, first, last = raw[use], first[use], last[use]
        if self._prefix and (len(raw) if self._tidy else data):
            edge = [len(data) if self._suffix else first[0] if len(first) else 0]
            joined = (lambda x, blank: np.concatenate([x, blank])) if self._suffix else (lambda x, blank: np.concatenate([blank, x]))
            raw, first, last = joined(raw, np.array([32], np.uint8)), joined(first, edge), joined(last, edge)
        if not self._escape:
            return Normalised(raw.tobytes().decode(), first, last)
        wide = np.where(raw == 32, len(_SPACE.encode()), 1)
        return Normalised(raw.tobytes().decode().replace(" ", _SPACE), np.repeat(first, wide), np.repeat(last, wide))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the text's pieces, and where in its UTF-8 bytes each starts and ends.

        Pieces of one replaced character all cover that whole character; the blank that a
        model puts before a text covers nothing.
        """
        norm = self.normalise(text)
        ids = np.array(self._merges.encode(norm.text), np.int32)
        sizes = self._bytes[ids]
        if self._unknown in ids:  # its pieces are as long as the text they stand for
            found = self._merges.encode(norm.text, out_type="immutable_proto").pieces
            sizes = np.array([len(p.surface.encode()) for p in found])
        ends = np.cumsum(sizes)
        return ids, norm.first[ends - sizes].astype(np.int32), norm.last[ends - 1].astype(np.int32)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids``, ``piece_starts``, ``piece_ends`` and ``decoded``.

    The ids are those that the library gives for the whole text, without begin and end ids;
    starts and ends are places in the text's UTF-8 bytes; ``decoded`` is the text that the ids
    stand for.  A null text counts as empty and has no pieces.  Repeated rows stay; columns of
    ``documents`` with these names are replaced.
    """
    new = StructType.fromDDL("piece_ids array<int>, piece_starts array<int>, piece_ends array<int>, decoded string")
    kept = documents.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for part in slices(batches, 200):
            found = [pieces.encode(t or "") for t in part[text].to_pylist()]
            edges = np.cumsum([0, *[len(ids) for ids, _, _ in found]], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(edges, np.concatenate(x)) for x in zip(*found, strict=True)]
            decoded = pa.array([pieces.library.decode(ids.tolist()) for ids, _, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, *lists, decoded], names=[*part.schema.names, *new.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *new.fields]))
