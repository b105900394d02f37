"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

A model file is compiled into three parts: the normaliser, which rewrites
characters; the pieces, each an arc that reads its characters and writes its id;
and byte fallback, arcs that write the bytes of a character without a piece. An
input composed with them is a lattice over its positions, and its encoding is the
path of least weight, where weights add up along a path.

In a unigram model an arc weighs minus the piece's score. In a byte-pair model
the merges decide, not a sum of scores: two pieces may follow each other only if
merging their joined characters leaves the border between them. Such a pair
weighs nothing and any other an infinite amount, which leaves one finite path,
the one that the merges produce.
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
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from coinflux.llm.columns import map_batches, without

SPACE = "▁"
#: Stretches that a worker remembers before it forgets those not met again; it remembers twice as many pairs of
#: pieces before it starts anew. Each takes at most about 300 bytes.
REMEMBERED = 100_000
#: Characters of the longest stretch that is remembered.
SHORT = 32
#: Characters at which the search for the longest beginning of a piece starts.
USUAL = 4
_NORMAL, _BYTE = ModelProto.SentencePiece.NORMAL, ModelProto.SentencePiece.BYTE


class Transducer(dict):
    """The compiled model; as a dictionary, it gives the ids of a stretch of normalised text, four bytes each."""

    def __init__(self, file: bytes) -> None:
        super().__init__()
        model = ModelProto.FromString(file)
        self.merging = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.rules = model.normalizer_spec
        self.library = SentencePieceProcessor(model_proto=file) if self.rules.precompiled_charsmap or self.rules.remove_extra_whitespaces else None
        self.arcs = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.written = {piece: np.int32(i).tobytes() for piece, (i, _) in self.arcs.items()}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
        self.raw = [p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else b"" for p in model.pieces]
        self.spoken = pa.array(self.raw, pa.binary())
        self.starts: dict[str, tuple[str, ...]] = {}
        """For each beginning of a piece, the arcs that read a part of it, longest first; its first character always has one."""
        for piece in sorted(self.arcs):
            arcs: tuple[str, ...] = (piece[0],)
            for n in range(1, len(piece) + 1):
                if n > 1 and piece[:n] in self.arcs:
                    arcs = (piece[:n], *arcs)
                arcs = self.starts.setdefault(piece[:n], arcs)
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.joint: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        # No path crosses a border that no piece crosses, so the stretches between such borders are encoded on their own.
        inside = {p[i : i + 2] for p in self.arcs for i in range(len(p) - 1)}
        if any(x != SPACE and y == SPACE or "\n" in (x, y) for x, y in inside):
            pattern = "(?s).+"
        else:
            # A word ends before a mark, unless some piece joins the two characters.
            joined, more = set(), {"_"}
            while more - joined:
                joined |= more
                letter = f"[^\\W\\d{re.escape(''.join(sorted(joined)))}]"
                more = {x for x, y in inside if re.match(letter, x) and not re.match(letter, y)}
            pattern = f"{SPACE}*(?:(?!{letter})[^{SPACE}\n])*{letter}+|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        self.stretches = re.compile(pattern)
        self.older: dict[str, bytes] = {}

    def normalise(self, text: str) -> str:
        if self.library:
            return self.library.normalize(text)
        return (SPACE if text and self.rules.add_dummy_prefix else "") + text.replace(" ", SPACE)

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a piece; None if merging its characters, best score first, leaves more than one part."""
        if piece not in self.halves:
            parts, halves = list(piece), ("", piece)
            while len(parts) > 1:
                pairs = [(-self.arcs[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.arcs]
                if not pairs:
                    halves = None
                    break
                at = min(pairs)[1]
                halves = (parts[at], parts[at + 1])
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = halves
        return self.halves[piece]

    def follows(self, left: str, right: str) -> bool:
        """Whether the arc from one piece (none at the start) to the next has a finite weight.

        Goes back in time through the parts on both sides of the border, undoing the
        later merge first; the border falls if two parts that stood there together
        had a better merge than the one that came next.
        """
        first, second = left, right
        arcs, stands = self.arcs, self.last_merge(right) is not None
        before_left = before_right = float("-inf")
        while stands and left:
            merged = arcs.get(left + right)
            # Of equal merges the one further left comes first.
            if merged and merged[1] > before_left and merged[1] >= before_right:
                stands = False
            elif len(left) == len(right) == 1:
                break
            elif len(right) == 1 or (len(left) > 1 and arcs[left][1] < arcs[right][1]):
                before_left, left = arcs[left][1], self.last_merge(left)[1]
            else:
                before_right, right = arcs[right][1], self.last_merge(right)[0]
        if self.pairs >= 2 * REMEMBERED:
            self.joint.clear()
            self.pairs = 0
        self.joint.setdefault(first, {})[second] = stands
        self.pairs += 1
        return stands

    def remember(self, text: str, ids: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[text] = ids
        return ids

    def __missing__(self, text: str) -> bytes:
        """Shortest path through one stretch, remembered if it is short."""
        if text in self.older:
            return self.remember(text, self.older[text])
        path, written = self.only_path(text) if self.merging else self.cheapest_path(text), self.written.get
        ids = b"".join([written(piece) or self.spelled(piece) for piece in path])
        return self.remember(text, ids) if len(text) <= SHORT else ids

    def spelled(self, character: str) -> bytes:
        """What is written for a character without a piece: the ids of its bytes, if the model has such."""
        if not self.bytes:
            return np.int32(self.unknown).tobytes()
        return np.array([self.bytes.get(b, self.unknown) for b in character.encode("utf-8", "replace")], dtype=np.int32).tobytes()

    def reads(self, text: str, at: int) -> tuple[str, ...]:
        """What the arcs from a position read, longest first; a character without a piece has one of its own."""
        starts, n = self.starts, USUAL
        found = starts.get(text[at : at + n])
        if found is None:
            while n > 1:
                n -= 1
                if (found := starts.get(text[at : at + n])) is not None:
                    return found
            return (text[at],)
        room = len(text) - at
        while n < room and (longer := starts.get(text[at : at + n + 1])) is not None:
            found, n = longer, n + 1
        return found

    def only_path(self, text: str) -> list[str]:
        """The path of finite weight: depth first, long arcs first.

        Every beginning of the text has one finite path too, so no position is reached twice.
        """
        path, untried, left = [], [], ""
        at, size, joint, reads = 0, len(text), self.joint, self.reads
        arcs = iter(reads(text, 0))
        while True:
            known = joint.get(left, {})
            for piece in arcs:
                if known[piece] if piece in known else self.follows(left, piece):
                    break
            else:
                arcs = untried.pop()
                at -= len(path.pop())
                left = path[-1] if path else ""
                continue
            path.append(piece)
            at += len(piece)
            if at == size:
                return path
            untried.append(arcs)
            arcs, left = iter(reads(text, at)), piece

    def cheapest_path(self, text: str) -> list[str]:
        """The path with the least sum of weights; a character without a piece weighs more than any path of pieces."""
        best: list[tuple[float, int]] = [(0.0, 0)] + [(float("inf"), 0)] * len(text)
        for at in range(len(text)):
            for piece in self.reads(text, at):
                score, end = self.arcs[piece][1] if piece in self.arcs else -1e6, at + len(piece)
                best[end] = min(best[end], (best[at][0] - score, at))
        path, at = [], len(text)
        while at:
            path.append(text[best[at][1] : at])
            at = best[at][1]
        return path[::-1]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.stretches.findall(self.normalise(text)))), dtype=np.int32)

    def gives_back(self, texts: list[str | None], ids: np.ndarray, ends: np.ndarray) -> list[bool | None]:
        """Whether decoding gives each text again; ``ids`` has those of all texts, and ``ends`` where each one's end, after a 0."""
        read = self.spoken.take(pa.array(ids))
        _, places, data = read.buffers()
        at, data = np.frombuffer(places, dtype=np.int32)[ends].tolist() if len(ids) else [0] * len(ends), memoryview(data or b"")
        skipped = b" " if self.rules.add_dummy_prefix else b""
        same: list[bool | None] = []
        for i, text in enumerate(texts):
            # Bytes that differ can still give the text, if it has replacement characters where they are no valid text.
            same.append(None if text is None else data[at[i] : at[i + 1]].tobytes() == (skipped if text else b"") + text.encode() or self.decode(ids[ends[i] : ends[i + 1]].tolist()) == text)
        return same

    def decode(self, ids: list[int]) -> str:
        """The text of some ids. Bytes that are no valid text become replacement characters."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


def model_file(path: str | None = None) -> bytes:
    """The bytes of a model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def compiled(file: bytes) -> Transducer:
    """The compiled model, which a worker keeps from task to task with all that it remembers."""
    return Transducer(file)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with ``ids``, ``n_ids`` and ``lossless``.

    ``lossless`` tells whether decoding the ids gives the text again; it is false
    for a text that holds the character that stands for a space. A null text has null ids, 0
    as their number and a null ``lossless``; an empty one has no ids. Input columns with these names are replaced.
    """
    kept = without(docs.select(*[f"`{c}`" for c in keep]) if keep else docs, "ids", "n_ids", "lossless")
    given = docs.select(*[f"`{c}`" for c in kept.columns], F.col(text_col).alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(shared.value)
        for batch in batches:
            texts = batch.column(-1).to_pylist()
            found = [transducer.encode(text or "") for text in texts]
            counts = np.array([len(x) for x in found], dtype=np.int32)
            ids, ends = np.concatenate([np.zeros(0, dtype=np.int32), *found]), np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            same = transducer.gives_back(texts, ids, ends)
            lists = pa.ListArray.from_arrays(pa.array(ends, mask=np.array([text is None for text in texts] + [False])), pa.array(ids))
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, lists, pa.array(counts), pa.array(same, pa.bool_())], [*batch.schema.names[:-1], "ids", "n_ids", "lossless"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields)
    return given.transform(map_batches, encode, f"{fields}ids array<int>, n_ids int, lossless boolean")


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``text``, decoded from its ids; null for null ids. An input column named ``text`` is replaced."""
    kept = without(encoded, "text")
    given = kept.select("*", F.col(ids_col).alias("__ids"))
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(shared.value)
        for batch in batches:
            texts = [None if ids is None else transducer.decode(ids) for ids in batch.column(-1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(batch.num_columns - 1)], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields)
    return given.transform(map_batches, decode, f"{fields}text string")
