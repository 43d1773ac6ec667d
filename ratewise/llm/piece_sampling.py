"""Encode texts into SentencePiece pieces by sampling a segmentation, and decode them without loss.

All ways to cut a text into vocabulary pieces form a sampler. The forward pass
sums the probability of every prefix; the backward pass then draws one piece
after another from the end, so each segmentation comes up exactly as often as
its probability says. The draws are a function of the row's key, so a row is
always cut the same way, however the data are partitioned.

No piece crosses the start of a word, so the lattice falls apart into words.
The forward pass runs once for each distinct word of a block of texts, over all
of them at once.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_arrays import mixed

#: Spaces with the word after them, or one line break.
_UNITS = re.compile(r"\n| *[^ \n]+| +")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_CHARS = 750_000
_TABLE_BITS = 19


def _ascending(values: np.ndarray) -> np.ndarray:
    """A stable order of numbers from 0 up, 16 bits at a time, for which numpy sorts without comparing."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    rest = values >> 16
    while rest.any():
        order = order[np.argsort(rest[order].astype(np.uint16), kind="stable")]
        rest = rest >> 16
    return order


class PieceSampler:
    """Samples segmentations from a model's vocabulary, and decodes ids.

    A piece's probability follows from its rank by score (Zipf's law), raised
    to ``smoothing``: 1 mostly gives the usual cuts, 0 makes all cuts alike.
    Characters outside the vocabulary become byte pieces.
    """

    def __init__(self, model: bytes, smoothing: float = 1.0) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        byte_ids = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        if len(byte_ids) < 256:
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        #: What each id stands for.
        self.content = [b""] * sp.get_piece_size()
        for b, i in byte_ids.items():
            self.content[i] = bytes([b])
        # A trie of the pieces: a node and a character lead to a node, which may end a piece.
        steps: dict[int, int] = {}
        ends, chances = [-1], [0.0]
        for rank, i in enumerate(sorted((i for i in ids if not sp.is_byte(i)), key=lambda i: (-sp.get_score(i), i))):
            piece = sp.id_to_piece(i).replace("▁", " ")
            self.content[i] = piece.encode()
            if _UNITS.fullmatch(piece):
                at = 0
                for c in piece:
                    at = steps.setdefault(at << 21 | ord(c), len(ends))
                    if at == len(ends):
                        ends.append(-1)
                        chances.append(0.0)
                ends[at], chances[at] = i, -smoothing * np.log(rank + 3.0)
        self.ends, self.chances = np.array(ends, np.int32), np.array(chances)
        self.rare = -smoothing * np.log(len(ids) + 3.0)
        self.keys, self.nexts = np.full(1 << _TABLE_BITS, -1, np.int64), np.zeros(1 << _TABLE_BITS, np.int32)
        for key, to in steps.items():
            slot = (key * int(_STEP) & (1 << 64) - 1) >> (64 - _TABLE_BITS)
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.nexts[slot] = key, to

    def _step(self, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The trie nodes after one more character each; 0 where no piece goes on."""
        key = at.astype(np.int64) << 21 | codes
        slot = (key.view(np.uint64) * _STEP >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        held = self.keys[slot]
        out = np.where(held == key, self.nexts[slot], 0)
        todo = np.flatnonzero((held != key) & (held >= 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) % len(self.keys)
            held = self.keys[slot[todo]]
            out[todo] = np.where(held == key[todo], self.nexts[slot[todo]], 0)
            todo = todo[(held != key[todo]) & (held >= 0)]
        return out

    def _edges(self, codes: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the units: start, length, id (or minus the character, minus one) and log probability."""
        at, node, size, found = np.arange(len(codes)), np.zeros(len(codes), np.int32), 0, []
        while len(at):
            node = self._step(node, codes[at + size])
            size += 1
            piece = self.ends[node]
            hit = np.flatnonzero(piece >= 0)
            found.append((at[hit], np.full(len(hit), size), piece[hit], self.chances[node[hit]]))
            if size == 1:
                other = np.flatnonzero(piece < 0)
                found.append((other, np.ones(len(other), np.int64), (-codes[other] - 1).astype(np.int32), np.full(len(other), self.rare)))
            more = (node > 0) & (at + size < limit[at])
            at, node = at[more], node[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _lattice(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """The forward pass over distinct units.

        Returns each unit's last node, the first edge into each node, and for
        the edges, ordered by the node they lead to: the chance of this edge or
        one before it, the node it comes from (-1 at a unit's start), its piece.
        """
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        last = np.cumsum(sizes)
        first = np.repeat(last - sizes, sizes)
        start, size, piece, chance = self._edges(codes, np.repeat(last, sizes))
        # A node is the character that it follows. Nodes are numbered by their depth, so that each depth is one slice.
        depth = np.arange(len(codes)) - first
        order = _ascending(depth)
        number = np.empty(len(codes), np.int64)
        number[order] = np.arange(len(codes))
        into = number[start + size - 1]
        whence = np.where(start > first[start], number[start - 1], -1)
        by_node = _ascending(into)
        into, whence, piece, chance = into[by_node], whence[by_node], piece[by_node], chance[by_node]
        heads = np.searchsorted(into, np.arange(len(codes) + 1))
        levels = np.append(0, np.cumsum(np.bincount(depth)))
        total, upto = np.zeros(len(codes) + 1), np.empty(len(into))
        for a, b in zip(levels[:-1].tolist(), levels[1:].tolist()):
            x, y = heads[a], heads[b]
            group, own = heads[a:b] - x, into[x:y] - a
            weight = total[whence[x:y]] + chance[x:y]
            top = np.maximum.reduceat(weight, group)
            weight = np.exp(weight - top[own])
            mass = np.add.reduceat(weight, group)
            total[a:b] = top + np.log(mass)
            so_far = np.cumsum(weight / mass[own])
            upto[x:y] = so_far - own
        upto[heads[1:] - 1] = 1.0
        return number[last - 1], heads, upto, whence, piece

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' piece ids, one after another, and the number of ids up to each text's end.

        ``keys`` are unsigned 64-bit numbers; equal texts with equal keys get equal ids.
        """
        split = [_UNITS.findall(" " + t) if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        units = list(itertools.chain.from_iterable(split))
        if not units:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        which = dict(zip(dict.fromkeys(units), itertools.count()))
        last, heads, upto, whence, piece = self._lattice(list(which))
        node = last[np.fromiter(map(which.__getitem__, units), np.int64, len(units))]
        place = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        state = mixed(np.repeat(keys, counts) + place.astype(np.uint64) * _STEP)
        who, drawn, length = np.arange(len(node)), [], np.zeros(len(node), np.int64)
        while len(who):
            state = mixed(state + _STEP)
            edge, draw = heads[node], (state >> np.uint64(32)) * 2.0**-32
            on = np.flatnonzero(upto[edge] <= draw)
            while len(on):
                edge[on] += 1
                on = on[upto[edge[on]] <= draw[on]]
            drawn.append((who, piece[edge]))
            length[who] += 1
            node = whence[edge]
            more = node >= 0
            who, node, state = who[more], node[more], state[more]
        end = np.cumsum(length)
        ids = np.empty(end[-1], np.int32)
        for back, (who, which_piece) in enumerate(drawn):
            ids[end[who] - 1 - back] = which_piece
        ends = np.append(0, end)[np.cumsum(counts)]
        return self._spelled(ids, ends) if (ids < 0).any() else (ids, ends)

    def _spelled(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary (negative ids) as byte pieces."""
        odd = np.flatnonzero(ids < 0)
        spelled = [chr(-c - 1).encode("utf-8", "surrogatepass") for c in ids[odd].tolist()]
        size = np.ones(len(ids), np.int64)
        size[odd] = [len(s) for s in spelled]
        after = np.append(0, np.cumsum(size))
        out = np.repeat(ids, size)
        raw = np.frombuffer(b"".join(spelled), np.uint8)
        out[out < 0] = self.byte_ids[raw]
        return out, after[ends]

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.content.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


def encoded(docs: DataFrame, model_path: str, smoothing: float = 1.0, seed: int = 0) -> DataFrame:
    """``doc_id``, its sampled piece ids ``ids``, ``n_ids``, and whether they decode to the same text, ``lossless``.

    One row for each row of ``docs``, over whole texts. A null or empty text
    has no ids. The segmentation depends on ``doc_id``, the text and ``seed``
    only. The model file is read here and sent to the workers.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model.value, smoothing)
        for part in parts:
            texts = [t or "" for t in part.column(1).to_pylist()]
            keys = part.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            at = 0
            while at < len(texts):
                size, last = len(texts[at]), at + 1
                while last < len(texts) and size + len(texts[last]) <= _BLOCK_CHARS:
                    size += len(texts[last])
                    last += 1
                ids, ends = sampler.sample(texts[at:last], keys[at:last])
                offsets = np.append(0, ends)
                flat = ids.tolist()
                same = [sampler.decode(flat[a:b]) == t for a, b, t in zip(offsets[:-1].tolist(), ends.tolist(), texts[at:last])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)[at:last], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(np.diff(offsets)), pa.array(same)],
                    ["doc_id", "ids", "n_ids", "lossless"],
                )
                at = last

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    return keyed.mapInArrow(batches, f"doc_id {kind}, ids array<int>, n_ids bigint, lossless boolean")
