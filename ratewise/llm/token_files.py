"""Write documents as token ids in binary files for training, and read them back.

A file holds the ids of many documents, one after another, as fixed-width
numbers that a training job can map into memory. Where each document ends is
kept in Elias-Fano form: some two bits more for each document than the low bits
of its end, instead of 64, and still any end is found without reading the rest.
The documents' own ids, which ascend too, are kept the same way.

Spark writes and reads the files itself, so that they can lie on any file system
that it knows, and only those of finished tasks appear.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Magic, place of the file in the corpus, ids, documents, documents without an id, bytes of a token id, least document id.
_HEADER = struct.Struct(">8sQQQQQq")
_MAGIC = b"TOKENSEF"
#: Every how many documents a file notes where its bits are.
_STEP = 256
#: White space before which a text cannot be cut, and the places where it can: before a space with a word after it.
_SPACES = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?= \S)")
#: Letters or digits, perhaps with a mark after them, and perhaps the next line's first word. Byte-level tokenizers always cut
#: such a word around its mark and line break, and nowhere else.
_RUN = "(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+|[0-9]+)"
_PLAIN = re.compile(f" ?{_RUN}(?:[,.;:!?](?:\n{_RUN}[,.;:!?]?)?)?")
#: Characters handled at a time, and characters of words kept with their ids.
_STRETCH, _KNOWN = 1 << 18, 6 << 20


class Ascending:
    """Numbers that never fall, in Elias-Fano form.

    Each number's low bits are stored as they are. Its high part is a one in a
    row of bits, after as many zeros as the part says, so that the place of the
    ``i``-th one gives it back. Notes of every 256th one's place start the search.
    """

    def __init__(self, buffer: bytes, at: int = 0) -> None:
        self.size, last = struct.unpack_from("<QQ", buffer, at)
        self.bits = self._low_bits(self.size, last)
        lows = -(-self.size * self.bits // 8)
        highs = (self.size + (last >> self.bits)) // 8 + 1
        notes = -(-self.size // _STEP)
        self.low = np.frombuffer(buffer, np.uint8, lows, at + 16)
        self.high = np.frombuffer(buffer, np.uint8, highs, at + 16 + lows)
        self.notes = np.frombuffer(buffer, "<u4", notes, at + 16 + lows + highs)
        self.end = at + 16 + lows + highs + 4 * notes

    @staticmethod
    def _low_bits(size: int, last: int) -> int:
        return max(0, (last // max(1, size)).bit_length() - 1)

    @classmethod
    def packed(cls, values: np.ndarray) -> bytes:
        """The stored form of unsigned 64-bit ``values``."""
        size, last = len(values), int(values[-1]) if len(values) else 0
        bits = cls._low_bits(size, last)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(8 * ((size + (last >> bits)) // 8 + 1), np.uint8)
        high[ones] = 1
        parts = [np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"), ones[::_STEP].astype("<u4")]
        return struct.pack("<QQ", size, last) + b"".join(p.tobytes() for p in parts)

    def select(self, first: int, last: int) -> np.ndarray:
        """The numbers at places ``first`` to before ``last``."""
        if first >= last:
            return np.zeros(0, np.uint64)
        note = first // _STEP
        start = int(self.notes[note])
        after = -(-last // _STEP)
        stop = int(self.notes[after]) if after < len(self.notes) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start // 8 : stop // 8 + 1], bitorder="little")) + start // 8 * 8
        ones = ones[ones >= start][first - note * _STEP : last - note * _STEP]
        from_bit, to_bit = first * self.bits, last * self.bits
        low = np.unpackbits(self.low[from_bit // 8 : -(-to_bit // 8)], bitorder="little")[from_bit % 8 :][: to_bit - from_bit]
        low = low.reshape(last - first, self.bits).astype(np.uint64) << np.arange(self.bits, dtype=np.uint64)
        return ((ones - np.arange(first, last)).astype(np.uint64) << np.uint64(self.bits)) | low.sum(axis=1, dtype=np.uint64)


class TokenFile:
    """One file's documents, in order; ``buffer`` may be a memory map."""

    def __init__(self, buffer: bytes) -> None:
        magic, self.place, self.n_ids, self.size, self.nameless, width, self.least = _HEADER.unpack_from(buffer)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self.ids = np.frombuffer(buffer, f"<u{width}", self.n_ids, _HEADER.size)
        self._ends = Ascending(buffer, _HEADER.size + self.n_ids * width)
        self._names = Ascending(buffer, self._ends.end)

    @staticmethod
    def packed(place: int, names: list[int | None], sizes: list[int], ids: bytes, width: int) -> bytes:
        """A file of documents with ascending ``names`` (those without one first), of ``sizes`` ids each."""
        known = np.array([n for n in names if n is not None], np.int64)
        least = int(known[0]) if len(known) else 0
        header = _HEADER.pack(_MAGIC, place, len(ids) // width, len(names), len(names) - len(known), width, least)
        ends = np.cumsum(np.array(sizes, np.uint64), dtype=np.uint64)
        return header + ids + Ascending.packed(ends) + Ascending.packed(known.view(np.uint64) - np.uint64(least & (1 << 64) - 1))

    def ends(self, first: int = -1, last: int | None = None) -> np.ndarray:
        """Where the documents ``first`` to before ``last`` end; -1 gives the start of the file."""
        last = self.size if last is None else last
        ends = self._ends.select(max(first, 0), last).astype(np.int64)
        return np.append(0, ends) if first < 0 else ends

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document."""
        start, end = self.ends(i - 1, i + 1)
        return self.ids[start:end]

    def names(self) -> list[int | None]:
        """The documents' own ids."""
        known = (self._names.select(0, self.size - self.nameless) + np.uint64(self.least & (1 << 64) - 1)).view(np.int64)
        return [None] * self.nameless + known.tolist()


class WordTokenizer:
    """A tokenizer that encodes every different word once.

    Byte-level tokenizers never join what stands before a space and a word with
    what follows, so there a text can be cut and its words looked up. Texts for
    other tokenizers are encoded whole. Words of letters or digits go straight to the
    model, which saves the search for their bounds.
    """

    def __init__(self, definition: bytes) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.cuts = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not parts.get("normalizer")
        self.cuts = self.cuts and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts.get("added_tokens", ()))
        # Such words must not hold an added token.
        self.direct = self.cuts and parts["model"].get("type") == "BPE" and all("<" in t["content"] for t in parts.get("added_tokens", ()))
        self.model = self.tokenizer.model
        # The model reads bytes as characters that can be seen; bytes that cannot are counted on from 256.
        seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.visible = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in seen) if byte}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.packed = [i.to_bytes(self.width, "little") for i in range(self.tokenizer.get_vocab_size())]
        #: Bytes of text that each id stands for.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.sizes[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes[i] = len(token.content.encode())
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _words(self, text: str) -> list[str]:
        if not self.cuts:
            return [text]
        if "\0" in text or _SPACES.search(text):
            return _CUT.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def _stretches(self, text: str) -> Iterator[str]:
        at = 0
        while self.cuts and len(text) - at > _STRETCH:
            cut = _CUT.search(text, at + _STRETCH)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end
        yield text[at:]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of ``width`` bytes."""
        if self.held > _KNOWN:
            self.known, self.held = {}, 0
        known = self.known
        words = [self._words(t) for t in texts]
        new = [w for w in dict.fromkeys(itertools.chain.from_iterable(words)) if w not in known]
        self.held += sum(map(len, new))
        if self.direct:
            plain = [w for w in new if _PLAIN.fullmatch(w)]
            for some in ([w for w in plain if w.isascii()], [w for w in plain if not w.isascii()]):
                known.update(zip(some, self._plain_ids(some)))
            new = [w for w in new if w not in known]
        # Words with a space in front keep apart, so they are encoded as one text, and the bytes of text tell where each ends.
        spaced = [w for w in new if self.cuts and w[:1] == " "]
        ids = np.array(self._ids(["".join(spaced)])[0], f"<u{self.width}")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in spaced])) + 1
        raw, at = ids.tobytes(), 0
        for word, end in zip(spaced, (ends * self.width).tolist()):
            known[word], at = raw[at:end], end
        others = [w for w in new if not self.cuts or w[:1] != " "]
        for word, own in zip(others, self._ids(others)):
            known[word] = np.array(own, f"<u{self.width}").tobytes()
        return [b"".join(map(known.__getitem__, own)) for own in words]

    def _plain_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words that match ``_PLAIN``."""
        tokenize, packed = self.model.tokenize, self.packed
        text, line = "\0".join(words), chr(self.visible[10])
        if text.isascii():
            text = text.replace(" ", chr(self.visible[32])).replace("\n", line)
        else:
            text = text.encode().decode("latin-1").translate(self.visible)
        marks = {c: packed[tokenize(c)[0].id] for c in (*",.;:!?", line)}

        def ids(word: str) -> bytes:
            mark = marks.get(word[-1])
            found = b"".join([packed[t.id] for t in tokenize(word[:-1] if mark else word)])
            return found + mark if mark else found

        for word in text.split("\0") if words else ():
            if line in word:
                first, _, second = word.partition(line)
                yield ids(first) + marks[line] + ids(second)
            else:
                yield ids(word)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def blocks(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn, some texts at a time, and very long ones in parts."""
        some, size = [], 0
        for text in texts:
            if some and size + len(text) > _STRETCH:
                yield from self.encode(some)
                some, size = [], 0
            if len(text) > _STRETCH:
                yield b"".join(self.encode([part])[0] for part in self._stretches(text))
            else:
                some.append(text)
                size += len(text)
        yield from self.encode(some)


@functools.lru_cache(1)
def _tokenizer(definition: bytes) -> WordTokenizer:
    """The worker's tokenizer, which keeps the words that it knows from one task to the next."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, ids_per_file: int = 1 << 23) -> None:
    """Write the token ids of all ``docs``, in ascending order of ``doc_id``, as files in the new ``folder``.

    ``docs`` needs an integer ``doc_id`` and ``text``. Rows without a
    ``doc_id`` come first, and rows that share one follow each other. A null or
    empty text is just its end. A file holds about ``ids_per_file`` ids, more
    only for a single longer document. No documents give no files.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    ordered = texts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)

    def files(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(definition.value)
        width, end = tokenizer.width, end_id.to_bytes(tokenizer.width, "little")
        place = TaskContext.get().partitionId() << 32
        names, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            sizes = [len(own) // width for own in ids]
            return pa.RecordBatch.from_arrays([pa.array([TokenFile.packed(place, names, sizes, b"".join(ids), width)], pa.binary())], ["file"])

        for part in parts:
            for name, own in zip(part.column(0).to_pylist(), tokenizer.blocks([t or "" for t in part.column(1).to_pylist()])):
                if names and held + len(own) + width > ids_per_file * width:
                    yield packed()
                    place, names, ids, held = place + 1, [], [], 0
                names.append(name)
                ids.append(own + end)
                held += len(own) + width
        if names:
            yield packed()

    # The text writer puts the bytes of a value down as they are, with a line break after them that readers of the file pass over.
    written = ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string"))
    written.write.option("maxRecordsPerFile", 1).text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).where("length > 1").select("content")


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each file: its ``place`` in the corpus, and how many ids all files before it hold, ``start``."""
    number = "cast(conv(hex(substring(content, {}, 8)), 16, 10) as bigint)"
    sizes = _files(spark, folder).select(F.expr(number.format(9)).alias("place"), F.expr(number.format(17)).alias("n_ids"))
    # One row for each file is little enough for one task.
    before = F.sum("n_ids").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select("place", F.coalesce(before, F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, its file's ``place``, its first id's place in the file, ``first``, and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, with the end id last.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for content in part.column(0):
                file = TokenFile(content.as_buffer())
                ends, names = file.ends(), file.names()
                at = 0
                while at < file.size:
                    # As many documents as make up a stretch of ids, and one at least.
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + _STRETCH, "right")) - 1)
                    ids = pa.py_buffer(file.ids[ends[at] : ends[to]].astype("<u4"))
                    offsets = pa.py_buffer(((ends[at : to + 1] - ends[at]) * 4).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[at:to], pa.int64()), pa.array(np.full(to - at, file.place, np.int64)), pa.array(ends[at:to]), pa.Array.from_buffers(pa.binary(), to - at, [None, offsets, ids])],
                        ["doc_id", "place", "first", "ids"],
                    )
                    at = to

    return _files(spark, folder).mapInArrow(batches, "doc_id bigint, place bigint, first bigint, ids binary")
