"""Language identification with n-gram filters that answer for all languages at once.

Each language has a Bloom filter of the character n-grams usual in it. The
filters are kept in slices: a table whose entry at a hash position has a bit
for each of 64 languages, so that a few look-ups joined by AND tell all of them
that have an n-gram. More languages take more tables. A text's n-grams are counted per language, the counts are
corrected for the filter's chance hits, and the highest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import stored
from ratewise.llm.text_arrays import mixed

UNKNOWN = "und"
SIZES = (2, 3, 4)
LOOKUPS = 3
#: Languages that share a table: the bits of an entry.
TABLE_LANGUAGES = 64
#: Characters handled at a time; each takes some 250 bytes while its n-grams are looked up.
_BLOCK_CHARS = 1 << 17


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


_letters: np.ndarray | None = None


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' letter n-grams, the text of each, and whether a text has letters.

    Letters are lower-cased, everything else counts as a space, and runs of
    spaces as one.
    """
    global _letters
    if _letters is None:
        _letters = _letter_table()
    joined = "\n".join(t.lower().replace("\n", " ") for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = codes == 10
    is_letter = _letters[codes]
    row = np.cumsum(breaks) - breaks
    keep = is_letter.copy()
    keep[0] = True
    keep[1:] |= is_letter[:-1] | breaks[:-1]
    codes, row, is_letter = np.where(is_letter, codes, 32)[keep].astype(np.uint64), row[keep], is_letter[keep]
    has = np.zeros(len(texts) + 1, bool)
    has[row[is_letter]] = True
    hashes, rows = [], []
    for size in SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        packed = np.full(n, size, np.uint64)
        for k in range(size):
            packed = packed * np.uint64(0x110000 + 1) + codes[k : k + n] if size < 4 else (packed ^ codes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        same = row[:n] == row[size - 1 :]
        hashes.append(packed[same])
        rows.append(row[:n][same])
    return mixed(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64), np.concatenate(rows) if rows else np.zeros(0, np.int64), has[:-1]


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of together at most a block's characters, or one text."""
    some, size = [], 0
    for t in texts:
        if some and size + len(t) > _BLOCK_CHARS:
            yield some
            some, size = [], 0
        some.append(t)
        size += len(t)
    if some:
        yield some


def _positions(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for k in range(LOOKUPS):
        yield ((hashes >> np.uint64(k * 21)) & np.uint64((1 << bits) - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Each row of ``tables`` has one entry per position with a bit for each of the next 64 ``languages``."""

    languages: list[str]
    tables: np.ndarray

    def __post_init__(self) -> None:
        self.bits = int(self.tables.shape[1]).bit_length() - 1
        each = [self._has(self.tables[k // TABLE_LANGUAGES], k).mean() for k in range(len(self.languages))]
        self.chance = np.array(each) ** LOOKUPS

    @staticmethod
    def _has(entries: np.ndarray, k: int) -> np.ndarray:
        return (entries >> np.uint64(k % TABLE_LANGUAGES)) & np.uint64(1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's language, and the share of its n-grams that are usual in it."""
        names, scores = [], []
        for some in _blocks(texts):
            hashes, row, has = _ngrams(some)
            total = np.maximum(1, np.bincount(row, minlength=len(some)))[: len(some)]
            share = np.zeros((max(1, len(self.languages)), len(some)))
            for first, table in zip(range(0, len(self.languages), TABLE_LANGUAGES), self.tables):
                masks = np.full(len(hashes), np.uint64(0xFFFFFFFFFFFFFFFF))
                for at in _positions(hashes, self.bits):
                    masks &= table[at]
                for k in range(first, min(first + TABLE_LANGUAGES, len(self.languages))):
                    share[k] = np.bincount(row, self._has(masks, k), len(some))[: len(some)] / total
            if self.languages:
                share = np.clip((share - self.chance[:, None]) / (1 - self.chance[:, None]), 0, 1)
            best = share.argmax(axis=0)
            known = has & bool(self.languages)
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
            scores.append(np.where(known, share[best, np.arange(len(some))], 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def train_filters(labelled: DataFrame, docs_per_language: int = 3000, ngrams_per_language: int = 20000, least_share: float = 0.02, table_bits: int = 19) -> LanguageFilters:
    """Filters learned from ``text`` and ``lang``, for every language that occurs.

    Training takes at most ``docs_per_language`` whole documents of each
    language, chosen by a hash of their text, and keeps the n-grams that occur
    in most of them and at least in ``least_share``, so that stray foreign
    words and wrong labels leave no trace. What reaches the driver is bounded by the
    number of languages times ``ngrams_per_language``.
    """
    clean = labelled.where("lang is not null and text is not null").select("lang", "text")
    # Copies count once, so that a language of few texts is learned however often they are repeated.
    counts = clean.groupBy("lang").agg(F.approx_count_distinct("text").alias("count")).collect()
    languages = sorted(r["lang"] for r in counts)
    tables = np.zeros((-(-len(languages) // TABLE_LANGUAGES), 1 << table_bits), np.uint64)
    if not languages:
        return LanguageFilters([], tables)
    # A share by hash of the text takes all copies or none, and needs no sort.
    size = {r["lang"]: max(1, r["count"]) for r in counts}
    wanted = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / size[lang]))])
    sample = clean.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < wanted[F.col("lang")] * (1 << 20))
    kind = "lang string, ngram bigint, docs bigint"

    def ngrams(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            frame = part.to_pandas()
            for lang, group in frame.groupby("lang"):
                for some in _blocks(group["text"].tolist()):
                    hashes, row, _ = _ngrams(some)
                    order = np.lexsort((row, hashes))
                    hashes, row = hashes[order], row[order]
                    fresh = np.ones(len(hashes), bool)
                    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
                    found, docs = np.unique(hashes[fresh], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.view(np.int64)), pa.array(docs)], ["lang", "ngram", "docs"])

    sample = stored(sample.distinct(), "language-id")
    taken = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    least = F.create_map(*[F.lit(x) for lang in languages for x in (lang, least_share * taken.get(lang, 0))])
    usual = sample.mapInArrow(ngrams, kind).groupBy("lang", "ngram").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least[F.col("lang")])
    ranked = usual.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("docs"), "ngram")))
    rows = ranked.where(F.col("rank") <= ngrams_per_language).select("lang", "ngram").toArrow().to_pandas()
    places = {lang: k for k, lang in enumerate(languages)}
    for lang, own in rows.groupby("lang")["ngram"]:
        table, k = divmod(places[lang], TABLE_LANGUAGES)
        for at in _positions(own.to_numpy().view(np.uint64), table_bits):
            tables[table, at] |= np.uint64(1 << k)
    return LanguageFilters(languages, tables)


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1): the language of a text, whole, and how much of it that language explains.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = filters.predict(["" if t is None else t for t in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predicted(text)
