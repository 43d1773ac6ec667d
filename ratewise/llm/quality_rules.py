"""Quality rules as a ledger: measure once, decide later.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule. A policy is a set of bits, so a new policy, or
the question what a rule costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules in the order of their bits: a condition over the ledger's measurements that holds when a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_or_long_words": "word_chars < 2 * n_words or word_chars > 14 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules that a document must pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


#: The least that any corpus asks for.
BASE = Policy("base", 1, ("few_words", "repeated_words"))
#: Running text for training.
PROSE = Policy("prose", 1, tuple(RULES))

_SPACE = r"\x20\x09-\x0D"
_SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits of a window's place in its text; the other bits hold its hash. Texts with more words keep the two apart.
_PLACE_BITS = 24


def _repeated_words(df: DataFrame, place_bits: int) -> DataFrame:
    """Add ``n_repeat_words`` to a frame with ``words``: words in three-word windows that the text has twice or more.

    Sorting hashes with their places in the low bits brings equal windows
    together; neighbours are then compared word by word.
    """
    low = (1 << place_bits) - 1
    every = "sort_array(transform(sequence(0, size(words) - 3), i -> {}))"
    hashed = "xxhash64(words[i], words[i + 1], words[i + 2])"
    packed = every.format(f"({hashed} & {~low}L) | cast(i as bigint)")
    apart = every.format(f"struct({hashed} as hash, i as place)")
    df = df.withColumn("windows", F.expr(f"case when size(words) between 3 and {low} then {packed} else array() end"))
    df = df.withColumn("many", F.expr(f"case when size(words) > {low} and size(words) >= 3 then {apart} else array() end"))

    def places(windows: str, near: str, place: str) -> str:
        """Places of the windows that equal a neighbour; ``near`` tells whether two hashes agree."""
        at = [place.format(f"{windows}[{i}]") for i in ("i", "i - 1", "i + 1")]
        same = f"({near} and slice(words, {{b}} + 1, 3) = slice(words, {at[0]} + 1, 3))"
        before, after = (same.format(a=f"{windows}[i]", o=f"{windows}[{o}]", b=b) for o, b in (("i - 1", at[1]), ("i + 1", at[2])))
        found = f"filter({windows}, (w, i) -> (i > 0 and {before}) or (i < size({windows}) - 1 and {after}))"
        return f"transform({found}, w -> {place.format('w')})"

    few = places("windows", f"({{a}} ^ {{o}}) between 0 and {low}", f"cast({{}} & {low} as int)")
    df = df.withColumn("repeated", F.expr(f"concat({few}, {places('many', '{a}.hash = {o}.hash', '{}.place')})"))
    covered = "size(array_distinct(flatten(transform(repeated, p -> sequence(p, p + 2)))))"
    return df.withColumn("n_repeat_words", F.expr(f"cast({covered} as bigint)"))


def _count_of(chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return (F.length("text") - F.length(F.translate("text", chars, ""))).cast("long")


def rule_ledger(docs: DataFrame, place_bits: int = _PLACE_BITS) -> DataFrame:
    """Measurements and failure bits of every document, one row for each row of ``docs``.

    Words are runs of anything but ASCII white space. Returns ``doc_id`` and

    * ``n_words``, ``word_chars`` (code points in words), ``n_capitals`` (A-Z)
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines`` with a word, and ``n_dup_lines`` of them that equal an earlier one
    * ``n_repeat_words``: words in three-word windows found twice or more
    * ``failures``: bit ``i`` is set if the document fails the ``i``-th of ``RULES``

    A null text is measured like an empty one: no words, so it fails ``few_words``.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bare = F.expr(f"trim(BOTH '{_SPACES}' FROM text)")
    split = text.select(
        "doc_id",
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{_SPACE}]+")).alias("words"),
        (F.length("text") - _count_of(_SPACES)).alias("word_chars"),
        _count_of(_CAPITALS).alias("n_capitals"),
        _count_of(_SYMBOLS).alias("n_symbols"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
    )
    measured = _repeated_words(split, place_bits).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_capitals", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    bits = " | ".join(f"(case when {rule} then {1 << i}L else 0L end)" for i, rule in enumerate(RULES.values()))
    return measured.withColumn("failures", F.expr(bits))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails ``policy``."""
    return F.col("failures").bitwiseAND(policy.mask) != 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it rejects, which dropping the rule would let in.

    Documents are first counted by their failure bits, of which there are few
    combinations, whatever the number of documents.
    """
    counts = ledger.groupBy(F.col("failures").bitwiseAND(policy.mask).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules]))
    each = counts.select("failed", "count", rules.alias("r")).select("failed", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )
