"""Phrases whose words belong together, best first for each language.

A phrase of two to four words is cut in two wherever it can be; its score
compares how often it occurs with how often the parts do, at the worst cut.
Phrases are grown a word at a time, and only while they may still matter.  A
phrase that begins with the words q occurs at most as often as q, so its score
is at most ``2 f(q) / (f(first word of q) + f(q))``; the same holds for the
words it ends with.  Each language starts with a high limit, set by its best
word pairs, and grows only phrases whose bound at one end reaches it.  Once
enough phrases at or above the limit survive, none below can enter and the
language is settled; otherwise the limit is lowered and the search widens.

Every step counts one length of phrase over the whole texts.  The phrases that
may grow are handed to the tasks as marks of a fixed size (see ``marks``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.llm.marks import mark_table, marks_of
from fieldtally.llm.words import Words, blocks, byte_set, mix, runs_of, words_of
from fieldtally.operators.topk import top_n_per_group
from fieldtally.session import run_folder, ship_package

PIECE_ENDS = byte_set((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
_SEPARATORS = PIECE_ENDS | byte_set((0x20, 0x20), (0x09, 0x09))
#: Marks of a phrase: often enough, may grow to the right, may grow to the left.
OFTEN, RIGHT, LEFT = 1, 2, 4
#: The first limit of a language is the score of this many times ``top`` pairs; each further one takes in as many times more.
WIDEN = 8
#: Scores are whole numbers up to this.
TOP_SCORE = 1_000_000


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Words of each text, with hashes that differ by language."""
    words = words_of(batch["text"], _SEPARATORS)
    langs = words_of(batch["lang"], byte_set(), lower=False)
    seeds = np.zeros(batch.num_rows, np.uint64)
    # Mixed once more, since a word may be written like the name of a language.
    seeds[langs.counts() > 0] = mix(langs.hashes)
    return words, mix(words.hashes + np.repeat(seeds, words.counts()))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        words, hashes = _words(batch)
        found, at, n = np.unique(hashes, return_index=True, return_counts=True)
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        langs = batch["lang"].take(pa.array(words.text_of_word()[at]))
        yield pa.RecordBatch.from_arrays(
            [langs, pa.array(texts, pa.string()), pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))],
            names=["lang", "word", "w0", "n"],
        )


def _phrase_counts(length: int, table: np.ndarray):
    """Counts phrases made of words, or pairs, that occur often, if the phrase
    without its last word may grow to the right or the one without its first
    word to the left."""
    unit = min(2, length - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words, hashes = _words(batch)
            marks = marks_of(table, runs_of(hashes, length - 1))
            grows = ((marks[:-1] & RIGHT) | (marks[1:] & LEFT)) > 0
            often = marks_of(table, runs_of(hashes, unit)) & OFTEN > 0
            for k in range(length - unit + 1):
                grows &= often[k : k + len(grows)]
            ends_before = np.append(0, np.cumsum(PIECE_ENDS[words.data], dtype=np.int64))
            text, piece = words.text_of_word(), ends_before[words.starts]
            n, to = len(grows), length - 1
            same = (text[:n] == text[to : to + n]) & (piece[:n] == piece[to : to + n])
            starts = np.flatnonzero(grows & same)
            _, at, counts = np.unique(runs_of(hashes, length)[starts], return_index=True, return_counts=True)
            columns = [pa.array(hashes[starts[at] + k].view(np.int64)) for k in range(length)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts.astype(np.int64))], names=[*[f"w{k}" for k in range(length)], "n"]
            )

    return count


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = np.stack([c.to_numpy().view(np.uint64) for c in batch.columns[:-1]], axis=1)
        keys = runs_of(words.ravel(), words.shape[1])[:: words.shape[1]]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["marks"]], names=["key", "marks"])


def _keys(phrases: DataFrame, length: int, marks: Column) -> DataFrame:
    rows = phrases.select(*_columns(0, length), marks.cast("int").alias("marks"))
    return rows.mapInArrow(_hashed, "key long, marks int")


def collocation_score(count: Column, left: Column, right: Column) -> Column:
    """``2,000,000 * count / (left + right)``, rounded down; exact for any long."""
    wide = T.DecimalType(20, 0)
    doubled = F.lit(2 * TOP_SCORE).cast(T.DecimalType(7, 0)) * count.cast(wide)
    return F.call_function("div", doubled, left.cast(wide) + right.cast(wide))


def _columns(first: int, last: int) -> list[str]:
    return [f"w{k}" for k in range(first, last)]


def _with_parts(phrases: DataFrame, length: int, levels: dict[int, DataFrame]) -> DataFrame:
    """Add the counts of both parts at every cut, as l1, r1, l2, r2 and so on.
    A phrase is left out if a part was never counted: it is below the limit."""
    for k in range(1, length):
        for name, first, last in ((f"l{k}", 0, k), (f"r{k}", k, length)):
            part = levels[last - first].select(
                *[F.col(f"w{i}").alias(f"w{first + i}") for i in range(last - first)], F.col("n").alias(name)
            )
            phrases = phrases.join(part, _columns(first, last))
    return phrases


def _scored(phrases: DataFrame, length: int) -> DataFrame:
    """Rows (lang, w0, ..., n, l, r, score) at each phrase's worst cut."""
    cuts = [
        F.struct(
            collocation_score(F.col("n"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"),
            F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"),
        )
        for k in range(1, length)
    ]
    worst = F.array_min(F.array(*cuts))
    return phrases.select("lang", *_columns(0, length), "n", worst.alias("worst")).select(
        "lang", *_columns(0, length), "n", "worst.l", "worst.r", "worst.score"
    )


def _limits(pairs: DataFrame, wanted: int) -> DataFrame:
    """Rows (lang, limit): the score that ``wanted`` pairs reach, or 0 if the
    language has fewer pairs."""
    down = Window.partitionBy("lang").orderBy(F.desc("score"))
    totals = pairs.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("pairs"))
    reached = totals.withColumn("reached", F.sum("pairs").over(down))
    return reached.groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached") >= wanted, F.col("score"))), F.lit(0)).alias("limit")
    )


def _growth(phrases: DataFrame, length: int, words: DataFrame, limits: DataFrame) -> DataFrame:
    """Keys and marks of the phrases that may still begin or end one at the limit."""
    last = f"w{length - 1}"
    bounded = (
        phrases.join(words.select("lang", "w0", F.col("n").alias("first_n")), "w0")
        .join(words.select(F.col("w0").alias(last), F.col("n").alias("last_n")), last)
        .join(limits, "lang")
    )

    def reaches(end: str, mark: int) -> Column:
        bound = collocation_score(F.col("n"), F.col("n"), F.col(end))
        return F.when(bound >= F.col("limit"), mark).otherwise(0)

    return _keys(bounded, length, reaches("first_n", RIGHT) + reaches("last_n", LEFT)).where("marks > 0")


def _surviving(scored: DataFrame, length: int, longer: DataFrame | None, absorb_percent: int) -> DataFrame:
    """Phrases that no phrase of one word more, and so no longer one, replaces."""
    if longer is None:
        return scored
    around = [
        longer.select(*[F.col(f"w{i + shift}").alias(f"w{i}") for i in range(length)], F.col("n").alias("longer_n"))
        for shift in (0, 1)
    ]
    widest = around[0].unionAll(around[1]).groupBy(*_columns(0, length)).agg(F.max("longer_n").alias("longer_n"))
    absorbed = 100 * F.coalesce("longer_n", F.lit(0)) >= absorb_percent * F.col("n")
    return scored.join(widest, _columns(0, length), "left").where(~absorbed).drop("longer_n")


def collocations(
    documents: DataFrame, top: int = 2000, min_count: int = 30, absorb_percent: int = 80, max_words: int = 4
) -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Texts are split into pieces at punctuation and line breaks and into words
    at blanks and tabs, with A-Z in lower case.  ``a`` counts the phrase, ``l``
    and ``r`` the parts at the cut that scores lowest, ``n`` all words of the
    language.  Phrases need ``min_count`` occurrences.  One that a longer phrase
    contains is left out if that phrase has ``absorb_percent`` % of its
    occurrences.  Null texts have no words; rows without a language share the
    language ``und``.  Rows that repeat, or share or lack a doc_id, all count.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "collocations")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )

    def counted(rows: DataFrame, length: int, table: np.ndarray) -> DataFrame:
        schema = ", ".join(f"{c} long" for c in [*_columns(0, length), "n"])
        found = rows.mapInArrow(_phrase_counts(length, table), schema)
        return found.groupBy(*_columns(0, length)).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)

    vocabulary = stored(
        docs.mapInArrow(_word_counts, "lang string, word string, w0 long, n long")
        .groupBy("lang", "word").agg(F.max("w0").alias("w0"), F.sum("n").alias("n")),
        "words",
    )
    words = vocabulary.where(F.col("n") >= min_count)
    levels = {1: words.select("w0", "n")}
    levels[2] = stored(counted(docs, 2, mark_table(_keys(words, 1, F.lit(OFTEN | RIGHT | LEFT)))), "pairs")
    often = _keys(levels[2], 2, F.lit(OFTEN))
    lang_of = words.select("lang", "w0")
    pairs = stored(_scored(_with_parts(levels[2].join(lang_of, "w0"), 2, levels), 2), "scored-pairs")

    settled, wanted, open_pairs, open_docs = [], WIDEN * top, pairs, docs
    while True:
        limits = stored(_limits(open_pairs, wanted), f"limits-{wanted}")
        for length in range(3, max_words + 1):
            table = mark_table(often.unionAll(_growth(levels[length - 1], length - 1, words, limits)))
            levels[length] = stored(counted(open_docs, length, table), f"phrases-{length}-{wanted}")
        contenders = []
        for length in range(2, max_words + 1):
            scored = open_pairs if length == 2 else _scored(
                _with_parts(levels[length].join(lang_of, "w0"), length, levels), length
            )
            high = scored.join(limits, "lang").where("score >= limit")
            left = _surviving(high, length, levels.get(length + 1), absorb_percent)
            contenders.append(left.select(
                "lang", *[F.col(c) if i < length else F.lit(None).cast("long").alias(c) for i, c in enumerate(_columns(0, max_words))],
                "n", "l", "r", "score", "limit",
            ))
        survivors = stored(reduce(DataFrame.unionAll, contenders), f"survivors-{wanted}")
        done = limits.join(survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("found")), "lang", "left").where(
            (F.col("limit") == 0) | (F.col("found") >= top)
        )
        settled.append(survivors.join(done.select("lang"), "lang", "left_semi"))
        still_open = stored(limits.join(done, "lang", "left_anti").select("lang"), f"open-{wanted}")
        if still_open.isEmpty():
            break
        open_pairs, open_docs = (rows.join(still_open, "lang", "left_semi") for rows in (pairs, docs))
        wanted *= WIDEN

    found = reduce(DataFrame.unionAll, settled)
    for column in _columns(0, max_words):
        text = words.select(F.col("w0").alias(column), F.col("word").alias(f"text_{column}"))
        found = found.join(text, column, "left")
    phrase = F.concat_ws(" ", *[f"text_{c}" for c in _columns(0, max_words)]).alias("phrase")
    ranked = top_n_per_group(
        found.select("lang", phrase, F.col("n").alias("a"), "l", "r", "score"),
        ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank",
    )
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
