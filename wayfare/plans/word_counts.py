"""Word counts over book text with progressive cleaning.

Stages, each a filter on the previous one's tokens:

* raw          – every line split at single spaces, case kept, empties kept;
* lower        – lines lower-cased before splitting;
* no_stopwords – empty tokens and stop words dropped;
* clean        – tokens that are pieces of the ASCII punctuation string dropped.

Tokenising is ``split`` + ``explode`` and counting a two-phase hash
aggregate, so frequent words are combined map-side before the shuffle.
No row enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.text import (
    PUNCTUATION,
    STOP_WORDS,
    kept_after_cleaning,
    kept_after_stop_words,
    split_tokens,
)
from wayfare.operators.ranking import top_k_per_group
from wayfare.plans import inputs
from wayfare.storage import publish_and_read
from wayfare.workspace import table_path

STAGES = ("raw", "lower", "no_stopwords", "clean")


def tokens(lines: DataFrame, stage: str = "clean", line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``stage`` in column ``word`` (plus ``keep`` columns)."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")
    words = lines.select(*keep, F.explode(split_tokens(line_col, lower=stage != "raw")).alias("word"))
    if stage == "no_stopwords":
        words = words.where(kept_after_stop_words(F.col("word")))
    elif stage == "clean":
        words = words.where(kept_after_cleaning(F.col("word")))
    return words


def word_counts(lines: DataFrame, stage: str = "clean", line_col: str = "line", keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., word, count) over the tokens of ``stage``."""
    return tokens(lines, stage, line_col, keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.book_lines(spark, source_dir).select("book_id", "line")


def words_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case-sensitive counts; the empty token is a word."""
    return word_counts(_lines(spark, source_dir), "raw")


def words_lower(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts after lower-casing each line; empty token still counted."""
    return word_counts(_lines(spark, source_dir), "lower")


def words_no_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-cased counts without empty tokens and stop words."""
    return word_counts(_lines(spark, source_dir), "no_stopwords")


def words_alphabetical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop-word-free counts in code-point order of the word."""
    return words_no_stopwords(spark, source_dir).orderBy("word")


def words_by_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop-word-free counts, most frequent first, ties by word."""
    return words_no_stopwords(spark, source_dir).orderBy(F.desc("count"), F.asc("word"))


def words_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned word frequencies, most frequent first, ties by word."""
    return word_counts(_lines(spark, source_dir), "clean").orderBy(F.desc("count"), F.asc("word"))


def words_vocabulary_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total tokens and distinct words at every cleaning stage.

    One scan and one large shuffle: raw tokens are counted once; since a
    lower-cased line splits at the same spaces, the lower-case token is the
    lower-cased raw token, so the later stages re-aggregate the (much
    smaller) raw vocabulary.
    """
    raw = word_counts(_lines(spark, source_dir), "raw")
    lower = raw.groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("count"))

    def summary(stage: str, df: DataFrame, keep: Column | None = None) -> DataFrame:
        if keep is not None:
            df = df.where(keep)
        return df.agg(
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("tokens"),
            F.count(F.lit(1)).alias("distinct_words"),
        )

    word = F.col("word")
    return (
        summary("raw", raw)
        .unionByName(summary("lower", lower))
        .unionByName(summary("no_stopwords", lower, kept_after_stop_words(word)))
        .unionByName(summary("clean", lower, kept_after_cleaning(word)))
    )


def words_per_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned word counts per book."""
    return word_counts(_lines(spark, source_dir), "clean", keys=("book_id",))


def top_words_per_book(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cleaned words of each book."""
    ranked = top_k_per_group(words_per_book(spark, source_dir), ["book_id"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("book_id", "rank", "word", "count").orderBy("book_id", "rank")


def words_compare_editions(spark: SparkSession, source_dir: str, first: str = "en", second: str = "fr") -> DataFrame:
    """Lower-case word counts of a work's two language editions side by side.

    Works qualify when they have a book in each language. Token rows are
    tagged with their book's language through a broadcast of the (small)
    qualifying-books table and counted once per (work, word).
    """
    books = inputs.books(spark, source_dir).where(F.col("lang").isin(first, second))
    works = books.groupBy("work_id").agg(F.count_distinct("lang").alias("langs")).where(F.col("langs") == 2)
    editions = books.join(works, "work_id", "left_semi").select("book_id", "work_id", "lang")
    lines = inputs.book_lines(spark, source_dir).join(editions, "book_id")
    toks = tokens(lines, "lower", keep=("work_id", "lang")).where(F.col("word") != "")
    return toks.groupBy("work_id", "word").agg(
        F.count_if(F.col("lang") == first).alias(f"{first}_count"),
        F.count_if(F.col("lang") == second).alias(f"{second}_count"),
    )


def words_top_by_edition(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each work's English and French editions, side by side.

    Each language has its own stop list; empty and punctuation tokens go from both.
    """
    books = inputs.books(spark, source_dir).where(F.col("lang").isin("en", "fr"))
    works = books.groupBy("work_id").agg(F.count_distinct("lang").alias("langs")).where("langs = 2")
    editions = books.join(works, "work_id", "left_semi").select("book_id", "work_id", "lang")
    lines = inputs.book_lines(spark, source_dir).join(editions, "book_id")
    word = F.col("word")
    words = tokens(lines, "lower", keep=("work_id", "lang")).where(
        kept_after_cleaning(word, words=()) & ((F.col("lang") == "fr") | ~word.isin(list(STOP_WORDS)))
    )
    french_stops = inputs.stop_words_fr(spark, source_dir).select("word", F.lit("fr").alias("lang"))
    counts = words.groupBy("work_id", "lang", "word").count().join(french_stops, ["lang", "word"], "left_anti")
    ranked = top_k_per_group(counts, ["work_id", "lang"], [F.desc("count"), F.asc("word")], k)
    sides = [
        F.max(F.when(F.col("lang") == lang, F.col(name))).alias(f"{lang}_{name}")
        for lang in ("en", "fr")
        for name in ("word", "count")
    ]
    return ranked.groupBy("work_id", "rank").agg(*sides)


def word_index(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write, for every cleaned word and book, how often and on which lines it stands."""
    found = tokens(inputs.book_lines(spark, source_dir), "clean", keep=("book_id", "line_no"))
    by_line = found.groupBy("word", "book_id", "line_no").count()
    index = by_line.groupBy("word", "book_id").agg(
        F.sum("count").alias("count"), F.array_sort(F.collect_list("line_no")).alias("lines")
    )
    return publish_and_read(index, output or table_path(spark, "word_index"))


def words_distinctive_by_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each word of a book: count * ln(books of the language / those with the word).

    Books without a known language count as one language of their own.
    """
    lang = F.col("lang")
    books = inputs.books(spark, source_dir).select("book_id", "lang")
    language = [lang.isNotNull().alias("known"), F.coalesce(lang, F.lit("")).alias("lang")]
    words = words_per_book(spark, source_dir).join(books, "book_id", "left").select("book_id", "word", "count", *language)
    shared = words.groupBy("known", "lang", "word").agg(F.count("*").alias("books_with_word"))
    sizes = words.groupBy("known", "lang").agg(F.count_distinct("book_id").alias("books"))
    score = F.col("count") * F.log(F.col("books") / F.col("books_with_word"))
    return (
        words.join(shared, ["known", "lang", "word"])
        .join(sizes, ["known", "lang"])
        .select("book_id", "word", "count", "books_with_word", score.alias("score"))
    )


def pair_strengths(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """How much more often each pair (first, second, count) occurs than chance explains.

    ``strength`` is the log-likelihood ratio of the pair against independent words, among
    all pairs with the same ``keys``. Only pairs more frequent than expected are returned.
    """
    count = F.sum("count")
    firsts = pairs.groupBy(*keys, "first").agg(count.cast("double").alias("r"))
    seconds = pairs.groupBy(*keys, "second").agg(count.cast("double").alias("c"))
    every = pairs.groupBy(*keys).agg(count.cast("double").alias("n"))
    n, r, c, both = F.col("n"), F.col("r"), F.col("c"), F.col("count")
    cells = [(both, r * c), (r - both, r * (n - c)), (c - both, (n - r) * c), (n - r - c + both, (n - r) * (n - c))]
    ratio = sum(F.when(seen > 0, seen * F.log(seen * n / product)).otherwise(0.0) for seen, product in cells)
    joined = pairs.join(firsts, [*keys, "first"]).join(seconds, [*keys, "second"]).join(every, keys)
    return joined.where(both > r * c / n).select(*keys, "first", "second", "count", (2 * ratio).alias("strength"))


def words_collocations(spark: SparkSession, source_dir: str, least: float = 10.83) -> DataFrame:
    """Neighbouring words that belong together, such as names and phrases, per language.

    The words of a pair stand next to each other in a line, and neither is a stop word or
    punctuation. 10.83 is the strength that chance exceeds once in a thousand pairs. Books
    without a known language count as one language.
    """
    line = F.filter(split_tokens("line", lower=True), lambda token: token != "")
    places = F.when(F.size("words") > 1, F.sequence(F.lit(1), F.size("words") - 1))
    next_to = F.transform(
        places, lambda i: F.struct(F.element_at("words", i).alias("first"), F.element_at("words", i + 1).alias("second"))
    )
    pairs = _lines(spark, source_dir).select("book_id", line.alias("words")).select("book_id", F.inline(next_to))
    kept = pairs.where(kept_after_cleaning(F.col("first")) & kept_after_cleaning(F.col("second")))
    by_book = kept.groupBy("book_id", "first", "second").count()
    books = inputs.books(spark, source_dir).select("book_id", "lang")
    language = [F.col("lang").isNotNull().alias("known"), F.coalesce("lang", F.lit("")).alias("lang")]
    counts = by_book.join(books, "book_id", "left").groupBy(*language, "first", "second").agg(F.sum("count").alias("count"))
    strong = pair_strengths(counts, ["known", "lang"]).where((F.col("count") >= 2) & (F.col("strength") >= least))
    return strong.select(F.when(F.col("known"), F.col("lang")).alias("lang"), "first", "second", "count", "strength")


def approx_distinct_words(spark: SparkSession, source_dir: str, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of the cleaned vocabulary size (no shuffle of words)."""
    return tokens(_lines(spark, source_dir), "clean").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def book_lines_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines in reading order, text unchanged."""
    return inputs.book_lines(spark, source_dir).orderBy("book_id", "line_no").limit(n).select("book_id", "line_no", "line")


# DuckDB checks. DuckDB's lower() maps 'İ' to a bare 'i'; the Unicode default
# mapping (and Spark) give 'i' + U+0307, so the checks spell that out first.
DUCK_LOWER_LINE = "lower(replace(line, 'İ', 'i' || chr(775)))"
DUCK_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)
DUCK_PUNCT = "'" + PUNCTUATION.replace("'", "''") + "'"
DUCK_RAW_TOKENS = "(SELECT book_id, unnest(string_split(line, ' ')) AS word FROM book_lines)"
DUCK_LOWER_TOKENS = f"(SELECT book_id, unnest(string_split({DUCK_LOWER_LINE}, ' ')) AS word FROM book_lines)"
DUCK_NO_STOP = f"(SELECT * FROM {DUCK_LOWER_TOKENS} WHERE word <> '' AND word NOT IN ({DUCK_STOP_LIST}))"
DUCK_CLEAN = f"(SELECT * FROM {DUCK_NO_STOP} WHERE NOT contains({DUCK_PUNCT}, word))"

WORDS_RAW_SQL = f"SELECT word, COUNT(*) AS count FROM {DUCK_RAW_TOKENS} GROUP BY 1"
WORDS_LOWER_SQL = f"SELECT word, COUNT(*) AS count FROM {DUCK_LOWER_TOKENS} GROUP BY 1"
WORDS_NO_STOPWORDS_SQL = f"SELECT word, COUNT(*) AS count FROM {DUCK_NO_STOP} GROUP BY 1"
WORDS_ALPHABETICAL_SQL = f"{WORDS_NO_STOPWORDS_SQL} ORDER BY word COLLATE \"binary\""
WORDS_BY_FREQUENCY_SQL = f"{WORDS_NO_STOPWORDS_SQL} ORDER BY count DESC, word"
WORDS_CLEAN_SQL = f"SELECT word, COUNT(*) AS count FROM {DUCK_CLEAN} GROUP BY 1 ORDER BY count DESC, word"
WORDS_PER_BOOK_SQL = f"SELECT book_id, word, COUNT(*) AS count FROM {DUCK_CLEAN} GROUP BY 1, 2"
TOP_WORDS_PER_BOOK_SQL = f"""
SELECT book_id, rank, word, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM ({WORDS_PER_BOOK_SQL}))
WHERE rank <= 10 ORDER BY book_id, rank
"""
WORDS_VOCABULARY_SIZE_SQL = f"""
SELECT 'raw' AS stage, COUNT(*) AS tokens, COUNT(DISTINCT word) AS distinct_words FROM {DUCK_RAW_TOKENS}
UNION ALL SELECT 'lower', COUNT(*), COUNT(DISTINCT word) FROM {DUCK_LOWER_TOKENS}
UNION ALL SELECT 'no_stopwords', COUNT(*), COUNT(DISTINCT word) FROM {DUCK_NO_STOP}
UNION ALL SELECT 'clean', COUNT(*), COUNT(DISTINCT word) FROM {DUCK_CLEAN}
"""
WORDS_COMPARE_EDITIONS_SQL = f"""
WITH e AS (SELECT book_id, work_id, lang FROM books WHERE lang IN ('en', 'fr')
           AND work_id IN (SELECT work_id FROM books WHERE lang IN ('en', 'fr')
                           GROUP BY 1 HAVING COUNT(DISTINCT lang) = 2)),
t AS (SELECT e.work_id, e.lang, unnest(string_split({DUCK_LOWER_LINE}, ' ')) AS word
      FROM book_lines l JOIN e ON l.book_id = e.book_id)
SELECT work_id, word, COUNT(*) FILTER (WHERE lang = 'en') AS en_count,
       COUNT(*) FILTER (WHERE lang = 'fr') AS fr_count
FROM t WHERE word <> '' GROUP BY 1, 2
"""
BOOK_LINES_PREVIEW_SQL = "SELECT book_id, line_no, line FROM book_lines ORDER BY book_id, line_no LIMIT 20"

DUCK_CLEAN_LINES = f"""(SELECT * FROM (SELECT book_id, line_no, unnest(string_split({DUCK_LOWER_LINE}, ' ')) AS word FROM book_lines)
  WHERE word <> '' AND word NOT IN ({DUCK_STOP_LIST}) AND NOT contains({DUCK_PUNCT}, word))"""

WORD_INDEX_SQL = f"""
SELECT word, book_id, COUNT(*) AS count, list_sort(list(DISTINCT line_no)) AS lines FROM {DUCK_CLEAN_LINES} GROUP BY 1, 2
"""

WORDS_DISTINCTIVE_BY_BOOK_SQL = f"""
WITH w AS (SELECT c.*, lang FROM ({WORDS_PER_BOOK_SQL}) c LEFT JOIN books USING (book_id)),
n AS (SELECT lang, COUNT(DISTINCT book_id) AS books FROM w GROUP BY 1),
s AS (SELECT *, COUNT(*) OVER (PARTITION BY lang, word) AS books_with_word FROM w)
SELECT book_id, word, count, books_with_word, count * ln(books / books_with_word) AS score
FROM s JOIN n ON s.lang IS NOT DISTINCT FROM n.lang
"""

WORDS_TOP_BY_EDITION_SQL = f"""
WITH e AS (SELECT book_id, work_id, lang FROM books WHERE lang IN ('en', 'fr')
           AND work_id IN (SELECT work_id FROM books WHERE lang = 'en')
           AND work_id IN (SELECT work_id FROM books WHERE lang = 'fr')),
t AS (SELECT work_id, lang, word, COUNT(*) AS count FROM {DUCK_LOWER_TOKENS} t0 JOIN e USING (book_id)
      WHERE word <> '' AND NOT contains({DUCK_PUNCT}, word)
        AND NOT (lang = 'en' AND word IN ({DUCK_STOP_LIST}))
        AND NOT (lang = 'fr' AND EXISTS (SELECT 1 FROM stop_words_fr s WHERE s.word = t0.word)) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY work_id, lang ORDER BY count DESC, word)::INTEGER AS rank FROM t)
SELECT work_id, rank, MAX(word) FILTER (lang = 'en') AS en_word, MAX(count) FILTER (lang = 'en') AS en_count,
       MAX(word) FILTER (lang = 'fr') AS fr_word, MAX(count) FILTER (lang = 'fr') AS fr_count
FROM r WHERE rank <= 10 GROUP BY ALL
"""

WORDS_COLLOCATIONS_SQL = f"""
WITH lines AS (SELECT book_id, list_filter(string_split({DUCK_LOWER_LINE}, ' '), lambda t: t <> '') AS w FROM book_lines),
pairs AS (SELECT book_id, unnest(list_zip(w[:-2], w[2:])) AS p FROM lines WHERE len(w) > 1),
named AS (SELECT lang, p[1] AS first, p[2] AS second FROM pairs LEFT JOIN books USING (book_id)),
kept AS (SELECT * FROM named WHERE first NOT IN ({DUCK_STOP_LIST}) AND NOT contains({DUCK_PUNCT}, first)
         AND second NOT IN ({DUCK_STOP_LIST}) AND NOT contains({DUCK_PUNCT}, second)),
o AS (SELECT lang, first, second, COUNT(*) AS count FROM kept GROUP BY ALL),
m AS (SELECT *, (SUM(count) OVER (PARTITION BY lang, first))::DOUBLE AS r, (SUM(count) OVER (PARTITION BY lang, second))::DOUBLE AS c,
             (SUM(count) OVER (PARTITION BY lang))::DOUBLE AS n FROM o),
cells AS (SELECT *, [count, r - count, c - count, n - r - c + count] AS seen,
                 [r * c / n, r * (n - c) / n, (n - r) * c / n, (n - r) * (n - c) / n] AS expected FROM m),
s AS (SELECT *, 2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / expected[i]) ELSE 0 END for i in [1, 2, 3, 4]]) AS strength FROM cells)
SELECT lang, first, second, count, strength FROM s WHERE count >= 2 AND count > r * c / n AND strength >= 10.83
"""
