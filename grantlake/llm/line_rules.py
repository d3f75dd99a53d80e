"""Line-first cleaning of documents, in built-in column functions only.

Running text has letters, few symbols, sentence marks that are neither
missing from a long line nor doubled again and again, no separators of a menu,
no shouted capitals and none of the usual boilerplate phrases. Menus with one
entry a line show as runs of short lines without a closing mark; a single such
line can be a heading, and longer ones can be wrapped text, so both stay.
Lines that fail are removed, and a document that loses
too much of its text this way is rejected as a whole. Beside that verdict
stand plain counts, two of which reject a document outright: too few words,
or too many words inside passages that the document repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Marks that part the entries of a menu; some also stand in prose, which ends in a closing mark.
SEPARATORS = " [·•∙›»→/] "
OPEN_END = r"[\p{L}\p{M}\p{N}]\s*$"
#: A menu entry on a line of its own: up to four words without a closing mark.
ENTRY = r"^\s*(\S{1,20}\s+){0,3}\S{0,19}[\p{L}\p{M}\p{N}]\s*$"
#: Three doubled marks in a row, as in advertisements.
DOUBLED_MARKS = r"([!?]{2,}[^!?]+){2}[!?]{2}"
#: Sentence marks (after those of Latin and Chinese: Arabic and Urdu, Devanagari, Burmese, Ethiopic, Armenian, Tibetan),
#: and letters of scripts that are written without them (Thai, Lao, Khmer).
SENTENCE = r"[.,;:!?…。，、！？；：،؛؟۔।॥၊။፡-፧։՝༎།\u0E00-\u0EFF\u1780-\u17FF]"
#: A line of this many characters holds a sentence mark.
LONG_LINE = 200
#: Phrases of page furniture; a line that holds one is not running text.
BOILERPLATE = (
    "all rights reserved|terms of use|privacy policy|cookie policy|accept cookies|use cookies|sign up|log in|"
    "subscribe to|share this|read more|click here|skip to content|enable javascript|lorem ipsum"
)
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A document is rejected if more than this share of its words stands in removed lines.
MAX_REMOVED = 0.5


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that occur twice or more."""

    def covered(runs: Column) -> Column:
        def count(ordered: Column) -> Column:
            def place(run: Column, i: Column) -> Column:
                same_before = (i > 0) & (F.get(ordered, i - 1)["run"] == run["run"])
                same_after = F.coalesce(F.get(ordered, i + 1)["run"] == run["run"], F.lit(False))
                return F.when(same_before | same_after, run["at"])

            def total(places: Column) -> Column:
                gap = lambda at, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - at, F.lit(window)))
                return F.aggregate(F.transform(places, gap), F.lit(0), lambda a, b: a + b)

            return bound(F.array_sort(F.array_compact(F.transform(ordered, place))), total)

        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound(ordered, count))

    def run_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (window - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    counted = bound(bound(F.transform(words, lambda w: F.xxhash64(w)), run_hashes), covered)
    return F.when(F.size(words) < window + 1, 0).otherwise(counted).cast("long")


def is_running_text(line: Column) -> Column:
    """True for lines that pass every rule; blank lines do, as there is nothing to remove."""
    size = F.char_length(line)
    left = lambda pattern: F.char_length(F.regexp_replace(line, pattern, ""))
    few_symbols = (size - left(SYMBOLS)) * 20 <= size
    no_menu = (size - F.char_length(F.replace(line, F.lit(" | "), F.lit("")))) < 9
    no_trail = ((size - left(SEPARATORS)) < 9) | ~line.rlike(OPEN_END)
    marked = ((size < LONG_LINE) | line.rlike(SENTENCE)) & ~line.rlike(DOUBLED_MARKS)
    not_shouted = (F.lower(line) == line) | (F.upper(line) != line) | (size < 20)
    has_letters = left(r"[\p{L}\p{M}]+") * 2 <= size  # vowel signs are marks
    return few_symbols & no_menu & no_trail & marked & not_shouted & has_letters & ~F.lower(line).rlike(BOILERPLATE) | (F.trim(line) == "")


def running_lines(text: Column) -> Column:
    """The lines that pass every rule and are not in a run of three or more menu entries; blank lines do not end a run."""

    def keep(parts: Column) -> Column:
        def outside(entry: Column) -> Column:
            at = lambda i: F.coalesce(F.get(entry, i), F.lit(False))
            in_run = lambda i: at(i) & (at(i - 1) & (at(i - 2) | at(i + 1)) | at(i + 1) & at(i + 2))
            return F.filter(parts, lambda part, i: ~in_run(i))

        return bound(F.transform(parts, lambda part: part.rlike(ENTRY)), outside)

    # Each part is a line with the blank lines after it.
    parts = F.split(text, r"\n(?=[^\n]*[^\x20\x09-\x0D])")
    return F.filter(F.split(F.array_join(bound(parts, keep), "\n"), "\n"), is_running_text)


def judge_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``clean_text`` and ``kept``.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line),
    ``n_repeat_words``, ``base_failed`` (too few words or too many repeated
    ones), ``clean_text`` (the lines that pass) and ``kept``. A null text
    counts as empty and fails. Columns of ``docs`` with these names are
    replaced. Each row is judged alone, so repeated rows agree.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    clean = F.array_join(running_lines(text), "\n")
    letters = lambda words: F.aggregate(words, F.lit(0).cast("long"), lambda a, w: a + F.char_length(w))
    measured = bound(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), letters(w).alias("word_chars"), repeated_words(w).alias("n_repeat_words")
        ),
    )
    size = F.char_length(text)
    out = docs.withColumns(
        {
            "_counts": measured,
            "n_symbols": (size - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": bound(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "clean_text": clean,
        }
    )
    out = out.withColumns({n: F.col("_counts")[n] for n in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.char_length("clean_text") >= (1 - MAX_REMOVED) * size
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return judge_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
