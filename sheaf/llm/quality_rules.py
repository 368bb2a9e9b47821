"""Quality rules: repetition limits, and divergence from what a language usually looks like.

Two histograms of each document are compared with references for its language by Jensen-Shannon
distance: characters by class (letters, capitals, digits, white space, punctuation, symbols) and
the language's common words by rank (the first three, the next seven and so on, plus one bin for all
other words). The references are measured over all documents of the language, so they need no word
lists and follow the corpus. A document far from its language is shouted, symbol-ridden, tabular or
in another language. Documents of fewer than ``MIN_DIVERGENCE_WORDS`` words get no such verdict,
because their histograms are noise. The less text a language has, the more its characters are
compared with those of all languages, and the further its words may lie from the reference.

Before that come two plain rules: a document needs ``MIN_WORDS`` words, and at most
``MAX_REPEATED_SHARE`` percent of its words may lie in five-word windows that occur more than once.

Null texts have no words and are rejected. Documents without a language form a group of their own.
Repeated rows get equal verdicts and weigh as often as they occur. All of it is built-in column
functions; column names starting with an underscore are reserved for working columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.operators.joins import join_bounded
from sheaf.session import ensure_checkpoint_dir

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_SHARE = 20  # percent of words

LAST_RANKS = (3, 10, 30, 80, 200)  # a language's common words share a bin up to each of these ranks
SLOTS = 1024  # of the table that common words are looked up in; of two in one slot the commoner counts
MIN_DIVERGENCE_WORDS = 30  # shorter documents are not compared with their language
SHARED_CHARACTERS = 10_000  # characters that all languages together lend to each one's reference
# The greatest distance allowed, and what is added for the noise of a document of n words: x / sqrt(n).
MAX_CHARACTER_DISTANCE, CHARACTER_NOISE = 0.16, 0.9
MAX_WORD_DISTANCE, WORD_NOISE = 0.2, 0.9
REFERENCE_NOISE = 6.0  # the same for the words of the reference

WHITE_SPACE = r"[ \t-\r]+"
# Small letters and white space make up most of a text; the other classes are counted in the rest.
PLAIN = r"[\p{L}\p{M}\s&&[^\p{Lu}]]+"
CLASSES = {"capitals": r"\p{Lu}", "digits": r"\p{N}", "punctuation": r"[.,;:!?'\"()-]"}
SYMBOLS = "[#*$%&|<>]"


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _language(lang_col: str) -> Column:
    return F.coalesce(F.concat(F.lit("l"), F.col(lang_col).cast("string")), F.lit("none"))


def _words() -> Column:
    return F.array_remove(F.split("_text", WHITE_SPACE), "")


def _word_hashes(df: DataFrame) -> DataFrame:
    """Add ``_h``, the words' 64-bit hashes in order; all word comparisons below use them."""
    return df.withColumn("_h", F.transform(_words(), lambda w: F.xxhash64(w)))


def _class_counts(df: DataFrame) -> DataFrame:
    """Add ``_marks``, the text's characters that are neither small letters nor space, and ``_classes``:
    how many there are by class, other symbols next to last, plain characters last."""
    marked = df.withColumn("_marks", F.regexp_replace("_text", PLAIN, ""))
    counts = [F.regexp_count("_marks", F.lit(p)) for p in CLASSES.values()]
    return marked.withColumn("_found", F.array(*counts)).withColumn(
        "_classes",
        F.concat(
            "_found",
            F.array(F.char_length("_marks") - _total("_found").cast("int"), F.char_length("_text") - F.char_length("_marks")),
        ),
    ).drop("_found")


def _total(array: str | Column) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda a, x: a + x)


def _shares(counts: Column, total: str) -> Column:
    """Counts as shares of the total, which is a column so that it isn't summed for each element."""
    return F.transform(counts, lambda x: x / F.greatest(F.lit(1), F.col(total)))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``_n_repeat``: words inside windows of ``WINDOW`` words that occur twice or more.

    Only documents with a repeated window pay for sorting them; equal neighbours give the repeated
    positions, and a running end counts their union.
    """
    full = F.size("_h") - (WINDOW - 1)
    hashed = F.transform("_h", lambda h, i: F.xxhash64(h, *[F.get("_h", i + k) for k in range(1, WINDOW)]))
    windows = df.withColumn("_w", F.slice(hashed, F.lit(1), F.greatest(F.lit(0), full)))
    by_hash = windows.withColumn(
        "_s",
        F.when(
            F.size(F.array_distinct("_w")) < F.size("_w"),
            F.sort_array(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    again = F.filter(
        "_s",
        lambda x, j: F.coalesce(F.get("_s", j - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_s", j + 1)["h"] == x["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct(
            (a["n"] + (i + WINDOW - F.greatest(i, a["end"]))).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda a: a["n"],
    )
    return by_hash.withColumn("_n_repeat", F.coalesce(covered, F.lit(0).cast("long"))).drop("_w", "_s")


def _slot(word: Column) -> Column:
    return word.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def _common_words(keyed: DataFrame) -> DataFrame:
    """Per language: ``_slots``, the table of its common words, ``_bins``, their bins, and ``_counts`` by bin."""
    # explode_outer, as explode would make the planner test the array's size by splitting twice.
    words = _word_hashes(keyed).select("_lang", F.explode_outer("_h").alias("word")).where("word is not null")
    order = Window.partitionBy("_lang").orderBy(F.desc("count"), "word")
    ranked = words.groupBy("_lang", "word").count().withColumn("rank", F.row_number().over(order))
    bin_ = sum((F.col("rank") > last).cast("int") for last in LAST_RANKS[:-1])
    placed = (
        ranked.where(F.col("rank") <= LAST_RANKS[-1])
        .groupBy("_lang", _slot(F.col("word")).alias("slot"))
        .agg(F.min(F.struct("rank", "word", "count", bin_.alias("bin"))).alias("w"))
    )

    def table(value: str) -> Column:
        found = F.map_from_entries(F.collect_list(F.struct("slot", f"w.{value}")))
        return F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda k: found[k])

    counts = [F.sum(F.when(F.col("w.bin") == k, F.col("w.count")).otherwise(0)) for k in range(len(LAST_RANKS))]
    return placed.groupBy("_lang").agg(table("word").alias("_slots"), table("bin").alias("_bins"), F.array(*counts).alias("_counts"))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per language: its common words with their bins, the shares of all bins, its class shares.

    Words are counted with partial aggregation before the shuffle, so a language with most of the
    corpus is no hot spot.
    """
    keyed = docs.select(_language(lang_col).alias("_lang"), _text(text_col).alias("_text"))
    sums = [F.sum(F.get("_classes", F.lit(k))).cast("double") for k in range(len(CLASSES) + 2)]
    classes = _class_counts(keyed).groupBy("_lang").agg(
        F.array(*sums).alias("_sums"), F.sum(F.char_length("_text")).alias("_length"), F.sum(F.size(_words())).alias("_words")
    ).checkpoint()
    every = [F.sum(F.get("_sums", F.lit(k))) for k in range(len(sums))]
    length, *overall = classes.agg(F.sum("_length"), *every).first()
    lent = F.array(*[F.lit(SHARED_CHARACTERS * (x or 0.0) / (length or 1)) for x in overall])
    others = F.col("_words") - _total("_counts").cast("long")
    return classes.join(_common_words(keyed), "_lang").select(
        "_lang",
        "_slots",
        "_bins",
        F.col("_words").alias("_reference_words"),
        _shares(F.concat("_counts", F.array(others)), "_words").alias("_word_shares"),
        F.transform(
            F.zip_with("_sums", lent, lambda own, shared: own + shared), lambda x: x / (F.col("_length") + SHARED_CHARACTERS)
        ).alias("_class_shares"),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, between 0 and 1) of two arrays that each sum to 1."""

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    divergence = _total(F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))) / 2
    return F.sqrt(F.greatest(F.lit(0.0), divergence))  # rounding can leave a tiny negative number


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every document with the measured counts, its two distances and the verdict ``_kept``.

    Distances are null for fewer than ``MIN_DIVERGENCE_WORDS`` words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    references = language_references(docs, text_col, lang_col).checkpoint()  # one row per language, read twice
    read = docs.withColumns({"_text": _text(text_col), "_lang": _language(lang_col)})
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    measured = _class_counts(_repeated_words(_word_hashes(read))).withColumn("_lines", lines)
    counted = measured.withColumns(
        {
            "_n_words": F.size("_h").cast("long"),
            "_length": F.char_length("_text"),
            "_word_chars": F.char_length(F.regexp_replace("_text", WHITE_SPACE, "")).cast("long"),
            "_n_symbols": F.regexp_count("_marks", F.lit(SYMBOLS)).cast("long"),
            "_n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    rest = len(LAST_RANKS)
    joined = join_bounded(counted, references, "_lang", "left").withColumn(
        "_at",
        F.transform("_h", lambda h: F.when(F.get("_slots", _slot(h)) == h, F.get("_bins", _slot(h))).otherwise(rest)),
    )
    compared = F.col("_n_words") >= MIN_DIVERGENCE_WORDS
    words = F.array(*[F.size("_at") - F.size(F.array_remove("_at", k)) for k in range(rest + 1)])
    far = joined.withColumns(
        {
            "_word_distance": F.when(compared, jensen_shannon(_shares(words, "_n_words"), F.col("_word_shares"))),
            "_character_distance": F.when(
                compared, jensen_shannon(_shares(F.col("_classes"), "_length"), F.col("_class_shares"))
            ),
        }
    )
    noise = 1 / F.sqrt(F.greatest(F.lit(1), "_n_words"))
    failed = (F.col("_n_words") < MIN_WORDS) | (100 * F.col("_n_repeat") > MAX_REPEATED_SHARE * F.col("_n_words"))
    diverges = F.coalesce(
        (F.col("_word_distance") > MAX_WORD_DISTANCE + WORD_NOISE * noise + REFERENCE_NOISE / F.sqrt("_reference_words"))
        | (F.col("_character_distance") > MAX_CHARACTER_DISTANCE + CHARACTER_NOISE * noise),
        F.lit(False),
    )
    return far.withColumns({"_base_failed": failed, "_kept": ~failed & ~diverges})


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    # A plain filter would be pushed below the measurements and repeat them; one on a generated
    # column stays where it is.
    passed = F.explode_outer(F.when(F.col("_kept"), F.array(F.lit(True))))
    return judge(docs, text_col, lang_col).withColumn("_passed", passed).where("_passed").select(*docs.columns)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: the counts behind the rules, its distances from its language, the verdict."""
    measured = F.struct(
        F.col("_n_words").alias("n_words"),
        F.col("_word_chars").alias("word_chars"),
        F.col("_n_symbols").alias("n_symbols"),
        F.col("_n_dup_lines").alias("n_dup_lines"),
        F.col("_n_repeat").alias("n_repeat_words"),
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
        F.col("_character_distance").alias("character_distance"),
        F.col("_word_distance").alias("word_distance"),
    )
    # Generated columns, for the same reason as in keep_good: the report can be filtered at no cost.
    return judge(docs).select("doc_id", F.inline_outer(F.array(measured)))
