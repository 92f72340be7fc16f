"""Quality rules: repetition, and distance from a language's usual text.

After two base rules (too few words, too many words in repeated passages) a
text's histograms are compared with its language's: one of character classes
and one of the language's most common function words. The measure is the
Jensen-Shannon distance, from 0 (equal) to 1 (nothing in common). A language's
reference is the mean histogram of all its documents that pass the base rules.
The words may be as far from it as chance takes a text of that length, but never
as far as a text without any common word.
Texts under ``SHORTEST`` words have too few counts to judge and pass.

Words are runs of characters other than ASCII white space. Null texts count as
empty. Documents in other languages, or without one, share a reference of
character classes. Everything runs as built-in functions inside one scan.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import stage
from rollrate.llm.columns import packed, quoted, unpacked

# Frequent function words.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist dem nicht ein eine als".split(),
    "en": "the of and to in is that it was for on with as this are by from or".split(),
    "es": "de la que el en los se del las un por con no una su para es al lo".split(),
    "fr": "de la le et les des en un une du que est pour qui dans par sur au avec pas".split(),
}
LONGEST_LIST = max(map(len, COMMON_WORDS.values()))

FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent of the words
RUN = 5
SHORTEST = 50
FARTHEST_CHARACTERS = 0.3
# The limit of the word distance: its square is this share of the squared distance
# of a text without common words, plus what chance adds, which falls with length.
WORDS_MARGIN = 0.3
WORDS_CHANCE = 4.0  # over the number of words
MOST_OF_WORDLESS = 0.98  # of the distance without common words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The packed rows of ``docs`` beside their counts and histograms."""
    rows = packed(docs, text=F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")), lang=F.col(quoted(lang)).cast("string"))
    known = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("")
    words = F.array_remove(F.split(F.translate("text", "\t\n\x0b\x0c\r", " " * 5), " "), "")
    split = rows.select("row", known.alias("language"), "text", words.alias("words"))
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    grams = F.when(
        F.size("hashes") >= RUN,
        F.transform(F.sequence(F.lit(0), F.size("hashes") - RUN), lambda k: F.xxhash64(*[F.get("hashes", k + j) for j in range(RUN)])),
    ).otherwise(F.array().cast("array<long>"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = F.coalesce(*[F.when(F.col("language") == lang, F.array(*map(F.lit, found))) for lang, found in COMMON_WORDS.items()], F.array().cast("array<string>"))
    split = split.select("*", hashes.alias("hashes"), common.alias("common"))
    counted = split.select(
        "row",
        "language",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count("text", "#*$%&|<>").alias("n_symbols"),
        _count("text", r"\p{Lu}").alias("n_upper"),
        _count("text", r"\p{L}").alias("n_letters"),
        _count("text", r"\p{Nd}").alias("n_digits"),
        lines.alias("lines"),
        grams.alias("grams"),
        F.array(*[_times(k) for k in range(LONGEST_LIST)]).alias("met"),
    )
    places = F.sort_array(F.arrays_zip("grams", F.sequence(F.lit(1), F.size("grams")).alias("place")))
    repeated = F.size(F.array_distinct("grams")) < F.size("grams")
    sorted_grams = counted.withColumn("sorted", F.when(repeated, places)).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    same = lambda k, gram: F.coalesce(F.get("sorted", k)["grams"] == gram["grams"], F.lit(False))
    twice = F.filter("sorted", lambda gram, k: same(k + 1, gram) | F.when(k > 0, same(k - 1, gram)).otherwise(False))
    starts = F.sort_array(F.transform(twice, lambda gram: gram["place"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-RUN).alias("last"), F.lit(0).alias("words")),
        lambda so_far, start: F.struct(start.alias("last"), (so_far["words"] + F.least(F.lit(RUN), start - so_far["last"])).alias("words")),
        lambda done: done["words"],
    )
    other = F.col("word_chars") - F.col("n_letters") - F.col("n_digits") - F.col("n_symbols")
    characters = F.array(F.col("n_letters") - F.col("n_upper"), "n_upper", "n_digits", "n_symbols", F.greatest(other, F.lit(0)))
    rest = F.col("n_words") - F.aggregate("met", F.lit(0).cast("long"), add)
    return sorted_grams.select(
        "row",
        "language",
        *MEASURES[:-1],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _shares(characters).alias("characters"),
        _shares(F.concat("met", F.array(rest))).alias("vocabulary"),
    ).withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def references(rows: DataFrame) -> DataFrame:
    """Mean histograms per language, at most one row for each known one and one
    for all others."""
    usual = rows.where(~F.col("base_failed") & (F.col("n_words") >= SHORTEST))
    means = usual.groupBy("language").agg(
        F.array(*[F.avg(F.get("characters", F.lit(k))) for k in range(5)]).alias("usual_characters"),
        F.array(*[F.avg(F.get("vocabulary", F.lit(k))) for k in range(LONGEST_LIST + 1)]).alias("usual_vocabulary"),
    )
    wordless = F.array(*[F.lit(0.0)] * LONGEST_LIST, F.lit(1.0))
    return stage(means.withColumn("wordless_distance", distance(wordless, "usual_vocabulary")), "references")


def judged(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """Adds the two distances and ``kept``. Without a reference a text passes."""
    found = rows.join(F.broadcast(usual), "language", "left")
    found = found.withColumn("characters_distance", distance("characters", "usual_characters")).withColumn("words_distance", distance("vocabulary", "usual_vocabulary"))
    far = (F.col("characters_distance") > FARTHEST_CHARACTERS) | (F.col("words_distance") > _farthest_words())
    return found.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < SHORTEST) | ~F.coalesce(far, F.lit(False))))


def passing(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the rules. They are staged with their
    measures, so that each text is measured once."""
    rows = stage(measured(docs, text, lang), "measures")
    return unpacked(judged(rows, references(rows)).where("kept"))


def distance(p: str | Column, q: str | Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, F.slice(q, F.lit(1), F.size(p)), lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), add), F.lit(0.0)) / 2)


def _farthest_words() -> Column:
    wordless = F.col("wordless_distance")
    return F.least(MOST_OF_WORDLESS * wordless, F.sqrt(WORDS_MARGIN * wordless * wordless + WORDS_CHANCE / F.col("n_words")))


def _times(k: int) -> Column:
    """How often the language's common word ``k`` occurs."""
    others = F.size(F.array_remove("words", F.get("common", F.lit(k))))
    return F.when(F.size("common") > k, F.size("words") - others).otherwise(0).cast("long")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), add)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def _count(text: str, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
