"""Grouping of spelling variants: words that differ by one letter from a far more frequent one.

Near words are found with pivotal grams.  Every word is a set of letter pairs
with positions, ordered from rare to frequent.  Its *prefix* is the three rarest
pairs; its *pivots* are the two of them that do not overlap and occur in the
fewest words.  One edit cannot touch both pivots, so of two near words, one has
a pivot that is in the other's prefix, at nearly the same position.  Only pairs
of words that meet so are compared letter by letter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.staging import staged

#: Runs of Latin letters, in texts whose A-Z are lowered.
LETTER_RUNS = r"[a-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent as a word its form must be.
FORM_RATIO = 5

#: Where a pair may stand in the other word, and how much longer that word is:
#: a replaced letter moves nothing; one letter more moves what comes after it.
_SHIFTS = [(0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)]


def letter_runs(docs: DataFrame, text: str, min_letters: int = MIN_LETTERS) -> DataFrame:
    """One row ``word`` for each run of at least ``min_letters`` letters, with all other columns but ``text``.

    Only ``A-Z`` are lowered.  Null and empty texts give no rows.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(LETTER_RUNS), F.lit(0))
    words = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")], F.explode(runs).alias("word"))
    return words.where(F.char_length("word") >= min_letters)


def _pivots(prefix: Column) -> Column:
    """The two pairs of ``prefix``, which lies in order of position, that do not overlap and weigh least.

    Dynamic programming over the positions: ``one`` is the lightest pair that
    does not overlap the next but may overlap its neighbour ``last``; ``two`` is
    the lightest choice of two so far.
    """
    weight, nothing = "double", F.lit(float("inf"))
    pair = F.struct(F.lit("").alias("gram"), F.lit(-9).alias("at"), nothing.cast(weight).alias("weight"))
    start = F.struct(pair.alias("last"), pair.alias("one"), F.struct(nothing.alias("weight"), pair.alias("a"), pair.alias("b")).alias("two"))

    def lighter(a: Column, b: Column) -> Column:
        return F.when(b["weight"] < a["weight"], b).otherwise(a)

    def step(state: Column, g: Column) -> Column:
        here = F.struct(g["gram"].alias("gram"), g["at"].alias("at"), g["weight"].cast(weight).alias("weight"))
        free = F.when(g["at"] - state["last"]["at"] >= 2, lighter(state["one"], state["last"])).otherwise(state["one"])
        both = F.struct((free["weight"] + here["weight"]).alias("weight"), free.alias("a"), here.alias("b"))
        # ``one`` for the next pair: everything up to the one before this.
        return F.struct(here.alias("last"), lighter(state["one"], state["last"]).alias("one"), lighter(state["two"], both).alias("two"))

    return F.aggregate(prefix, start, step, lambda s: F.array(s["two"]["a"], s["two"]["b"]))


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has one row ``word`` for each word; words of fewer than four
    letters have no two pairs apart and are left out.  Each pair is there once,
    with ``a < b``.
    """
    size = F.char_length("word")
    long_enough = words.where(size >= 4).select("word", size.alias("size"))
    place = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    grams = long_enough.select("word", "size", place.alias("at")).select("word", "size", "at", F.expr("substring(word, at, 2)").alias("gram"))
    weights = grams.groupBy("gram").agg(F.count_distinct("word").alias("weight"))
    ordered = F.array_sort(F.collect_list(F.struct("weight", "gram", "at")))
    of_word = grams.join(weights, "gram").groupBy("word", "size").agg(ordered.alias("grams"))
    # All places of the third pair belong to the prefix: they are equally rare.
    third = F.struct(F.col("grams")[2]["weight"].alias("weight"), F.col("grams")[2]["gram"].alias("gram"))
    prefix = F.filter("grams", lambda g: F.struct(g["weight"].alias("weight"), g["gram"].alias("gram")) <= third)
    of_word = staged(of_word.select("word", "size", prefix.alias("prefix")), "gram-prefixes")

    index = of_word.select("word", "size", F.explode("prefix").alias("g")).select(F.col("word").alias("other"), F.col("size").alias("other_size"), "g.gram", "g.at")
    by_place = F.array_sort(F.transform("prefix", lambda g: F.struct(g["at"].alias("at"), g["gram"].alias("gram"), g["weight"].alias("weight"))))
    pivots = of_word.select("word", "size", F.explode(_pivots(by_place)).alias("g"))
    shifts = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(longer).alias("size")) for at, longer in _SHIFTS])
    asked = pivots.select("word", "size", "g", F.explode(shifts).alias("s"))
    asked = asked.select("word", F.col("g.gram").alias("gram"), (F.col("g.at") + F.col("s.at")).alias("at"), (F.col("size") + F.col("s.size")).alias("other_size"))

    met = asked.join(index, ["gram", "at", "other_size"]).where("word != other")
    near = met.where(F.levenshtein("word", "other", 1) == 1)
    return near.select(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")).distinct()


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where following forms ends, after ``longest`` steps at most."""
    roots = forms.select("word", F.col("form").alias("root"))
    reach = 1
    while reach < longest:
        # Each round doubles the steps that a root lies ahead.
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return roots


def spelling_variants(words: DataFrame, min_count: int = MIN_COUNT, min_letters: int = MIN_LETTERS, ratio: int = FORM_RATIO) -> DataFrame:
    """Group words by the frequent word that they are a variant of.

    ``words`` has a row ``word`` for every occurrence; null words are left out.
    Result, one row for each different word of at least ``min_letters`` letters (four or
    more) with at least ``min_count`` occurrences:

    * ``n``: its occurrences
    * ``n_near``: how many of the others are one inserted, deleted or replaced letter away
    * ``form``: the most frequent of these (of several, the first in code-point
      order) if it occurs at least ``ratio`` times as often, else null; ``form_n``: its occurrences
    * ``root``: the last word that is reached from form to form, or the word itself
    """
    if ratio < 2 or min_letters < 4:
        raise ValueError("forms are at least twice as frequent as their variants, and words have four letters or more")
    counts = staged(words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    pairs = staged(near_words(counts.select("word")), "near-words")
    links = pairs.select(F.col("a").alias("word"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = links.join(counts.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left")
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = staged(found.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")

    most, longest = found.agg(F.max("n")).first()[0] or 1, 1
    while min_count * ratio**longest <= most:
        longest += 1
    roots = _roots(found.where("form is not null"), longest)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
