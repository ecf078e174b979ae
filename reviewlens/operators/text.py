"""Text operators on review texts: tokens, stop words, word classes, lemmas, bigrams,
disclosure flags and lexicon-and-rules sentiment.

All work is per row on arrays with Spark's higher-order functions; the reference tables
(stop words, tag counts, lexicon, rules) are resolved through ``ArrayLookup``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.scalar import col_of
from reviewlens.operators.lookup import ArrayLookup

# The four disclosure phrases of the quick phrase test (case and spacing exact).
DISCLOSURE_PHRASES = ["unbiased review", "honest review", "in exchange for", "disclaimer"]

# Sentiment rule constants (Hutto and Gilbert, 2014): capital-letter emphasis, the decay of
# a degree word's effect with distance, exclamation and question-mark emphasis, the weight
# kept before a contrast word, and the normalisation constant of the compound score.
CAPS_INCREMENT = 0.733
DEGREE_DECAY = [1.0, 0.95, 0.9]
EXCLAMATION_INCREMENT, EXCLAMATION_MAX = 0.292, 4
QUESTION_INCREMENT, QUESTION_MAX, QUESTION_CAP = 0.18, 3, 0.96
BEFORE_CONTRAST = 0.5
COMPOUND_ALPHA = 15.0


# ---------------------------------------------------------------- word classes and lemmas

def best_tags(word_forms: DataFrame) -> DataFrame:
    """One row per form: the tag seen most often (ties to the alphabetically first) and its lemma."""
    best = F.min_by(F.struct("tag", "lemma"), F.struct((-F.col("n")).alias("neg_n"), F.col("tag")))
    return (word_forms.groupBy("form").agg(best.alias("b"))
            .select("form", F.col("b.tag").alias("tag"), F.col("b.lemma").alias("lemma")))


def word_class(tag: str | Column) -> Column:
    """Reduce a Penn tag to a word class by its first letter (J, V, R; anything else is a noun)."""
    t = col_of(tag)
    return (F.when(t.startswith("J"), "adjective").when(t.startswith("V"), "verb")
             .when(t.startswith("R"), "adverb").otherwise("noun"))


def token_table(stop_words: DataFrame, word_forms: DataFrame) -> DataFrame:
    """One row per lower-case form: whether it is a stop word, its best tag and lemma."""
    stops = stop_words.select(F.col("word").alias("form"), F.lit(True).alias("stop")).dropDuplicates(["form"])
    return stops.join(best_tags(word_forms), "form", "full")


def tag_tokens(df: DataFrame, id_col: str, tokens_col: str, stop_words: DataFrame, word_forms: DataFrame,
               out_col: str = "tagged") -> DataFrame:
    """Array of struct(token, tag, word_class, lemma) for the non-stop-word tokens, in order.

    Tokens are lower-cased, stop words dropped (order and repeats kept); a token's tag is
    its form's most frequent tag and its lemma that tag's lemma, else the token itself.
    One lookup resolves stop words, tags and lemmas together.
    """
    lookup = ArrayLookup(token_table(stop_words, word_forms), "form", ["stop", "tag", "lemma"])
    lowered = df.withColumn("_lower", F.transform(F.col(tokens_col), lambda t: F.lower(t)))
    found = lookup.apply(lowered, id_col, "_lower", "_info")
    zipped = F.arrays_zip(F.col("_lower").alias("t"), F.col("_info").alias("x"))
    kept = F.filter(zipped, lambda z: z["x"]["stop"].isNull())
    tagged = F.transform(kept, lambda z: F.struct(
        z["t"].alias("token"), z["x"]["tag"].alias("tag"), word_class(z["x"]["tag"]).alias("word_class"),
        F.coalesce(z["x"]["lemma"], z["t"]).alias("lemma")))
    return found.withColumn(out_col, tagged).drop("_lower", "_info")


def adjacent_pairs(arr: str | Column) -> Column:
    """(a[i], a[i+1]) pairs in order as struct<first, second>; empty below two elements."""
    a = col_of(arr)
    n = F.greatest(F.size(a) - 1, F.lit(0))
    return F.zip_with(F.slice(a, 1, n), F.slice(a, 2, n),
                      lambda x, y: F.struct(x.alias("first"), y.alias("second")))


def flag_bigrams(df: DataFrame, id_col: str, bigrams_col: str, rules: DataFrame) -> DataFrame:
    """incentivized: some bigram equals an ordered rule; matched: the distinct rules hit, sorted."""
    rule_keys = rules.select(F.concat_ws(" ", "first", "second").alias("rule")).distinct()
    lookup = ArrayLookup(rule_keys.withColumn("name", F.col("rule")), "rule", ["name"])
    pairs = F.transform(F.col(bigrams_col), lambda b: F.concat_ws(" ", b["first"], b["second"]))
    found = lookup.apply(df.withColumn("_pairs", pairs), id_col, "_pairs", "_rules")
    names = F.array_compact(F.transform("_rules", lambda r: r["name"]))
    return (found.withColumn("matched", F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>")))
                 .withColumn("incentivized", F.size("matched") > 0)
                 .drop("_pairs", "_rules"))


def flag_phrases(text: str | Column, phrases: list[str] = DISCLOSURE_PHRASES) -> dict[str, Column]:
    """flagged: the text holds any phrase (case-sensitive); phrase_count: distinct phrases found."""
    t = F.coalesce(col_of(text), F.lit(""))
    hits = [t.contains(p).cast("int") for p in phrases]
    count = hits[0]
    for h in hits[1:]:
        count = count + h
    return {"flagged": count > 0, "phrase_count": count.cast("int")}


def dead_rules(rules: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Distinct rules with a word that is a stop word once lower-cased (the first word's wins)."""
    stops = stop_words.select(F.col("word").alias("stop_word")).distinct()
    r = rules.select("first", "second").distinct()
    first_hit = r.join(stops, F.lower(r["first"]) == stops["stop_word"], "left") \
                 .select("first", "second", F.col("stop_word").alias("s1"))
    second_hit = r.join(stops, F.lower(r["second"]) == stops["stop_word"], "left") \
                  .select("first", "second", F.col("stop_word").alias("s2"))
    return (first_hit.join(second_hit, ["first", "second"])
            .select("first", "second", F.coalesce("s1", "s2").alias("stop_word"))
            .filter(F.col("stop_word").isNotNull()))


# ---------------------------------------------------------------- sentiment

def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One row per token: its valence (if any) and its modifier kind and weight (if any).

    Of several modifier kinds the alphabetically first one counts.
    """
    lex = lexicon.dropDuplicates(["kind", "token"])
    is_valence = F.col("kind") == "valence"
    return (lex.groupBy("token").agg(
        F.max(F.when(is_valence, F.col("weight"))).alias("valence"),
        F.min(F.when(~is_valence, F.col("kind"))).alias("mod_kind"),
        F.min_by(F.when(~is_valence, F.col("weight")), F.when(~is_valence, F.col("kind"))).alias("mod_weight")))


def _sign(x: Column) -> Column:
    return F.when(x > 0, F.lit(1.0)).when(x < 0, F.lit(-1.0)).otherwise(F.lit(0.0))


def sentiment_words(text: Column) -> Column:
    """White-space separated words without the punctuation around them; words of nothing else stay whole."""
    # Leading punctuation before a non-punctuation character, trailing after one; other characters are passed over at once.
    stripped = F.regexp_replace(text, r"(?=\p{P})(?:(?<!\S)\p{P}++(?=\S)|(?<=[^\s\p{P}])\p{P}++(?!\S))", "")
    return F.filter(F.split(F.trim(stripped), r"\s+"), lambda w: w != "")


def _word_feeling(words: str, entries: str, mixed: str) -> Callable[[Column, Column], Column]:
    """The valence of the word at a position, after capitals, degree words and negations up to three words before."""
    def emphasis(i: Column, weight: Column) -> Column:
        word = F.get(F.col(words), i)
        return F.when(F.col(mixed) & _is_capital(word), _sign(weight) * CAPS_INCREMENT).otherwise(0.0)

    def feeling(entry: Column, i: Column) -> Column:
        valence = entry["valence"]
        strength, negation = valence + emphasis(i, valence), F.lit(1.0)
        for distance, decay in enumerate(DEGREE_DECAY, start=1):
            near = F.get(F.col(entries), i - distance)
            kind, weight = near["mod_kind"], near["mod_weight"]
            degree = _sign(valence) * (weight + emphasis(i - distance, weight)) * decay
            strength = strength + F.when(kind.isin("booster", "dampener"), degree).otherwise(0.0)
            negation = negation * F.when(kind == "negation", weight).otherwise(1.0)
        return F.when(F.coalesce(valence, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(strength * negation)

    return feeling


def _is_capital(word: Column) -> Column:
    return (F.lower(word) != word) & (F.upper(word) == word)


def sentiment_scores(df: DataFrame, id_col: str, text_col: str, lexicon: DataFrame, prefix: str = "") -> DataFrame:
    """Add positive, negative and neutral shares and a compound score in [-1, 1].

    Words are whitespace-separated so emoticons and contractions survive; each is looked up
    lower-cased with its leading and trailing punctuation removed (a word made only of
    punctuation, such as an emoticon, is kept whole).  Rules: capitals emphasise (when the
    text mixes cases), degree words up to three words before strengthen or weaken, a
    negation up to three words before flips and damps, the first contrast word halves what
    comes before it and strengthens what follows, and '!' or '?' marks add emphasis.

    Every text is scored within its row: one lookup of its words, then one pass over them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = df.withColumn("_words", sentiment_words(text))
    df = df.withColumn("_lowered", F.transform("_words", F.lower))
    df = ArrayLookup(lexicon_entries(lexicon), "token", ["valence", "mod_kind", "mod_weight"]).apply(
        df, id_col, "_lowered", "_entries")
    capitals = F.size(F.filter("_words", _is_capital))
    kinds = F.transform("_entries", lambda e: F.coalesce(e["mod_kind"], F.lit("")))
    df = (df.withColumn("_mixed", (capitals > 0) & (capitals < F.size("_words")))
            .withColumn("_turn", F.array_position(kinds, "contrast").cast("int") - 1))  # -1: no contrast word

    feeling = _word_feeling("_words", "_entries", "_mixed")
    turn = F.col("_turn")
    turn_weight = F.coalesce(F.get(F.col("_entries"), turn)["mod_weight"], F.lit(1.0))
    clause = lambda i: F.when(turn < 0, F.lit(1.0)).when(i > turn, turn_weight).otherwise(BEFORE_CONTRAST)
    felt = F.transform("_entries", lambda e, i: feeling(e, i) * clause(i))
    df = df.withColumn("_felt", F.filter(felt, lambda v: v != 0))

    total_of = lambda part: F.aggregate("_felt", F.lit(0.0), lambda total, v: total + part(v))
    n_excl = F.least(F.size(F.split(text, "!")) - 1, F.lit(EXCLAMATION_MAX))
    n_q = F.size(F.split(text, r"\?")) - 1
    q_amp = F.when(n_q > 1, F.when(n_q <= QUESTION_MAX, n_q * QUESTION_INCREMENT).otherwise(QUESTION_CAP)).otherwise(0.0)
    df = df.withColumns({
        "_total": total_of(lambda v: v),
        "_pos": total_of(lambda v: F.when(v > 0, v + 1).otherwise(0.0)),
        "_neg": total_of(lambda v: F.when(v < 0, 1 - v).otherwise(0.0)),
        "_neu": F.size("_words") - F.size("_felt"),
        "_amp": n_excl * EXCLAMATION_INCREMENT + q_amp})
    pos, neg, amp = F.col("_pos"), F.col("_neg"), F.col("_amp")
    df = df.withColumns({"_s": F.col("_total") + _sign(F.col("_total")) * amp,
                         "_pos": pos + F.when(pos > neg, amp).otherwise(0.0),
                         "_neg": neg + F.when(neg > pos, amp).otherwise(0.0)})
    s, whole = F.col("_s"), F.col("_pos") + F.col("_neg") + F.col("_neu")
    share = lambda part: F.when(whole > 0, F.col(part) / whole).otherwise(0.0)
    return df.withColumns({
        f"{prefix}positive_score": share("_pos"), f"{prefix}negative_score": share("_neg"), f"{prefix}neutral_score": share("_neu"),
        f"{prefix}compound_score": F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + COMPOUND_ALPHA)))}
    ).drop("_words", "_lowered", "_entries", "_mixed", "_turn", "_felt", "_total", "_pos", "_neg", "_neu", "_amp", "_s")
