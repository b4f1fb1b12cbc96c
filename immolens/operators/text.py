"""Review-text jobs: lexicon polarity, word counts and word-cloud terms.

Scoring works inside each row with array higher-order functions (tokenise,
look each token and its neighbours up in map literals, average), so it needs
neither an explode nor a shuffle and stays in generated JVM code. Word counts
are a map-side-combined aggregation over exploded tokens; merging plurals
into singulars and scoring word pairs are joins between vocabulary-sized
tables, never between documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolens.session import materialize

# Polarity lexicon: word and score.
LEXICON = {
    "good": 0.7, "great": 0.8, "nice": 0.6, "excellent": 1.0, "perfect": 1.0, "amazing": 0.6,
    "lovely": 0.5, "clean": 0.4, "friendly": 0.4, "helpful": 0.3, "comfortable": 0.4,
    "quiet": 0.2, "spacious": 0.3, "delicious": 1.0, "beautiful": 0.85, "bad": -0.7,
    "terrible": -1.0, "dirty": -0.6, "noisy": -0.3, "small": -0.25, "rude": -0.3, "poor": -0.4,
    "awful": -1.0, "expensive": -0.5, "cold": -0.6, "slow": -0.3, "disappointing": -0.6,
    "horrible": -1.0, "old": -0.1, "smelly": -0.5,
}

# Intensifiers and the factor they apply to the next lexicon word.
INTENSIFIERS = {"very": 1.3, "really": 1.2, "extremely": 1.5, "quite": 1.1}

# Negations: they flip and halve (factor -0.5) the next word or intensified word.
NEGATIONS = ("not", "never", "no")

# Stop words left out of word counts.
STOP_WORDS = (
    "a an and are as at be been but by did for from had has have he her his i if in is it "
    "it's its me my no not of on or our she so than that the their them there they this to "
    "too very was we were what when which with you your"
).split()

#: Word runs for polarity: letters and apostrophes.
POLARITY_TOKEN = r"[\p{L}']+"
#: Word runs for counts: a letter or digit, then letters, digits, underscores or apostrophes.
COUNT_TOKEN = r"[\p{L}\p{N}][\p{L}\p{N}_']+"


def _map_literal(values: Mapping[str, float]) -> Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(float(v)))])


def polarity_tokens(text) -> Column:
    """Tokens for polarity: lower-cased maximal runs of letters and apostrophes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(POLARITY_TOKEN), 0)


def token_scores(toks: Column, lexicon: Mapping[str, float] = LEXICON,
                 intensifiers: Mapping[str, float] = INTENSIFIERS,
                 negations: Sequence[str] = NEGATIONS) -> Column:
    """Scores of the lexicon words of a token array, in order: the word's value,
    times the factor of an intensifier just before it, times -0.5 when a
    negation precedes it or its intensifier.

    ``toks`` should be a column reference (not an expression): it is read at
    three positions per token.
    """
    lex, inten = _map_literal(lexicon), _map_literal(intensifiers)
    neg = F.array(*[F.lit(w) for w in negations])

    def score(t, i):
        prev = F.when(i >= 1, F.try_element_at(toks, i))
        prev2 = F.when(i >= 2, F.try_element_at(toks, i - 1))
        factor = F.coalesce(F.try_element_at(inten, prev), F.lit(1.0))
        negated = (F.coalesce(F.array_contains(neg, prev), F.lit(False))
                   | (F.try_element_at(inten, prev).isNotNull()
                      & F.coalesce(F.array_contains(neg, prev2), F.lit(False))))
        value = F.try_element_at(lex, t)
        return value * factor * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0))

    return F.filter(F.transform(toks, score), lambda s: s.isNotNull())


def mean_polarity(scores: Column) -> Column:
    """Mean of a score array clipped to [-1, 1]; 0 for an empty array."""
    mean = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s) / F.size(scores)
    return F.when(F.size(scores) == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), mean)))


def with_polarity(df: DataFrame, text: str = "commentaire", name: str = "polarity",
                  lexicon: Mapping[str, float] = LEXICON) -> DataFrame:
    """Add the polarity of ``text`` in [-1, 1]: the mean of :func:`token_scores`,
    clipped, or 0 without lexicon words. Tokens and scores are computed once per
    row in their own projections, which Spark keeps apart because each is read
    several times."""
    return (df.withColumn("__toks", polarity_tokens(text))
            .withColumn("__scores", token_scores(F.col("__toks"), lexicon))
            .withColumn(name, mean_polarity(F.col("__scores")))
            .drop("__toks", "__scores"))


def score_comments(comments: DataFrame, key: str = "review_id",
                   text: str = "commentaire") -> DataFrame:
    """``(key, polarity)`` for every comment."""
    return with_polarity(comments.select(key, text), text).select(key, "polarity")


def count_tokens(text, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokens for word counts: lower-cased runs of :data:`COUNT_TOKEN` with a
    trailing ``'s`` removed; numbers and stop words dropped. Order is kept."""
    text = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(COUNT_TOKEN), 0)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, "'s$", ""))
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(stripped, lambda t: ~t.rlike(r"^[0-9]+$") & ~F.array_contains(stop, t))


def merge_plurals(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Count a word ending in ``s`` (not ``ss``) under its singular when the
    singular is itself among the words."""
    plural = counts.where(F.col(word).endswith("s") & ~F.col(word).endswith("ss"))
    singular_of = (plural.select(F.col(word).alias("__plural"),
                                 F.expr(f"substring({word}, 1, length({word}) - 1)").alias("__single"))
                   .join(counts.select(F.col(word).alias("__single")), on="__single", how="left_semi"))
    mapped = (counts.join(singular_of, counts[word] == singular_of["__plural"], "left")
              .select(F.coalesce(F.col("__single"), F.col(word)).alias(word), F.col(count)))
    return mapped.groupBy(word).agg(F.sum(count).cast("bigint").alias(count))


def word_frequencies(comments: DataFrame, text: str = "commentaire",
                     stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Corpus word counts without stop words or numbers, plurals merged."""
    words = comments.select(F.explode(count_tokens(text, stop_words)).alias("word"))
    # Written once: merging plurals reads the counts three times.
    return merge_plurals(materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))))


def dunning_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Log-likelihood ratio of a word pair (Dunning 1993), 2 * sum(observed * ln(observed / expected))
    over the four cells of the table "first word or not" by "second word or not"."""
    cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2), (n - c1 - c2 + c12, n - c1, n - c2)]
    score = F.lit(0.0)
    for observed, row, column in cells:
        score += F.when(observed > 0, observed * F.log(observed * n / (row * column))).otherwise(0.0)
    return 2 * score


def top_terms(comments: DataFrame, k: int = 200, text: str = "commentaire",
              threshold: float = 30.0, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent terms for a word cloud, with pairs promoted.

    Pairs of adjacent words (within one comment, after stop words are removed)
    whose Dunning score exceeds ``threshold`` become terms of their own; their
    count is taken off each of their two words. Plurals are merged into
    singulars, the ``k`` largest counts kept (ties by term) and each weighted
    by count over the largest count.
    """
    toks = comments.select(count_tokens(text, stop_words).alias("t"))
    # The vocabulary counts feed the total, both pair joins and the singles:
    # computed once, as a vocabulary-sized table.
    unigrams = materialize(toks.select(F.explode("t").alias("word"))
                           .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    pairs = (toks.where(F.size("t") >= 2)
             .select(F.explode(F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("w1"),
                                            F.slice("t", 2, F.size("t")).alias("w2"))).alias("p"))
             .select(F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))
             .groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("c12")))
    total = unigrams.select(F.sum("count")).scalar()
    u1 = unigrams.select(F.col("word").alias("w1"), F.col("count").alias("c1"))
    u2 = unigrams.select(F.col("word").alias("w2"), F.col("count").alias("c2"))
    scored = pairs.join(u1, on="w1").join(u2, on="w2").withColumn(
        "score", dunning_score(F.col("c12").cast("double"), F.col("c1").cast("double"),
                               F.col("c2").cast("double"), total.cast("double")))
    promoted = scored.where((F.col("score") > threshold) & (F.col("w1") != F.col("w2")))
    taken = (promoted.select(F.explode(F.array("w1", "w2")).alias("word"), "c12")
             .groupBy("word").agg(F.sum("c12").alias("taken")))
    singles = (unigrams.join(taken, on="word", how="left")
               .select("word", (F.col("count") - F.coalesce(F.col("taken"), F.lit(0))).alias("count"))
               .where(F.col("count") > 0))
    terms = (merge_plurals(singles).select(F.col("word").alias("term"), "count")
             .unionByName(promoted.select(F.concat_ws(" ", "w1", "w2").alias("term"),
                                          F.col("c12").cast("bigint").alias("count"))))
    top = materialize(terms.orderBy(F.col("count").desc(), F.col("term").asc()).limit(k))
    top_count = top.select(F.max("count")).scalar()
    return (top.select("term", "count", (F.col("count") / top_count).alias("weight"))
            .orderBy(F.col("count").desc(), F.col("term").asc()))


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducible for a seed.

    Each row draws a pseudo-random number from a hash of its key and the seed,
    and the ``n`` smallest draws win (ties broken by key). The draw depends on
    the row alone, so the sample does not change with partitioning, and the
    top-``n`` is taken per task before the merge.
    """
    draw = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.orderBy(draw, F.col(key)).limit(n)

