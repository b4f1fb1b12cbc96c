"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when a figure, such as the share of symbols, is above a
cutoff. Which cutoff is safe is read off labelled documents: for each stratum and
candidate, the good documents that it would reject are counted, and the candidate is
valid when so few would be improbable if the true rate were above the limit (an exact
binomial test, the one behind Clopper-Pearson bounds). The error level is divided
by the number of tests, and the limit by the number of rules. So, with probability
``1 - alpha``, no stratum loses more than ``max_loss`` of its good documents to all
rules together. The lowest valid cutoff is used; where none is valid, the rule is off.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.session import materialize

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: Figures that rules look at, with candidate cutoffs.
RULES = {
    "symbol_share": [0.005, 0.01, 0.02, 0.05, 0.1, 0.2],
    "shout_share": [0.01, 0.02, 0.05, 0.1, 0.2, 0.5],
    "dup_line_share": [0.1, 0.2, 0.3, 0.5, 0.7],
    "repeat_share": [0.01, 0.02, 0.05, 0.1, 0.15],
}


def _chars_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_figures(docs: DataFrame, window: int = 5) -> DataFrame:
    """``docs`` with counts of each ``text``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    and n_lines and n_shouts (exclamation marks).

    n_dup_lines counts lines that equal an earlier one, n_repeat_words the words in
    runs of ``window`` words that the text holds twice or more. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a projection of its own, so that Spark computes its array once for each row.
    step = docs.withColumns({"__words": words, "__lines": lines})
    step = step.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": _chars_without(text, _SPACE).cast("long"),
        "n_symbols": (F.length(text) - _chars_without(text, _SYMBOLS)).cast("long"),
        "n_shouts": (F.length(text) - _chars_without(text, "!")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__runs": F.when(F.size("__words") >= window, F.transform(
            F.sequence(F.lit(0), F.size("__words") - window),
            lambda i: F.xxhash64(*(F.get("__words", i + k) for k in range(window))))),
    }).drop("__words", "__lines")
    repeats = F.size("__runs") > F.size(F.array_distinct("__runs"))
    step = step.withColumn("__sorted", F.when(repeats, F.array_sort(F.transform(
        "__runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))).drop("__runs")
    same = lambda x, i: F.get("__sorted", i)["run"] == x["run"]
    step = step.withColumn("__sorted", F.array_sort(F.transform(F.filter("__sorted", lambda x, i: F.coalesce(
        same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))), lambda x: x["at"])))
    covered = F.aggregate("__sorted", F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")), lambda done, at: F.struct(
        (done["n"] + F.least(F.lit(window), at - done["last"])).alias("n"), at.alias("last")), lambda done: done["n"])
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__sorted")


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series beyond 20."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(x * 6.283185307179586) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws at ``rate``; 1 from the mean on, where no test needs it.

    The sum leaves out terms more than 12 standard deviations below ``k``.
    """
    reach = F.ceil(12 * F.sqrt(n * rate * (1 - rate))) + 40
    term = lambda j: F.exp(_log_factorial(n) - _log_factorial(j) - _log_factorial(n - j)
                           + j * F.log(F.lit(rate)) + (n - j) * F.log(F.lit(1 - rate)))
    total = F.aggregate(F.sequence(F.greatest(F.lit(0), k - reach).cast("long"), k.cast("long")), F.lit(0.0), lambda s, j: s + term(j))
    return F.when(k < n * rate, total).otherwise(1.0)


def safe_cutoffs(good: DataFrame, max_loss: float, alpha: float) -> DataFrame:
    """Lowest safe cutoff of each rule for each ``stratum`` of the labelled good documents; null: none is safe."""
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), *(
        F.count_if(F.col(rule) > cut).alias(f"{rule}>{cut}") for rule, cuts in RULES.items() for cut in cuts))
    strata = counts.select(F.count("*")).scalar()
    tests = counts.select("stratum", "n", F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"), F.col(f"`{rule}>{cut}`").alias("lost"))
        for rule, cuts in RULES.items() for cut in cuts))).alias("t")).select("stratum", "n", "t.*")
    level = alpha / (strata * sum(map(len, RULES.values())))
    safe = tests.where(binomial_tail(F.col("lost"), F.col("n"), max_loss / len(RULES)) <= level)
    return safe.groupBy("stratum").agg(*(
        F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in RULES))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = 0.05,
                alpha: float = 0.05) -> DataFrame:
    """Figures and verdict for every row of ``docs`` (doc_id, text and the ``stratum`` column).

    ``labels`` has doc_id and quality (1: good). base_failed marks texts under ten
    words or with over a fifth of their words in repeated runs; kept is false for
    them and for texts above a safe cutoff of their stratum. Null texts are empty,
    null strata are a stratum of their own, and a stratum without enough labels loses
    nothing to the cutoffs. Repeated rows are each returned; of a document's labels
    the lowest counts.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    figures = materialize(text_figures(docs.select(
        "doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))).drop("text"))
    figures = figures.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "symbol_share": share("n_symbols", "word_chars"), "shout_share": share("n_shouts", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")})
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    cutoffs = safe_cutoffs(figures.where("not base_failed").join(good, "doc_id"), max_loss, alpha)
    over = F.lit(False)
    for rule in RULES:
        over |= F.coalesce(F.col(rule) > F.col(f"max_{rule}"), F.lit(False))
    return figures.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~over)


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures of every document, and whether the rules keep it."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return apply_rules(read("documents"), read("labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
