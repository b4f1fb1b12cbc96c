"""Hotel reviews: one comment per review, its polarity, word counts and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import merge_text
from immolens.operators import text
from immolens.plans.market import paginate
from immolens.session import export_path
from immolens.sources.delimited import write_csv
from immolens.sources.documents import write_documents
from immolens.sources.landing import REVIEWS, read_landed

COMMENTS_EXPORT = "comments"
COMMENT_DOCUMENTS = "comments_documents"


def comments_from_reviews(raw: DataFrame) -> DataFrame:
    """``(review_id, commentaire)``: positive part, one space, negative part, each
    trimmed of any white space (NULL counts as empty); empty comments dropped.
    Placeholders such as ``No Positive`` are kept as written."""
    merged = raw.select("review_id",
                        merge_text("Positive_Review", "Negative_Review").alias("commentaire"))
    return merged.where(F.col("commentaire") != "")


def load_comments(spark: SparkSession, landing_dir: str) -> DataFrame:
    return comments_from_reviews(read_landed(spark, landing_dir, REVIEWS))


def run_ingest_comments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store comments as a headed UTF-8 CSV and as a document collection (one JSON
    document per comment, replacing the collection); return the documents."""
    comments = load_comments(spark, landing_dir)
    write_csv(comments, export_path(spark, COMMENTS_EXPORT))
    return write_documents(comments, export_path(spark, COMMENT_DOCUMENTS))


def run_comment_sentiment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lexicon polarity of every comment."""
    return text.score_comments(load_comments(spark, landing_dir))


def run_comment_sentiment_page(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Page 3 (50 per page) of comments in review order, with their polarity."""
    return text.with_polarity(paginate(load_comments(spark, landing_dir), 3, 50, ["review_id"]))


def run_word_frequencies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Word counts of the whole comment collection."""
    return text.word_frequencies(load_comments(spark, landing_dir))


def run_top_terms(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 200 word-cloud terms of the whole comment collection."""
    return text.top_terms(load_comments(spark, landing_dir), k=200)


def run_comment_sample(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A reproducible sample of 1,000 comments (seed 42)."""
    return text.sample_rows(load_comments(spark, landing_dir), 1000, 42, "review_id")


# -- reference SQL (DuckDB dialect) ---------------------------------------------

# One comment per review.
COMMENTS_SQL = r"""
SELECT review_id, commentaire FROM (
    SELECT review_id,
           regexp_replace(
               regexp_replace(coalesce(Positive_Review, ''), '^[\s\x{00A0}\x{202F}]+|[\s\x{00A0}\x{202F}]+$', '', 'g')
               || ' ' ||
               regexp_replace(coalesce(Negative_Review, ''), '^[\s\x{00A0}\x{202F}]+|[\s\x{00A0}\x{202F}]+$', '', 'g'),
               '^[\s\x{00A0}\x{202F}]+|[\s\x{00A0}\x{202F}]+$', '', 'g') AS commentaire
    FROM hotel_reviews
) c WHERE commentaire <> ''
"""

# Word counts with plurals merged into singulars.
WORD_FREQUENCIES_SQL = "WITH comments AS (" + COMMENTS_SQL + r"""),
toks AS (
    SELECT regexp_replace(unnest(regexp_extract_all(lower(commentaire),
                                 '[\p{L}\p{N}][\p{L}\p{N}_'']+')), '''s$', '') AS word
    FROM comments
),
counts AS (
    SELECT word, count(*) AS c FROM toks
    WHERE NOT regexp_full_match(word, '[0-9]+')
      AND word NOT IN (""" + ", ".join(f"'{w}'".replace("'it's'", "'it''s'") for w in text.STOP_WORDS) + r""")
    GROUP BY 1
)
SELECT coalesce(s.word, c.word) AS word, CAST(sum(c.c) AS BIGINT) AS count
FROM counts c
LEFT JOIN counts s ON c.word LIKE '%s' AND c.word NOT LIKE '%ss'
                  AND s.word = substr(c.word, 1, length(c.word) - 1)
GROUP BY 1
"""
