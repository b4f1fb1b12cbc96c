"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept (doc_id, text, lang, source,
n_chars), and the folder with the tables ``labels`` and ``benchmark``. All but the
last return documents with the same columns. Rows with a null id pass the stages
that tell documents apart by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm import toxicity
from immolens.llm.decontamination import contamination
from immolens.llm.jaccard_join import near_duplicates
from immolens.llm.line_dedup import without_repeated_lines
from immolens.llm.packing import packed_digest
from immolens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; it learns from the labelled ones among them."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.toxicity_scores(docs, model).where("toxicity < 0.3").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold in the same order; those of which nothing is left go."""
    cut = without_repeated_lines(docs, count_column="n_cut").where("n_cut = 0 or text != ''")
    return cut.withColumn("n_chars", F.when(F.col("n_cut") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text. Only rows that may be repeated are shuffled with their text."""
    key = F.xxhash64("doc_id", "text")
    several = materialize(docs.groupBy(key.alias("__key")).count().where("count > 1").select("__key"))
    keyed = docs.withColumn("__key", key)
    return keyed.join(several, "__key", "left_anti").select(docs.columns).union(
        keyed.join(several, "__key", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group that shares four fifths of its five-word shingles, once."""
    others = near_duplicates(docs, size=5, percent=80).where("component_id != doc_id").select("doc_id").distinct()
    return without_repeated_rows(docs).join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text. One such row takes all rows with its id along."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(
        docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packed_digest(docs, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
