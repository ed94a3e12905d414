"""From raw documents to an ordered training mixture.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``run``
writes every stage's result under the shared work folder and reads it back, so
a lost executor costs no earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm import credentials, decontamination, language, mixing, near_duplicates
from aulaspark.session import write_table

# A text whose likeliest language is no likelier than this is in none of them.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels name."""
    return language.drop_unidentified(docs, language.train_language_model(docs), least=LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = credentials.redact_credentials(docs)
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add mix_position: reading in its order mixes the sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_benchmark_passages),
    ("remove secrets", remove_secrets),
    ("mix sources", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
