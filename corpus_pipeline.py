"""Pipeline from raw documents to token files: quality filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is written under ``spark.checkpoint.dir`` and read back by the next stage.

Every stage processes texts without truncation and returns an empty result for empty input. All
stages except the last pass every column through unchanged, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from feedsift.llm.decontamination import drop_contaminated
from feedsift.llm.line_quality import drop_low_quality, train_line_model
from feedsift.llm.mixing import mix_sources
from feedsift.llm.near_duplicates import drop_near_duplicates
from feedsift.llm.queries import SOURCE_WEIGHTS, build_token_report
from feedsift.llm.tables import read_table
from feedsift.plans.checkpoints import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or mostly boilerplate.

    Rows with null or empty text are dropped. The decision depends only on the text, so duplicate
    rows are either all kept or all dropped.
    """
    model = train_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null or empty text never matches another text.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped, while
    rows that share only an id are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. An upsampled document has one row per copy.

    A null source is treated as a separate source. Null or empty text has size zero, and duplicate
    rows are counted individually.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location in them.

    Null or empty text produces only the end-of-document token. Null ids sort last, and duplicate
    rows are all written.
    """
    return build_token_report(docs, token_dir or new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing token files to ``token_dir`` if provided."""
    scratch_dir = new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"token_dir": token_dir} if stage is tokenize else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
            f"{scratch_dir}/{name}"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
