"""Predefined reports on training data. Each takes a Spark session and the directory of the input tables.

Each report applies one operator to a whole table and reduces texts, lists and files to digests, which
makes two runs easy to compare.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from feedsift.llm.chat_digests import digest_conversations, digest_parts
from feedsift.llm.chat_layouts import normalize_conversations
from feedsift.llm.chat_template import format_conversations, parse_formatted
from feedsift.llm.decontamination import find_contamination
from feedsift.llm.hard_negatives import index_vectors, mine_hard_negatives
from feedsift.llm.language_id import identify_languages, train_language_models
from feedsift.llm.line_quality import evaluate_quality, train_line_model
from feedsift.llm.main_text import extract_main_text
from feedsift.llm.mixing import plan_mix
from feedsift.llm.near_duplicates import near_duplicate_classes
from feedsift.llm.pseudo_likelihood import score_documents, train_masked_model
from feedsift.llm.substring_dedup import remove_repeated_passages
from feedsift.llm.tables import read_table
from feedsift.llm.token_alignment import TokenizerPair, count_links, score_alignments
from feedsift.llm.token_files import read_token_files, write_token_files
from feedsift.llm.tokenizing import tokenizer_path
from feedsift.llm.toxicity import score_toxicity, train_toxicity_model
from feedsift.plans.checkpoints import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
END_ID = 0
ANCHOR_INTERVAL = 100


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    predictions = identify_languages(
        documents, train_language_models(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's basic quality metrics and whether a line classifier trained on ``labels`` keeps it."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_line_model(documents, read_table(spark, sf_dir, "labels"))
    return evaluate_quality(documents, model).drop("text", "line_is_content")


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_documents(documents, train_masked_model(documents)).drop("text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's smallest id."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents")).drop("key")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and a digest of the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    plan_df = plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's offset in the corpus's token files and a checksum of the token ids read back."""
    return build_token_report(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignments by corpus frequency."""
    documents = read_table(spark, sf_dir, "documents")
    tokenizers = TokenizerPair.read(
        tokenizer_path(TOKENIZER), tokenizer_path(SECOND_TOKENIZER)
    )

    def hash_groups(groups: pa.Array) -> pa.Array:
        buffers = (text.as_buffer() for text in groups)
        return pa.array(
            [
                hashlib.sha256(buffer).hexdigest() if buffer.size else ""
                for buffer in buffers
            ],
            pa.string(),
        )

    scored_df = score_alignments(
        documents,
        tokenizers,
        count_links(documents, tokenizers),
        ["groups"],
        condense=hash_groups,
    )
    return scored_df.withColumnRenamed("groups", "groups_sha256")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    model = train_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def build_hard_negative_report(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all rows, using rows whose id is a multiple of 100 as anchors."""
    return mine_hard_negatives(
        index_vectors(embeddings), col("vec_id") % ANCHOR_INTERVAL == 0
    )


def build_chat_report(records: DataFrame) -> DataFrame:
    """Format the JSON ``record`` of each ``conv_id``, then digest the turns and loss mask parsed back from the text.

    A long conversation may be split across several records, numbered by a ``part`` column.
    """
    if "part" not in records.columns:
        records = records.withColumn("part", lit(None).cast("long"))

    def format_and_parse(df: DataFrame) -> DataFrame:
        formatted_df = format_conversations(normalize_conversations(df))
        return parse_formatted(
            formatted_df.select("conv_id", "part", "layout", "formatted", "loss_spans")
        )

    unsplit_df = records.filter("part is null")
    multipart_df = records.filter("part is not null")
    return digest_conversations(format_and_parse(unsplit_df)).union(
        digest_parts(format_and_parse(multipart_df))
    )


def build_token_report(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write ``documents`` as token files to ``output_dir``, then read the files back and report their contents."""
    write_token_files(documents, output_dir, tokenizer_path(TOKENIZER), END_ID)
    tokens_df = read_token_files(documents.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
