"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.boilerplate import drop_boilerplate
from reqsync.llm.chat import rotate_perspectives
from reqsync.llm.columns import text_or_empty
from reqsync.llm.comparisons import compare_with_edit
from reqsync.llm.decontamination import find_leaks
from reqsync.llm.fingerprints import to_hex
from reqsync.llm.language import fit_language_model, identify_language
from reqsync.llm.mixing import plan_mix, assign_round_robin_weights, word_count
from reqsync.llm.pieces import encode_pieces
from reqsync.llm.resampling import draw_highest, fit_importance_model, score_importance
from reqsync.llm.search import search_documents
from reqsync.llm.simhash import group_near_copies
from reqsync.llm.token_counts import count_tokens
from reqsync.llm.token_files import read_token_files, write_token_files
from reqsync.llm.toxicity import fit_toxicity_model, score_toxicity
from reqsync.llm.vocabularies import vocabulary_path
from reqsync.operators.tuning import repartition_if_small
from reqsync.sources.tables import read_table
from reqsync.workspace import materialize, new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def expected_sql() -> dict[str, str]:
    """Return the DuckDB SQL of each query that has one, keyed by query function name."""
    sql_files = (
        file
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def read_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning it if its files are too small to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each one's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, vocabulary_path(WORD_TOKENIZER), END_ID, CONTEXT_TOKENS
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("input_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels that are not `held_out`, then score every document."""
    docs = read_partitioned_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    is_held_out = _fold_id(4) == 2
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def edit_report(paired_docs: DataFrame) -> DataFrame:
    """Return hashes and similarity results for `compare_with_next` rows with an `edited` text."""
    return compare_with_edit(paired_docs).select(
        "doc_id",
        F.length(text_or_empty("text")).cast("long").alias("n_chars"),
        F.sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        *(
            to_hex(F.col(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        "near_edited",
        "near_next",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_partitioned_documents(spark, data_dir)
    return count_tokens(docs, vocabulary_path(WORD_TOKENIZER)).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the leaked items."""
    flagged_docs = find_leaks(
        read_partitioned_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_docs.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_docs = encode_pieces(
        read_partitioned_documents(spark, data_dir), vocabulary_path(PIECE_MODEL)
    )
    return encoded_docs.select("doc_id", "n_pieces", "round_trip", "piece_ids")


def text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in too many documents from the same source."""
    cleaned_docs = drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_docs.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near-duplicates."""
    groups = group_near_copies(read_partitioned_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents that are not `held_out`, then predict every document's language."""
    docs = read_partitioned_documents(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    return identify_language(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each turn once per participant, with its position and training span."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank those in the 10% sample."""
    docs = read_partitioned_documents(spark, data_dir)
    model = fit_importance_model(docs, read_table(spark, data_dir, "benchmark"))
    columns = ("doc_id", "n_features", "weight", "score")
    scored_docs = score_importance(docs, model).select(*columns, "n_words")
    return draw_highest(scored_docs).select(*columns, "rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix, returning each document's word contribution and its source's target."""
    docs = read_partitioned_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    planned_docs = plan_mix(
        doc_sizes, assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return planned_docs.select("doc_id", "size", "source_size", "target", "taken")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    docs = read_partitioned_documents(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark")
    return search_documents(docs, items)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(text_or_empty("doc_id").cast("binary")) % n_folds
