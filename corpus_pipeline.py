"""Clean raw documents and tokenize them into a training corpus of SentencePiece IDs.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of Parquet tables, and
processes the full output of the previous stage. All stages but the last return the `documents`
columns and drop any extra ones. Texts are never truncated, nulls in the other columns pass
through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.boilerplate import drop_boilerplate
from reqsync.llm.decontamination import find_leaks
from reqsync.llm.language import fit_language_model, identify_language
from reqsync.llm.pieces import encode_pieces
from reqsync.llm.queries import PIECE_MODEL, read_partitioned_documents
from reqsync.llm.simhash import drop_near_copies
from reqsync.llm.vocabularies import vocabulary_path
from reqsync.operators.shape import union_by_name
from reqsync.sinks.tables import is_complete
from reqsync.sources.tables import read_table
from reqsync.workspace import exists, list_names, new_scratch_path, touch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
INPUT_TABLES = ("documents", "benchmark")
MIN_LANGUAGE_SCORE = 0.5
MIN_NON_BOILERPLATE_RATIO = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and filter by `MIN_LANGUAGE_SCORE`.

    Texts that are null, contain no letters or match no language are dropped. If no document is
    labelled, all rows are dropped. A null `lang` is filled with the prediction, with ties broken
    alphabetically. Duplicate rows are either all kept or all dropped.
    """
    scored_df = identify_language(docs, fit_language_model(docs))
    filtered_df = scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across a source's documents and recompute `n_chars`.

    All rows are kept, including duplicates. Identical texts count as one document, and a document
    that would lose most of its text is excluded from the line counts. Exact and near duplicates
    therefore reach the next stage with their content intact, and that stage keeps one of them.
    Null text stays null, and text that is entirely boilerplate becomes empty.
    """
    clean_df = drop_boilerplate(
        docs, copies_count_once=True, min_own_share=MIN_NON_BOILERPLATE_RATIO
    )
    return clean_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest ID in each SimHash cluster.

    Null and blank texts form a single cluster. At most one of any duplicate rows is kept.
    """
    return drop_near_copies(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows containing a benchmark item, duplicates included. Keep null or empty texts."""
    flagged_df = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it round-trips. Null or empty text yields no piece IDs."""
    encoded_df = encode_pieces(docs, vocabulary_path(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "lang", "source", "n_pieces", "round_trip", "piece_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to `<output>/<stage>`.

    Completed stages are skipped, so an interrupted run can be resumed as long as the input files
    are unchanged. Without `output`, results are kept in the shared scratch directory until the
    application ends.
    """
    if output is None:
        output = new_scratch_path(spark, "corpus")
    else:
        _validate_input_manifest(spark, sf_dir, output)
    docs = read_partitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        # Use one directory per attempt so a killed run's output is neither read nor deleted.
        attempt_count = len(list_names(spark, f"{output}/{name}", "attempt=*"))
        path = f"{output}/{name}/attempt={attempt_count}"
        if not is_complete(spark, path):
            path = f"{output}/{name}/attempt={attempt_count + 1}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _validate_input_manifest(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Record a hash of input paths, sizes and mtimes; reject stages built from other inputs."""
    metadata = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    hashes = [
        read_table(spark, sf_dir, name).select(F.xxhash64(*metadata))
        for name in INPUT_TABLES
    ]
    (digest,) = (
        union_by_name(hashes).toDF("file").distinct().agg(F.bit_xor("file")).first()
    )
    marker = f"_input-{(digest or 0) % 2**64:016x}"
    markers = list_names(spark, output, "_input-*")
    if markers != [marker] and (
        markers or any(exists(spark, f"{output}/{name}") for name, _ in STAGES)
    ):
        raise ValueError(
            f"the stages in {output} were not made from the files now in {sf_dir}"
        )
    touch(spark, f"{output}/{marker}")
