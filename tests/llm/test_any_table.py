"""Test every operator and stage on empty tables, edge-case rows and conflicting column names."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from reqsync.llm.boilerplate import drop_boilerplate
from reqsync.llm.chat import rotate_perspectives
from reqsync.llm.comparisons import compare_with_next
from reqsync.llm.decontamination import find_leaks
from reqsync.llm.fingerprints import fingerprint_documents
from reqsync.llm.language import fit_language_model, identify_language
from reqsync.llm.mixing import (
    plan_mix,
    repeat_documents,
    assign_round_robin_weights,
    word_count,
)
from reqsync.llm.pieces import decode_pieces, encode_pieces
from reqsync.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from reqsync.llm.resampling import draw_highest, fit_importance_model, score_importance
from reqsync.llm.search import search_documents
from reqsync.llm.simhash import drop_near_copies, group_near_copies
from reqsync.llm.token_counts import count_tokens
from reqsync.llm.token_files import read_token_files, write_token_files
from reqsync.llm.toxicity import fit_toxicity_model, score_toxicity
from reqsync.llm.vocabularies import vocabulary_path
from reqsync.workspace import new_scratch_path
from tests.llm.texts import random_prose
from tests.tables import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT = random_prose(random.Random(1), 30)
ROWS = [
    *[(1, TEXT, "en", "a", 1)] * 2,
    (2, TEXT, "de", "a", None),
    (3, "", "en", None, 0),
    (None, "No id.", None, "a", 6),
    (4, None, "en", "b", None),
    (None,) * 5,
    (5, random_prose(random.Random(2), 50_000), "en", "b", None),
]

# Output and intermediate column names, including one with different casing and one that needs quoting.
CONFLICTING_COLUMNS = (
    "fingerprint component_id n_tokens start input_ids leaks contaminated Lang_Pred lang_score"
    " toxicity evidence piece_ids n_pieces round_trip decoded n_lines n_dropped_lines part speaker"
    " host line pages size key row leader label terms count message messages position a.b"
    " n_words n_features weight score Rank draw slot rest target source_size repeats taken epoch"
    " item_no next next_text near_next stretch"
).split()


def stored_tokens(docs: DataFrame) -> DataFrame:
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, vocabulary_path(WORD_TOKENIZER), 1)
    return read_token_files(docs.sparkSession, output_dir)


def pieces_and_back(docs: DataFrame) -> DataFrame:
    model_path = vocabulary_path(PIECE_MODEL)
    return decode_pieces(encode_pieces(docs, model_path), model_path)


def make_short_items(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS DISTINCT FROM 5").withColumn(
        "item_id", F.col("doc_id")
    )


def toxicity(docs: DataFrame) -> DataFrame:
    labels_df = docs.withColumn("toxic", F.col("doc_id") % 2)
    return score_toxicity(docs, fit_toxicity_model(docs, labels_df))


def resampled(docs: DataFrame) -> DataFrame:
    model = fit_importance_model(docs, make_short_items(docs))
    return draw_highest(score_importance(docs, model), percent=50)


def mixed(docs: DataFrame) -> DataFrame:
    sized_df = docs.withColumn("size", word_count("text"))
    return repeat_documents(
        plan_mix(sized_df, assign_round_robin_weights(sized_df, (5, 2, 1)))
    )


NATIVE_OPERATORS = {
    "mix": mixed,
    "fingerprints": fingerprint_documents,
    "next documents": compare_with_next,
    "boilerplate": drop_boilerplate,
    "chat": partial(
        rotate_perspectives, conv_id="source", turn="doc_id", speaker="lang"
    ),
}
OPERATORS = NATIVE_OPERATORS | {
    "token files": stored_tokens,
    "token counts": lambda docs: count_tokens(docs, vocabulary_path(WORD_TOKENIZER)),
    "pieces": pieces_and_back,
    "toxicity": toxicity,
    "leaks": lambda docs: find_leaks(docs, make_short_items(docs)),
    "resampling": resampled,
    "search": lambda docs: search_documents(docs, make_short_items(docs)),
    "groups": group_near_copies,
    "near copies": drop_near_copies,
    "language": lambda docs: identify_language(docs, fit_language_model(docs)),
}
OPERATOR_NAMES = [*OPERATORS, *dict(STAGES)]


@pytest.fixture(scope="module")
def results(spark, data_root):
    """Run every operator and stage on each table, concurrently since one job leaves most cores idle."""
    stages = {
        name: partial(stage, spark, sf_dir=f"{data_root}/sf0.001")
        for name, stage in STAGES
    }
    edge_case_df = table(spark, SCHEMA, ROWS)
    tables = {
        "empty": table(spark, SCHEMA, []),
        "odd": edge_case_df,
        "crowded": edge_case_df.select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        ),
    }

    def run_operator(name: str, table_name: str) -> list[dict]:
        return [
            row.asDict()
            for row in (OPERATORS | stages)[name](tables[table_name]).collect()
        ]

    with ThreadPoolExecutor(4) as pool:
        return {
            (name, table_name): pool.submit(run_operator, name, table_name)
            for name in OPERATOR_NAMES
            for table_name in tables
        }


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result() == []


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_conflicting_columns_do_not_affect_results(results, name):
    baseline_rows = results[name, "odd"].result()
    conflict_rows = results[name, "crowded"].result()
    columns = list(baseline_rows[0])

    def normalize_rows(rows: list[dict]) -> list[str]:
        return sorted(repr([row[column] for column in columns]) for row in rows)

    assert normalize_rows(conflict_rows) == normalize_rows(baseline_rows)
    assert {
        row[column] for row in conflict_rows for column in row.keys() - columns
    } <= {"extra"}


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, capsys, name):
    NATIVE_OPERATORS[name](table(spark, SCHEMA, ROWS)).explain()
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", capsys.readouterr().out
    )
