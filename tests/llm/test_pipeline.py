"""Tests for the corpus pipeline. The documents and benchmark item defined here are synthetic."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reqsync.llm.pieces import decode_pieces
from reqsync.workspace import materialize
from tests.llm.texts import random_prose
from tests.support import values
from tests.tables import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_its_target_defect(spark, tmp_path, piece_model):
    rng = random.Random(1)
    item = random_prose(rng, 20)
    clean_texts = [random_prose(rng, 2000 if n == 0 else 60) for n in range(40)]
    bad_texts = {
        100: "12 345",
        101: None,
        102: f"{clean_texts[0]} ba",
        103: f"{random_prose(rng, 60)} {item}",
    }
    bad_texts[104] = "Совершенно непонятное предложение"
    texts = {
        n: f"{text}\nAll rights reserved." for n, text in enumerate(clean_texts)
    } | bad_texts
    docs = table(
        spark,
        SCHEMA,
        [
            (n, text, "xx" if n % 2 else None, "site", len(text or ""))
            for n, text in texts.items()
        ],
    )
    benchmark_df = table(spark, "item_id long, text string", [(1, item)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    remaining_bad_ids = []
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        remaining_bad_ids.append(values(docs.filter("doc_id >= 100"), "doc_id"))
    assert remaining_bad_ids == [[102, 103], [102, 103], [103], []]
    assert sorted(docs.collect()) == [
        (n, t, "xx", "site", len(t)) for n, t in enumerate(clean_texts)
    ]
    decoded_df = decode_pieces(encode(spark, docs, str(tmp_path)), piece_model)
    assert values(decoded_df, "decoded") == sorted(clean_texts)


def test_keeps_one_copy_of_heavily_duplicated_text(spark, tmp_path):
    rng = random.Random(1)
    originals = [f"{random_prose(rng, 30)}\n{random_prose(rng, 30)}" for _ in range(20)]
    texts = [f"{text}\nAll rights reserved." for text in originals + originals[:1] * 10]
    docs = table(
        spark, SCHEMA, [(n, t, "xx", "site", len(t)) for n, t in enumerate(texts)]
    )
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_copies,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert values(docs, "text") == sorted(originals)


def test_keeps_one_intact_article_from_near_duplicates(spark, tmp_path):
    rng = random.Random(1)
    originals = [
        "\n".join(random_prose(rng, 150) for _ in range(10)) for _ in range(100)
    ]
    near_duplicates = [f"{originals[0]}\n{line}" for line in ("Reposted.", "Mirrored.")]
    texts = [f"{text}\nAll rights reserved." for text in originals + near_duplicates]
    docs = table(
        spark, SCHEMA, [(n, t, "xx", "site", len(t)) for n, t in enumerate(texts)]
    )
    docs = materialize(corpus_pipeline.remove_boilerplate(spark, docs, str(tmp_path)))
    assert values(docs, "text") == sorted(originals + near_duplicates)
    docs = corpus_pipeline.remove_near_copies(spark, docs, str(tmp_path))
    assert values(docs, "text") == sorted(originals)


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, data_root, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    (first_name, first_stage), *_, (last_name, last_stage) = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_name, first_stage), (last_name, interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, f"{data_root}/sf0.001", output)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_name, interrupt), (last_name, last_stage)]
    )
    encoded_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001", output)
    assert (
        encoded_df.count() == spark.read.parquet(f"{output}/{first_name}").count() > 0
    )
    with pytest.raises(ValueError, match="not made from the files"):
        corpus_pipeline.run(spark, f"{data_root}/sf0.01", output)


def test_deduplicates_sample_corpus(spark, data_dir, sample_documents, piece_model):
    result = corpus_pipeline.run(spark, data_dir).toArrow()
    texts = SentencePieceProcessor(model_file=piece_model).decode(
        result["piece_ids"].to_pylist()
    )
    assert (
        0.8 * len(sample_documents)
        < len(set(texts))
        == len(texts)
        < len(sample_documents)
    )
    assert all(result["round_trip"].to_pylist())
