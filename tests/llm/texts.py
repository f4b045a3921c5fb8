"""Synthetic texts for the corpus operator tests, including deliberately malformed inputs."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.tables import table

# Make small tables behave as if they were too large to broadcast or coalesce into one partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}

FRAGMENTS = [
    *"abcdefghinorst  \n\t\r\x0b\x0c\x1c\x85\xa0'\".,-=_*#AEJİΣßé漢字😀0123\x00",
    "́",
    "̌",
    "'s",
    "'ll",
    " " * 9,
    "=" * 7,
    "ing",
    "the",
    "<s>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_fuzz_texts(count: int) -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(count)
    ]
    return [
        None,
        "",
        " ",
        "\n",
        *random_texts,
        *(char * n for char in " a=" for n in (2, 17, 33, 70)),
    ]


def random_prose(
    rng: random.Random, word_count: int, consonants: str = "bdfgklmnprstvz"
) -> str:
    def make_word() -> str:
        return "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )

    return " ".join(make_word() for _ in range(word_count))


def tokenize_with_regex(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
