"""Locate and read the vocabulary files of public tokenizers."""

import os

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Vocabularies are broadcast, so cap their size. The largest public ones are about half this limit.
MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the local `TOKENIZER_DIR`."""
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
        folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary from a path on the submitting machine or any URI that Spark supports.

    The content is sent to the executors, so they do not need a copy of the file.
    """
    if "://" in path:
        content = bytes(spark.read.format("binaryFile").load(path).first().content)
    else:
        with open(path, "rb") as file:
            content = file.read()
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has over {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return content


def splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check if the tokenizer splits on and drops whitespace, so words can be encoded separately."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if pre_tokenizer is None or any(token.split() != [token] for token in added_tokens):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    sample = " a b\t1\n2\v.\f.\rc  d "
    return pre_tokenize(sample) == [
        piece for word in sample.split() for piece in pre_tokenize(word)
    ]
