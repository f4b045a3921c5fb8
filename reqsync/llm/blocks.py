"""Split a set of queries or benchmark items into blocks small enough to broadcast."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.llm.columns import text_or_empty

Item = tuple[int | None, str]


def select_items(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )


def iter_item_blocks(items: DataFrame, block_characters: int) -> Iterator[list[Item]]:
    """Yield (`item_id`, `text`) blocks of about `block_characters`. Texts are never split."""
    block, block_size = [], 0
    for item_id, text in select_items(items).toLocalIterator():
        if block and block_size + len(text) > block_characters:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text) + 1
    if block:
        yield block
