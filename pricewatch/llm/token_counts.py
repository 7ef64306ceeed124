"""Count tokens, encoding every distinct text only once.

Counts are stored in a table by the digests of the text and of the tokenizer's file.  A run looks
its texts up there, encodes the distinct ones that are missing and appends their counts, so later
runs over a grown corpus pay for new texts only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMO_WORDS = 400_000
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _counter(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text in a list."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _by_word(count: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """Count texts by their blank-separated words, remembering words met before.

    Only for tokenizers whose tokens never hold or depend on white space.
    """
    memo: dict[str, int] = {"": 0}

    def counted(texts: list[str]) -> list[int]:
        words = [text.split(" ") for text in texts]
        new = list({w for some in words for w in some if w not in memo})
        if len(memo) + len(new) > MEMO_WORDS:
            memo.clear()
            memo[""] = 0
            new = list({w for some in words for w in some if w})
        memo.update(zip(new, count(new)))
        return [sum(map(memo.__getitem__, some)) for some in words]

    return counted


def content_of(text: Column, blank_separated: bool) -> Column:
    """The text that is encoded: never null; line ends and tabs as blanks where only words count."""
    text = F.coalesce(text, F.lit(""))
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" ")) if blank_separated else text


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    blank_separated: bool = False,
) -> DataFrame:
    """Count the tokens of every whole text with the tokenizer in a ``.json`` or ``.model`` file.

    No tokens are added; special strings inside texts are handled as the tokenizer does by
    default.  ``blank_separated`` says that the tokenizer drops white space and ends words at it;
    texts that differ only in kinds of blanks are then counted once.  ``cache_path`` names the
    table of stored counts, which is made when absent.  Returns ``(id_col, n_bytes, n_tokens)``,
    one row per input row; null and empty texts have 0 of both.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    kind = os.path.splitext(tokenizer_path)[1]
    shared = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(kind, shared.value)
        if blank_separated:
            count = _by_word(count)
        for batch in batches:
            counts: list[int] = []
            for first in range(0, batch.num_rows, 64):
                counts += count(batch.column(1).slice(first, 64).to_pylist())
            names = pa.array([version] * batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([names, batch.column(0), pa.array(counts, pa.int64())], ["tokenizer", "digest", "n_tokens"])

    content_col = content_of(F.col(text_col), blank_separated)
    digest = F.unhex(F.sha2(content_col, 256))
    texts = docs.select(digest.alias("digest"), content_col.alias("content")).groupBy("digest").agg(F.first("content").alias("content"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)  # makes the table when absent
    cache = spark.read.schema(CACHE_SCHEMA)
    stored = cache.parquet(cache_path).where(F.col("tokenizer") == version).select("digest")
    texts = texts.join(stored, "digest", "left_anti")
    texts.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    counts = cache.parquet(cache_path).where(F.col("tokenizer") == version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    sizes = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), digest.alias("digest"))
    return sizes.join(counts, "digest", "left").select(id_col, "n_bytes", "n_tokens")
