"""Count the tokens of texts without keeping the tokens.

A byte-level tokenizer cuts a text into pre-tokens (a word with the space before
it, a run of digits or marks) and splits each of them on its own, so a text's
count is the sum over its pre-tokens.  Counts are looked up in two tiers: a
table of frequent pre-tokens, broadcast once, and a cache in every worker
process for the others, which are encoded the first time they are met.  No
pre-token is shuffled, and the scan of the texts is the only stage.

The table comes from whole texts of a bounded number of documents.  It only
saves work: counts are the same with any table, also an empty one.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_DOCS = 2_000
TABLE_SIZE = 50_000
TASK_SIZE = 4_000  # of each task that counts for the table, its most frequent pre-tokens
REMEMBERED = 600_000
TEXTS_AT_ONCE = 256

#: how byte-level tokenizers cut a text
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _settled(text: str) -> bool:
    """Whether all characters had a meaning in this Unicode version: of the
    others, another version may have made letters."""
    return text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text))


class TokenLengths:
    """Token counts of texts, with those of recent pre-tokens remembered."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cut = regex.compile(PRE_TOKEN).findall
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added) or r"(?!)").search
        self.known: dict[str, int] = {}

    def encode(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def counts(self, texts: list[str], frequent: dict[str, int]) -> list[int]:
        """The number of tokens of every text."""
        if len(self.known) > REMEMBERED:
            self.known = dict(frequent)
        # the others are cut by the tokenizer itself
        plain = [not self.special(text) and _settled(text) for text in texts]
        cut = [self.cut(text) if usual else [] for text, usual in zip(texts, plain)]
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        whole = iter(self.encode([text for text, usual in zip(texts, plain) if not usual]))
        length = self.known.__getitem__
        return [sum(map(length, own)) if usual else next(whole) for own, usual in zip(cut, plain)]


@functools.cache
def token_lengths(path: str) -> TokenLengths:
    """Kept for as long as the worker process lives, over many tasks."""
    return TokenLengths(path)


def frequent_lengths(rows: DataFrame, tokenizer_path: str, max_docs: int = TABLE_DOCS) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in up to ``max_docs`` of the
    texts (columns id, text), drawn by a hash of the id.  At most ``TASK_SIZE``
    pre-tokens come from a task, and a drawn text is in one task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(token_lengths(tokenizer_path).cut(text.as_py()))
        most = found.most_common(TASK_SIZE)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in most], pa.string()), pa.array([n for _, n in most], pa.int64())], ["word", "n"])

    drawn = rows.select("id").where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(max_docs)
    counted = rows.join(F.broadcast(drawn), "id", "left_semi").mapInArrow(count, "word string, n long").toArrow()
    total: Counter[str] = Counter()
    for word, n in zip(counted["word"].to_pylist(), counted["n"].to_pylist()):
        total[word] += n
    words = [word for word, _ in total.most_common(TABLE_SIZE)]
    return dict(zip(words, TokenLengths(tokenizer_path).encode(words)))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row: the UTF-8 size of its text and the
    number of tokens that the tokenizer makes of it, without any added ones.

    ``tokenizer_path`` is the file of a byte-level tokenizer that every executor
    can open.  Special strings inside a text count as the tokenizer reads them.
    Null and empty texts have no tokens.  Null ids stay null, repeated rows are
    counted each, an empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(rows, tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, frequent = token_lengths(tokenizer_path), table.value
        lengths.known.update(frequent)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = lengths.counts(part["text"].to_pylist(), frequent)
                yield pa.RecordBatch.from_arrays([part["id"], part["n_bytes"], pa.array(found, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
