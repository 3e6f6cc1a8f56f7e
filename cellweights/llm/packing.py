"""Pack tokenized documents into training sequences of one length with little padding.

Each task tokenizes its own documents and packs them in groups, so nothing is shuffled.
A document longer than a sequence fills whole sequences first.  What is left of the
documents of a group is shared out by Karmarkar-Karp differencing into windows of nearly
equal length; the number of windows rises while one of them exceeds the sequence length.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellweights.llm.differencing import windows

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


#: How the byte-level vocabulary splits text before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordIds(dict):
    """Packed token ids of what follows a space in a text, up to the next space.

    A byte-level vocabulary never joins characters across a space that a character other
    than white space follows, so such words have the same ids in every text.  White space
    after a space has none of its own, which is marked by None.
    """

    def __init__(self, coding: tiktoken.Encoding, remembered: int):
        self.coding, self.remembered = coding, remembered

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= self.remembered:
            self.clear()
        alone = bool(word) and not word[0].isspace()
        self[word] = found = packed(self.coding.encode_ordinary(" " + word)) if alone else None
        return found


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class TextIds:
    """Token ids of texts, packed, by a byte-level rank file (lines of base64 token and rank).

    ``vocabulary``, the JSON file of the same tokenizer, adds tokens such as the end of a text.  Where a text spells
    one it becomes that token's id, and what stands before and after is tokenized by itself.  That file's own
    tokenizer takes the texts with over ``longest_gap`` characters of white space in a row, whose splitting
    exhausts the stack of the faster one.  At most ``remembered`` words are kept.
    """

    def __init__(self, ranks: bytes, vocabulary: str, pattern: str = BYTE_LEVEL_WORDS, remembered: int = 1_000_000, longest_gap: int = 10_000):
        lines = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.coding = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
        self.words = WordIds(self.coding, remembered)
        self.added = {token["content"]: packed([token["id"]]) for token in json.loads(vocabulary)["added_tokens"]}
        self.at_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.vocabulary, self.longest_gap = vocabulary, longest_gap

    @cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def __call__(self, text: str) -> bytes:
        # A longer gap shows as white space at two places in a row, half its length apart.
        if re.search(r"\s\s", text[:: self.longest_gap // 2]) and max(map(len, re.findall(r"\s+", text))) > self.longest_gap:
            return packed(self.patient.encode(text, add_special_tokens=False).ids)
        if not any(token in text for token in self.added):
            return self._ordinary(text)
        return b"".join(self.added.get(part) or self._ordinary(part) for part in self.at_added.split(text))

    def _ordinary(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        found = [*map(self.words.__getitem__, rest)]
        if None in found:
            return packed(self.coding.encode_ordinary(text))
        return packed(self.coding.encode_ordinary(first)) + b"".join(found)


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    vocabulary: str,
    sequence: int = 1024,
    largest_rest: int = 512,
    group: int = 512,
    end_id: int = 0,
    unnamed: bool = False,
) -> DataFrame:
    """Cut the tokens of all documents into pieces and place each piece in a sequence.

    ``ranks`` is the content of a byte-level rank file and ``vocabulary`` that of the same tokenizer's JSON file
    (:class:`TextIds`).  Every document is its ids followed by ``end_id``; a NULL or empty text is that
    one id.  Rows without a ``doc_id`` take part only if ``unnamed`` is set; their pieces have none either.
    ``group`` documents are packed together; rests longer than ``largest_rest`` are cut in two
    or more, which lets the windows fill evenly.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence.  Sequence ids are unique, not consecutive.  Repeated rows are packed as often
    as they occur; an empty table gives an empty result.
    """
    texts = docs.where(F.col("doc_id").isNotNull() | F.lit(unnamed)).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = TextIds(ranks, vocabulary)
        sequence_id = (TaskContext.get().partitionId() << 36) - 1
        end = packed([end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, group):
                part = batch.slice(at, group)
                ids, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
                full, rests = [], []
                for doc_id, text in zip(ids, texts, strict=True):
                    found = to_ids(text) + end
                    tokens = len(found) // 4
                    whole = tokens - tokens % sequence
                    for start in range(0, whole, sequence):
                        sequence_id += 1
                        full.append((doc_id, start, sequence, found[4 * start : 4 * (start + sequence)], tokens, sequence_id, 0))
                    for start in range(whole, tokens, largest_rest):
                        length = min(largest_rest, tokens - start)
                        rests.append((doc_id, start, length, found[4 * start : 4 * (start + length)], tokens))
                for window in windows([r[2] for r in rests], sequence):
                    sequence_id, offset = sequence_id + 1, 0
                    for i in window:
                        full.append((*rests[i], sequence_id, offset))
                        offset += rests[i][2]
                yield _piece_rows(full)

    return texts.mapInArrow(pack, PIECES)


def _piece_rows(pieces: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [column.split()[0] for column in PIECES.split(", ")]
    columns = zip(*pieces, strict=True) if pieces else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
