"""Token packing: documents become training sequences of a fixed window with little padding.

Best-fit decreasing: a document longer than the window is first cut into full windows; the remainders, the
longest first, each go to the open sequence with the least room that still holds them.  A segment tree over
the remaining capacities finds that sequence.  Remainders are dealt at random to groups of bounded size, so
each group packs in one task whatever the size of the corpus, and a group leaves about one loose sequence.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arthrolink.llm.workers import map_batches, share_code

WINDOW = 2048
END_OF_TEXT = 1
GROUP_CHARACTERS = 20_000_000
BATCH_IDS = 1 << 20

# How byte-level tokenizer files split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def text_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer file (JSON), with its added tokens such as the end of a text.

    Of the installed libraries that read such vocabularies, this one merges several times faster than the one
    whose format the file has; both give the same ids.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    spelt = {chr(b): b for b in letters}
    spelt |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(letters))}
    made = {"".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]}
    ranks = {bytes(map(spelt.__getitem__, token)): i for token, i in model["vocab"].items() if len(token) == 1 or token in made}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def text_encoder(path: str) -> Callable[[str], list[int]]:
    """Ids of a text by the vocabulary of ``path``, read once in each process when first needed."""

    @functools.cache
    def library() -> Tokenizer:
        return Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        try:
            return text_encoding(path).encode(text, allowed_special="all")
        except ValueError:  # the split pattern gives up on white space of a million characters
            return library().encode(text, add_special_tokens=False).ids

    return encode


def token_windows(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``window`` ids.

    A document is its text's ids and then ``end_id``; null text counts as empty and so gives one piece of one
    id.  Returns per piece: doc_id, start (the document's ids before it), length, ids (little-endian unsigned
    32-bit), doc_tokens.  ``tokenizer_path`` must be readable on every executor.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                rows += [(doc_id.as_py(), at, len(part := ids[at : at + window]), part.tobytes(), len(ids)) for at in range(0, len(ids), window)]
                held += len(ids)
                if held > BATCH_IDS:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names, kinds = ["doc_id", "start", "length", "ids", "doc_tokens"], [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return map_batches(read, pieces, "doc_id long, start long, length long, ids binary, doc_tokens long")


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by best-fit decreasing.

    The tree's leaves are the capacities 0 to ``window``, each with the number of open sequences that have
    exactly that much room.  The tightest fit is the first leaf in use at or right of the piece's length.
    """
    size = 1 << window.bit_length()
    tree = [0] * (2 * size)
    open_by_room: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def change(room: int, by: int) -> None:
        node = room + size
        while node:
            tree[node] += by
            node >>= 1

    def tightest(need: int) -> int | None:
        node = need + size
        while not tree[node]:
            while node & 1:  # a right child: what lies right of it hangs on a higher node
                node >>= 1
            if not node:
                return None
            node += 1
        while node < size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - size

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room = tightest(need)
        if room is None:
            room, target = window, opened
            opened += 1
        else:
            target = open_by_room[room].pop()
            change(room, -1)
        sequence[i], offset[i] = target, window - room
        if room > need:
            open_by_room[room - need].append(target)
            change(room - need, 1)
    return sequence, offset


def pack(pieces: DataFrame, docs: DataFrame, window: int = WINDOW, group_characters: int = GROUP_CHARACTERS) -> DataFrame:
    """Put pieces (with doc_id, start and length of 1 to ``window``) into sequences of at most ``window`` ids.

    Adds sequence_id and offset; all other columns are carried.  The size of the texts of ``docs``, whose pieces these
    are, sets how many groups are packed side by side, so a group is no larger if documents are books.  Each id lies in
    one piece and each piece in one sequence.
    """
    share_code(pieces.sparkSession)
    size = docs.agg(F.sum(1 + F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)))).first()[0] or 0
    groups = max(1, -(-size // group_characters))

    def place(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.drop_columns("pack_group").sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = best_fit(group["length"].to_numpy(), window)
        return group.append_column("sequence_id", pa.array((key[0].as_py() << 36) + sequence)).append_column("offset", pa.array(offset))

    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return grouped.groupBy("pack_group").applyInArrow(place, schema)


def packed_sequences(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Training sequences: sequence_id, n_tokens, ids (little-endian unsigned 32-bit) and the pieces they hold.

    A sequence holds at most ``window`` pieces; pieces lists doc_id, start, length and offset by offset.
    """
    placed = pack(token_windows(docs, tokenizer_path, window), docs, window)
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    rows = placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(piece)).alias("held"))
    return rows.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("held", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("held", lambda p: F.struct(p["doc_id"], p["start"], p["length"], p["offset"])).alias("pieces"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_windows(docs, tokenizer_path)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(digests, docs)
