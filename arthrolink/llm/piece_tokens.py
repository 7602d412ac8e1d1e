"""SentencePiece encoding and decoding of whole texts by vectorised merge rounds.

Covers byte-pair models that leave text as it is (identity normalisation, a space put before it) and spell
characters they don't know as bytes.  Text is first cut between all characters that no piece holds side by side,
as no merge can cross such a place.  Equal words are then merged once: in each round every word joins the pair
with the best score, the leftmost of equals, and words without a pair left drop out.  Very long words take their
merges from a heap instead, in the same order.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.text import characters, mix, slices
from arthrolink.llm.workers import map_batches

SPACE_MARK = "▁"
ROUNDS_WORD = 64  # longer words cost a round a symbol, so they use the heap
CODE_POINTS = 0x110000
DECODED_IDS = 1 << 20


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all entries of the runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Pieces:
    """A model's pieces as arrays.

    A symbol is the id of a piece, or ``size`` plus the code point of a character that is no piece of its own.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.size = model.get_piece_size()
        ids = range(self.size)
        spelt = [model.id_to_piece(i) for i in ids]
        self.byte_ids = np.array([i for i in ids if model.is_byte(i)])  # in the order of the bytes
        if len(self.byte_ids) != 256 or model.normalize(" ﬁ  x ") != f"{SPACE_MARK * 2}ﬁ{SPACE_MARK * 2}x{SPACE_MARK}":
            raise ValueError("the model must leave text as it is and have a piece for each byte")
        silent = {i for i in ids if model.is_control(i) or model.is_unused(i)}
        plain = {spelt[i]: i for i in ids if not (model.is_byte(i) or model.is_unknown(i) or i in silent)}

        best_first = np.unique([-model.get_score(i) for i in ids], return_inverse=True)[1]
        self.rank = np.append(best_first, self.size).astype(np.int64)  # the last entry stands for no piece
        self.symbol = np.arange(CODE_POINTS, dtype=np.int32) + self.size
        singles = [(ord(p), i) for p, i in plain.items() if len(p) == 1]
        self.symbol[[c for c, _ in singles]] = [i for _, i in singles]

        made, beside = {}, set()
        for piece, i in plain.items():
            for k in range(1, len(piece)):
                beside.add(piece[k - 1 : k + 1])
                parts = [plain.get(part, int(self.symbol[ord(part)]) if len(part) == 1 else None) for part in (piece[:k], piece[k:])]
                if None not in parts:
                    made[parts[0] * (self.size + CODE_POINTS) + parts[1]] = i
        self.pairs = np.array(sorted(made), np.int64)
        self.products = np.array([made[p] for p in self.pairs.tolist()], np.int64)

        joined = sorted(set("".join(beside)))
        self.kind = np.zeros(CODE_POINTS, np.int16)  # 0: in no longer piece
        self.kind[[ord(c) for c in joined]] = np.arange(1, len(joined) + 1)
        self.beside = np.zeros((len(joined) + 1,) * 2, bool)
        self.beside[tuple(self.kind[[ord(pair[side]) for pair in beside]] for side in (0, 1))] = True

        content = [b"" if i in silent else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(spelt)]
        for value, i in enumerate(self.byte_ids.tolist()):
            content[i] = bytes([value])
        content[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.content_bounds = np.append(0, np.cumsum([len(c) for c in content]))
        self.silent = np.array([i in silent for i in ids])
        self.spaced = np.array([p.startswith(SPACE_MARK) for p in spelt])

    def product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or ``size`` if none."""
        if not len(self.pairs):
            return np.full(len(left), self.size)
        wanted = left.astype(np.int64) * (self.size + CODE_POINTS) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.products[at], self.size)

    def merge_words(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after their merges, and how many each word has; every word has a symbol."""
        word = np.arange(len(counts))
        last = np.cumsum(counts) - 1
        into = np.append(self.product(symbols[:-1], symbols[1:]), self.size)
        into[last] = self.size
        done = []
        while len(counts):
            first = np.cumsum(counts) - counts
            best = np.minimum.reduceat(self.rank[into] << 32 | np.arange(len(into)), first)
            going = best >> 32 < self.size
            own = np.repeat(going, counts)
            done.append((np.repeat(word[~going], counts[~going]), symbols[~own]))
            at = (best & 0xFFFFFFFF)[going] - np.cumsum(np.where(going, 0, counts))[going]
            symbols, into, word, counts = symbols[own], into[own], word[going], counts[going] - 1
            symbols[at] = into[at]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, into = symbols[left], into[left]
            at -= np.arange(len(at))  # symbols that went before
            end = np.cumsum(counts)
            into[at] = self.size
            inner = at[at + 1 < end]
            into[inner] = self.product(symbols[inner], symbols[inner + 1])
            inner = at[at > end - counts]
            into[inner - 1] = self.product(symbols[inner - 1], symbols[inner])
        owner, merged = (np.concatenate(x) for x in zip(*done, strict=True))
        return merged[np.argsort(owner, kind="stable")], np.bincount(owner)

    def merge_long(self, symbols: np.ndarray) -> list[int]:
        """The symbols of one word after its merges, with the next merge taken from a heap."""
        own = symbols.tolist()
        after, before = list(range(1, len(own) + 1)), list(range(-1, len(own) - 1))
        made = self.product(symbols[:-1], symbols[1:])
        heap = [(int(self.rank[p]), i, own[i], own[i + 1], int(p)) for i, p in enumerate(made.tolist()) if p < self.size]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            j = after[i]
            if own[i] != left or j >= len(own) or own[j] != right:
                continue  # one of the two has been merged since
            own[i], own[j], after[i] = piece, -1, after[j]
            if after[i] < len(own):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(own):
                    pair = own[k], own[after[k]]
                    if (p := self.products_of.get(pair)) is not None:
                        heapq.heappush(heap, (int(self.rank[p]), k, *pair, p))
        return [s for s in own if s >= 0]

    @functools.cached_property
    def products_of(self) -> dict[tuple[int, int], int]:
        return {divmod(pair, self.size + CODE_POINTS): p for pair, p in zip(self.pairs.tolist(), self.products.tolist(), strict=True)}

    def encode(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as code points, and where each text's begin."""
        full = bounds[1:] > bounds[:-1]
        points = np.insert(np.where(points == 32, ord(SPACE_MARK), points), bounds[:-1][full], ord(SPACE_MARK))
        bounds = bounds + np.append(0, np.cumsum(full))
        if not len(points):
            return np.zeros(0, np.int32), bounds
        kinds = self.kind[points]
        cut = np.append(True, ~self.beside[kinds[:-1], kinds[1:]])
        cut[bounds[:-1][full]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(points)))
        symbols = self.symbol[points]

        place = np.arange(len(points)) - np.repeat(starts, lengths)
        keys = np.add.reduceat(mix(symbols.astype(np.uint64) | place.astype(np.uint64) << np.uint64(32)), starts)
        _, sample, which = np.unique(keys, return_index=True, return_inverse=True)  # equal words by a 64-bit hash
        word_starts, word_lengths = starts[sample], lengths[sample]
        long = np.flatnonzero(word_lengths > ROUNDS_WORD)
        short = np.flatnonzero(word_lengths <= ROUNDS_WORD)
        found, counts = [], np.zeros(len(sample), np.int64)
        if len(short):
            merged, counts[short] = self.merge_words(symbols[ragged_index(word_starts[short], word_lengths[short])], word_lengths[short])
            found.append(merged)
        for i in long.tolist():
            merged = np.array(self.merge_long(symbols[word_starts[i] : word_starts[i] + word_lengths[i]]))
            found.append(merged)
            counts[i] = len(merged)
        order = np.concatenate([short, long])
        first = np.empty(len(sample), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        merged = np.concatenate(found)[ragged_index(first[which], counts[which])]
        of_text = np.append(0, np.cumsum(counts[which]))[np.searchsorted(starts, bounds)]
        return self.with_bytes(merged, of_text)

    def with_bytes(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``symbols`` with characters that are no piece spelt as the ids of their bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if not len(unknown):
            return symbols.astype(np.int32), bounds
        spelling = (symbols[unknown] - self.size).astype("<u4").tobytes().decode("utf-32-le").encode()
        spelling = np.frombuffer(spelling, np.uint8)
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = np.diff(np.append(np.flatnonzero((spelling & 0xC0) != 0x80), len(spelling)))
        ids = np.repeat(symbols, sizes)
        ids[ids >= self.size] = self.byte_ids[spelling]
        return ids.astype(np.int32), np.append(0, np.cumsum(sizes))[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one list of ids, without the space that encoding puts before it."""
        lengths = np.diff(self.content_bounds)[ids]
        data = self.content[ragged_index(self.content_bounds[ids], lengths)]
        parts = np.split(data, np.cumsum(lengths)[self.silent[ids]])  # bytes form no character across a control id
        text = "".join(part.tobytes().decode("utf-8", "replace_each_byte") for part in parts)
        first = ids[lengths > 0][:1]
        return text[int(self.spaced[first].any()) :]


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _replace_each_byte)


@functools.cache
def pieces_of(model_path: str) -> Pieces:
    """A model's pieces, read once in each process."""
    return Pieces(model_path)


def encoded_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids (array of int) of whole texts, as the library's ``encode`` gives them; null counts as empty.

    An empty text has no ids.  Repeated rows are encoded each.  ``model_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
                ids, bounds = pieces.encode(points, characters(texts.data)[texts.bounds])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.record_batch([batch.column("doc_id").slice(first, len(texts)), lists], ["doc_id", "ids"])

    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return map_batches(read, encode, "doc_id long, ids array<int>")


def decoded_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of its ids, as the library's ``decode`` gives it; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        for batch in batches:
            column = batch.column("ids")
            values = column.values.to_numpy()
            bounds = column.offsets.to_numpy()
            start = held = 0
            texts: list[str] = []
            for i in range(len(batch)):
                texts.append(pieces.decode(values[bounds[i] : bounds[i + 1]]))
                held += bounds[i + 1] - bounds[i]
                if held > DECODED_IDS or i + 1 == len(batch):
                    yield pa.record_batch([*batch.slice(start, i + 1 - start).columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
                    start, held, texts = i + 1, 0, []

    ids = F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids")
    return map_batches(encoded.select(F.col("doc_id").cast("long"), ids), decode, "doc_id long, ids array<int>, text string")


def piece_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the text that they decode to."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decoded_texts(encoded_texts(docs, model_path), model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
