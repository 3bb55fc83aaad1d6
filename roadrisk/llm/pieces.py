"""SentencePiece encoding with merge dropout, and lossless decoding.

Texts become pieces of a published vocabulary by merging neighbours, best
score first.  With dropout, each candidate merge is skipped at the dropout
rate.  Which ones are skipped follows from the seed, the document, the number
of its copy and the place of the word, so every occurrence of a word draws its
own segmentation, and the same document always gets the same pieces.

White space and line ends separate words: no piece of the vocabulary crosses
them.  A draw says how many candidates are merged before the next one is
skipped.  What a word becomes depends only on the draws that fall within it,
so this is kept and looked up when the same draws come again.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadrisk.llm.hashes import mix

BLANK = "▁"
#: Blanks belong to the word after them; tabs and line ends, which no piece contains, stand alone.
WORDS = re.compile(r" *[^ \n\t\r]+| +|[\n\t\r]")
DROPOUT = 0.1
#: Longer words seldom come again with the same draws and are always worked out.
CACHED_CHARS = 20
#: A word takes about 250 bytes; every Python worker has a cache of its own.
CACHED_WORDS = 200_000


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.byte = [0] * 256
        self.text: list[bytes] = []
        scores: list[tuple[float, str, int]] = []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                scores.append((-model.get_score(i), piece, i))
                self.text.append(piece.replace(BLANK, " ").encode())
        #: Place of each piece in the order of scores, from 1, and its number.
        self.rank = {piece: rank for rank, (_, piece, _) in enumerate(sorted(scores), 1)}
        self.number = {piece: i for _, piece, i in scores}

    def segment(self, word: str, gaps: Iterator[float]) -> tuple[list[int], int, int]:
        """Piece numbers of ``word``, whose blanks are written as ``BLANK``, how many candidates were skipped, and how many followed the last of them.

        ``gaps`` says how many candidates are merged before each one that is
        skipped.
        The agenda holds candidates as rank and left end in one integer;
        ``pair`` has the rank of what may still be merged at each left end.
        """
        rank, size, low = self.rank.get, len(word), (1 << 32) - 1
        parts, after, before = list(word), list(range(1, size + 1)), list(range(-1, size - 1))
        pair = [rank(word[i : i + 2], 0) for i in range(size - 1)] + [0]
        agenda = [r << 32 | i for i, r in enumerate(pair) if r]
        heapq.heapify(agenda)
        skipped, merged, gap = 0, 0, next(gaps)
        while agenda:
            candidate = heapq.heappop(agenda)
            left = candidate & low
            if pair[left] != candidate >> 32:
                continue
            if merged == gap:
                skipped, merged, gap, pair[left] = skipped + 1, 0, next(gaps), 0
                continue
            merged += 1
            right = after[left]
            parts[left] += parts[right]
            parts[right], pair[right], pair[left] = "", 0, 0
            after[left] = end = after[right]
            if end < size:
                before[end] = left
                if r := rank(parts[left] + parts[end], 0):
                    pair[left] = r
                    heapq.heappush(agenda, r << 32 | left)
            if (start := before[left]) >= 0:
                pair[start] = r = rank(parts[start] + parts[left], 0)
                if r:
                    heapq.heappush(agenda, r << 32 | start)
        numbers: list[int] = []
        for part in filter(None, parts):
            if part in self.number:
                numbers.append(self.number[part])
            else:
                numbers += [self.byte[b] for b in part.encode()]
        return numbers, skipped, merged


class SegmentedWords(dict):
    """What words become: the number of candidates after the last skipped one, and piece numbers as packed 32-bit integers.

    A key is a word, or a word and the gaps before its skipped candidates.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        super().__init__()
        self.vocabulary = vocabulary
        #: A gap is the logarithm of an even draw times this; without dropout no gap ends within a text.
        self.scale = 1 / math.log1p(-dropout) if dropout else -1e300

    def gaps(self, gap: float, state: int) -> Iterator[float]:
        """``gap`` and endless further ones, drawn from ``state``."""
        while True:
            yield gap
            state = (state * 6364136223846793005 + 1442695040888963407) % 2**64
            gap = math.log(((state >> 11) + 0.5) / 2**53) * self.scale // 1

    def segmented(self, word: str, gap: float, state: int) -> bytes:
        """Pieces of a word for the draws that begin with ``gap``: looked up, or else worked out in one pass."""
        if BLANK in word:  # the character itself, not a blank: spell it as bytes
            spelled, gaps = [self.vocabulary.byte[b] for b in BLANK.encode()], self.gaps(gap, state)
            first, *others = (self.vocabulary.segment(x.replace(" ", BLANK), gaps)[0] for x in word.split(BLANK))
            return np.array(first + [x for part in others for x in (*spelled, *part)], dtype=np.int32).tobytes()
        key, within = word, 0
        for drawn in self.gaps(gap, state):
            if (found := self.get(key)) is None:
                break
            if drawn >= found[0]:
                return found[1]
            key, within = (word, drawn) if key is word else (*key, drawn), within + 1
        numbers, skipped, merged = self.vocabulary.segment(word.replace(" ", BLANK), self.gaps(gap, state))
        packed = np.array(numbers, dtype=np.int32).tobytes()
        if skipped == within and len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[key] = merged, packed
        return packed

    def encode(self, text: str, key: int) -> bytes:
        """Pieces of a text; ``key`` selects the draws."""
        words = WORDS.findall(" " + text)
        states = mix(mix(np.array([key], dtype=np.int64).view(np.uint64)) + np.arange(len(words), dtype=np.uint64))
        gaps = np.floor(np.log(((states >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) * self.scale)
        found = [*map(self.get, words, repeat((math.inf, b"")))]
        packed = [pieces for _, pieces in found]
        within = np.flatnonzero(gaps < np.array([merged for merged, _ in found]))
        for i, gap, state in zip(within.tolist(), gaps[within].tolist(), states[within].tolist()):
            packed[i] = self.segmented(words[i], gap, state)
        return b"".join(packed)


@lru_cache(maxsize=1)
def _segmented_words(model_file: str, dropout: float) -> SegmentedWords:
    """Kept for all tasks of a Python worker."""
    return SegmentedWords(Vocabulary(model_file), dropout)


def numbered_copies(docs: DataFrame, copy_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column that numbers the rows of the same identifier and text from 1."""
    same = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(F.lit(1))
    return docs.withColumn(copy_col, F.row_number().over(same))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     dropout: float = DROPOUT, seed: int = 0, copy_col: str | None = None) -> DataFrame:
    """Encode every text: ``doc_id, pieces`` (array of piece numbers).

    A blank goes before each text, as the vocabulary expects.  Null and empty
    texts have no pieces.  Where documents are repeated, ``copy_col`` numbers
    the copies, and each is segmented in its own way.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _segmented_words(model_file, dropout)
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            packed = [words.encode(text, key) if text else b"" for key, text in zip(batch["key"].to_pylist(), texts)]
            offsets = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
            numbers = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), numbers)], ["doc_id", "pieces"])

    key = F.xxhash64(id_col, F.lit(seed), *([copy_col] if copy_col else [])).alias("key")
    rows = docs.select(F.col(id_col).alias("doc_id"), key, F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, pieces array<int>")


def decode_pieces(pieces: np.ndarray, text: list[bytes]) -> str:
    """The text that was encoded: pieces joined, without the blank put before it."""
    return b"".join(map(text.__getitem__, pieces.tolist())).decode()[1:]


def decoder(model_file: str):
    """A column function that turns arrays of piece numbers back into texts."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text = Vocabulary(model_file).text
        for batch in batches:
            yield batch.map(lambda pieces: decode_pieces(pieces, text))

    return decode


def encoded_documents(docs: DataFrame, model_file: str | None = None, copy_col: str | None = None) -> DataFrame:
    """Encode and decode again: ``doc_id, n_pieces, pieces, decoded_crc32``.

    ``decoded_crc32`` is the checksum of the decoded text and equals that of
    the original.  ``model_file`` defaults to the piece model in the folder
    that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(docs, model_file, copy_col=copy_col)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.crc32(decoder(model_file)("pieces")).alias("decoded_crc32"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the whole ``documents`` table."""
    return encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"))
