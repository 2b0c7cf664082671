"""SentencePiece encoding and decoding of texts.

Texts are cut into marked words, which pieces never cross. The distinct words of
a block of texts are sorted, which visits their prefix tree depth first: a word
continues from the forward table of the prefix it shares with the one before. The
table holds the last piece of the best path to each place. Only pieces that may
follow each other are linked, which leaves one path, the one that the model's own
merging gives.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.blocks import text_blocks
from restwave.llm.common import read_table, text_or_empty
from restwave.llm.merges import NEVER, Merges

SPACE = "▁"
MARKED_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MODEL_FILE = "piece_bpe_32k.model"
# Words remembered between blocks; beyond that, those not met lately are forgotten.
MAX_KNOWN_WORDS = 500_000
# Pieces are looked up by so many last letters.
ENDING = 3


class PieceModel:
    """Pieces of a byte-pair model with byte fallback, encoded word by word."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = range(self.library.get_piece_size())
        plain = [i for i in count if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in count if self.library.is_byte(i)}
        self.texts = [b""] * len(count)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        order = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.merges = Merges(set(self.ids), lambda a, b: order.get(a + b, NEVER))
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.pieces = {piece: self.piece_ids(piece) for piece in self.ids if self.merges.is_token(piece)}
        self.sizes: dict[str, list[int]] = {}
        self.long: dict[str, set[int]] = {}
        for piece in self.pieces:
            self.long.setdefault(piece[-ENDING:], set()).add(len(piece))

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        # Python's garbage collector passes over tuples of numbers, but not over lists.
        found = self.ids.get(piece)
        return (found,) if found is not None else tuple(self.bytes[b] for b in piece.encode())

    def sizes_with(self, ending: str) -> list[int]:
        """Sizes of the pieces that can end in these last letters, longest first."""
        shorter = {k for k in range(2, min(len(ending), ENDING - 1) + 1) if ending[-k:] in self.pieces}
        whole = self.long.get(ending, set()) if len(ending) == ENDING else set()
        found = self.sizes[ending] = sorted(whole | shorter | {1}, reverse=True)
        return found

    def recall(self, words: set[str]) -> set[str]:
        """Those of ``words`` that are new; the others are remembered for longer."""
        if len(self.known) > MAX_KNOWN_WORDS // 2:
            self.known, self.older = {}, self.known
        unknown = {word for word in words if word not in self.known}
        met = {word: self.older[word] for word in unknown if word in self.older}
        self.known.update(met)
        return unknown - met.keys()

    def learn(self, words: set[str]) -> None:
        """Encodes ``words`` in sorted order, sharing the work for common prefixes."""
        pieces, fits, sizes_of = self.pieces, self.merges.fits, self.sizes
        # For each place in the word, the last piece of the best path there and the ids of all its pieces.
        before, last, paths = "", [None], [()]
        for word in sorted(self.recall(words)):
            shared = min(len(before), len(word))
            while not word.startswith(before[:shared]):
                shared -= 1
            del last[shared + 1 :], paths[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                ending = word[end - ENDING if end > ENDING else 0 : end]
                for size in sizes_of.get(ending) or self.sizes_with(ending):
                    if size <= end:
                        piece = word[end - size : end]
                        if (size == 1 or piece in pieces) and fits(last[end - size], piece):
                            last.append(piece)
                            paths.append(paths[end - size] + (pieces.get(piece) or self.piece_ids(piece)))
                            break
            self.known[word] = paths[-1]
            before = word

    def encode(self, texts: list[str]) -> list[list[int]]:
        words = [MARKED_WORD.findall(t) for t in self.library.normalize(texts)]
        self.learn(set(itertools.chain.from_iterable(words)))
        return [list(itertools.chain.from_iterable(map(self.known.__getitem__, w))) for w in words]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that the model puts before a text."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def model_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece_ids) of every row of ``documents`` (doc_id, text).

    Null and empty texts have no pieces. Rows that repeat are encoded separately
    and all kept; other columns are ignored. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR and must be readable on all executors.
    """
    path = model_path(tokenizer_dir)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for block in text_blocks(batches):
            ids = model.encode(block["text"].to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.fromiter(itertools.chain.from_iterable(ids), dtype=np.int32, count=ends[-1])
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.ListArray.from_arrays(ends, flat)], ["doc_id", "piece_ids"])

    rows = documents.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>")


def decoded_text(piece_ids: str = "piece_ids", tokenizer_dir: str | None = None) -> Column:
    """The text of each list of piece ids; a null list gives an empty text."""
    path = model_path(tokenizer_dir)

    @F.pandas_udf("string")
    def decoded(ids):
        model = load_model(path)
        return ids.map(lambda row: model.decode(row.tolist()) if row is not None else "")

    return decoded(piece_ids)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, piece_ids); null lists give empty texts."""
    return encoded.select("doc_id", decoded_text(tokenizer_dir=tokenizer_dir).alias("text"))


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and the digest of the text decoded from them."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        F.sha2(decoded_text(), 256).alias("decoded_sha256"),
    )
