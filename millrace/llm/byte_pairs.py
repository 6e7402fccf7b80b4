"""Byte-level BPE by dynamic programming over prefixes.

The merge procedure gives each byte prefix of a string one encoding, and hence
one last token. A token ends prefix ``i`` exactly if the merges would leave it
and the last token of the prefix before it apart. Storing that last token for
every prefix encodes a string in one pass from left to right; bytes can be
appended without touching what is stored, and after an edit only prefixes from
the edit on are computed again.

Texts are first split by the vocabulary's pattern, and each match is encoded on
its own, so no token crosses a match.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
NEVER = 1 << 62
LONGEST_REMEMBERED = 64
REMEMBERED_WORDS = 500_000
REMEMBERED_PAIRS = 1_000_000


class Vocabulary:
    """Tokens by rank, and for each token the neighbours its merges show over time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.edges: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        self.apart = Neighbours(self)

    def parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge made ``token``; None for a single byte or a token that merges never reach."""
        if token not in self.halves:
            pieces = [token[i : i + 1] for i in range(len(token))]
            while len(pieces) > 2:
                rank, i = min((self.ranks.get(pieces[k] + pieces[k + 1], NEVER), k) for k in range(len(pieces) - 1))
                if rank == NEVER:
                    break
                pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            self.halves[token] = (pieces[0], pieces[1]) if len(pieces) == 2 else None
        return self.halves[token]

    def edge(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """What stands at one end of ``token`` while it is being built: (piece, rank of the merge that takes it in)."""
        key = (token, right)
        if key not in self.edges:
            steps, until = [], NEVER
            while True:
                steps.append((token, until))
                halves = self.parts(token)
                if halves is None:
                    break
                until = self.ranks[token]
                token = halves[1] if right else halves[0]
            self.edges[key] = steps[::-1]
        return self.edges[key]


class Neighbours(dict):
    """Whether merging the bytes of (left, right) gives just these two tokens again; remembers its answers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        left, right = pair
        reached = len(right) == 1 or self.vocabulary.parts(right) is not None
        self[pair] = answer = reached and (not left or self.stay_apart(left, right))
        return answer

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        a, b, ranks = self.vocabulary.edge(left, True), self.vocabulary.edge(right, False), self.vocabulary.ranks
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            # Among equal ranks the leftmost pair merges first.
            across = ranks.get(x + y, NEVER)
            if across < x_until and across <= y_until and across != NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; stored prefixes stay as they are."""
        start = len(self.data)
        self.data = data = self.data + more
        ranks, apart, longest, last = self.vocabulary.ranks, self.vocabulary.apart, self.vocabulary.longest, self.last
        for end in range(start + 1, len(data) + 1):
            for begin in range(end - longest if end > longest else 0, end):
                token = data[begin:end]
                if token in ranks and apart[last[begin], token]:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends with byte {data[end - 1]}")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:end]``; prefixes up to ``start`` are kept."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            token = self.last[end]
            out.append(self.vocabulary.ranks[token])
            end -= len(token)
        return out[::-1]


class Encoder(dict):
    """Maps each split match to its ids as little-endian 32-bit integers, and remembers frequent ones."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}
        self.find = regex.compile(pattern).findall

    def __missing__(self, match: str) -> bytes:
        code = self.older.get(match)
        if code is None:
            data = match.encode()
            rank = self.vocabulary.ranks.get(data)
            ids = [rank] if rank is not None else Prefixes(self.vocabulary, data).tokens()
            code = np.array(ids, dtype="<u4").tobytes()
            if len(data) > LONGEST_REMEMBERED:
                return code
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[match] = code
        return code

    def forget(self) -> None:
        """Free what was remembered of words and pairs."""
        self.clear()
        self.older = {}
        self.vocabulary.apart.clear()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.find(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


LOADED: dict[str, Encoder] = {}


def encoder_of(file_name: str) -> Encoder:
    """The encoder of a rank file that was sent to the executors; built once in each Python process."""
    if file_name not in LOADED:
        LOADED[file_name] = Encoder(Vocabulary(read_ranks(SparkFiles.get(file_name))))
    return LOADED[file_name]


def encoded(
    documents: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """(id, n_tokens, ids) of every whole text, and with ``decode`` the bytes that the ids stand for.

    ``ranks`` is the path of a rank file on the machine that starts the job;
    Spark sends it to the executors. ``ids`` holds little-endian unsigned 32-bit
    integers. Special tokens are ordinary text. Null and empty texts give no
    tokens; rows with equal or null ids are each returned. An empty table gives an
    empty result. Other columns are not read.
    """
    name = os.path.basename(ranks)
    documents.sparkSession.sparkContext.addFile(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(name)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                ids = [encoder.encode(text or "") for text in rows.column(1).to_pylist()]
                columns = [rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([encoder.decode(i) for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "ids", "decoded"][: len(columns)])
        # The Python process goes on to tasks of other kinds.
        encoder.forget()

    schema = "id long, n_tokens long, ids binary" + ", decoded binary" * decode
    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(encode, schema)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = encoded(table(spark, data_dir, "documents"), os.path.join(folder, MULTILINGUAL_RANKS), decode=True)
    return found.select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
