"""Token ids of a corpus in packed binary files.

Ids are stored in blocks (patched frame of reference): the block's least id is
subtracted, the differences are packed with as many bits as a percentile of them
needs, and the few larger ones stand in a list of exceptions. Each file ends with
an index of its blocks and documents, so any run of tokens is read by decoding only
the blocks that hold it.

Documents are range-partitioned by id, so the files in turn hold the corpus in
ascending order, and no file waits for another.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.storage import table
from millrace.session import fresh_dir

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

BLOCK = 4096
PERCENTILES = (75, 90, 95, 99, 100)
EXCEPTION = np.dtype([("place", "<u2"), ("value", "<u4")])
BLOCK_ENTRY = np.dtype([("start", "<u8"), ("least", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
DOCUMENT_ENTRY = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<u8")])
TRAILER = np.dtype([("index", "<u8"), ("blocks", "<u8"), ("documents", "<u8")])
POWERS = np.uint64(1) << np.arange(32, dtype=np.uint64)
FILE_TOKENS = 1 << 25
READ_TOKENS = 1 << 20
ENCODED_BYTES = 1 << 23

SPACE, OTHER = 0, 1
MARKS = punctuation.replace("'", "")
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64


def packed(ids: np.ndarray) -> tuple[int, int, np.ndarray, bytes]:
    """(least id, bits a value, exceptions, packed differences) of a block."""
    least = ids.min()
    rest = ids - least
    bits = np.searchsorted(POWERS, rest, side="right")
    widths = np.unique(np.percentile(bits, PERCENTILES, method="higher").astype(int))
    width = min(widths, key=lambda w: w * len(ids) + 8 * EXCEPTION.itemsize * np.count_nonzero(bits > w))
    places = np.flatnonzero(bits > width)
    exceptions = np.empty(len(places), dtype=EXCEPTION)
    exceptions["place"], exceptions["value"] = places, rest[places]
    spread = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=int(width), bitorder="little")
    return int(least), int(width), exceptions, np.packbits(spread, bitorder="little").tobytes()


def unpacked(data: bytes, n: int, least: int, width: int, exceptions: int) -> np.ndarray:
    """The ``n`` ids of a block from its exceptions and packed differences."""
    patches = np.frombuffer(data, dtype=EXCEPTION, count=exceptions)
    spread = np.zeros((n, 32), dtype=np.uint8)
    values = np.frombuffer(data, dtype=np.uint8, offset=patches.nbytes)
    spread[:, :width] = np.unpackbits(values, count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(spread, axis=1, bitorder="little").view("<u4").reshape(n)
    rest[patches["place"]] = patches["value"]
    return rest + np.uint32(least)


class TokenWriter:
    """Writes documents to one file; ``close`` adds the index."""

    def __init__(self, stream) -> None:
        self.stream = stream
        self.waiting: list[np.ndarray] = []
        self.waiting_tokens = self.tokens = 0
        self.blocks: list[tuple[int, int, int, int]] = []
        self.documents: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(ids)))
        self.waiting.append(ids)
        self.waiting_tokens += len(ids)
        self.tokens += len(ids)
        if self.waiting_tokens >= BLOCK:
            self.flush(BLOCK)

    def flush(self, least: int) -> None:
        """Write all waiting tokens but a rest of less than ``least``."""
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, dtype="<u4")
        done = 0
        while len(ids) - done >= max(least, 1):
            low, width, exceptions, data = packed(ids[done : done + BLOCK])
            self.blocks.append((self.stream.tell(), low, len(exceptions), width))
            self.stream.write(exceptions.tobytes() + data)
            done += BLOCK
        self.waiting = [ids[done:]]
        self.waiting_tokens = len(self.waiting[0])

    def close(self) -> None:
        self.flush(1)
        end = self.stream.tell()
        self.stream.write(np.array(self.blocks, dtype=BLOCK_ENTRY).tobytes() + np.array(self.documents, dtype=DOCUMENT_ENTRY).tobytes())
        self.stream.write(np.array([(end, len(self.blocks), len(self.documents))], dtype=TRAILER).tobytes())
        self.stream.close()


class TokenReader:
    """Reads any run of tokens of a file by its index."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        self.end, blocks, documents = np.frombuffer(source.read_at(TRAILER.itemsize, size - TRAILER.itemsize), dtype=TRAILER)[0].tolist()
        index = source.read_at(size - TRAILER.itemsize - self.end, self.end)
        self.blocks = np.frombuffer(index, dtype=BLOCK_ENTRY, count=blocks)
        self.documents = np.frombuffer(index, dtype=DOCUMENT_ENTRY, count=documents, offset=self.blocks.nbytes)
        self.bounds = np.concatenate(([0], np.cumsum(self.documents["tokens"], dtype=np.int64)))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the file."""
        if start >= stop:
            return np.zeros(0, dtype="<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        edges = np.append(self.blocks["start"], self.end).astype(np.int64)
        data = self.source.read_at(int(edges[last] - edges[first]), int(edges[first]))
        parts = []
        for b in range(first, last):
            entry = self.blocks[b]
            n = min(BLOCK, int(self.bounds[-1]) - b * BLOCK)
            part = data[edges[b] - edges[first] : edges[b + 1] - edges[first]]
            parts.append(unpacked(part, n, int(entry["least"]), int(entry["width"]), int(entry["exceptions"])))
        return np.concatenate(parts)[start - first * BLOCK : stop - first * BLOCK]


class WordEncoder:
    """Encodes texts by pieces that have the same ids anywhere, and remembers those of frequent pieces.

    For tokenizers that drop white space, so that pieces end at spaces. Where the
    tokenizer also keeps ASCII letters, digits and marks apart, pieces end between these
    too, so that a word is the same piece before a comma. An apostrophe may belong to the
    letters after it, and a character beyond ASCII may be of any kind or join the one before
    it, so nothing is cut next to them.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        tokenizer.encode_special_tokens = True
        alone, twice = self.ids(["a", " a  a\n"]).to_pylist()
        if twice != alone * 2:
            raise ValueError("the tokenizer does not drop white space")
        self.known = pa.array([], pa.large_string())
        self.known_ids = self.ids([])
        self.kinds = np.full(256, OTHER, dtype=np.uint8)
        self.kinds[list(b" \n")] = SPACE
        if self.keeps_kinds_apart():
            for kind, characters in enumerate((ascii_letters, digits, MARKS), start=OTHER + 1):
                self.kinds[list(characters.encode())] = kind

    def keeps_kinds_apart(self) -> bool:
        """Whether the tokenizer splits between ASCII letters, digits and marks as it does at spaces."""
        splitter = self.tokenizer.pre_tokenizer
        if splitter is None or not all(token.special for token in self.tokenizer.get_added_tokens_decoder().values()):
            return False

        def parts(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(text)]

        samples = [["a", mark, "1", mark, "a", "1", "a"] for mark in MARKS]
        return all(len(parts("".join(s))) == len(s) and parts("".join(s)) == parts(" ".join(s)) for s in samples)

    def ids(self, pieces: list[str]) -> pa.LargeListArray:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return pa.array([piece.ids for piece in found], pa.large_list(pa.uint32()))

    def pieces(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, list[int]]:
        """The pieces of all texts in turn, and where each text begins and ends among them."""
        data = np.frombuffer(b"\n".join([b"", *texts]), dtype=np.uint8)
        kinds = self.kinds[data]
        before, after = kinds[:-1], kinds[1:]
        inside = after != SPACE
        begins = inside & (before != after) & ((before == SPACE) | (before != OTHER) & (after != OTHER))
        letters = data[1:][inside]
        offsets = np.append(np.flatnonzero(begins[inside]), len(letters))
        found = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return found.dictionary_encode(), np.searchsorted(np.flatnonzero(begins), bounds).tolist()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of whole UTF-8 texts."""
        pieces, bounds = self.pieces(texts)
        distinct = pieces.dictionary
        places = pc.index_in(distinct, value_set=self.known)
        missing = places.is_null()
        new = distinct.filter(missing)
        learned = [self.ids(new[i : i + 10_000].to_pylist()) for i in range(0, len(new), 10_000)]
        known, known_ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, *learned])
        places = pc.coalesce(places, pa.array(np.cumsum(missing) + len(self.known) - 1))
        found = known_ids.take(places.take(pieces.indices))
        ends = np.append(0, np.cumsum(pc.list_value_length(found)))[bounds]
        if len(known) > REMEMBERED_WORDS:
            # Frequent pieces are among the latest.
            known, known_ids = distinct, known_ids.take(places)
        short = pc.less_equal(pc.binary_length(known), LONGEST_REMEMBERED)
        self.known, self.known_ids = known.filter(short), known_ids.filter(short)
        return np.split(found.flatten().to_numpy(), ends[1:-1])


LOADED: dict[str, WordEncoder] = {}


def encoder_of(file_name: str) -> WordEncoder:
    """The encoder of a tokenizer file that was sent to the executors; built once in each Python process."""
    if file_name not in LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        LOADED[file_name] = WordEncoder(Tokenizer.from_file(SparkFiles.get(file_name)))
    return LOADED[file_name]


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write their ids, each document closed by ``end_id``, to ``folder``.

    ``tokenizer`` is the path of a tokenizers file that drops white space, on the
    machine that starts the job; strings of special tokens are ordinary text.
    ``folder`` is a path or URI that all executors reach; ``files`` in it lists the
    files with the place of their first token in the corpus. What a failed attempt
    of a task leaves behind isn't listed. Null and empty texts give the end id only.
    Null ids come first; rows that repeat an id are each written, ordered by text.
    An empty table gives an empty list. Other columns are not read.
    """
    spark = documents.sparkSession
    name = os.path.basename(tokenizer)
    spark.sparkContext.addFile(tokenizer)
    end = np.array([end_id], dtype="<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, writer = encoder_of(name), TaskContext.get().partitionId(), 0, None
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)

        def listed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": file, "tokens": writer.tokens}])

        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            sizes = np.cumsum(pc.binary_length(texts).fill_null(0))
            # Many texts at once, as each distinct piece of them is looked up only once.
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(sizes // ENCODED_BYTES)) + 1), batch.num_rows]):
                found = encoder.encode([text or b"" for text in texts[first:last].to_pylist()])
                for doc_id, ids in zip(batch.column(0)[first:last].to_pylist(), found):
                    if writer is None:
                        file = f"{uuid.uuid4().hex}.ids"
                        writer = TokenWriter(store.open_output_stream(f"{root}/{file}"))
                    writer.add(doc_id, np.concatenate((ids, end)))
                    if writer.tokens >= FILE_TOKENS:
                        yield listed()
                        number, writer = number + 1, None
        if writer is not None:
            yield listed()

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # Hashes of the text part rows that share an id without comparing whole texts.
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(write, "part long, number long, file string, tokens long").write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row a file, so the running sum is short.
    written.select("file", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, ids) of every document in ``folder``: its first token's place in the corpus and its little-endian 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with store.open_input_file(f"{root}/{entry['file']}") as source:
                reader = TokenReader(source)
                first = 0
                while first < len(reader.documents):
                    # At least one document, and no more than fit a bounded run of tokens.
                    last = max(first + 1, int(np.searchsorted(reader.bounds, reader.bounds[first] + READ_TOKENS, side="right")) - 1)
                    bounds = reader.bounds[first : last + 1]
                    data = reader.ids(int(bounds[0]), int(bounds[-1])).tobytes()
                    documents = reader.documents[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(documents["id"], pa.int64(), mask=~documents["has_id"]),
                            pa.array(bounds[:-1] + entry["start"]),
                            pa.array([data[4 * (a - bounds[0]) : 4 * (b - bounds[0])] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                        ],
                        names=["id", "start", "ids"],
                    )
                    first = last

    files = spark.read.parquet(f"{folder}/files")
    return files.repartition(max(files.count(), 1)).mapInArrow(read, "id long, start long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and describe each document by what is read back."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
