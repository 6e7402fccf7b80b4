"""Token files against the tokenizers library. All texts are made up."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from millrace.llm.token_files import WORD_TOKENIZER, TokenReader, TokenWriter, WordEncoder, packed, read_token_files, token_file_digests, write_token_files
from millrace.session import fresh_dir

TEXTS = [
    "One text, and it's short.\nTwo lines", None, "", " \n\t", "ΣΑΣ É é  x\x1cy \x01 a\x01b", "no<|endoftext|>end", "word " * 30_000,
    "x" * 5_000, "́ mark first", "12 345",
]


def whole(text, tokenizer):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    found.encode_special_tokens = True
    return found


def test_files_hold_all_documents_in_order(spark, tokenizer):
    rows = [(100 - i, t, "clash") for i, t in enumerate(TEXTS)] + [(100, TEXTS[0], "clash"), (None, "no id", None)]
    folder = fresh_dir(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), folder, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    found = read_token_files(spark, folder).orderBy("start").collect()
    want = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    start = 0
    assert len(found) == len(want)
    for r, (doc_id, text, _) in zip(found, want):
        assert (r["id"], r["start"]) == (doc_id, start)
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == whole(text, tokenizer)
        start += len(r["ids"]) // 4


def test_no_documents_give_no_tokens(spark):
    folder = fresh_dir(spark, "token-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    assert read_token_files(spark, folder).count() == 0


def test_job_describes_what_it_reads_back(spark, sf0001):
    found = token_file_digests(spark, sf0001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = found.orderBy("doc_id").collect()
    assert rows[0]["start"] == 0 and all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(rows, rows[1:]))


def test_a_word_is_encoded_once_whatever_marks_follow(tokenizer):
    encoder, asked = WordEncoder(tokenizer), []
    ids = encoder.ids
    encoder.ids = lambda pieces: asked.extend(pieces) or ids(pieces)
    encoder.encode([b"river, river. (river)\nriver7", b"river; it's"])
    encoder.encode([b"river: river!"])
    assert asked.count("river") == 1 and "it's" in asked
    assert not [piece for piece in asked if "river" in piece and piece != "river"]


def test_frequent_pieces_stay_remembered_when_memory_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr("millrace.llm.token_files.REMEMBERED_WORDS", 3)
    encoder = WordEncoder(tokenizer)
    for text in (b"one two three", b"one four", b"one " + b"x" * 100):
        assert encoder.encode([text])[0].tolist() == whole(text.decode(), tokenizer)[:-1]
    assert encoder.known.to_pylist() == ["one", "four"]


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    # Made-up strings of characters that join, split or change beside each other.
    characters = list("aAsStTlJ''\"(),.;<=_|09 \n\t\r\x00\x01\x1c") + list("éßΣςİ\u0301\u0338\u030c\u00a0\u2028»’中½٣😀\u200d")
    rng = random.Random(1)
    texts = ["".join(rng.choices(characters, k=rng.randrange(40))) for _ in range(3_000)]
    found = WordEncoder(tokenizer).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in found] == [whole(text, tokenizer)[:-1] for text in texts]


def test_marks_stay_with_words_if_the_tokenizer_joins_them():
    joined = Tokenizer(models.WordLevel({"a": 0, "a,": 1, ",": 2, "?": 3}, unk_token="?"))
    joined.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert [ids.tolist() for ids in WordEncoder(joined).encode([b"a, a", b"", b", a,b"])] == [[1, 0], [], [2, 3]]


def test_any_run_of_tokens_can_be_read():
    rng = np.random.default_rng(1)
    documents = [rng.zipf(1.3, n).clip(max=2**32 - 1).astype("<u4") for n in (0, 5, 4_096, 9_000, 1)] + [np.full(5_000, 7, dtype="<u4")]

    class Kept(io.BytesIO):
        def close(self):
            self.data = self.getvalue()

    stream = Kept()
    writer = TokenWriter(stream)
    for i, ids in enumerate(documents):
        writer.add(i, ids)
    writer.close()
    reader = TokenReader(pa.BufferReader(stream.data))
    everything = np.concatenate(documents)
    for start, stop in [(0, len(everything)), (4_095, 4_097), (17, 17), (8_192, 12_288), (len(everything) - 1, len(everything))]:
        assert np.array_equal(reader.ids(start, stop), everything[start:stop])
    assert reader.documents["tokens"].tolist() == [len(d) for d in documents]


def test_rare_large_ids_become_exceptions():
    ids = np.full(4_096, 100, dtype="<u4")
    ids[::2] += 3
    ids[50] = 49_000
    least, width, exceptions, data = packed(ids)
    assert (least, width, exceptions["place"].tolist(), len(data)) == (100, 2, [50], 1_024)
