"""Tokenization, packing, token files and token counts against the tokenizer libraries."""

import hashlib
import os
import random
import tempfile
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from panelcast.llm import byte_bpe, memo, packing, token_counts, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, RANKS, PIECES = (f"{FOLDER}/{name}" for name in (
    "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "It's A test'S don't", "é, É é ΟΔΟΣ. İ", "\n\nx  y\t\n", "漢字かな🎉🎉 zz", "12.5% | a,b ... (x)",
         "a" * 3000, "word " * 5000, "▁a  b ", "\x1c\x85 x y", "l'eau###, the&&& ,, .", "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(WORDS)
    return {i * 7 % 101: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}


def checksum(values):
    return crc32(np.array(values, "<u4").tobytes())


def test_packed_pieces_cover_each_document_once(docs, ids):
    rows = packing.pack_documents(docs, WORDS, size=64, keep_ids=True).collect()
    whole, windows = {}, {}
    for r in rows:
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert piece == ids[r.doc_id][r.start:r.start + r.length] and r.ids_crc32 == checksum(piece)
        assert r.doc_tokens == len(ids[r.doc_id])
        whole.setdefault(r.doc_id, []).append((r.start, r.length))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, values in ids.items():
        at = 0
        for start, length in sorted(whole[doc_id]):
            assert start == at
            at += length
        assert at == len(values)
    assert sorted(windows) == list(range(len(windows)))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(windows) <= -(-sum(map(len, ids.values())) // 64) + 2
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_best_fit_takes_the_tightest_window():
    random.seed(4)
    lengths = [random.randint(1, 50) for _ in range(400)]
    placed, free_in = packing.best_fit_decreasing(lengths, 50)
    open_windows = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [free for free in open_windows if free >= lengths[i]]
        used = min(fitting, default=50)
        if fitting:
            open_windows.remove(used)
        assert placed[i][1] == 50 - used
        open_windows.append(used - lengths[i])
    assert sorted(open_windows) == sorted(free_in)


def test_token_files_round_trip(spark, docs, ids):
    folder = tempfile.mkdtemp(prefix="token-files-test-")
    parts = token_files.write_token_files(docs, folder, WORDS)
    rows = token_files.read_token_files(parts, with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(ids)
    at = 0
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids[r.doc_id]), checksum(ids[r.doc_id]))
        at += r.n_tokens
    missing = spark.createDataFrame([(None, "x"), (1, "x")], "doc_id long, text string")
    assert [r.doc_id for r in token_files.read_token_files(
        token_files.write_token_files(missing, folder, WORDS)).orderBy("start").collect()] == [None, 1]
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), folder, WORDS)).count() == 0


def test_byte_bpe_equals_the_library(docs):
    encoder = byte_bpe.encoder(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    random.seed(5)
    mixed = ["".join(random.choice("aab bn  théing\n,1漢 ") for _ in range(50)) for _ in range(300)]
    for text in [t or "" for t in TEXTS] + mixed:
        assert encoder.encode(text) == library.encode_ordinary(text)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows)


def test_round_trip_digests_equal_the_library(docs):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.encoder(RANKS).ranks,
                                special_tokens={})
    for r in byte_bpe.round_trip_digests(docs, RANKS).collect():
        ids = library.encode_ordinary(r.text or "")
        assert tuple(r.tokens) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                   hashlib.sha256((r.text or "").encode()).hexdigest())


def test_empty_tables_and_repeated_rows_keep_their_number(docs):
    twice = docs.union(docs)
    for add in (lambda df: byte_bpe.encode_texts(df, RANKS), lambda df: byte_bpe.round_trip_digests(df, RANKS, output="digests"),
                lambda df: token_counts.count_tokens(df, PIECES)):
        assert add(docs.limit(0)).count() == 0 and len(add(twice).collect()) == 2 * len(TEXTS)


def test_long_texts_without_spaces_leave_little_in_memory():
    # Made-up text: letters in random order, so that no stretch comes again.
    text = "".join(random.Random(6).choices("漢字かなabcé", k=300_000))
    counter = token_counts.PieceCounter(token_counts.read_vocabulary(PIECES))
    assert counter.count_text(text) > 100_000 and not counter
    encoder = byte_bpe.Encoder(byte_bpe.encoder(RANKS).ranks)
    assert encoder.decode(encoder.encode(text[:3000])).decode() == text[:3000] and encoder.chars <= memo.LONGEST
    kept = memo.Memo()
    for i in range(memo.MAX_CHARS // 8 + 2):
        kept.keep(f"{i:08d}", i)
    assert len(kept) == 2


def test_prefix_table_extends_and_survives_edits():
    encoder = byte_bpe.encoder(RANKS)
    data = "unbelievable stories".encode()
    whole = encoder.extend(data, [])
    assert encoder.extend(data, encoder.extend(data[:7], [])) == whole
    edited = data[:12] + b"X" + data[13:]
    assert encoder.extend(edited, whole[:12]) == encoder.extend(edited, [])


def test_piece_counts_equal_the_library(spark, docs):
    vocabulary = token_counts.read_vocabulary(PIECES)
    specials = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    library = Tokenizer(models.Unigram(specials + vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    for r in token_counts.count_tokens(docs, PIECES, output="tokens").collect():
        assert r.tokens == len(library.encode(r.text or "").ids), r.text[:40]


def test_equal_scores_keep_the_piece_that_starts_first():
    counter = token_counts.PieceCounter([("a", -1.0), ("b", -1.0), ("ab", -2.0), ("bb", -2.0)])
    assert counter.count("ab") == 1 and counter.count("abb") == 2 and counter.count("aé") == 3
