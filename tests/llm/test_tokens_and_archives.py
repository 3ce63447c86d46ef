"""Token ids, packing and archives: exact round trips over made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest

from saleslake.llm import packing, token_files, warc
from saleslake.llm.staging import shared_folder
from saleslake.llm.tokens import WordEncoder

ROWS = [(3, "Some words, and some more."), (1, None), (2, ""), (9, " two  spaces\n\nand lines "), (7, "été ß 世界 " * 900), (3, "again")]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_by_word_equals_whole_text(name, keeps_spaces):
    encoder = WordEncoder(tokenizer(name), keeps_spaces, cached_words=500)
    random.seed(1)
    signs = [*"aAb'É1.!  \n\r\t\x01ß世", " the", "'s", "<|endoftext|>", "\x1c"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 25))) for _ in range(3000)]
    for start in range(0, len(texts), 500):
        part = texts[start : start + 500]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(part)] == [encoder.ids(t) if t else [] for t in part]


def test_packing_fills_sequences_without_gaps(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    placed = packing.place_pieces(packing.cut_pieces(documents, tokenizer("byte_bpe_50k.json"), 64), 64).collect()
    sequences = {}
    for r in placed:
        assert len(r["ids"]) == 4 * r["length"] and r["length"] <= 64
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) == -(-sum(r["length"] for r in placed) // 64)


def test_plan_places_every_piece_once():
    random.seed(5)
    counts = {random.randint(1, 99): random.randint(1, 400) for _ in range(60)}
    numbered = dict.fromkeys(counts, 0)
    for length, first, end, *_ in packing.plan_sequences(counts, 100):
        assert first == numbered[length]
        numbered[length] = end
    assert numbered == counts


def test_token_files_round_trip(spark):
    folder = shared_folder(spark, "tokens")
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    parts = token_files.write_token_files(documents, folder, tokenizer("word_bpe_49k.json"), 2)
    stored = token_files.read_token_files(spark, folder, parts).collect()
    encoder = WordEncoder(tokenizer("word_bpe_49k.json"), False)
    assert sorted((r["doc_id"], r["ids"]) for r in stored) == sorted(
        (i, encoder.encode([t])[0] + b"\x02\0\0\0") for i, t in ROWS
    )
    at = 0
    for r in sorted(stored, key=lambda r: r["start"]):
        assert r["start"] == at
        at += len(r["ids"]) // 4
    assert [r["doc_id"] for r in sorted(stored, key=lambda r: r["start"])] == [1, 2, 3, 3, 7, 9]


def test_archives_round_trip_with_segments_and_revisits(spark):
    long = "<p>é</p>" * 5000
    rows = [(5, "http://a/x y", long), (2, None, "<b>" * 40), (8, "http://b", long), (3, "u", None), (4, "u", "tiny"), (6, "u", "tiny"), (9, "u", long)]
    folder = shared_folder(spark, "archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_first_copy(pages), folder, segment_bytes=1000)
    read = {r["page_id"]: r for r in warc.read_archives(archives, folder).collect()}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), read[page_id]
        revisit = page_id in (8, 9)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"], r["payload"]) == (("revisit", 5, None) if revisit else ("response", None, html or ""))
