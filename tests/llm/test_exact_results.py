"""Operators whose result is fixed, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import io
import os
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import chunk_codec, exact_dedup, packing, passage_dedup, personal_data, vector_search, web_archive, zip_archive
from starloom.llm.corpus import shared_folder, stored
from starloom.llm.suffix_array import common_prefixes, suffix_array
from starloom.llm.tokens import VOCABULARY_FILE, codec, vocabulary


def by_text(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_exact_duplicates(odd_docs, odd_texts):
    groups = defaultdict(list)
    lower = {i: i + 32 for i in range(65, 91)}
    for doc_id, text in odd_texts:
        groups[(text or "").translate(lower)].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert by_text(exact_dedup.exact_duplicates(odd_docs, salts=4).collect()) == by_text(want)


def test_packed_pieces(odd_docs, odd_texts, tokenizer):
    rows = packing.pack_pieces(stored(packing.token_pieces(odd_docs, vocabulary()), "pieces")).collect()
    want = Counter()
    for doc_id, text in odd_texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        start, end = 0, len(ids) % 1024 or 1024
        while start < len(ids):
            want[doc_id, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
            start, end = end, end + 1024
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    room: list[int] = []  # best fit, longest piece first
    for length in sorted((r.length for r in rows), reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(1024 - length)
    assert len(sequences) <= len(room)


def test_fullest_combination_by_enumeration():
    counts = {5: 2, 7: 1, 11: 3}
    sums = {5 * a + 7 * b + 11 * c for a in range(3) for b in range(2) for c in range(4)}
    for room in range(1, 60):
        used = packing.fullest_combination(counts, room)
        assert all(used[n] <= counts[n] for n in used)
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= room)


def test_round_trips(odd_docs, odd_texts, tokenizer):
    want = []
    for doc_id, text in odd_texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    got = chunk_codec.round_trip_digests(odd_docs, vocabulary())
    assert by_text(got.drop("n_chunks", "n_reused").collect()) == by_text(want)
    assert got.agg(F.sum("n_reused")).first()[0] > 0


def test_very_long_white_space(tokenizer):
    encoder = chunk_codec.ChunkEncoder(codec(vocabulary()))
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + " b", "x" + " \n\t\u3000" * 500_000 + "y", "word " * 30_000 + " " * 100_001 + "end"):
        assert encoder.encode(text).tolist() == encoder.tokens.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_suffix_array_of_repetitive_texts():
    for text in (b"a", b"aaaa", b"abab" * 5, b"mississippi", b"ba" * 3 + b"bb", bytes(range(40)) * 2):
        data = np.frombuffer(text, dtype=np.uint8)
        array = suffix_array(data, len(text) + 1)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(data, array, 400).tolist()
        want = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(array, array[1:])]
        assert shared == want


def test_suffix_array_of_chosen_suffixes():
    text = b"abracadabra" * 4 + b"a" * 30 + b"mississippi" * 3 + b"bb"
    data = np.frombuffer(text, dtype=np.uint8)
    wanted = np.arange(len(text)) % 7 < 2
    array = suffix_array(data, len(text) + 1, wanted)
    assert set(np.flatnonzero(wanted)) <= set(array.tolist())
    assert array.tolist() == sorted(set(array.tolist()), key=lambda i: text[i:])


@pytest.mark.parametrize("together", [1, passage_dedup.PARTS_TOGETHER])
def test_passages(odd_docs, odd_texts, together):
    length = 100
    texts = [(text or "").encode() for _, text in odd_texts]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for (doc_id, _), text in zip(odd_texts, texts):
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(covered)))
        want.append((doc_id, len(text), sum(covered), runs, bytes(b for b, c in zip(text, covered) if not c)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in passage_dedup.without_repeated_passages(odd_docs, length, together).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_web_archives(spark):
    page = "<p>made-up page</p>" * 100
    rows = [(1, "http://a.example/", page), (2, None, page), (3, "http://b.example/\r\nx", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page), (6, "u", page + "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = web_archive.write_archives(web_archive.with_revisits(pages, salts=4), shared_folder(spark, "archives"))
    got = web_archive.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = 2 if html == page and page_id != 2 else None
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers))
    assert by_text(got) == by_text(want)


def test_zip_directory_with_many_members():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for i in range(66_000):  # needs a ZIP64 directory
            package.writestr(f"m{i}", f"content {i}")
    found = zip_archive.members(data)
    assert len(found) == 66_000
    assert zip_archive.read_range(data, found["m65999"], 8, 5) == b"65999"


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in draw.normal(size=6)]) for i in range(200)]
    vectors += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, []), (204, vectors[3][1]), (None, vectors[3][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors[:200] + [vectors[204]]}
    want = []
    for query in range(0, 200, 10):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = vector_search.top_k(table, (F.col("vec_id") % 10 == 0) & (F.col("vec_id") < 200)).collect()
    assert by_text(got) == by_text(want)


# Addresses and numbers here are made up; the card and account numbers are well-known examples.
PERSONAL = {
    "write to a@b.c_d@e.f": "email:9:14,email:14:20",
    "1.2.3.4.5.6.7.8 and 999.1.1.1": "ip:0:7,ip:8:15",
    "é😀 4111 1111 1111 1111, 4111 1111 1111 1112": "card:3:22",
    "+1 (968) 555-9369": "phone:0:17",
    "GB82 WEST 1234 5698 7654 32": "iban:0:27",
    "my ssn: 123-45-6789": "ssn:8:19",
    "lot 123-45-6789": "",
    "1" * 20_000: "",
    "": "",
}


def test_personal_data(spark):
    docs = spark.createDataFrame([*enumerate(PERSONAL), (99, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    listed = {r.text or "": ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.personal_data) for r in found}
    assert listed == PERSONAL
    marked = personal_data.find_personal_data(docs).where("doc_id in (0, 3)").select(personal_data.masked(F.col("text"), F.col("personal_data")))
    assert sorted(r[0] for r in marked.collect()) == ["[PHONE]", "write to [EMAIL][EMAIL]"]


def test_empty_tables(odd_docs):
    none = odd_docs.where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert packing.pack_pieces(stored(packing.token_pieces(none, vocabulary()), "pieces")).count() == 0
    assert passage_dedup.without_repeated_passages(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
