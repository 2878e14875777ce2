"""Token files, packing and pieces against the tokenizers run on whole texts."""

import hashlib
import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import odd_documents, sample_documents
from pyspark.sql import functions as F

from quarry.llm import packing, pieces, token_files
from quarry.llm.chunks import ChunkTable, byte_level_table
from quarry.llm.corpus import tokenizer_file


def whole_text_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def docs(request, spark, data_dir):
    if request.param == "sample":
        return sample_documents(spark, data_dir)
    return odd_documents(spark, None if request.param == "odd" else [])


def test_token_files_hold_every_document_in_order(spark, docs, scratch):
    path = os.path.join(scratch, "ids")
    token_files.write_token_ids(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = token_files.id_checksums(token_files.read_token_ids(spark, path)).orderBy("start").collect()
    rows = docs.select("doc_id", "text").collect()
    expected = sorted(
        (r["doc_id"] is not None, r["doc_id"] or 0, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for r, ids in zip(rows, whole_text_ids([r["text"] for r in rows]))
    )
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in found) == expected
    assert [r["doc_id"] or -1 for r in found] == sorted(r["doc_id"] or -1 for r in found)
    assert [r["start"] for r in found] == np.cumsum([0, *[r["n_tokens"] for r in found]])[:-1].tolist()


def test_added_tokens_keep_their_id():
    texts = ["<|endoftext|>", "a  <|endoftext|>\n\n<|endoftext|>b c", "no <|endoftext |> here"]  # made up for the test
    found = [ids.tolist() for ids in byte_level_table(tokenizer_file("byte_bpe_50k.json")).encode(texts)]
    assert found == whole_text_ids(texts) and found[0] == [50256]


def test_table_of_chunks_stays_small_over_ever_new_words():
    table = ChunkTable(str.split, lambda chunks: (np.array(chunks, np.int32), np.ones(len(chunks), np.int64)))
    tracemalloc.start()
    for start in range(10_000_000, 11_500_000, 100_000):
        numbers = np.arange(start, start + 100_000)
        assert (table.encode([" ".join(map(str, numbers))])[0] == numbers).all()
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 150_000_000


def index_bytes(spark, path):
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".orc")]
    readers = [jvm.org.apache.orc.OrcFile.createReader(jvm.org.apache.hadoop.fs.Path(f), jvm.org.apache.orc.OrcFile.readerOptions(conf)) for f in files]
    return sum(stripe.getIndexLength() for r in readers for stripe in r.getStripes())


def test_token_files_have_bloom_filters_and_take_id_filters(spark, data_dir, scratch):
    path = os.path.join(scratch, "ids")
    token_files.write_token_ids(sample_documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), 2)
    stored = token_files.read_token_ids(spark, path)
    stored.write.orc(path + "-plain")
    assert index_bytes(spark, path) > index_bytes(spark, path + "-plain") + 1000  # 1,000 ids at about 10 bits each
    one = stored.where(F.col("doc_id") == 7)
    assert one.count() == 1 and "EqualTo(doc_id,7)" in one._jdf.queryExecution().toString()


def test_packing_places_every_id_once(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    expected = sorted(
        ((r["doc_id"] or -1, start, zlib.crc32(np.array(ids[start : start + 1024], "<u4")))
        for r, ids in zip(rows, ([*i, 0] for i in whole_text_ids([r["text"] for r in rows])))
        for start in range(0, len(ids), 1024))
    )
    assert sorted((r["doc_id"] or -1, r["start"], r["ids_crc32"]) for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces_of in sequences.values():
        place = 0
        for offset, length in sorted(pieces_of):
            assert offset == place
            place += length
        assert place <= 1024
    if len(rows) > 500:
        assert sum(r["length"] for r in packed) > 0.97 * 1024 * len(sequences)


def test_histogram_packing_uses_every_length():
    rng = np.random.default_rng(5)
    for _ in range(50):
        counts = {int(n): int(rng.integers(1, 90)) for n in rng.integers(1, 65, 20)}
        patterns = packing.pack_histogram(counts, 64)
        used = defaultdict(int)
        for pattern, count in patterns:
            assert sum(pattern) <= 64
            for length in pattern:
                used[length] += count
        assert all(0 <= used[n] - counts[n] for n in counts) and set(used) == set(counts)
        assert used == counts


def test_pieces_equal_the_model_on_whole_texts(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = [(r["doc_id"], model.encode(r["text"] or "")) for r in docs.select("doc_id", "text").collect()]
    found = [(r["doc_id"], r["ids"], r["decoded"]) for r in pieces.encode_pieces(docs, path).collect()]
    assert sorted(found, key=repr) == sorted(((i, ids, model.decode(ids)) for i, ids in texts), key=repr)  # an id may repeat


def test_piece_digests(spark, data_dir):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    root = os.path.join(data_dir, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in sample_documents(spark, data_dir, "sf0.001").collect()}
    for r in pieces.piece_digests(spark, root).collect():
        ids = model.encode(texts[r["doc_id"]] or "")
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(model.decode(ids).encode()).hexdigest()
