"""Token files as round trips, counts and source targets against plain Python."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinora.llm.encoding import Encoder, tokenizer_json
from kinora.llm.mixing import mix_sources, repeat_documents
from kinora.llm.token_counts import context_limits, kept_tokens, length_histogram, length_quantile
from kinora.llm.token_file import pack, read_blocks, read_document, token_file_summary, unpack, write_tokens

from .conftest import rows_of


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_agrees_with_the_tokenizer(plain):
    encoder = Encoder(tokenizer_json())
    texts = ["a  b", " a", "a ", "\n a b\n", "it's, don't. go", "x\x85 y", "a \x1c b", "  ", "a　b c", "1 2, 3.", "<|endoftext|> a",
             "b <|endoftext|>", "a, b, a. a b.", ". , .", "ab.. cd,", "é. ü, é", None, ""]
    for text in texts * 2:
        assert encoder.encode(text).tolist() == plain(text)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_bits(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1000).astype(np.uint32)
    data = pack(ids, width)
    assert len(data) == -(-1000 * width // 8)
    assert (unpack(data, width, 0, 1000) == ids).all() and (unpack(data, width, 333, 9) == ids[333:342]).all()


def test_token_file(spark, corpus, plain, tmp_path):
    texts, start, expected = {r[0]: r[1] for r in rows_of(corpus)}, 0, []
    for doc_id in sorted(texts):
        ids = np.array(plain(texts[doc_id]) + [2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(rows_of(token_file_summary(corpus))) == expected
    write_tokens(corpus, str(tmp_path / "tokens"), tokenizer_json(), 2)
    blocks = read_blocks(spark, str(tmp_path / "tokens"))
    assert [x.tolist() for x in read_document(blocks, 30)] == [plain(texts[30]) + [2]]


def test_token_counts(corpus, plain):
    lengths = [len(plain(r[1])) for r in rows_of(corpus)]
    limits = context_limits(length_histogram(corpus)).cache()
    for r in limits.collect():
        assert r.documents == lengths.count(r.length)
        assert r.longer == sum(n > r.length for n in lengths)
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths)
    assert length_quantile(limits, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert kept_tokens(limits, 77) == sum(min(n, 77) for n in lengths)


def test_source_targets(spark):
    rows = [(i, s, "w " * n) for i, (s, n) in enumerate(
        [("a", 10)] * 300 + [("b", 400)] * 40 + [("c", 5)] * 100 + [(None, 20)] * 100 + [("d", 0)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumnRenamed("size", "size")
    mixed = [(r.document.source, r.document.doc_id, *r[1:]) for r in mix_sources(docs).collect()]
    sizes = {"a": 3000, "b": 16000, "c": 500, "d": 0, None: 2000}
    weights, target = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}
    left = dict(sizes)
    while True:
        share = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in left)
        full = [s for s in left if share * weights[s] > 3 * sizes[s]]
        if not full:
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left = {s: n for s, n in left.items() if s not in full}
    target |= {s: share * weights[s] for s in left}
    taken = Counter()
    for source, doc_id, size, source_size, wanted, copies in mixed:
        assert source_size == sizes[source] and wanted == pytest.approx(target[source]) and 0 <= copies <= 3
        taken[source] += size * copies
    assert all(abs(taken[s] - target[s]) <= 0.3 * target[s] for s in sizes)
    repeated = repeat_documents(mix_sources(docs))
    assert repeated.columns == docs.columns
    assert Counter(r[0] for r in rows_of(repeated)) == {i: c for _, i, *_, c in mixed if c}


def test_no_documents(empty):
    assert rows_of(mix_sources(empty)) == rows_of(token_file_summary(empty)) == []
    assert rows_of(context_limits(length_histogram(empty))) == []
