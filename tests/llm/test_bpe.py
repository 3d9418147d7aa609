import os
import random

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from fundlake.llm.bpe import Tokenizer, decode, encode, sufficient_lookahead, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def own():
    return Tokenizer.from_file(tokenizer_path())


TEXTS = [
    "Hello,  World's   3rd test!!\n\tdon't re-do it",
    "<|startoftext|>a <|endoftext|><|endoftext|>B",
    "ΑΣ ΟΔΟΣ İstanbul ſ 漢字 é 💩 ​ \x85 \xa0 x",
    "the</w> x",
    " ",
    "",
    "ha" * 5000,
    "!" * 3000,
    "word " * 30000,
]


def test_same_ids_and_text_as_the_tokenizers_library(own, library):
    rng = random.Random(5)
    runs = ["".join(rng.choice("theanr" if n % 2 else "ainoresthlfgé'1") for _ in range(n * n)) for n in range(60)]
    for text in TEXTS + runs:
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(own.encode(text)) == ids
        assert "".join(own.decode(ids)) == library.decode(ids, skip_special_tokens=False)


def test_a_long_run_leaves_the_buffer_before_it_ends(own):
    read = 0

    def letters():
        nonlocal read
        for _ in range(100000):
            read += 1
            yield own.vocabulary["a"]

    next(own.transduce(letters()))
    assert read <= own.lookahead + 256


def test_lookahead_follows_chains_of_better_merges():
    assert sufficient_lookahead([]) == 0
    assert sufficient_lookahead([("a", "b")]) >= 1
    # "a" joins "b" only if "b" is not taken by "c", which depends on "d".
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) >= 3


def test_columns_nulls_and_empty_tables(spark, library):
    rows = [(i, t, [i]) for i, t in enumerate([None, *TEXTS])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids array<int>")
    got = decode(encode(df, tokenizer_path()), tokenizer_path()).orderBy("doc_id").collect()
    assert encode(df, tokenizer_path(), decoded="decoded").orderBy("doc_id").collect() == got
    for (i, text, _), row in zip(rows, got, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, row.text, row.token_ids) == (i, text, ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode(df.where("false"), tokenizer_path()).count() == 0


def test_documents_give_the_same_tokens(spark, library):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    for row in encode(docs.select("text"), tokenizer_path()).where(F.col("text").isNotNull()).collect():
        assert row.token_ids == library.encode(row.text, add_special_tokens=False).ids


def test_workers_keep_no_words_of_an_earlier_task(spark):
    from fundlake.llm import bpe

    docs = spark.createDataFrame([(i, f"some words and number{i}") for i in range(400)], "doc_id long, text string").repartition(4)
    assert encode(docs, tokenizer_path()).where("size(token_ids) > 0").count() == 400

    def kept(batches):
        for batch in batches:
            words = [len(t.cache) + len(t.older) for t in bpe._loaded.values()]
            yield pa.RecordBatch.from_pydict({"tokenizers": [len(words)], "words": [sum(words)]})

    found = spark.range(4, numPartitions=4).mapInArrow(kept, "tokenizers long, words long").agg(F.sum("tokenizers"), F.sum("words")).first()
    assert found[0] > 0 and found[1] == 0
