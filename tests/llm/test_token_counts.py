import os
from collections import defaultdict

import numpy as np

from fundlake.llm.token_counts import LONG_SPACE, RANKS_FILE, encode_text, load_encoding, section_tokens, tokens_per_section

SCHEMA = "doc_id long, text string, title string, field string, n_tokens int"


def test_tokens_over_an_edge_count_where_most_of_them_lies():
    count = lambda length, edges: tokens_per_section(np.array(length), np.array(edges)).tolist()
    assert count([3, 3], [3, 6]) == [1, 1]
    assert count([2, 3, 1], [3, 6]) == [1, 2]
    assert count([2, 2, 2], [3, 6]) == [2, 1]  # halves go to the earlier section
    assert count([6], [1, 4, 6]) == [0, 1, 0]


def test_counts_follow_the_bytes_and_add_up(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoding, _ = load_encoding(path)
    texts = [(None, None), ("", None), ("one line", "Title"), ("a\n\n\n\nb é💩\n", ""), (None, "only"), ("word \n" * 20000, "x\ny")]
    df = spark.createDataFrame([(i, t, h, "f", 1) for i, (t, h) in enumerate(texts)], SCHEMA)
    got = defaultdict(dict)
    for r in section_tokens(df, path, ("title", "text")).collect():
        got[r.doc_id][r.field, r.section] = (r.n_bytes, r.n_tokens)
    for i, (text, title) in enumerate(texts):
        whole = [t for t in (title, text) if t is not None]
        tokens = [encoding.decode_single_token_bytes(t) for t in encoding.encode_ordinary("\n".join(whole))]
        assert sum(n for _, n in got[i].values()) == len(tokens)
        assert sum(n for n, _ in got[i].values()) == sum(map(len, tokens))
        assert len(got[i]) == sum(t.count("\n") + 1 for t in whole)
    assert got[2] == {("title", 0): (6, 2), ("text", 0): (8, 2)}
    assert section_tokens(df.where("false"), path).count() == 0


def test_long_white_space():
    encoding, _ = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    n = LONG_SPACE
    for text in ("a" + " " * n + "b", " \n" * n, "a b\x1c" + "\t" * n + "b" + " " * n + "\x1dc", " " * n + "\n'll", "\u2003" * n + " é"):
        assert encode_text(encoding, text) == encoding.encode_ordinary(text)
    text = "some words" + " " * 1_200_000 + "more"
    assert encoding.decode(encode_text(encoding, text)) == text
