import tracemalloc

import numpy as np

from fundlake.llm.words import find_words


def test_a_long_text_leaves_no_memory_behind():
    data = np.frombuffer(b"some words " * 400_000, dtype=np.uint8)
    tracemalloc.start()
    words = find_words(data, np.array([0, len(data)]))
    assert len(words.code) == 800_000 and len(np.unique(words.code)) == 2
    del words
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 16 << 20
