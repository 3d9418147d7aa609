import random
from collections import defaultdict

from fundlake.llm.repeated_passages import PASSAGE, repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, start int, spans string, n_words int"


def earlier_windows(rows, size):
    """For each document the words in windows of ``size`` words that occurred before."""
    seen, out = set(), defaultdict(set)
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                out[doc_id].update(range(i, i + size))
            seen.add(window)
    return out


def test_finds_every_repeated_passage_and_nothing_else(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (50, 51, 60, 90, 400)]
    short = fresh(PASSAGE - 1)
    rows = [None, "", " \n", "one", " ".join(passages[0]), "a " * 30, " ".join(short)]
    for _ in range(60):
        words = fresh(rng.randrange(80))
        for p in rng.sample([*passages, short], rng.randrange(4)):
            words += [*p, *fresh(rng.randrange(1, 40))]
        rows.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows += [" ".join(fresh(20) + fresh(700) * 2)] + [rows[20]] * 3
    rows = [(7 * i, text) for i, text in enumerate(rows)]
    df = spark.createDataFrame([(d, t, 1, "x", 2) for d, t in rows], SCHEMA).repartition(7)
    found = defaultdict(set)
    for r in repeated_passages(df).collect():
        assert r.n_words == r.end - r.start >= PASSAGE and r.copy_of <= r.doc_id
        found[r.doc_id].update(range(r.start, r.end))
    want = earlier_windows(rows, PASSAGE)
    for doc_id, _ in rows:
        assert found[doc_id] == want[doc_id], doc_id
    left = {r.doc_id: r for r in without_repeats(df).collect()}
    assert len(left) == len(rows)
    for doc_id, text in rows:
        words = (text or "").split()
        assert (left[doc_id].text or "").split() == [w for i, w in enumerate(words) if i not in found[doc_id]]
        assert left[doc_id].spans == "x" and (found[doc_id] or left[doc_id].text == text)
    assert not earlier_windows([(d, left[d].text) for d, _ in rows], PASSAGE)


def test_one_word_repeated_and_empty_table(spark):
    df = spark.createDataFrame([(1, "so " * 20000, 1, "x", 2)], SCHEMA)
    assert len(without_repeats(df).first().text.split()) < 2 * PASSAGE
    assert without_repeats(df.where("false")).count() == 0


def test_copies_around_a_core_that_a_third_document_shares(spark):
    rng = random.Random(5)
    rows = []
    for case in range(40):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        middle = [f"x{case}", *words[7:52], f"y{case}"]
        rows += [(3 * case + k, " ".join(w)) for k, w in enumerate((words, middle, words))]
    df = spark.createDataFrame([(d, t, 1, "x", 2) for d, t in rows], SCHEMA)
    found = {(r.doc_id, r.start, r.end, r.copy_of) for r in repeated_passages(df).collect()}
    assert found == {(3 * case + 2, 0, 60, 3 * case) for case in range(40)}


def test_adjoining_short_phrases_are_no_passage(spark):
    rows = []
    for case in range(20):
        first, second = ([f"{x}{case}-{i}" for i in range(PASSAGE - 1)] for x in "ab")
        rows += [first + [f"c{case}"] * 9, second + [f"d{case}"] * 9, first + second]
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    df = spark.createDataFrame([(d, t, 1, "x", 2) for d, t in rows], SCHEMA)
    assert repeated_passages(df).count() == 0
    assert {(r.doc_id, r.text) for r in without_repeats(df).collect()} == set(rows)
