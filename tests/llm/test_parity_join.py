import random

from fundlake.llm.parity_join import similar_documents

SCHEMA = "doc_id long, text string, source string, key int, n_shingles int, component_id int, member string"


def brute_force(rows):
    """Set size and component of each document by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for blank in "\x0b\x0c\n\t\r":
            w = w.replace(blank, " ")
        w = [x for x in w.split(" ") if x]
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), root(d)) for d in ids}


def compared(spark, texts):
    rows = [(5 * i + 2, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(d, t, "s", 1, 2, 3, "m") for d, t in rows], SCHEMA).repartition(5)
    got = similar_documents(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_matches_brute_force_on_copies_chains_and_odd_rows(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    changed = lambda words, share: [f"n{rng.random()}" if rng.random() < share else w for w in words]
    texts = [None, "", " \t\n\x0b", "one", "ONE", "one two three", "One  Two\nthree", "é É", "é é", " x y z"]
    shared = fresh(90)
    for _ in range(60):  # a common passage with a rest of its own
        texts.append(" ".join(shared + fresh(rng.choice([3, 8, 12, 20, 30, 60]))))
    for _ in range(10):  # groups of near copies, and chains of copies of copies
        base = fresh(rng.choice([12, 30, 60, 300]))
        for share in (0, 0, 0.01, 0.02, 0.03, 0.04):
            texts.append(" ".join(changed(base, share)))
        for _ in range(6):
            base = changed(base, 0.02)
            texts.append(" ".join(base))
    texts += ["same words " * 5000] * 3
    rng.shuffle(texts)
    compared(spark, texts)


def test_sizes_from_a_few_words_up_at_and_below_the_threshold(spark):
    """A text and its longer version: linked from 80 % on, across all bands of sizes."""
    texts = []
    for n in list(range(1, 40)) + [63, 64, 65, 100, 127, 128, 129, 200]:
        words = [f"t{n}x{i}" for i in range(n + 4)]
        longer = -(-n * 100 // 80)
        for extra in (longer - n - 1, longer - n, longer - n + 1):
            texts.append(" ".join(words + [f"e{n}y{extra}z{i}" for i in range(extra)]))
        texts.append(" ".join(words))
    compared(spark, texts)


def test_empty_table_gives_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
