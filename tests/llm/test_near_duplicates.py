import random

from fundlake.llm.near_duplicates import _short_lists, near_duplicates

SCHEMA = "doc_id long, text string, source string, a int, n_shingles int, component int"


def brute_force(rows):
    """Component and set size of each document by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()
        w = w.replace(b"\x0b", b" ").replace(b"\x0c", b" ").replace(b"\n", b" ").replace(b"\t", b" ").replace(b"\r", b" ")
        w = [x for x in w.split(b" ") if x]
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
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), root(d)) for d in ids}


def edited(words, rng, share):
    return [rng.choice(["new", "other", "third"]) + str(rng.random()) if rng.random() < share else w for w in words]


def test_matches_brute_force_on_copies_chains_and_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [None, "", " \t\n\x0b", "one", "ONE", "one two three", "One  Two\nthree", "é É", "é é", " x y z"]
    shared = fresh(80)
    for _ in range(60):  # a common passage with a rest of its own
        texts.append(" ".join(shared + fresh(rng.choice([5, 10, 20, 30, 60]))))
    for _ in range(8):  # groups of near copies, and chains of copies of copies
        base = fresh(rng.choice([12, 60, 300]))
        for share in (0, 0, 0.01, 0.02, 0.03, 0.05):
            texts.append(" ".join(edited(base, rng, share)))
        for _ in range(6):
            base = edited(base, rng, 0.025)
            texts.append(" ".join(base))
    texts += ["same words " * 5000] * 3
    rng.shuffle(texts)
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(d, t, "s", 1, 2, 3) for d, t in rows], SCHEMA).repartition(5)
    got = near_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_empty_table_gives_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_coordinate_and_its_value_make_one_list_number(spark):
    low, high = -(2**31), 2**31 - 1
    rows = [(1, 9, [-5] * 31 + [low, high] * 16 + [0]), (2, 8, [-5] * 31 + [high, low] * 16 + [-1])]
    classes = spark.createDataFrame(rows, "doc_id long, n_shingles long, signature array<int>")
    # 31 lists are shared, each of two classes; the 33 others are shorter and leave one place.
    assert sorted(map(tuple, _short_lists(classes).collect())) == [(1, 9, 62, -5), (2, 8, 62, -5)]
