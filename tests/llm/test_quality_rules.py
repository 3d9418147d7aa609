import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fundlake.llm.quality_rules import RULES, estimate_trust, judge, judged_documents

SCHEMA = "doc_id long, text string, n_words int, symbols string, kept int"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", "\n\n \n", "a", "a b c d e", "a b c d e a b c d e", "x " * 40000, "é# \n\x0b b\n b\n b\n", "💩 |\r\n💩 |\r\n"]
    texts += ["".join(rng.choice(["a ", "b\n", "c ", "d\t", "# ", "\n"]) for _ in range(rng.randrange(200))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, 9, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: r for r in judge(df).collect()}
    for i, text in enumerate(texts):
        want = measures(text)
        assert tuple(got[i][n] for n in names) == want, text
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got[i].base_failed and got[i].kept)
    assert judge(df.where("false")).count() == 0


def test_verdicts_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = judged_documents(spark, folder).where("n_words >= 10").join(labels, "doc_id")
    kept = {r[0]: r[1] for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] >= 0.98 and kept[0] <= 0.1


def test_no_python_in_the_plan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = judged_documents(spark, folder)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_recovers_how_often_each_rule_is_right(spark):
    rng = random.Random(6)
    planted = {name: (0.85 + 0.015 * i, 0.8 - 0.05 * i) for i, name in enumerate(RULES)}
    rows = []
    for _ in range(30000):
        good = rng.random() < 0.7
        right = [rng.random() < planted[name][not good] for name in RULES]
        rows.append([None if rng.random() < 0.1 else int(r == good) for r in right])
    trust, share = estimate_trust(spark.createDataFrame(rows, ", ".join(f"{name} int" for name in RULES)))
    assert abs(share - 0.7) < 0.02
    for name, (on_good, on_bad) in planted.items():
        assert abs(trust[name][0] - on_good) < 0.02 and abs(trust[name][1] - on_bad) < 0.03, name
