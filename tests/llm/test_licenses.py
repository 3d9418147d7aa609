import os

from fundlake.llm.licenses import NOTICES, find_licences, fit_licences, licence_report

SCHEMA = "doc_id long, text string, family string, paragraph string"
IN_TEXTS = {"MIT License": "mit", "Apache License": "apache", "GNU General Public": "gpl", "CC BY-NC": "cc-by-nc"}


def test_finds_the_notices_in_documents_and_no_others(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    want = set()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        for i, line in enumerate((r.text or "").split("\n")):
            want |= {(r.doc_id, i, family) for words, family in IN_TEXTS.items() if words in line}
    got = {(r.doc_id, r.paragraph, r.family) for r in licence_report(spark, folder).collect()}
    assert len(want) > 10 and len(want & got) >= 0.98 * len(want) and len(got - want) <= 0.02 * len(want)


def test_known_notices_and_odd_rows(spark):
    rows = [(None, None), ("", None), ("\n\n", None), ("a license to drive a car", None), ("word " * 50000, None)]
    rows += [(f"First line\n\n{n}\nlast", family) for family, notices in NOTICES.items() for n in notices]
    df = spark.createDataFrame([(i, t, f, "x") for i, (t, f) in enumerate(rows)], SCHEMA)
    model = fit_licences(df)
    got = find_licences(df, model).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(i, 2, f) for i, (_, f) in enumerate(rows) if f}
    assert all(0 < r.probability <= 1 and r.overlap >= 0.5 for r in got)
    assert find_licences(df.where("false"), fit_licences(df.where("false"))).count() == 0


def test_notices_inside_long_lines(spark):
    plain = [f"word{i % 97}" for i in range(500)]
    rows = [(" ".join([*plain[:250], n, *plain[250:]]), {f}) for f, notices in NOTICES.items() for n in notices]
    rows += [(" ".join([*plain[:9], NOTICES["mit"][0], *plain, NOTICES["apache"][0], "end"]), {"mit", "apache"})]
    rows += [(" ".join([*plain, "released under the name of another"]), set())]
    df = spark.createDataFrame([(i, t, None, "x") for i, (t, _) in enumerate(rows)], SCHEMA)
    got = {(r.doc_id, r.paragraph, r.family) for r in find_licences(df, fit_licences(df)).collect()}
    assert got == {(i, 0, f) for i, (_, families) in enumerate(rows) for f in families}


def test_no_family_but_the_one_named_and_every_one_of_a_line(spark):
    rows = [
        ("Released under the Proprietary License.", set()),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", {"lgpl"}),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", {"cc-by-nd"}),
        ("This work is licensed under a Creative Commons Attribution-Something 4.0 International License.", set()),
        ("SPDX-License-Identifier: GPL-2.0-only", {"gpl"}),
        ("SPDX-License-Identifier: Zlib", set()),
        ("Released under the ISC License.", {"isc"}),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", {"mit", "apache"}),
        ("Released under the MIT License. Licensed under CC BY 4.0.", {"mit", "cc-by"}),
        ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0. Released under the ISC License.", {"cc-by", "cc-by-sa", "isc"}),
    ]
    df = spark.createDataFrame([(i, t, None, "x") for i, (t, _) in enumerate(rows)], SCHEMA)
    got = {(r.doc_id, r.family) for r in find_licences(df, fit_licences(df.where("false"))).collect()}
    assert got == {(i, f) for i, (_, families) in enumerate(rows) for f in families}
