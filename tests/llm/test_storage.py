from fundlake.llm.storage import _likely_in, with_ids


def test_texts_not_asked_for_are_left_out_before_the_join_shuffles_them(spark):
    docs = spark.range(-20000, 20000).selectExpr("id * 7919 as doc_id", "string(id) as text")
    ids = docs.where("doc_id % 10 = 0").select("doc_id").distinct()
    wanted = {r.doc_id for r in ids.collect()}
    likely = {r.doc_id for r in _likely_in(docs, ids).collect()}
    assert wanted <= likely and len(likely) < len(wanted) + 40
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_ids(docs, ids)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # From the top down: the join of the ids, the shuffle of the texts for it, and below that the filter.
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(doc_id") < plan.index("BroadcastHashJoin")
    assert found.columns == ["doc_id", "text"] and sorted(r.doc_id for r in rows) == sorted(wanted)
    assert with_ids(docs, ids.where("false")).count() == 0
