"""Scale-safe operators against brute force, and the shape of their plans."""

import pandas as pd
from pyspark.sql import functions as F

from clickscore.operators import sessions
from clickscore.plans import history, inputs, landing


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sentences_split_a_hot_session_exactly(spark, sf001):
    clean = sessions.clean_history(inputs.history(spark, sf001))
    got = history.session_sequences(spark, sf001).toPandas()
    assert got["product_seq"].map(len).max() <= 1000
    got["user_session"] = got["user_session"].fillna("<null>")
    rebuilt = got.sort_values(["user_session", "sentence"]).groupby("user_session")["product_seq"].apply(
        lambda s: [p for seq in s for p in seq])
    rows = clean.select("user_session", "product_id", "ts", "line_no").toPandas()
    rows["user_session"] = rows["user_session"].fillna("<null>")
    rows["tkey"] = rows["ts"].isna().map(lambda x: 0 if x else 1)
    rows = rows.sort_values(["tkey", "ts", "line_no"])
    expected = rows.groupby("user_session")["product_id"].apply(list)
    assert rebuilt.to_dict() == expected.to_dict()
    hot = rows["user_session"].value_counts().index[0]
    assert len(expected[hot]) > 1000 and (got["user_session"] == hot).sum() == -(-len(expected[hot]) // 1000)


def test_running_sequence_equals_brute_force(spark, odd):
    got = history.running_sequence(spark, odd).toPandas().set_index("line_no")["seq_len"]
    rows = sessions.clean_history(inputs.history(spark, odd)).select(
        "line_no", "user_session", F.coalesce(F.unix_micros("ts"), F.lit(-(2**63))).alias("k")).toPandas()
    rows["user_session"] = rows["user_session"].fillna("\0null")
    expected = rows.groupby("user_session")["k"].rank(method="max").astype("int64")
    expected.index = rows["line_no"]
    assert got.sort_index().to_dict() == expected.sort_index().to_dict()


def test_vector_lookup_is_broadcast_and_filters_reach_the_scan(spark, sf001):
    plan = plan_text(landing.score_landing(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = landing.score_landing(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(version), EqualTo(version,v1)" in scan


def test_history_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(history.clean_price(spark, sf001))
    assert "ReadSchema: struct<line_no:bigint,price:string>" in plan


def test_session_features_aggregate_partially(spark, sf001):
    plan = plan_text(history.training_set(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan


def test_score_quantiles_stay_within_one_percent_rank(spark, sf001):
    from clickscore.plans import gold

    scores = sorted(r["intent_score"] for r in gold.gold_for_landing(spark, sf001).select("intent_score").collect())
    n = len(scores)
    got = {r["q"]: r["intent_score"] for r in gold.score_quantiles_approx(spark, sf001).collect()}
    assert sorted(got) == [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    for q, value in got.items():
        ranks = [i + 1 for i, s in enumerate(scores) if s == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n
    values = [got[q] for q in sorted(got)]
    assert values == sorted(values)


def test_window_interactions_cut_a_busy_group_into_parts(spark):
    from clickscore.operators.windows import window_interactions

    # Seven events of one session in one minute, two of them in the same second.
    rows = [("f", i, "s", "cart" if i % 2 else "view", f"2024-01-01 00:00:{10 + i // 2:02d}", [float(i)])
            for i in range(7)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, user_session string, event_type string, "
                                     "t string, prod_vec array<double>").withColumn("timestamp", F.to_timestamp("t"))
    parts = {r["part"]: r["interactions"] for r in window_interactions(df, per_row=3).collect()}
    assert sorted(parts) == [0, 1, 2]
    assert [len(parts[p]) for p in (0, 1, 2)] == [3, 3, 1]
    assert sorted(x["vec"][0] for p in parts.values() for x in p) == [float(i) for i in range(7)]
    assert sorted(x["vec"][0] for x in parts[0]) == [0.0, 1.0, 2.0]


def test_heavy_queries_never_gather_rows_into_one_partition(spark, sf001):
    from clickscore.plans.catalog import JOBS

    heavy = ["batch_intent_scoring", "daily_intent_scoring", "training_set", "strict_prepurchase_features",
             "session_sequences", "running_sequence", "window_interactions", "session_window_scoring",
             "landing_type_drift", "bucket_conversion"]
    for name in heavy:
        df = JOBS[name](spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        plan = plan_text(df)
        assert "SinglePartition" not in plan, name
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name
    # Whole-table counts reduce to one partial row per task before the single final step.
    for name in ["dropped_event_accounting", "watermark_coverage"]:
        df = JOBS[name](spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        plan = plan_text(df)
        assert "partial_count" in plan and plan.index("partial_count") > plan.index("SinglePartition"), name
