"""Sources and sinks: CSV history, landing export, model store, Gold, bootstrap."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickscore.operators.windows import fold_interactions
from clickscore.plans import inputs, landing, models
from clickscore.plans.audit import audit_job
from clickscore.schemas import HISTORY_FIELDS, RAW_EVENT_SCHEMA
from clickscore.sources.history import read_history_csv
from clickscore.sources.lakehouse import GoldMissing, bootstrap_table, read_gold
from clickscore.sources.models import ModelNotReady
from clickscore.sources.vectors import load_vectors, save_vectors


def test_history_csv_round_trip_keeps_text(spark, odd):
    history = inputs.history(spark, odd).select(*HISTORY_FIELDS)
    out = tempfile.mkdtemp(prefix="csv-") + "/history"
    (
        history.write.option("header", "true")
        .option("nullValue", "\\N")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out)
    )
    back = read_history_csv(spark, out, null_value="\\N")
    assert back.schema.fieldNames() == list(HISTORY_FIELDS)
    assert back.exceptAll(history).count() == 0 and history.exceptAll(back).count() == 0


def test_window_energy_equals_folding_the_interactions(spark, sf001):
    def keyed(df, value):
        return df.select(
            F.col("window.start").alias("ws"),
            F.coalesce(F.col("user_session"), F.lit("")).alias("k"),
            F.col("user_session").isNull().alias("n"),
            value,
        )

    folded = keyed(landing.window_interactions(spark, sf001), fold_interactions().alias("folded"))
    folded = folded.groupBy("ws", "k", "n").agg(F.sum("folded").alias("folded"))
    energy = keyed(landing.window_energy(spark, sf001), F.col("weighted_energy"))
    joined = folded.join(energy, ["ws", "k", "n"], "full_outer")
    assert joined.where(F.col("folded").isNull() | F.col("weighted_energy").isNull()).count() == 0
    assert joined.where(F.abs(F.col("folded") - F.col("weighted_energy")) > 1e-9).count() == 0


def test_missing_gold_is_reported_not_raised(spark):
    nowhere = tempfile.mkdtemp(prefix="lake-") + "/gold"
    assert read_gold(spark, nowhere).count() == 0
    assert audit_job(spark, nowhere).count() == 0
    with pytest.raises(GoldMissing):
        read_gold(spark, nowhere, on_missing="raise")


def test_bootstrap_creates_an_empty_typed_table_once(spark):
    path = tempfile.mkdtemp(prefix="lake-") + "/bronze"
    assert bootstrap_table(spark, path, RAW_EVENT_SCHEMA)
    assert not bootstrap_table(spark, path, RAW_EVENT_SCHEMA)
    table = spark.read.parquet(path)
    assert table.count() == 0 and table.schema == RAW_EVENT_SCHEMA


def test_vectors_save_replaces_the_version_location(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    vectors = spark.read.parquet(f"{sf001}/product_vectors.parquet")
    save_vectors(vectors.where("version = 'v2'").select("word", "vector"), store, "vx")
    v1 = vectors.where("version = 'v1'").select("word", "vector")
    save_vectors(v1, store, "vx")
    back = load_vectors(spark, store, "vx")
    assert back.exceptAll(v1).count() == 0 and v1.exceptAll(back).count() == 0
    saved = models.vectors_save(spark, sf001, store_dir=store)
    assert saved.count() == vectors.where("version = 'v2'").count()


def test_model_save_is_exact(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    saved = models.model_save(spark, sf001, "v2", store_dir=store).collect()
    stored = inputs.coefficient_table(spark, sf001).where("version = 'v2'").collect()
    assert len(saved) == 1
    for name in ("energy_w", "cart_price_w", "intercept"):
        assert saved[0][name] == stored[0][name]


def test_model_publish_rules(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    published = models.model_publish(spark, sf001, "v2", "v4", store_dir=store)
    v2 = spark.read.parquet(f"{sf001}/product_vectors.parquet").where("version = 'v2'")
    assert published.count() == v2.count()
    assert {r["version"] for r in published.select("version").distinct().collect()} == {"v4"}
    with pytest.raises(ValueError):
        models.model_publish(spark, sf001, "v2", "v4", store_dir=store)
    with pytest.raises(ValueError):
        models.model_publish(spark, sf001, "v2", "v1", store_dir=store)
    with pytest.raises(ModelNotReady):
        models.model_publish(spark, sf001, "v3", "v5", store_dir=store)
    assert not os.path.exists(f"{store}/v5")


def test_model_load_refuses_incomplete_versions(spark, sf001):
    assert models.model_load(spark, sf001, "v1").count() == 1
    with pytest.raises(ModelNotReady):
        models.model_load(spark, sf001, "v3")
    with pytest.raises(ModelNotReady):
        models.model_load(spark, sf001, "v9")
