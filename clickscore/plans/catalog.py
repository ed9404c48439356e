"""Named jobs over a folder of tables, for the command line and for tests.

Every entry is a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from clickscore.plans import backfill, batch, gold, history, landing, models, training

JOBS = {
    # event history: cleaning and training features
    "history_scan": history.history_scan,
    "raw_projection": history.raw_projection,
    "parse_event_time": history.parse_event_time,
    "clean_price": history.clean_price,
    "require_product": history.require_product,
    "exclude_purchases": history.exclude_purchases,
    "action_weight": history.action_weight,
    "attach_vectors": history.attach_vectors,
    "session_sequences": history.session_sequences,
    "session_labels": history.session_labels,
    "session_energy": history.session_energy,
    "session_cart_value": history.session_cart_value,
    "training_set": history.training_set,
    "feature_vector": history.feature_vector,
    "running_sequence": history.running_sequence,
    "embedding_vocabulary": history.embedding_vocabulary,
    "strict_prepurchase_features": history.strict_prepurchase_features,
    # batch scoring of the history
    "batch_intent_scoring": batch.batch_intent_scoring,
    "daily_intent_scoring": batch.daily_intent_scoring,
    "bucket_conversion": batch.bucket_conversion,
    "drift_by_day": batch.drift_by_day,
    "intervention_ab_test": batch.intervention_ab_test,
    # landing lines: parsing, window scoring, quality
    "landing_json_parse": landing.landing_json_parse,
    "landing_type_drift": landing.landing_type_drift,
    "dropped_event_accounting": landing.dropped_event_accounting,
    "late_data_watermark": landing.late_data_watermark,
    "tumbling_window": landing.tumbling_window,
    "window_interactions": landing.window_interactions,
    "window_cart_value": landing.window_cart_value,
    "window_depth": landing.window_depth,
    "window_energy": landing.window_energy,
    "intent_logit": landing.intent_logit,
    "intent_score": landing.intent_score,
    "intent_bucket": landing.intent_bucket,
    "next_best_action": landing.next_best_action,
    "session_window_scoring": landing.session_window_scoring,
    "stream_enrich": landing.stream_enrich,
    "watermark_coverage": landing.watermark_coverage,
    # reports over Gold
    "action_feed": gold.action_feed,
    "bucket_distribution": gold.bucket_distribution,
    "score_by_depth": gold.score_by_depth,
    "high_intent_filter": gold.high_intent_filter,
    "top_leads": gold.top_leads,
    "report_order": gold.report_order,
    "score_quantiles_approx": gold.score_quantiles_approx,
    # vectors, coefficients and the model store
    "vector_energy": models.vector_energy,
    "vectors_load": models.vectors_load,
    "vectors_save": models.vectors_save,
    "model_load": models.model_load,
    "model_profile": models.model_profile,
    "model_save": models.model_save,
    "model_publish": models.model_publish,
    # training
    "product_embeddings": training.product_embeddings,
    "fit_intent_model": training.fit_intent_model,
    "intent_model_auc": training.intent_model_auc,
    "train_job": training.train_job,
    "outcome_model_update": training.outcome_model_update,
    # backfill through the landing stream
    "landing_backfill_export": backfill.landing_backfill_export,
    "history_backfill_scoring": backfill.history_backfill_scoring,
}
