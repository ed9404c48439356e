"""clickscore: purchase-intent scoring of shopping clickstreams on Spark.

The library cleans raw shop events, learns product embeddings and a
two-feature logistic purchase model from session history, scores sessions per
event-time window in batch or with Structured Streaming, routes every score to
a next action, and reports on the scored (Gold) table.

Layout:

* ``clickscore.functions``  Column -> Column building blocks (parsing, weights,
  vector norms, the score and its routing).
* ``clickscore.sources``    readers and writers: event history, landing JSON
  lines, product vectors, model coefficients, the layered tables.
* ``clickscore.operators``  DataFrame -> DataFrame steps: enrichment joins,
  session features, window aggregates, reports and data-quality checks.
* ``clickscore.training``   product embeddings and the intent model (MLlib).
* ``clickscore.streaming``  the Bronze / Silver / Gold streaming queries.
* ``clickscore.plans``      end-to-end jobs over a folder of tables.
"""

__all__ = ["functions", "sources", "operators", "training", "streaming", "plans"]
