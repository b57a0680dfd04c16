"""tickloom: a Spark-native market time-series and paper-trading signal engine.

Trade prints and vendor bar downloads become per-symbol OHLCV bars; window
functions turn bars into returns and rolling indicators; an MLlib forest
predicts the next bar's return; the best symbols of each cycle are priced
with as-of lookups against trade prints and kept in a trade ledger, either
over history (batch) or incrementally (Structured Streaming).

Sub-packages:

* ``functions`` -- column expressions (price validity, market calendar, text formats)
* ``sources``   -- readers and writers for the raw files (wide CSV snapshots,
  trade ledgers, open-position JSON)
* ``operators`` -- DataFrame-to-DataFrame building blocks (bars, indicators,
  as-of joins, ranking, model)
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- incremental versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
