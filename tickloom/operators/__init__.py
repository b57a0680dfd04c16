"""DataFrame-to-DataFrame building blocks.

* ``bars``       -- current vendor bars, print hygiene, OHLCV aggregation
* ``filters``    -- universe, market-hours and look-back filters
* ``indicators`` -- per-symbol window features (returns, SMA, momentum, bands)
* ``asof``       -- last-print-at-or-before lookups (backward as-of join)
* ``prefilter``  -- drop rows without a partner before a join shuffles them
* ``ranking``    -- top-k overall and per cycle
* ``model``      -- the return forest: training matrix, fit, scoring, error
"""
