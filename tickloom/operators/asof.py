"""Backward as-of lookup: for each probe row, the last print at or before its time.

Spark has no as-of join and an inequality join grows with probes x prints per
symbol, so the lookup is a union of probes and prints followed by a window
``last(..., ignorenulls)``.  A symbol may carry a third of all prints, so no
window holds more than one second of them.  The time of the last print before
that second comes from a table of last times: one per second in minutes with
probes, one per minute in the rest of their hours, and one per hour elsewhere.
It takes one pass over the prints, and the maxima are combined before they are
shuffled.  Prices are then read only at the times found and in the seconds of
the probes.  Other prints are dropped where they are read.

Ordering is (time, prints before probes, seq): a print at exactly the probe
time counts, and prints sharing a time are ordered by exchange sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.prefilter import marked, possible
from tickloom.session import ensure_checkpoint_dir


# Order of rows that share a time.
_BEFORE, _PRINT, _PROBE = range(3)


def _second(ts: str) -> Column:
    return F.unix_seconds(F.col(ts))


def _hour(second: str) -> Column:
    return F.floor(F.col(second) / 3600)


def _minute(second: str) -> Column:
    """The second at which the minute of a second begins."""
    return F.col(second) - F.pmod(F.col(second), F.lit(60))


def _carry(needed: DataFrame, known: list[DataFrame], within: list[str], by: str) -> DataFrame:
    """Rows of ``needed`` with ``_m``, the last one that ``known`` rows have before it."""
    rows = needed.withColumn("_kind", F.lit(0))
    for part in known:
        rows = rows.unionByName(part.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    # A needed row sorts before the known one of the same time, which ends after it.
    w = (Window.partitionBy(*within).orderBy(F.col(by).asc_nulls_first(), "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("_m", F.last("_m", ignorenulls=True).over(w)).where("_kind = 0").select(*needed.columns, "_m")


def last_print_asof(probes: DataFrame, prints: DataFrame, at_col: str,
                    symbol_col: str = "symbol", price_out: str = "match_price",
                    ts_out: str = "match_ts", materialize: bool = True,
                    tolerance_seconds: float | None = None) -> DataFrame:
    """Every probe row, plus the price and time of the last print with
    ``symbol`` equal and ``ts <= probes[at_col]`` (NULL when there is none).
    With ``tolerance_seconds``, a print older than that before the probe time is
    stale and gives NULL as well.

    ``prints`` must hold ``symbol, ts, seq, price`` and be already cleaned
    (valid prices; copies of a print do no harm).  They are read several times.  The
    probes, and the times found for them, feed several branches of the plan, so by
    default they are checkpointed to the shared checkpoint folder instead of being
    recomputed per branch.
    """
    if materialize:
        ensure_checkpoint_dir(probes.sparkSession)
        probes = probes.checkpoint(eager=True)
    probe_cols = probes.columns
    p = probes.select(
        *[F.col(c) for c in probe_cols],
        F.col(symbol_col).alias("_sym"),
        F.col(at_col).alias("_t"),
        F.lit(_PROBE).alias("_kind"),
    ).withColumn("_second", _second("_t"))
    t = (prints.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
         .select(F.col("symbol").alias("_sym"), F.col("ts").alias("_t"), F.col("seq").alias("_seq"),
                 F.struct(F.col("ts"), F.col("price")).alias("_m"))
         .withColumn("_second", _second("_t")).withColumn("_hour", _hour("_second")))

    # The time of the last print before a needed hour began, then before a needed second began.
    needed = p.select("_sym", "_second").distinct().withColumn("_hour", _hour("_second"))
    needed_hours = needed.select("_sym", "_hour").distinct()
    needed_minutes = needed.select("_sym", _minute("_second").alias("_minute"))
    in_hours = marked(t, needed_hours, ["_sym", "_hour"]).select(*t.columns, _minute("_second").alias("_minute"), F.col("_hit").alias("_in_hour"))
    span = F.when(F.col("_hit"), F.col("_second")).when(F.col("_in_hour"), F.col("_minute"))
    times = (marked(in_hours, needed_minutes, ["_sym", "_minute"])
             .groupBy("_sym", "_hour", span.alias("_second")).agg(F.max("_t").alias("_m")))
    per_hour = times.groupBy("_sym", "_hour").agg(F.max("_m").alias("_m"))
    at_hour = _carry(needed_hours, [per_hour], ["_sym"], "_hour").withColumn("_second", F.lit(None).cast("long"))
    seconds = _carry(needed, [at_hour, times], ["_sym", "_hour"], "_second").select("_sym", "_second", F.col("_m").alias("_t"))
    if materialize:
        seconds = seconds.checkpoint(eager=True)

    last = (possible(t, seconds.where("_t is not null"), ["_sym", "_t"])
            .groupBy("_sym", "_t").agg(F.max_by("_m", F.struct("_seq")).alias("_m")))
    before = seconds.join(last, ["_sym", "_t"]).select("_sym", "_second", "_m", F.lit(_BEFORE).alias("_kind"))
    same = (possible(t, seconds, ["_sym", "_second"]).select("_sym", "_t", "_seq", "_m", "_second")
            .withColumn("_kind", F.lit(_PRINT)))
    w = (Window.partitionBy("_sym", "_second").orderBy(F.col("_t").asc_nulls_first(), "_kind", "_seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (p.unionByName(same, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
           .withColumn("_m", F.last("_m", ignorenulls=True).over(w)).where(F.col("_kind") == _PROBE))
    if tolerance_seconds is not None:
        age = (F.unix_micros("_t") - F.unix_micros(F.col("_m.ts"))) / F.lit(1_000_000.0)
        out = out.withColumn("_m", F.when(age <= F.lit(float(tolerance_seconds)), F.col("_m")))
    return out.select(*[F.col(c) for c in probe_cols],
                      F.col("_m.price").alias(price_out),
                      F.col("_m.ts").alias(ts_out))


_MINUTE, _HOUR = 60_000_000, 3_600_000_000


def _up(micros: Column, size: int) -> Column:
    """The end of the span of ``size`` microseconds that holds a time; a span holds its end, not its start."""
    return micros + F.pmod(-micros, F.lit(size))


def prices_by_minute(starts: DataFrame, prints: DataFrame, at_col: str, price_col: str, minutes: int,
                     symbol_col: str = "symbol", minute_out: str = "minute", price_out: str = "price") -> DataFrame:
    """How the price goes on from each start: one row for each of the first ``minutes`` minutes after
    ``starts[at_col]``, with ``price_col`` and the last print's price by then.

    ``price_col`` is the price at the start, as :func:`last_print_asof` finds it; it holds until the next
    print.  So a start is one row, not one probe per minute, and meets only the last print of each minute:
    these are found before anything is shuffled.  Only around starts that are not on a whole minute are
    prints kept one by one.  ``prints`` are as for :func:`last_print_asof`.
    """
    ensure_checkpoint_dir(starts.sparkSession)
    known = starts.select(F.monotonically_increasing_id().alias("_id"), F.col(symbol_col).alias("_sym"),
                          F.unix_micros(at_col).alias("_at"), F.col(price_col).alias("_price")).checkpoint(eager=True)
    end = F.col("_at") + minutes * _MINUTE
    reach = known.select("_id", "_sym", "_at", F.explode(F.sequence(_up(F.col("_at") + 1, _HOUR), _up(end, _HOUR), F.lit(_HOUR))).alias("_hour"))

    micros = F.unix_micros("ts")
    t = (prints.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
         .select(F.col("symbol").alias("_sym"), _up(micros, _HOUR).alias("_hour"), micros.alias("_t"), F.col("seq").alias("_seq"), F.col("price").alias("_price")))
    between = reach.where(F.pmod("_at", F.lit(_MINUTE)) != 0)
    last = (marked(possible(t, reach, ["_sym", "_hour"]), between, ["_sym", "_hour"])
            .groupBy("_sym", "_hour", F.when(F.col("_hit"), F.col("_t")).otherwise(_up(F.col("_t"), _MINUTE)).alias("_until"))
            .agg(F.max_by("_price", F.struct("_t", "_seq")).alias("_price")))
    met = (last.join(reach, ["_sym", "_hour"]).where((F.col("_until") > F.col("_at")) & (F.col("_until") <= end))
           .select("_id", (_up(F.col("_until") - F.col("_at"), _MINUTE) / _MINUTE).cast("int").alias("_minute"), "_until", "_price"))

    # Each price holds from its own minute up to that of the next one.
    w = Window.partitionBy("_id").orderBy("_until")
    first = F.greatest(F.col("_minute"), F.lit(1))
    return (known.select("_id", F.lit(0).alias("_minute"), F.col("_at").alias("_until"), "_price").unionByName(met)
            .select("_minute", "_price", F.first("_price").over(w).alias(price_col), F.lead("_minute", 1, minutes + 1).over(w).alias("_next"))
            .where(F.col("_next") > first)
            .select(F.explode(F.sequence(first, F.col("_next") - 1)).alias(minute_out), price_col, F.col("_price").alias(price_out)))
