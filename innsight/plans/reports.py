"""Dashboard datasets, data questions and alerts over the gold fact.

Each report is a function of the gold DataFrame (plus parameters) built on the
hotel KPI metric view, so every figure uses the one shared measure
definition. "Occupancy" and "RevPAR" at any grain above a hotel-day are the
portfolio ratios (sums over sums), never means of daily ratios. Thresholds
are strict; ``as_of`` replaces the clock; weeks start on Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import kpi
from innsight.operators.periods import period_drop, share_of_total, top_k
from innsight.plans.hotel import hotel_kpi_view

VIEW = hotel_kpi_view()

OVERVIEW_MEASURES = ["total_revenue_eur", "portfolio_occupancy_pct", "portfolio_revpar_eur",
                     "avg_adr_eur", "avg_nps_score", "total_gop_proxy_eur"]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _week_bounds(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    d = _date(as_of)
    monday = d - dt.timedelta(days=d.weekday())
    return monday, monday + dt.timedelta(days=6)


def _previous_month(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    d = _date(as_of).replace(day=1)
    last = d - dt.timedelta(days=1)
    return last.replace(day=1), last


def _previous_quarter(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    d = _date(as_of)
    q_start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    last = q_start - dt.timedelta(days=1)
    return dt.date(last.year, 3 * ((last.month - 1) // 3) + 1, 1), last


def _between(start: dt.date, end: dt.date) -> str:
    return f"metric_date BETWEEN DATE'{start.isoformat()}' AND DATE'{end.isoformat()}'"


# ---------------------------------------------------------------- metric view
def kpi_totals(gold: DataFrame) -> DataFrame:
    """All twelve measures over every gold row."""
    return VIEW.query(gold)


def kpis_by_dimensions(gold: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """All twelve measures at the grain ``dims`` (default country x segment)."""
    return VIEW.query(gold, dims=dims if dims is not None else ["country", "market_segment"])


def kpis_trailing_days(gold: DataFrame, as_of: str = "2025-06-30", days: int = 30,
                       filters: list[str] | None = None) -> DataFrame:
    """The measures over rows from ``as_of - days`` on, after optional filters."""
    start = _date(as_of) - dt.timedelta(days=days)
    where = [f"metric_date >= DATE'{start.isoformat()}'"] + list(filters or [])
    return VIEW.query(gold, where=where)


def metric_view_smoke(gold: DataFrame) -> DataFrame:
    """The portfolio smoke row: revenue, occupancy, RevPAR, daily rate, guest score."""
    return VIEW.query(gold, measures=["total_revenue_eur", "portfolio_occupancy_pct",
                                      "portfolio_revpar_eur", "avg_adr_eur", "avg_nps_score"]) \
        .select(F.col("total_revenue_eur").alias("total_revenue"),
                F.col("portfolio_occupancy_pct").alias("occupancy_pct"),
                F.col("portfolio_revpar_eur").alias("revpar"),
                F.col("avg_adr_eur").alias("adr"),
                F.col("avg_nps_score").alias("nps"))


# ---------------------------------------------------------------- dashboard
def overview_counters(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, measures=OVERVIEW_MEASURES)


def revenue_trend(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["metric_date"], ["total_revenue_eur"])


def occupancy_trend(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["metric_date"], ["portfolio_occupancy_pct"])


def revpar_vs_adr(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["metric_date"], ["portfolio_revpar_eur", "avg_adr_eur"])


def _filtered(gold: DataFrame, where: list[str]) -> DataFrame:
    for cond in where:
        gold = gold.where(F.expr(cond))
    return gold


def _ranked_hotels(gold: DataFrame, measure: str, k: int, where: list[str] | None) -> DataFrame:
    rows = _filtered(gold, where or [])
    # hotel_name is determined by hotel_id in gold; grouping on both keeps the
    # aggregate hash-based (a max over text would force a sort).
    per_hotel = rows.groupBy("hotel_id", "hotel_name").agg(VIEW.measure(measure).column())
    per_hotel = per_hotel.where(F.col(measure).isNotNull())
    return top_k(per_hotel.select("hotel_id", "hotel_name", measure), k,
                 [F.col(measure).desc(), F.col("hotel_id").asc()])


def top_hotels(gold: DataFrame, k: int = 15) -> DataFrame:
    """The k hotels with the highest revenue over all days."""
    return _ranked_hotels(gold, "total_revenue_eur", k, None)


def segment_table(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["market_segment"], OVERVIEW_MEASURES)


def segment_revenue_share(gold: DataFrame) -> DataFrame:
    per_segment = VIEW.query(gold, ["market_segment"], ["total_revenue_eur"])
    return share_of_total(per_segment, "total_revenue_eur", "revenue_share")


def segment_revpar_adr(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["market_segment"], ["portfolio_revpar_eur", "avg_adr_eur"])


def adr_vs_occupancy(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["hotel_id", "market_segment"],
                      ["avg_adr_eur", "portfolio_occupancy_pct", "total_revenue_eur"])


def segment_revpar_trend(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["metric_date", "market_segment"], ["portfolio_revpar_eur"])


def operations_counters(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, measures=["total_cancellations", "avg_nps_score"])


def cancellations_vs_reservations(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["metric_date"], ["total_cancellations", "total_reservations"])


def nps_by_hotel(gold: DataFrame) -> DataFrame:
    """Mean guest score per hotel, lowest first (NULL last), ties by hotel_id."""
    out = gold.groupBy("hotel_id", "market_segment").agg(VIEW.measure("avg_nps_score").column())
    return out.orderBy(F.col("avg_nps_score").asc_nulls_last(), F.col("hotel_id").asc())


def at_risk_hotels(gold: DataFrame, nps_below: float = 55, occupancy_below: float = 50) -> DataFrame:
    per_hotel = (gold.groupBy("hotel_id", "hotel_name", "market_segment")
                 .agg(VIEW.measure("avg_nps_score").column(),
                      VIEW.measure("portfolio_occupancy_pct").column()))
    return per_hotel.where((F.col("avg_nps_score") < nps_below)
                           | (F.col("portfolio_occupancy_pct") < occupancy_below))


def occupancy_by_destination(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["destination"], ["portfolio_occupancy_pct"])


def destination_map_dataset(gold: DataFrame, geo: DataFrame) -> DataFrame:
    """Revenue and occupancy per destination with its coordinates and ISO codes.

    The lookup is joined on the exact destination text.
    """
    per_dest = VIEW.query(gold, ["destination"], ["total_revenue_eur", "portfolio_occupancy_pct"])
    lookup = geo.select("destination", "country_iso2", "country_iso3", "country_name", "lat", "lon")
    joined = per_dest.join(lookup, per_dest["destination"].eqNullSafe(lookup["destination"])
                           & lookup["destination"].isNotNull(), "left")
    return joined.select(per_dest["destination"], "total_revenue_eur", "portfolio_occupancy_pct",
                         "country_iso2", "country_iso3", "country_name", "lat", "lon")


def gop_by_country(gold: DataFrame) -> DataFrame:
    return VIEW.query(gold, ["country"], ["total_gop_proxy_eur"])


# ---------------------------------------------------------------- questions
def revpar_last_month(gold: DataFrame, as_of: str = "2025-06-26") -> DataFrame:
    start, end = _previous_month(as_of)
    out = VIEW.query(gold, measures=["avg_revpar_eur", "portfolio_revpar_eur"],
                     where=[_between(start, end)])
    return out.select(F.lit(start).alias("month"), "avg_revpar_eur", "portfolio_revpar_eur")


def top_revenue_this_week(gold: DataFrame, as_of: str = "2025-06-26", k: int = 5) -> DataFrame:
    start, end = _week_bounds(as_of)
    return _ranked_hotels(gold, "total_revenue_eur", k, [_between(start, end)])


def top_revpar_this_week(gold: DataFrame, as_of: str = "2025-06-26", k: int = 5) -> DataFrame:
    start, end = _week_bounds(as_of)
    return _ranked_hotels(gold, "portfolio_revpar_eur", k, [_between(start, end)])


def segment_occupancy_compare(gold: DataFrame, as_of: str = "2025-07-01",
                              segments: list[str] | None = None) -> DataFrame:
    segments = segments if segments is not None else ["All-Inclusive", "Family Resort"]
    start, end = _previous_quarter(as_of)
    return VIEW.query(gold, ["market_segment"], ["portfolio_occupancy_pct"],
                      where=[_between(start, end), F.col("market_segment").isin(segments)])


def low_nps_destinations(gold: DataFrame, month: str = "2025-05", below: float = 60) -> DataFrame:
    start = _date(month + "-01") if len(month) == 7 else _date(month).replace(day=1)
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    per_dest = VIEW.query(gold, ["destination"], ["avg_nps_score"], where=[_between(start, end)])
    return per_dest.where(F.col("avg_nps_score") < below)


def hotel_adr_trend(gold: DataFrame, hotel_id: str = "HT-1000000") -> DataFrame:
    return VIEW.query(gold, ["metric_date"], ["avg_adr_eur"],
                      where=[F.col("hotel_id") == F.lit(hotel_id)])


# ---------------------------------------------------------------- alerts
def occupancy_drop_mom(gold: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Hotel-months whose occupancy fell by more than ``threshold`` month on month."""
    monthly = (gold.groupBy("hotel_id", kpi.month_start("metric_date").alias("month"))
               .agg(VIEW.measure("portfolio_occupancy_pct").column()))
    return period_drop(monthly, "hotel_id", "month", "portfolio_occupancy_pct",
                       F.add_months(F.col("month"), -1), threshold,
                       "prev_occupancy_pct", "occupancy_pct")


def alert_revpar_drop_wow(gold: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Hotel-weeks whose RevPAR fell by more than ``threshold`` week on week."""
    weekly = (gold.groupBy("hotel_id", kpi.week_start("metric_date").alias("week_start"))
              .agg(VIEW.measure("portfolio_revpar_eur").column()))
    return period_drop(weekly, "hotel_id", "week_start", "portfolio_revpar_eur",
                       F.date_sub(F.col("week_start"), 7), threshold,
                       "prev_revpar_eur", "revpar_eur")


def alert_low_nps(gold: DataFrame, below: float = 50) -> DataFrame:
    return gold.where(F.col("nps_score") < below).select("hotel_id", "metric_date", "nps_score")


def alert_cancellations(gold: DataFrame, above: int = 30) -> DataFrame:
    return gold.where(F.col("cancellations") > above).select("hotel_id", "metric_date", "cancellations")


def approx_revpar_quantiles_by_segment(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of daily RevPAR per segment (rank error 1/accuracy)."""
    q = F.percentile_approx("revpar_eur", [0.5, 0.9], accuracy)
    return (gold.groupBy("market_segment")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("market_segment", "rows",
                    F.col("_q")[0].alias("p50_revpar_eur"), F.col("_q")[1].alias("p90_revpar_eur")))


# ---------------------------------------------------------------- reconciliation
def cancellation_reconciliation(gold: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reported cancellations against cancelled bookings per hotel and check-in text."""
    cancelled = (reservations.where(F.col("status") == "CANCELLED")
                 .groupBy("hotel_id", "check_in")
                 .agg(F.count_distinct("reservation_id").alias("booked_cancellations")))
    g = gold.select("hotel_id", "metric_date", "cancellations").alias("g")
    c = cancelled.alias("c")
    joined = g.join(c, (F.col("g.hotel_id") == F.col("c.hotel_id"))
                    & (F.col("c.check_in") == F.date_format(F.col("g.metric_date"), "yyyy-MM-dd")),
                    "left")
    booked = F.coalesce(F.col("c.booked_cancellations"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("g.hotel_id").alias("hotel_id"), F.col("g.metric_date").alias("metric_date"),
        F.col("g.cancellations").alias("reported_cancellations"),
        booked.alias("booked_cancellations"),
        (F.col("g.cancellations") - booked).alias("difference"))


def revpar_index(gold: DataFrame) -> DataFrame:
    """Each hotel's RevPAR against its destination's (RevPAR index x 100).

    Both RevPARs are revenue over room capacity across the hotel's, resp. the
    destination's, gold rows; an index above 100 means the hotel earns more
    per available room than its market. NULL destination is its own market.
    """
    per_hotel = (gold.groupBy("destination", "hotel_id", "hotel_name")
                 .agg(F.sum("daily_revenue_eur").alias("_rev"), F.sum("rooms_total").alias("_rooms")))
    market = Window.partitionBy("destination")
    return per_hotel.select(
        "hotel_id", "hotel_name", "destination",
        kpi.safe_ratio("_rev", "_rooms").alias("hotel_revpar_eur"),
        kpi.safe_ratio(F.sum("_rev").over(market), F.sum("_rooms").over(market)).alias("market_revpar_eur"),
    ).withColumn("revpar_index", F.try_divide(F.col("hotel_revpar_eur") * 100, F.col("market_revpar_eur")))


def booked_nights(silver_reservations: DataFrame, *keys: str) -> DataFrame:
    """Rooms and revenue that bookings put on each night: hotel_id, ``keys``, stay_date, rooms, revenue.

    A booking holds one room from check_in to the day before check_out and its
    revenue is shared equally over these nights. Without a night, its revenue
    falls on check_in and it holds no room. Bookings with the same hotel, keys
    and dates are summed before they are spread, so a popular night or hotel
    never has a row per booking in one place.
    """
    stays = (silver_reservations.groupBy("hotel_id", *keys, "check_in", "check_out")
             .agg(F.count("*").alias("stays"), F.sum("total_revenue_eur").alias("revenue")))
    nights = F.datediff("check_out", "check_in")
    last = F.date_sub("check_out", F.when(nights > 0, 1).otherwise(0))
    return stays.select(
        "hotel_id", *keys, F.explode(F.sequence("check_in", last)).alias("stay_date"),
        F.when(nights > 0, F.col("stays")).otherwise(0).alias("rooms"),
        (F.col("revenue") / F.greatest(nights, F.lit(1))).alias("revenue"))


def stay_night_reconciliation(gold: DataFrame, silver_reservations: DataFrame) -> DataFrame:
    """Booked against reported rooms and revenue per hotel and night (see :func:`booked_nights`)."""
    booked = booked_nights(silver_reservations)
    reported = gold.select("hotel_id", F.col("metric_date").alias("stay_date"),
                           F.col("rooms_occupied").alias("reported_rooms"), F.col("daily_revenue_eur").alias("reported_revenue_eur"))
    # One aggregate instead of an outer join, as bookings without a hotel form a group too.
    return (booked.unionByName(reported, allowMissingColumns=True).groupBy("hotel_id", "stay_date")
            .agg(F.coalesce(F.sum("rooms"), F.lit(0)).cast("bigint").alias("booked_rooms"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("booked_revenue_eur"),
                 F.max("reported_rooms").alias("reported_rooms"), F.max("reported_revenue_eur").alias("reported_revenue_eur")))


def revpar_by_stars_trend(gold: DataFrame) -> DataFrame:
    """Weekly portfolio RevPAR per star rating; hotels without a rating form a group."""
    return (gold.groupBy(kpi.week_start("metric_date").alias("week_start"), "stars")
            .agg(VIEW.measure("portfolio_revpar_eur").column()))


def revenue_change_drivers(gold: DataFrame, month: str = "2025-06") -> DataFrame:
    """Each hotel's revenue in ``month`` against the month before, and what made the difference.

    The change is split into three parts that add up to it: more or fewer days
    reported, rooms sold per day, and revenue per room sold. They are NULL for
    a hotel without days or rooms sold in the earlier month.
    """
    start = _date(f"{month}-01")
    first, _ = _previous_month(start)
    end = (start + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    later = F.col("metric_date") >= F.lit(start)

    def both(value: str, name: str) -> list:
        return [F.coalesce(F.sum(F.when(when, F.expr(value))), F.lit(0)).alias(f"{name}{i}")
                for i, when in enumerate((~later, later), 1)]

    sums = (gold.where(_between(first, end)).groupBy("hotel_id", "market_segment")
            .agg(*both("1", "days"), *both("rooms_occupied", "rooms"), *both("daily_revenue_eur", "revenue")))
    known = "days1 > 0 AND rooms1 > 0"
    effects = {"days_effect_eur": "(days2 - days1) * revenue1 / days1",
               "volume_effect_eur": "(rooms2 - rooms1 * days2 / days1) * revenue1 / rooms1",
               "rate_effect_eur": "revenue2 - rooms2 * revenue1 / rooms1"}
    return sums.select("hotel_id", "market_segment", F.col("revenue1").cast("double").alias("prev_revenue_eur"),
                       F.col("revenue2").cast("double").alias("revenue_eur"),
                       *[F.expr(f"CASE WHEN {known} THEN round({e}, 2) END").alias(name) for name, e in effects.items()])


# ---------------------------------------------------------------- forecast
def occupancy_forecast(gold: DataFrame, as_of: str = "2025-06-17", days: int = 14, level_days: int = 14,
                       season_days: int = 70) -> DataFrame:
    """Rooms each hotel will have occupied on the ``days`` days from ``as_of`` on.

    The forecast is the hotel's mean over its last ``level_days`` days, times
    its usual ratio for that weekday over its last ``season_days`` days. Both
    spans end at the hotel's latest report, so a hotel
    that reports late is forecast too. Only days before ``as_of`` count.
    """
    history = (gold.where((F.col("metric_date") < F.lit(as_of).cast("date")) & F.col("rooms_occupied").isNotNull())
               .select("hotel_id", "metric_date", F.col("rooms_occupied").cast("double").alias("rooms")))
    latest = F.max("metric_date").over(Window.partitionBy("hotel_id"))
    age = F.datediff(latest, F.col("metric_date"))
    recent = history.withColumn("age", age).where(F.col("age") < season_days)
    per_hotel = recent.groupBy("hotel_id").agg(
        F.avg(F.when(F.col("age") < level_days, F.col("rooms"))).alias("level"), F.avg("rooms").alias("usual"),
        F.array(*[F.avg(F.when(F.weekday("metric_date") == d, F.col("rooms"))) for d in range(7)]).alias("by_weekday"))
    start = F.lit(as_of).cast("date")
    ahead = per_hotel.withColumn("metric_date", F.explode(F.sequence(start, F.date_add(start, days - 1))))
    ratio = F.coalesce(F.try_divide(F.get("by_weekday", F.weekday("metric_date")), F.col("usual")), F.lit(1.0))
    return ahead.select("hotel_id", "metric_date", F.greatest(F.col("level") * ratio, F.lit(0.0)).alias("forecast_rooms"))


def forecast_backtest(gold: DataFrame, as_of: str, days: int = 14, **options) -> DataFrame:
    """Mean error in rooms of :func:`occupancy_forecast` as it would have been at ``as_of``.

    Returns one row: days compared, forecast_error, and naive_error, that of
    repeating the hotel's latest report of the same weekday.
    """
    known = gold.where(F.col("rooms_occupied").isNotNull())
    naive = (known.where(F.col("metric_date") < F.lit(as_of).cast("date"))
             .groupBy("hotel_id", F.weekday("metric_date").alias("weekday"))
             .agg(F.max_by("rooms_occupied", "metric_date").alias("naive")))
    both = (occupancy_forecast(gold, as_of, days, **options).join(known.select("hotel_id", "metric_date", "rooms_occupied"),
                                                                  ["hotel_id", "metric_date"])
            .withColumn("weekday", F.weekday("metric_date")).join(naive, ["hotel_id", "weekday"]))
    return both.agg(F.count("*").alias("days"),
                    F.avg(F.abs(F.col("forecast_rooms") - F.col("rooms_occupied"))).alias("forecast_error"),
                    F.avg(F.abs(F.col("naive") - F.col("rooms_occupied"))).alias("naive_error"))
