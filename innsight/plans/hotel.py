"""The hotel KPI model: bronze, silver and gold stages and their rules.

Lineage::

    landing zone ─► bronze_web_metrics ─► silver_daily_web_metrics ─┐
    hotels ─────────────────────────────► silver_hotels ────────────┼─► gold_hotel_daily_kpis
    reservations ───────────────────────► silver_reservations ──────┘

Every stage is a plain ``DataFrame -> DataFrame`` function. The ``*_stage``
functions return the stage output *before* its drop rules, which is what the
rules are checked on; :class:`HotelModel` wires the stages together and applies
the rules. Nothing here collects data to the driver.

Scale notes. Bookings are aggregated to one row per hotel and check-in date
before they meet the payload metrics, so the joins are between pre-aggregated
hotel-day rows (no skew even when one hotel holds a large share of bookings:
partial aggregation collapses its rows on the map side). The hotel master is
a dimension; adaptive execution broadcasts it when its runtime size is under
the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions import kpi
from innsight.operators.dedup import dedup_by_key, dedup_rare, keep_first, keep_latest
from innsight.operators.metrics import MetricView
from innsight.operators.quality import Expectations, Rule, union_all
from innsight.sources import payloads
from innsight.sources.landing import LANDING_COLUMNS, full_path

SOURCE_TAG = "mock_http_fanout"

# Payload fields in the order the web service sends them; fields found in
# the data beyond these follow them.
PAYLOAD_FIELDS = (
    "hotel_id string, metric_date string, rooms_total bigint, rooms_occupied bigint, "
    "occupancy_rate double, adr_eur double, daily_revenue_eur double, walkins bigint, "
    "cancellations bigint, nps_responses bigint, nps_score double, source_endpoint string, "
    "ingested_at string"
)

AUDIT_COLUMNS = ["_ingested_ts", "_source", "_file_path"]
# Kept in stored bronze/silver rows so later stages can order payloads by
# arrival; not part of the published columns.
ARRIVAL_COLUMN = "_landed_ts"
METRIC_KEYS = ["hotel_id", "metric_date"]
# What gold needs to know of a hotel.
HOTEL_ATTRIBUTES = ["hotel_id", "hotel_name", "country", "destination", "market_segment", "stars", "rooms"]

HOTEL_RULES = Expectations("silver_hotels", [
    Rule("hotel_id_not_null", "hotel_id IS NOT NULL", "fail"),
    Rule("country_set", "country IS NOT NULL", "warn"),
    Rule("rooms_positive", "rooms > 0", "warn"),
])

RESERVATION_RULES = Expectations("silver_reservations", [
    Rule("valid_dates", "check_in <= check_out", "drop"),
    Rule("positive_revenue", "total_revenue_eur >= 0", "drop"),
    Rule("known_channel",
         "channel IN (" + ", ".join(f"'{c}'" for c in kpi.KNOWN_CHANNELS) + ")", "warn"),
])

METRIC_RULES = Expectations("silver_daily_web_metrics", [
    Rule("hotel_id_set", "hotel_id IS NOT NULL", "drop"),
    Rule("metric_date_set", "metric_date IS NOT NULL", "drop"),
    Rule("occupancy_range", "occupancy_rate BETWEEN 0 AND 1", "warn"),
])

GOLD_RULES = Expectations("gold_hotel_daily_kpis", [
    Rule("revpar_non_neg", "revpar_eur >= 0", "drop"),
    Rule("occupancy_pct_range", "occupancy_pct BETWEEN 0 AND 100", "drop"),
])

STAGE_RULES = [HOTEL_RULES, RESERVATION_RULES, METRIC_RULES, GOLD_RULES]

GOLD_COLUMNS = [
    "hotel_id", "metric_date", "hotel_name", "country", "destination", "market_segment",
    "stars", "rooms_total", "rooms_occupied", "occupancy_pct", "adr_eur",
    "daily_revenue_eur", "revpar_eur", "walkins", "cancellations", "nps_responses",
    "nps_score", "booked_revenue_eur", "reservations_count", "gop_proxy_eur",
]

GOLD_COMMENT = ("Hotel x day KPIs: RevPAR, daily rate, occupancy, guest score and a "
                "profit proxy, for the metric view and reports")
GOLD_PROPERTIES = {"quality": "gold"}

# The hotel KPI metric view: seven dimensions over gold and twelve measures.
HOTEL_KPI_VIEW_SPEC = {
    "name": "hotel_kpis",
    "source": "gold_hotel_daily_kpis",
    "comment": "Hotel KPIs at any grain of date, hotel, geography, segment and stars",
    "dimensions": [{"name": d, "expr": d} for d in [
        "metric_date", "hotel_id", "hotel_name", "country", "destination",
        "market_segment", "stars"]],
    "measures": [
        {"name": "total_revenue_eur", "expr": "SUM(daily_revenue_eur)"},
        {"name": "avg_revpar_eur", "expr": "AVG(revpar_eur)"},
        {"name": "avg_adr_eur", "expr": "AVG(adr_eur)"},
        {"name": "avg_occupancy_pct", "expr": "AVG(occupancy_pct)"},
        {"name": "total_rooms_occupied", "expr": "SUM(rooms_occupied)"},
        {"name": "total_rooms_available", "expr": "SUM(rooms_total)"},
        {"name": "total_reservations", "expr": "SUM(reservations_count)"},
        {"name": "total_cancellations", "expr": "SUM(cancellations)"},
        {"name": "avg_nps_score", "expr": "AVG(nps_score)"},
        {"name": "total_gop_proxy_eur", "expr": "SUM(gop_proxy_eur)"},
        {"name": "portfolio_occupancy_pct",
         "expr": "try_divide(CAST(SUM(rooms_occupied) AS DOUBLE) * 100, SUM(rooms_total))"},
        {"name": "portfolio_revpar_eur",
         "expr": "try_divide(SUM(daily_revenue_eur), SUM(rooms_total))"},
    ],
}


def hotel_kpi_view() -> MetricView:
    return MetricView.from_spec(HOTEL_KPI_VIEW_SPEC)


# --------------------------------------------------------------------------
# Stage functions
# --------------------------------------------------------------------------

def silver_hotels_stage(hotels: DataFrame) -> DataFrame:
    """One row per hotel_id with outer spaces trimmed from the name."""
    return (dedup_by_key(hotels, ["hotel_id"])
            .withColumn("hotel_name", F.trim(F.col("hotel_name"))))


def silver_reservations_stage(reservations: DataFrame) -> DataFrame:
    """Live bookings, one row per reservation_id, with parsed dates.

    The status filter runs before the dedup, so a booking with both a
    cancelled and a live row keeps its live row.
    """
    live = reservations.where(F.col("status").isNotNull() & (F.col("status") != "CANCELLED"))
    # Dates are parsed first, as they take less room than text when rows are shuffled.
    dated = (live.withColumn("check_in", kpi.parse_iso_date("check_in"))
             .withColumn("check_out", kpi.parse_iso_date("check_out")))
    return dedup_rare(dated, ["reservation_id"])


def payload_schema(landing: DataFrame) -> T.StructType:
    """The payload schema: the declared fields widened with those in the data."""
    declared = T.StructType.fromDDL(PAYLOAD_FIELDS)
    return payloads.without_void(payloads.widen_schema(declared, payloads.infer_schema(landing, T.NullType())))


def bronze_stage(landing: DataFrame, schema: T.StructType, landing_root: str,
                 ingested_ts: Column | None = None) -> DataFrame:
    """Typed payload rows with audit columns and a parsed metric date.

    Files whose body is not a JSON object give no row (see
    :func:`innsight.sources.payloads.unparseable`).
    """
    typed = payloads.typed_payloads(landing, schema, keep=["file_path", "landed_ts"])
    return (typed
            .withColumn("metric_date", kpi.parse_iso_date("metric_date"))
            .withColumn("_ingested_ts", ingested_ts if ingested_ts is not None else F.current_timestamp())
            .withColumn("_source", F.lit(SOURCE_TAG))
            .withColumn("_file_path", full_path(landing_root))
            .withColumn(ARRIVAL_COLUMN, F.col("landed_ts"))
            .drop("file_path", "landed_ts"))


def arrival_order() -> list[Column]:
    return [F.col(ARRIVAL_COLUMN), F.col("_file_path")]


def first_wins_stage(bronze: DataFrame) -> DataFrame:
    """Per hotel-day the payload that landed first."""
    return keep_first(bronze, METRIC_KEYS, arrival_order())


def latest_wins_stage(bronze: DataFrame) -> DataFrame:
    """Per hotel-day the payload that landed last."""
    return keep_latest(bronze, METRIC_KEYS, arrival_order())


def booking_totals(silver_reservations: DataFrame) -> DataFrame:
    """Booked revenue, booking count and mean booked rate per hotel and check-in date.

    Silver bookings are unique per reservation_id, so counting ids counts
    distinct bookings; the aggregate stays fully partial (map-side combined).
    """
    return (silver_reservations
            .groupBy("hotel_id", F.col("check_in").alias("metric_date"))
            .agg(F.sum("total_revenue_eur").alias("booked_revenue_eur"),
                 F.count("reservation_id").alias("reservations_count"),
                 F.avg("adr_eur").alias("avg_booking_adr_eur")))


def gold_stage(metrics: DataFrame, hotels: DataFrame, bookings: DataFrame) -> DataFrame:
    """The hotel-day fact before its drop rules."""
    m = metrics.alias("m")
    h = hotels.select(*HOTEL_ATTRIBUTES).alias("h")
    r = bookings.select("hotel_id", "metric_date", "booked_revenue_eur", "reservations_count").alias("r")
    joined = (m.join(h, F.col("m.hotel_id") == F.col("h.hotel_id"), "left")
              .join(r, (F.col("m.hotel_id") == F.col("r.hotel_id"))
                    & (F.col("m.metric_date") == F.col("r.metric_date")), "left"))
    return joined.select(
        F.col("m.hotel_id").alias("hotel_id"),
        F.col("m.metric_date").alias("metric_date"),
        F.col("h.hotel_name"), F.col("h.country"), F.col("h.destination"),
        F.col("h.market_segment"), F.col("h.stars"),
        F.col("h.rooms").alias("rooms_total"),
        F.col("m.rooms_occupied").cast("bigint").alias("rooms_occupied"),
        kpi.occupancy_pct(F.col("m.occupancy_rate")).cast("double").alias("occupancy_pct"),
        F.col("m.adr_eur").cast("double").alias("adr_eur"),
        F.col("m.daily_revenue_eur").cast("double").alias("daily_revenue_eur"),
        kpi.revpar(F.col("m.daily_revenue_eur"), F.col("h.rooms")).alias("revpar_eur"),
        F.col("m.walkins").cast("bigint").alias("walkins"),
        F.col("m.cancellations").cast("bigint").alias("cancellations"),
        F.col("m.nps_responses").cast("bigint").alias("nps_responses"),
        F.col("m.nps_score").cast("double").alias("nps_score"),
        F.coalesce(F.col("r.booked_revenue_eur"), F.lit(0.0)).alias("booked_revenue_eur"),
        F.coalesce(F.col("r.reservations_count"), F.lit(0)).cast("bigint").alias("reservations_count"),
        kpi.gop_proxy(F.col("m.daily_revenue_eur"), F.col("h.market_segment")).alias("gop_proxy_eur"),
    )


def public_columns(df: DataFrame) -> DataFrame:
    """Drop the internal arrival column from bronze/silver rows."""
    return df.drop(ARRIVAL_COLUMN)


def metric_record_key() -> Column:
    return F.concat_ws("|", F.coalesce(F.col("hotel_id"), F.lit("")),
                       F.coalesce(F.date_format("metric_date", "yyyy-MM-dd"), F.lit("")))


def quarantined(rules: Expectations, pre: DataFrame) -> DataFrame:
    """Rows of a stage that a drop rule removes: stage, record_key, failed_rules and row_json."""
    rows = public_columns(pre)
    key = F.col("reservation_id") if "reservation_id" in rows.columns else metric_record_key()
    return rules.dropped(rows).select(
        F.lit(rules.stage).alias("stage"), F.coalesce(key, F.lit("")).alias("record_key"),
        "failed_rules", kpi.payload_to_json(*rows.columns).alias("row_json"))


# --------------------------------------------------------------------------
# The model
# --------------------------------------------------------------------------

class HotelModel:
    """All stages of the hotel model over one set of inputs.

    ``landing`` is a landing frame (``file_path, body, landed_ts``).
    ``schema`` fixes the payload schema; by default it is inferred from the
    landing frame. ``bronze`` (a frame, or a function returning one) replaces
    parsing the landing frame, e.g. with a stored bronze table;
    ``stored_reservations`` (a function returning a frame) likewise supplies
    stored silver bookings. Frames are built lazily; each property is a plan,
    not data.
    """

    def __init__(self, hotels: DataFrame, reservations: DataFrame, landing: DataFrame | None = None,
                 landing_root: str = "", schema: T.StructType | None = None,
                 bronze: DataFrame | None = None, silver_metrics: DataFrame | None = None,
                 stored_reservations=None):
        self.hotels = hotels
        self.reservations = reservations
        self.landing = landing.select(*LANDING_COLUMNS) if landing is not None else None
        self.landing_root = landing_root
        self._schema = schema
        self._bronze = bronze
        self._silver_metrics = silver_metrics
        self._stored_reservations = stored_reservations

    @cached_property
    def schema(self) -> T.StructType:
        return self._schema if self._schema is not None else payload_schema(self.landing)

    # bronze ------------------------------------------------------------
    @cached_property
    def bronze(self) -> DataFrame:
        if callable(self._bronze):
            return self._bronze()
        if self._bronze is not None:
            return self._bronze
        return bronze_stage(self.landing, self.schema, self.landing_root)

    # silver ------------------------------------------------------------
    @cached_property
    def silver_hotels_pre(self) -> DataFrame:
        return silver_hotels_stage(self.hotels)

    def silver_hotels(self, check: bool = True) -> DataFrame:
        if check:
            HOTEL_RULES.check_fail(self.silver_hotels_pre)
        return HOTEL_RULES.kept(self.silver_hotels_pre)

    @cached_property
    def silver_reservations_pre(self) -> DataFrame:
        return silver_reservations_stage(self.reservations)

    @cached_property
    def silver_reservations(self) -> DataFrame:
        if self._stored_reservations is not None:
            return self._stored_reservations()
        return RESERVATION_RULES.kept(self.silver_reservations_pre)

    @cached_property
    def silver_metrics_pre(self) -> DataFrame:
        if self._silver_metrics is not None:
            return self._silver_metrics
        return first_wins_stage(self.bronze)

    @cached_property
    def silver_metrics(self) -> DataFrame:
        return METRIC_RULES.kept(self.silver_metrics_pre)

    @cached_property
    def silver_metrics_latest(self) -> DataFrame:
        return METRIC_RULES.kept(latest_wins_stage(self.bronze))

    # gold --------------------------------------------------------------
    @cached_property
    def booking_totals(self) -> DataFrame:
        return booking_totals(self.silver_reservations)

    def gold_pre(self, check: bool = False) -> DataFrame:
        return gold_stage(self.silver_metrics, self.silver_hotels(check=check), self.booking_totals)

    def gold(self, check: bool = False) -> DataFrame:
        return GOLD_RULES.kept(self.gold_pre(check=check)).select(*GOLD_COLUMNS)

    # quality -----------------------------------------------------------
    def stage_frames(self) -> list[tuple[Expectations, DataFrame]]:
        """Each stage's rules with the frame they are checked on."""
        return [
            (HOTEL_RULES, self.silver_hotels_pre),
            (RESERVATION_RULES, self.silver_reservations_pre),
            (METRIC_RULES, self.silver_metrics_pre),
            (GOLD_RULES, self.gold_pre(check=False)),
        ]

    def rule_report(self) -> DataFrame:
        """Violations of every rule of every stage; fail rules are counted."""
        return union_all([rules.violation_counts(df) for rules, df in self.stage_frames()])

    def quarantine(self) -> DataFrame:
        """Rows removed by a drop rule, with the rules they broke."""
        return union_all([quarantined(rules, df) for rules, df in self.stage_frames() if rules.of("drop")])

    def warnings(self) -> DataFrame:
        """Kept rows that break a warn rule, with the rules they broke."""
        parts = [
            (HOTEL_RULES, self.silver_hotels_pre, F.coalesce(F.col("hotel_id"), F.lit(""))),
            (RESERVATION_RULES, self.silver_reservations_pre, F.col("reservation_id")),
            (METRIC_RULES, self.silver_metrics_pre, metric_record_key()),
        ]
        return union_all([
            rules.warned(df).select(F.lit(rules.stage).alias("stage"),
                                    key.alias("record_key"), F.col("warned_rules"))
            for rules, df, key in parts])
