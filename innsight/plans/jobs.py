"""Jobs over a folder of source tables (``<root>/<name>.parquet``).

Each public function takes ``(spark, root)`` and returns a DataFrame. Stage
jobs store their table (clustered Parquet with a comment, properties and the
stage's rule counts) below the session's checkpoint root and return the table
as stored. Reports read the stored gold table: gold is built once per set of
inputs (keyed by the names, sizes and times of their files) and every
report after that scans only the gold columns it needs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.storagelevel import StorageLevel

from innsight.operators.quality import Expectations, RuleViolation
from innsight.plans import hotel, reports
from innsight.plans.hotel import (GOLD_COLUMNS, GOLD_COMMENT, GOLD_PROPERTIES, GOLD_RULES,
                                  HOTEL_RULES, RESERVATION_RULES, HotelModel)
from innsight.session import checkpoint_root, files_digest, path_exists, scratch_dir
from innsight.sources import payloads
from innsight.sources.landing import path_columns
from innsight.sources.tables import SourceTables, literal_frame, row_count_frame, write_table

GOLD_INPUTS = ["hotels", "reservations", "landed_payloads"]


def landing_root_of(root: str) -> str:
    """Where the landing zone listed by ``landed_payloads`` is rooted."""
    return f"{root.rstrip('/')}/landing"


def model(spark: SparkSession, root: str) -> HotelModel:
    """The hotel model over the source tables in ``root``, on stored bronze.

    The landing table's JSON is parsed once into a stored bronze table (see
    :func:`stored_bronze`); every stage downstream reads its typed columns.
    """
    src = SourceTables(spark, root)
    return HotelModel(src.hotels(), src.reservations(), src.landed_payloads(),
                      landing_root=landing_root_of(root), bronze=lambda: stored_bronze(spark, root),
                      stored_reservations=lambda: stored_silver_reservations(spark, root))


def silver_reservations_path(spark: SparkSession, root: str) -> str:
    return f"{checkpoint_root(spark)}/innsight-silver-reservations-{_fingerprint(spark, root, ['reservations'])}"


def stored_silver_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Silver bookings of the snapshot in ``root``, built and stored on first use."""
    path = silver_reservations_path(spark, root)
    if not path_exists(spark, f"{path}/_quality/_SUCCESS"):
        src = SourceTables(spark, root)
        store_stage(spark, hotel.silver_reservations_stage(src.reservations()), RESERVATION_RULES,
                    path, ["hotel_id", "check_in"])
    return spark.read.parquet(path)


def bronze_path(spark: SparkSession, root: str) -> str:
    return f"{checkpoint_root(spark)}/innsight-bronze-{_fingerprint(spark, root, ['landed_payloads'])}"


def stored_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Typed bronze rows of the landing table in ``root``, parsed on first use.

    Each body is parsed once: the parse is a plain projection, persisted, and
    schema inference and the typed write both read it.
    """
    path = bronze_path(spark, root)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        landing = SourceTables(spark, root).landed_payloads()
        parsed = payloads.with_parsed(landing).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed.count()  # fill the cache before inference runs concurrent stages on it
            rows = hotel.bronze_stage(parsed, hotel.payload_schema(parsed), landing_root_of(root))
            rows.write.mode("overwrite").parquet(path)
        finally:
            parsed.unpersist()
    return spark.read.parquet(path)


@lru_cache(maxsize=1)
def code_version() -> str:
    """A hash of the modules that define the stored stages, so tables built by
    other code are never reused."""
    import innsight
    from innsight.functions import kpi
    from innsight.operators import dedup, quality
    from innsight.sources import payloads
    digest = hashlib.sha1(innsight.__version__.encode())
    for module in (hotel, kpi, dedup, quality, payloads):
        with open(module.__file__, "rb") as fh:
            digest.update(fh.read())
    return digest.hexdigest()[:12]


def _fingerprint(spark: SparkSession, root: str, names: list[str]) -> str:
    """A key for the current contents of the input tables ``names`` in ``root``
    and the code that builds from them."""
    src = SourceTables(spark, root)
    parts = [src.root, code_version(), *names, files_digest(spark, [src.path(name) for name in names])]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def write_counts(spark: SparkSession, path: str, stage: Expectations, counts: dict[str, int]) -> None:
    """Store a stage's rule counts in ``<table>/_quality`` (ignored by readers)."""
    rows = [(stage.stage, r.name, r.action, int(counts.get(r.name, 0))) for r in stage.rules]
    (literal_frame(spark, rows, "stage string, rule string, action string, violations bigint")
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/_quality"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/_quality")


def store_stage(spark: SparkSession, pre: DataFrame, rules: Expectations, path: str,
                cluster_by: list[str], columns: list[str] | None = None,
                comment: str | None = None, properties: dict | None = None) -> dict[str, int]:
    """Count every rule, stop on a fail rule, then write the kept rows.

    Rows that a drop rule removes go to ``<path>/_quarantine``.

    The stage output is computed once: it is persisted, counted with one
    aggregate, and the clustered write (whose range sampling reads its input
    twice) reads the persisted rows. Nothing is written when a fail rule is
    violated, so an earlier table at ``path`` stays as it was.
    """
    pre = pre.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["rule"]: int(r["violations"]) for r in rules.violation_counts(pre).collect()}
        broken = {r.name: counts[r.name] for r in rules.of("fail") if counts.get(r.name)}
        if broken:
            raise RuleViolation(f"{rules.stage}: fail rule(s) violated: {broken}")
        kept = rules.kept(pre)
        if columns:
            kept = kept.select(*columns)
        write_table(kept, path, cluster_by=cluster_by, comment=comment, properties=properties)
        if rules.of("drop"):
            hotel.quarantined(rules, pre).write.mode("overwrite").parquet(f"{path}/_quarantine")
        write_counts(spark, path, rules, counts)
        return counts
    finally:
        pre.unpersist()


def _utc(moment: str) -> Column:
    """A moment given as text in UTC, whatever the session's time zone."""
    return F.to_timestamp(F.lit(f"{moment}+00:00" if ":" in moment else f"{moment} 00:00:00+00:00"))


# --------------------------------------------------------------------- gold
def build_gold(spark: SparkSession, root: str, path: str) -> str:
    m = model(spark, root)
    store_stage(spark, m.gold_pre(check=True), GOLD_RULES, path,
                       ["hotel_id", "metric_date"], GOLD_COLUMNS, GOLD_COMMENT, GOLD_PROPERTIES)
    return path


def gold_path(spark: SparkSession, root: str) -> str:
    return f"{checkpoint_root(spark)}/innsight-gold-{_fingerprint(spark, root, GOLD_INPUTS)}"


def stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold table for the inputs in ``root``, built on first use."""
    path = gold_path(spark, root)
    if not path_exists(spark, f"{path}/_quality/_SUCCESS"):
        build_gold(spark, root, path)
    return spark.read.parquet(path)


def gold_hotel_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the hotel-day fact; return it as stored."""
    path = gold_path(spark, root)
    build_gold(spark, root, path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------- silver
def silver_hotels(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    path = f"{checkpoint_root(spark)}/innsight-silver-hotels-{_fingerprint(spark, root, ['hotels'])}"
    store_stage(spark, m.silver_hotels_pre, HOTEL_RULES, path, ["hotel_id"])
    return spark.read.parquet(path)


def silver_reservations(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    path = silver_reservations_path(spark, root)
    store_stage(spark, m.silver_reservations_pre, RESERVATION_RULES, path, ["hotel_id", "check_in"])
    return spark.read.parquet(path)


def silver_metrics_latest_wins(spark: SparkSession, root: str) -> DataFrame:
    """Newest payload per hotel-day over all bronze rows (batch)."""
    return hotel.public_columns(model(spark, root).silver_metrics_latest)


# ------------------------------------------------------------------ quality
def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every rule of every stage in one full run.

    Bookings report the counts stored with their table, taken in the same
    pass that decided which rows it keeps; the other stages are counted here.
    Fail rules are counted, not raised.
    """
    from innsight.operators.quality import union_all
    from innsight.plans.hotel import METRIC_RULES
    m = model(spark, root)
    stored_silver_reservations(spark, root)
    return union_all([
        HOTEL_RULES.violation_counts(m.silver_hotels_pre),
        read_counts(spark, silver_reservations_path(spark, root)),
        METRIC_RULES.violation_counts(m.silver_metrics_pre),
        GOLD_RULES.violation_counts(m.gold_pre(check=False)),
    ])


def quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every row a drop rule removed; bookings and gold as stored with their tables."""
    stored_silver_reservations(spark, root)
    stored_gold(spark, root)
    metrics = hotel.quarantined(hotel.METRIC_RULES, model(spark, root).silver_metrics_pre)
    tables = [silver_reservations_path(spark, root), gold_path(spark, root)]
    return metrics.unionByName(spark.read.schema(metrics.schema).parquet(*[f"{t}/_quarantine" for t in tables]))


def quality_warning_rows(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).warnings()


# ------------------------------------------------------------------ landing
def _landing(spark: SparkSession, root: str) -> DataFrame:
    return SourceTables(spark, root).landed_payloads()


def landing_zone_scan(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    return payloads.typed_payloads(landing, hotel.payload_schema(landing))


def landing_sample_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return landing_zone_scan(spark, root).limit(n)


def landing_path_columns(spark: SparkSession, root: str) -> DataFrame:
    return path_columns(_landing(spark, root))


def payload_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    return payloads.field_stats(_landing(spark, root)).drop("position")


def unparseable_payload_files(spark: SparkSession, root: str) -> DataFrame:
    return (payloads.unparseable(_landing(spark, root))
            .select("file_path", "landed_ts", F.length("body").cast("bigint").alias("body_chars")))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    src = SourceTables(spark, root)
    landing = src.landed_payloads()
    tops = landing.select(F.regexp_extract("file_path", r"^(hotel_id=[^/]*)/", 1).alias("top")) \
        .where(F.col("top") != "")
    counts = row_count_frame(spark, [(n, src.read(n)) for n in
                                     ["hotels", "reservations", "control_endpoints", "destinations_geo"]]
                             + [("landed_files", landing)], label="name")
    partitions = tops.agg(F.count_distinct("top").cast("bigint").alias("row_count")) \
        .select(F.lit("landed_hotel_partitions").alias("name"), "row_count")
    return counts.unionByName(partitions)


# ------------------------------------------------------------------ bookings
def booking_adr_by_hotel_day(spark: SparkSession, root: str) -> DataFrame:
    res = model(spark, root).silver_reservations
    return (res.groupBy("hotel_id", F.col("check_in").alias("metric_date"))
            .agg(F.avg("adr_eur").alias("avg_booking_adr_eur"),
                 F.sum("total_revenue_eur").alias("booked_revenue_eur"),
                 F.count("reservation_id").alias("reservations_count")))


def reservations_masked_view(spark: SparkSession, root: str,
                             allowed_hotel_ids: list[str] | None = None,
                             show_guests: bool = False) -> DataFrame:
    """Cleaned bookings of the allowed hotels, guest count masked by default."""
    allowed = allowed_hotel_ids if allowed_hotel_ids is not None else ["HT-1000000"]
    res = model(spark, root).silver_reservations
    out = res.where(F.col("hotel_id").isin(allowed))
    if not show_guests:
        out = out.withColumn("guests", F.lit(None).cast("bigint"))
    return out.select(*res.columns)


def booking_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    from innsight.functions.kpi import KNOWN_CHANNELS
    from innsight.operators.periods import share_of_total
    res = model(spark, root).silver_reservations
    per_channel = (res.groupBy("channel")
                   .agg(F.count(F.lit(1)).alias("bookings"),
                        F.sum("total_revenue_eur").alias("revenue_eur")))
    return (share_of_total(per_channel, "revenue_eur", "revenue_share")
            .withColumn("known", F.coalesce(F.col("channel").isin(KNOWN_CHANNELS), F.lit(False))))


def approx_distinct_bookings(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct bookings per hotel and check-in month."""
    res = model(spark, root).silver_reservations
    return (res.groupBy("hotel_id", F.trunc("check_in", "month").alias("month"))
            .agg(F.greatest(F.approx_count_distinct("reservation_id", rsd), F.lit(1))
                 .cast("bigint").alias("approx_bookings")))


# ------------------------------------------------------------------ payloads
def unknown_hotel_payloads(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    unknown = m.silver_metrics.join(m.silver_hotels(check=False).select("hotel_id"), "hotel_id", "left_anti")
    return (unknown.groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("hotel_days"),
                 F.sum("daily_revenue_eur").alias("reported_revenue_eur"),
                 F.min("metric_date").alias("first_date"), F.max("metric_date").alias("last_date")))


def capacity_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    h = m.silver_hotels(check=False).select("hotel_id", F.col("rooms").alias("master_rooms"))
    joined = m.silver_metrics.join(h, "hotel_id")
    return (joined.where(~F.col("rooms_total").eqNullSafe(F.col("master_rooms")))
            .groupBy("hotel_id", F.col("rooms_total").alias("reported_rooms"))
            .agg(F.max("master_rooms").alias("master_rooms"),
                 F.count(F.lit(1)).alias("days"),
                 F.min("metric_date").alias("first_date"), F.max("metric_date").alias("last_date")))


def late_payload_report(spark: SparkSession, root: str, threshold: int = 1) -> DataFrame:
    kept = model(spark, root).silver_metrics
    landed_utc = F.to_utc_timestamp(F.col(hotel.ARRIVAL_COLUMN), F.current_timezone())
    days_late = F.datediff(F.to_date(landed_utc), F.col("metric_date"))
    return (kept.select("hotel_id", "metric_date", F.col(hotel.ARRIVAL_COLUMN).alias("landed_ts"),
                        days_late.cast("int").alias("days_late"))
            .where(F.col("days_late") > threshold))


def revised_payload_impact(spark: SparkSession, root: str) -> DataFrame:
    """Hotel-days whose newest payload differs from the first, in one pass over bronze."""
    values = ["daily_revenue_eur", "rooms_occupied", "cancellations", "nps_score"]
    order = F.struct(*hotel.arrival_order())
    days = (hotel.METRIC_RULES.kept(model(spark, root).bronze).groupBy(*hotel.METRIC_KEYS)
            .agg(F.min_by(F.struct(*values), order).alias("f"), F.max_by(F.struct(*values), order).alias("l"),
                 F.count(F.lit(1)).alias("files")))
    return (days.where(~F.col("f").eqNullSafe(F.col("l")))
            .select(*hotel.METRIC_KEYS,
                    F.col("f.daily_revenue_eur").alias("first_revenue_eur"),
                    F.col("l.daily_revenue_eur").alias("latest_revenue_eur"),
                    F.col("f.rooms_occupied").alias("first_rooms_occupied"),
                    F.col("l.rooms_occupied").alias("latest_rooms_occupied"),
                    (F.col("l.daily_revenue_eur") - F.col("f.daily_revenue_eur")).alias("revenue_delta"),
                    "files"))


def payload_coverage_gaps(spark: SparkSession, root: str, start: str = "2025-03-03",
                          end: str = "2025-06-30") -> DataFrame:
    """Hotel-days an active endpoint should have delivered but have no usable payload."""
    src = SourceTables(spark, root)
    m = model(spark, root)
    active = src.control_endpoints().where(F.col("active")).select("hotel_id").distinct()
    hotels = m.silver_hotels(check=False).select("hotel_id").join(active, "hotel_id")
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    expected = hotels.select("hotel_id", days.alias("metric_date"))
    present = m.silver_metrics.select(*hotel.METRIC_KEYS)
    missing = expected.join(present, hotel.METRIC_KEYS, "left_anti")
    folders = (path_columns(src.landed_payloads())
               .select("hotel_id", F.col("path_date").alias("metric_date"))
               .where(F.col("metric_date").isNotNull()).distinct()
               .withColumn("_has_file", F.lit(True)))
    return (missing.join(folders, hotel.METRIC_KEYS, "left")
            .select(*hotel.METRIC_KEYS,
                    F.when(F.col("_has_file"), "unusable").otherwise("no_file").alias("reason")))


def cancellation_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancellation_reconciliation(stored_gold(spark, root),
                                               SourceTables(spark, root).reservations())


def destination_map_dataset(spark: SparkSession, root: str) -> DataFrame:
    return reports.destination_map_dataset(stored_gold(spark, root),
                                           SourceTables(spark, root).destinations_geo())


# ------------------------------------------------------------------ snapshots
def source_snapshot_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the four snapshots with declared schemas; report stored row counts."""
    from innsight.sources.tables import SOURCE_CLUSTERING
    src = SourceTables(spark, root)
    out = out or scratch_dir(spark, "sources")
    for name, keys in SOURCE_CLUSTERING.items():
        write_table(src.read(name), f"{out}/{name}", cluster_by=keys)
    return row_count_frame(spark, [(name, spark.read.parquet(f"{out}/{name}"))
                                   for name in SOURCE_CLUSTERING])


def _report(fn):
    """Wrap a gold report as a job over the stored gold of ``root``."""
    def job(spark: SparkSession, root: str, **params) -> DataFrame:
        return fn(stored_gold(spark, root), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


kpi_totals = _report(reports.kpi_totals)
kpis_by_dimensions = _report(reports.kpis_by_dimensions)
kpis_trailing_30_days = _report(reports.kpis_trailing_days)
overview_counters = _report(reports.overview_counters)
revenue_trend = _report(reports.revenue_trend)
occupancy_trend = _report(reports.occupancy_trend)
revpar_vs_adr = _report(reports.revpar_vs_adr)
top_hotels = _report(reports.top_hotels)
segment_table = _report(reports.segment_table)
segment_revenue_share = _report(reports.segment_revenue_share)
segment_revpar_adr = _report(reports.segment_revpar_adr)
adr_vs_occupancy = _report(reports.adr_vs_occupancy)
segment_revpar_trend = _report(reports.segment_revpar_trend)
operations_counters = _report(reports.operations_counters)
cancellations_vs_reservations = _report(reports.cancellations_vs_reservations)
nps_by_hotel = _report(reports.nps_by_hotel)
at_risk_hotels = _report(reports.at_risk_hotels)
occupancy_by_destination = _report(reports.occupancy_by_destination)
gop_by_country = _report(reports.gop_by_country)
revpar_last_month = _report(reports.revpar_last_month)
top_revenue_this_week = _report(reports.top_revenue_this_week)
top_revpar_this_week = _report(reports.top_revpar_this_week)
segment_occupancy_compare = _report(reports.segment_occupancy_compare)
low_nps_destinations = _report(reports.low_nps_destinations)
hotel_adr_trend = _report(reports.hotel_adr_trend)
occupancy_drop_mom = _report(reports.occupancy_drop_mom)
alert_revpar_drop_wow = _report(reports.alert_revpar_drop_wow)
alert_low_nps = _report(reports.alert_low_nps)
alert_cancellations = _report(reports.alert_cancellations)
approx_revpar_quantiles_by_segment = _report(reports.approx_revpar_quantiles_by_segment)
revpar_index_by_hotel = _report(reports.revpar_index)
revpar_by_stars_trend = _report(reports.revpar_by_stars_trend)
occupancy_forecast = _report(reports.occupancy_forecast)
revenue_change_drivers = _report(reports.revenue_change_drivers)


def dashboard_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store every dataset of the KPI dashboard from one version of gold; return them in long form."""
    from innsight.plans.dashboard import Dashboard, long_form
    dashboard = Dashboard(spark, store or scratch_dir(spark, "dashboard"))
    dashboard.refresh(stored_gold(spark, root))
    return long_form(dashboard.datasets())


def stay_night_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rooms and revenue booked per night of stay beside what hotels report for that day."""
    return reports.stay_night_reconciliation(stored_gold(spark, root), stored_silver_reservations(spark, root))


def booking_pickup(spark: SparkSession, root: str, from_ts: str = "2025-07-03", to_ts: str = "2025-07-10") -> DataFrame:
    """Rooms and revenue gained and lost per hotel and night of stay between two moments (UTC)."""
    from innsight.plans import changes
    src = SourceTables(spark, root)
    return changes.booking_pickup(changes.bookings_between(
        src.reservations(), src.reservation_changes(), _utc(from_ts), _utc(to_ts)))


def kpi_restatement_report(spark: SparkSession, root: str, closed_at: str = "2025-07-05") -> DataFrame:
    """Hotel-days whose KPIs differ from those when the books were closed (UTC)."""
    from innsight.plans import changes
    src, closed = SourceTables(spark, root), _utc(closed_at)
    bookings = changes.bookings_between(src.reservations(), src.reservation_changes(), closed)
    return changes.kpi_restatements(stored_gold(spark, root), model(spark, root).silver_metrics, bookings, closed)


# ------------------------------------------------------------------ metric view
def metric_view_create(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the hotel KPI view definition (replacing one of the same name) and
    return its portfolio smoke row over the stored gold."""
    from innsight.operators.metrics import MetricViewStore
    store = MetricViewStore(spark, store_root or f"{checkpoint_root(spark)}/innsight-metric-views")
    store.save(hotel.hotel_kpi_view())
    view = store.load(hotel.HOTEL_KPI_VIEW_SPEC["name"])
    gold = stored_gold(spark, root)
    return view.query(gold, measures=["total_revenue_eur", "portfolio_occupancy_pct",
                                      "portfolio_revpar_eur", "avg_adr_eur", "avg_nps_score"]) \
        .select(F.col("total_revenue_eur").alias("total_revenue"),
                F.col("portfolio_occupancy_pct").alias("occupancy_pct"),
                F.col("portfolio_revpar_eur").alias("revpar"),
                F.col("avg_adr_eur").alias("adr"), F.col("avg_nps_score").alias("nps"))


# ------------------------------------------------------------------ bookings feed
def _bookings_feed(spark: SparkSession, root: str, table: str, kind):
    """The stream that applies the booking change feed in ``root`` to its snapshot, stored at ``table``."""
    from innsight.sources.tables import schema_of
    src = SourceTables(spark, root)
    columns = [f.name for f in schema_of("reservations").fields]
    # A stream reads a folder or a pattern; this pattern matches the table's exact name.
    feed = src.path("reservation_changes")
    return kind(spark, src.reservations(), f"{feed[:-1]}[{feed[-1]}]", schema_of("reservation_changes"),
                f"{table}/table", f"{table}/_checkpoint", "reservation_id", columns=columns)


def reservation_cdc_apply(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The booking snapshot kept current by streaming the change feed into a
    stored table keyed by reservation_id; returns the table after the run."""
    from innsight.streaming.cdc import ChangeFeedStream
    stream = _bookings_feed(spark, root, table or scratch_dir(spark, "bookings-current"), ChangeFeedStream)
    stream.run()
    return stream.read()


def reservation_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every version each booking has had, with its period of validity, from the
    snapshot and the streamed change feed; returns the stored history after the run."""
    from innsight.streaming.cdc import HistoryStream
    stream = _bookings_feed(spark, root, table or scratch_dir(spark, "bookings-history"), HistoryStream)
    stream.run()
    return stream.read()


def reservation_cdc_apply_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same result as one batch plan over the whole feed."""
    from innsight.operators.cdc import apply_changes
    from innsight.sources.tables import schema_of
    src = SourceTables(spark, root)
    columns = [f.name for f in schema_of("reservations").fields]
    return apply_changes(src.reservations(), src.reservation_changes(), "reservation_id",
                         columns=columns)


# ------------------------------------------------------------------ fan-out
FANOUT_AS_OF = "2025-07-01"
FANOUT_DAYS = 14
FANOUT_ATTEMPTS = 3


def endpoint_fanout_plan(spark: SparkSession, root: str, as_of: str = FANOUT_AS_OF,
                         days: int = FANOUT_DAYS) -> DataFrame:
    from innsight.sources.fanout import plan_requests
    src = SourceTables(spark, root)
    return plan_requests(src.control_endpoints(), src.hotels(), as_of, days)


def endpoint_fanout_fetch(spark: SparkSession, root: str, as_of: str = FANOUT_AS_OF,
                          days: int = FANOUT_DAYS, max_attempts: int = FANOUT_ATTEMPTS) -> DataFrame:
    """Each planned request's outcome against the recorded service answers."""
    from innsight.sources.fanout import replay_responses
    plan = endpoint_fanout_plan(spark, root, as_of, days)
    return replay_responses(plan, SourceTables(spark, root).api_responses(), max_attempts)


def fanout_outcome_summary(spark: SparkSession, root: str, as_of: str = FANOUT_AS_OF,
                           days: int = FANOUT_DAYS, max_attempts: int = FANOUT_ATTEMPTS) -> DataFrame:
    """Requests per outcome, attempts used and final status, for watching the service."""
    fetched = endpoint_fanout_fetch(spark, root, as_of, days, max_attempts)
    return (fetched.groupBy("outcome", "attempts", "http_status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("endpoint_url").alias("endpoints")))


def payload_landing_write(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land the fetched payloads as files; return the landing zone read back."""
    from innsight.sources.fanout import land_payloads, read_landed
    landing_root = landing_root or scratch_dir(spark, "landing")
    land_payloads(endpoint_fanout_fetch(spark, root), landing_root)
    return read_landed(spark, landing_root).drop("file_path")


def daily_metrics_fanout(spark: SparkSession, root: str, landing_root: str | None = None,
                         as_of: str = FANOUT_AS_OF, days: int = FANOUT_DAYS,
                         max_attempts: int = FANOUT_ATTEMPTS, fetcher=None) -> DataFrame:
    """Plan, fetch with retries, land successes; one report row per request.

    ``fetcher`` calls the web service (see :func:`innsight.sources.fanout.fetch_with`);
    without one, the recorded answers in ``api_responses`` are used.
    """
    from innsight.sources.fanout import fetch_with, land_payloads, landed_paths, replay_responses
    landing_root = landing_root or scratch_dir(spark, "landing")
    src = SourceTables(spark, root)
    plan = endpoint_fanout_plan(spark, root, as_of, days)
    fetched = (fetch_with(plan, fetcher, max_attempts) if fetcher
               else replay_responses(plan, src.api_responses(), max_attempts))
    staged = f"{scratch_dir(spark, 'fanout-results')}"
    fetched.write.mode("overwrite").parquet(staged)
    fetched = spark.read.parquet(staged)
    # The margin covers storage whose clock is behind.
    started = dt.datetime.now(dt.timezone.utc) - dt.timedelta(hours=1)
    land_payloads(fetched, landing_root)
    landed = landed_paths(fetched, landing_root, since=started)
    return (fetched.join(landed, ["endpoint_url", "request_date"], "left")
            .select("hotel_id", "endpoint_url", "request_date", "outcome", "attempts", "landed_path"))
