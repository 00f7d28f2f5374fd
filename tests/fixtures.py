"""Small hand-built inputs for the hotel model.

All names, ids and figures are made up for the tests.
"""

import datetime as dt
import json

HOTELS = [
    ("H1", " Alpha ", "ES", "Costa", "Beachfront Luxury", 5, 200, True),
    ("H1", " Alpha ", "ES", "Costa", "Beachfront Luxury", 5, 200, True),
    ("H2", "Beta", None, "Costa", "Urban", 4, 100, True),
    ("H3", "Gamma", "PT", "Sol", "Other", 4, 50, True),
    ("H4", "Zero", "PT", "Sol", "Wellness", 4, 0, False),
]
HOTEL_DDL = ("hotel_id string, hotel_name string, country string, destination string, "
             "market_segment string, stars bigint, rooms bigint, active boolean")

RESERVATIONS = [
    ("R1", "H1", "2024-03-01 00:00:00", "2024-04-01", "2024-04-03", 2, 2, "DIRECT", 200.0, 400.0, "CONFIRMED"),
    ("R1", "H1", "2024-03-01 00:00:00", "2024-04-01", "2024-04-03", 2, 2, "DIRECT", 200.0, 400.0, "CONFIRMED"),
    ("R2", "H1", "2024-03-02 00:00:00", "2024-04-01", "2024-04-01", 1, 0, "PHONE", 0.0, 0.0, "CHECKED_IN"),
    ("R3", "H1", "2024-03-02 00:00:00", "2024-04-01", "2024-04-03", 2, 2, "DIRECT", 150.0, 300.0, "CANCELLED"),
    ("R4", "H1", "2024-03-02 00:00:00", "2024-04-01", "2024-04-03", 2, 2, "DIRECT", 150.0, 300.0, None),
    ("R5", "H2", "2024-03-03 00:00:00", "2024-04-01", "2024-03-31", 1, 1, "DIRECT", 100.0, 100.0, "CONFIRMED"),
    ("R6", "H2", "2024-03-03 00:00:00", "2024-04-01", "2024-04-02", 1, 1, "DIRECT", -1.0, -1.0, "CONFIRMED"),
    ("R7", "H2", "2024-03-03 00:00:00", "2024-04-05", "2024-04-06", 1, 1, "DIRECT", 250.0, 250.0, "CONFIRMED"),
    ("R8", "H3", "2024-03-03 00:00:00", "2024-02-30", "2024-04-06", 1, 1, "TUI", 250.0, 250.0, "CONFIRMED"),
]
RESERVATION_DDL = ("reservation_id string, hotel_id string, booking_ts string, check_in string, "
                   "check_out string, guests bigint, nights bigint, channel string, adr_eur double, "
                   "total_revenue_eur double, status string")


def payload(hotel_id, date, occupied, rate, adr, revenue, cancellations, nps, rooms=200, **extra):
    body = {"hotel_id": hotel_id, "metric_date": date, "rooms_total": rooms,
            "rooms_occupied": occupied, "occupancy_rate": rate, "adr_eur": adr,
            "daily_revenue_eur": revenue, "walkins": 1, "cancellations": cancellations,
            "nps_responses": 20, "nps_score": nps, "source_endpoint": "https://svc.example/x",
            "ingested_at": None}
    body.update(extra)
    return json.dumps(body)


def _ts(day, hour):
    return dt.datetime(2024, 4, day, hour, 0, 0)


# (file_path, body, landed_ts): run 1 files, then a revision of H1 in run 2.
LANDING_RUN1 = [
    ("hotel_id=H1/year=2024/month=04/day=01/metrics.json", payload("H1", "2024-04-01", 150, 0.75, 200.0, 30000.0, 3, 70.0), _ts(2, 1)),
    ("hotel_id=H2/year=2024/month=04/day=01/metrics.json", payload("H2", "2024-04-01", 40, 0.40, 100.0, 4000.0, 1, 50.0, rooms=100), _ts(2, 2)),
    ("hotel_id=H3/year=2024/month=04/day=01/metrics.json", payload("H3", "2024-04-01", 25, 0.50, 80.0, 2000.0, 0, 60.0, rooms=50), _ts(2, 3)),
    ("hotel_id=H2/year=2024/month=04/day=02/metrics.json", payload("H2", "2024-04-02", 120, 1.20, 100.0, 12000.0, 0, 50.0, rooms=100), _ts(3, 1)),
    ("hotel_id=H4/year=2024/month=04/day=01/metrics.json", payload("H4", "2024-04-01", 0, 0.0, 0.0, 0.0, 0, 60.0, rooms=0), _ts(2, 4)),
    ("hotel_id=H9/year=2024/month=04/day=01/metrics.json", payload("H9", "2024-04-01", 10, 0.5, 100.0, 1000.0, 0, 60.0), _ts(2, 5)),
    ("hotel_id=HX/year=2024/month=04/day=01/metrics.json", payload(None, "2024-04-01", 10, 0.5, 100.0, 1000.0, 0, 60.0), _ts(2, 6)),
    ("hotel_id=H1/year=2024/month=04/day=31/metrics.json", payload("H1", "2024-04-31", 10, 0.5, 100.0, 1000.0, 0, 60.0), _ts(2, 7)),
    ("hotel_id=H1/year=2024/month=04/day=05/metrics.json", '{"hotel_id": "H1", "metric_date": "2024-04-05", "rooms_to', _ts(6, 1)),
]
LANDING_RUN2 = [
    ("hotel_id=H1/year=2024/month=04/day=01/metrics-2.json",
     payload("H1", "2024-04-01", 160, 0.80, 200.0, 32000.0, 3, 70.0, spa_revenue_eur=12.5), _ts(4, 1)),
]
LANDING_DDL = "file_path string, body string, landed_ts timestamp"


def frames(spark, landing_rows=None):
    hotels = spark.createDataFrame(HOTELS, HOTEL_DDL)
    reservations = spark.createDataFrame(RESERVATIONS, RESERVATION_DDL)
    landing = spark.createDataFrame(landing_rows if landing_rows is not None
                                    else LANDING_RUN1 + LANDING_RUN2, LANDING_DDL)
    return hotels, reservations, landing
