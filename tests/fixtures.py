"""A small hand-worked account book whose report values were worked out by hand.

Four made-up customers: C1 upgrades from Growth to Enterprise, C2 cancels,
C3 downgrades and shows falling usage, C4 is a discounted Enterprise account.
Reporting date is 2025-12-31, so the look-back cut-offs are 2025-11-05
(56 days), 2025-09-10 (112), 2025-11-01 (60) and 2025-10-02 (90).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from recurra.sources import RAW_SCHEMAS

D = dt.date.fromisoformat


def _money(x):
    return None if x is None else Decimal(x)


def customers(spark):
    rows = [
        ("C1", "Acme One", "Software", "SMB", "Norway", D("2024-01-15"), "Organic", None),
        ("C2", "Bolt Two", "Retail", "SMB", "Norway", D("2024-01-31"), "Paid", None),
        ("C3", "Cask Three", "Media", "Mid-Market", "Chile", D("2024-02-10"), "Paid", "Ana"),
        ("C4", "Dune Four", "Logistics", "Enterprise", "Chile", D("2024-02-20"), "Outbound Sales", "Bo"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["customers"])


def subscriptions(spark):
    rows = [
        ("S1", "C1", "Growth", D("2024-01-15"), None, "Monthly", _money("199.00"), "Active", "New"),
        ("S2", "C1", "Enterprise", D("2025-03-15"), None, "Monthly", _money("899.00"), "Active", "Upgrade"),
        ("S3", "C2", "Starter", D("2024-01-31"), D("2025-04-30"), "Monthly", _money("49.00"), "Cancelled", "New"),
        ("S4", "C3", "Growth", D("2024-02-10"), None, "Annual", _money("179.10"), "Active", "New"),
        ("S5", "C3", "Starter", D("2025-06-10"), None, "Annual", _money("44.10"), "Active", "Downgrade"),
        ("S6", "C4", "Enterprise", D("2024-02-20"), None, "Monthly", _money("719.20"), "Active", "New"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["subscriptions"])


def invoices(spark):
    rows = [
        ("I1", "S1", D("2025-10-15"), "199.00", _money("199.00"), "Paid", Decimal("0.0")),
        ("I2", "S4", D("2025-10-10"), "179.10", _money("0.00"), "Failed", Decimal("10.0")),
        ("I3", "S6", D("2025-10-20"), "719.20", _money("0.00"), "Refunded", Decimal("20.0")),
        ("I4", "S2", D("2025-09-15"), "899.00", _money("0.00"), "Failed", Decimal("0.0")),
        ("I5", "S5", D("2025-10-10"), "44.10", _money("44.10"), "Paid", Decimal("10.0")),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["invoices"])


def usage_events(spark):
    t = dt.datetime(2025, 12, 1, 8, 0)
    rows = [
        ("E1", "C3", D("2025-09-10"), "Reporting", 3, 30, t),
        ("E2", "C3", D("2025-11-05"), "Reporting", 3, 20, t),
        ("E3", "C3", D("2025-12-03"), "Reporting", 2, 4, t),
        ("E4", "C1", D("2025-10-01"), "Dashboards", 5, 10, t),
        ("E5", "C1", D("2025-12-03"), "Dashboards", 5, 7, t),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["usage_events"])


def support_tickets(spark):
    rows = [
        ("T1", "C3", D("2025-11-01"), "High", "Billing", 10.0, 2),
        ("T2", "C3", D("2025-12-15"), "Urgent", "Billing", 30.0, 1),
        ("T3", "C1", D("2025-10-31"), "High", "Onboarding", 4.0, 5),
        ("T4", "C2", D("2025-04-01"), "Urgent", "Billing", 50.0, 1),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["support_tickets"])


def plan_prices(spark):
    rows = [("Starter", Decimal("49.00")), ("Growth", Decimal("199.00")), ("Enterprise", Decimal("899.00"))]
    return spark.createDataFrame(rows, RAW_SCHEMAS["plan_prices"])
