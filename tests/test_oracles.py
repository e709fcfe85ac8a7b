"""Each query against its DuckDB twin over the stored sf0.01 tables, and over
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from delayscope.plans import analytical, audit, lookups

from .oracle import assert_same_rows, data_root, duck


ODD = ["build_analytical_table", "population_funnel", "audit_raw_tables", "key_uniqueness", "foreign_key_coverage",
       "postcode_centroids", "state_centroids", "dashboard_kpis", "validate_requests", "review_crosstab", "seller_track_record",
       "seller_lateness", "late_order_causes", "disruption_alerts", "buyer_return_rates"]


def test_request_measures_hold_every_panel(spark):
    root = data_root("sf0.01")
    rows = lookups.run_dashboard_request_filtered(spark, root).collect()
    found = {tuple(r)[:4]: r.value for r in rows}
    assert len(found) == len(rows)
    for name, view in {"filtered": "purchase_month BETWEEN DATE '2017-11-01' AND DATE '2018-10-01' AND customer_state IN ('SP', 'RJ') AND payment_type = 'credit_card'", "fallback": "true"}.items():
        ctes = [("analytical", analytical.ANALYTICAL_TABLE_SQL), ("mart", lookups.BUILD_MART_SQL), ("view", f"SELECT *, {name == 'fallback'} AS fell_back FROM mart WHERE {view}")]
        for panel, sql, items in [("kpis", lookups.dash.KPIS_SQL, []), ("band", lookups.dash.BAND_PANEL_SQL, ["dimension", "band"]), ("monthly", lookups.dash.MONTHLY_PANEL_SQL, ["month"])]:
            wide = duck(analytical.compose_sql(ctes, sql), root)
            want = {}
            for row in wide.to_dict("records"):
                item = ":".join(row.pop(c) for c in items) or "all"
                want |= {(name, panel, item, m): float(v) for m, v in row.items()}
            assert {k: v for k, v in found.items() if k[:2] == (name, panel)} == pytest.approx(want, abs=0.011)
