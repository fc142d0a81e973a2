"""The customer-360 job gives the tables and the report of refreshing after every run, in any number of refreshes."""

import os
import tempfile

import pytest

from martflow.plans import curated, customer_360
from martflow.plans.validation import restrict_to_runs, validate_batch
from martflow.sources.feeds import read_feeds
from tests.helpers import feed_rows
from tests.replay_model import Replay, run_of


class Recorder(Replay):
    """Notes the sizes of the tables, and the totals of the customer 360 table, after every run."""

    def __init__(self):
        super().__init__()
        self.reports, self.sizes = [], (0,) * 5

    def scan(self, as_of):
        sizes = tuple(map(len, (self.dim_customer, self.type1, self.fact_orders, self.fact_items, self.fact_dated_activity)))
        current = {c["sk"] for c in self.dim_customer if c["is_current"]}
        orders = [o for o in self.fact_orders.values() if o["customer_sk"] in current]
        active = sum(a["customer_sk"] in current for a in self.fact_dated_activity.values())
        self.reports.append((self.run_start, *(n - before for n, before in zip(sizes, self.sizes)), len(current), len(orders),
                             sum(o["total_amount"] for o in orders), active))
        self.sizes = sizes
        return []


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_equals_run_by_run_model(spark, small_dir, odd_dir, folder):
    root = small_dir if folder == "small" else odd_dir
    model, by_run = Recorder(), {}
    for feed, rows in feed_rows(root).items():
        for row in rows:
            by_run.setdefault(run_of(row["_load_timestamp"]), {}).setdefault(feed, []).append(row)
    for run in sorted(by_run):
        model.run(run, by_run[run])

    base = tempfile.mkdtemp(prefix="customer-360-")
    raw = read_feeds(spark, root)
    for cutoff in ("2024-03-01 12:00:00", "2024-06-29 00:00:00", "2024-12-31 00:00:00"):
        v = validate_batch(restrict_to_runs(raw, cutoff))
        report = customer_360.refresh(v, spark, base)
    assert sorted(map(tuple, report.collect())) == model.reports

    files = {os.path.join(d, f) for d, _, names in os.walk(base) for f in names}
    assert customer_360.refresh(v, spark, base).count() == len(model.reports)
    assert files == {os.path.join(d, f) for d, _, names in os.walk(base) for f in names}  # nothing new, nothing written

    tables = {name: t.read(2) for name, t in customer_360.stored_tables(spark, base).items()}
    whole = validate_batch(raw)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    dim_c = curated.dim_customer(whole)
    assert rows(tables["dim_customer"]) == rows(dim_c)
    assert rows(tables["fact_orders"]) == rows(curated.fact_orders_insert_only(whole, dim_c))
    assert rows(tables["fact_order_items"]) == rows(curated.fact_order_items_first_price(whole, curated.dim_product_type1(whole)))
    last = str(model.reports[-1][0].date())
    expected = curated.customer_360(dim_c, tables["fact_orders"], tables["fact_user_activity"], last)
    assert rows(spark.read.parquet(f"{base}/customer_360/batch_id=2")) == rows(expected)
