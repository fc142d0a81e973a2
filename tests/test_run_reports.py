"""Reports that look back over all runs equal the run-by-run model, read as their definitions are worded."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from martflow import queries as Q
from martflow.plans import recovery
from tests.helpers import feed_rows, model_for
from tests.replay_model import FEED_COLUMNS, Replay, first_error, run_of


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def runs_of(root, *feeds):
    return sorted({run_of(r["_load_timestamp"]) for f, rows in feed_rows(root).items() if f in feeds or not feeds for r in rows})


class Reporter(Replay):
    """Sums each month's sales when its first later run is done."""

    def __init__(self, runs):
        super().__init__()
        self.runs, self.reported = runs, {}

    def scan(self, as_of):
        first_days = {i["order_date"].replace(day=1) for i in self.fact_sales.values()}
        past = {(d - dt.timedelta(days=k)).replace(day=1) for d in [as_of.replace(day=1)] for k in range(1, 400, 27)}
        for month in (first_days | past) - self.reported.keys():
            after = (month + dt.timedelta(days=32)).replace(day=1)
            if self.run_start in self.runs and self.run_start.date() >= after:
                own = {k: i["total_amount"] for k, i in self.fact_sales.items() if i["order_date"].replace(day=1) == month}
                self.reported[month] = own
        return []


def test_restatement_equals_reports_taken_at_the_time(spark, root):
    model, by_run = Reporter(set(runs_of(root, "customers", "products", "orders", "order_items"))), defaultdict(dict)
    for feed, rows in feed_rows(root).items():
        for row in rows:
            by_run[run_of(row["_load_timestamp"])].setdefault(feed, []).append(row)
    for run in sorted(by_run):
        model.run(run, by_run[run])
    expected = {}
    for key, item in model.fact_sales.items():
        month = item["order_date"].replace(day=1)
        now, late = expected.get(month, (Decimal(0), Decimal(0)))
        is_late = month in model.reported and key not in model.reported[month]
        expected[month] = now + item["total_amount"], late + item["total_amount"] * is_late
    found = Q.revenue_restatement(spark, root).collect()
    assert {r.month for r in found} == expected.keys()
    for r in found:
        now, late = expected[r.month]
        assert r.current_revenue == now
        if r.month in model.reported:
            then = sum(model.reported[r.month].values(), Decimal(0))
            assert (r.reported_revenue, r.late_revenue, r.revaluation) == (then, late, now - late - then)
        else:
            assert (r.reported_revenue, r.late_revenue, r.revaluation) == (None, None, None)


def test_recovery_checks_again_with_all_parents(spark, root):
    model = model_for(root)
    valid = {feed: dict(rows) for feed, rows in model.valid.items()}
    expected = {}
    for feed in recovery.CHILDREN:
        columns, winners = FEED_COLUMNS[feed], {}
        for _, source, key, _, row in model.rejects:
            if source == feed and key not in valid[feed] and first_error(feed, row, valid) is None:
                rank = (row["_load_timestamp"], row["_source_file"], *((row[c] is not None, row[c]) for c in columns[1:]))
                winners[key] = max(winners.get(key, (rank, row)), (rank, row), key=lambda w: w[0])
        expected |= {(feed, key): {c: row[c] for c in columns} for key, (_, row) in winners.items()}
        valid[feed] |= {key: row for key, (_, row) in winners.items()}
    found = {(r.source_table, r.business_key): r.asDict() for r in Q.reprocess_rejected_records(spark, root).collect()}
    assert found.keys() == expected.keys()
    for (feed, key), row in expected.items():
        assert {c: found[feed, key].get(c, key) for c in row} == row

    v = Q.Warehouse.open(spark, root).validated
    rejected, tables = recovery.rejected_rows(v), {name: v.table(name) for name in FEED_COLUMNS}
    completed = recovery.with_recovered(tables, recovery.recover(rejected, tables))
    assert all(rows.isEmpty() for rows in recovery.recover(rejected, completed).values())
