"""A literal, run-by-run model of the validated and curated layers in plain Python.

It processes one 5-minute run at a time exactly as the rules are worded, with
dictionaries as tables. It is slow and only meant for small inputs; tests
compare the Spark jobs, which process many runs at once, against it."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

FEED_COLUMNS = {
    "customers": ("customer_id", "name", "city", "signup_date"),
    "products": ("product_id", "product_name", "category", "price"),
    "orders": ("order_id", "customer_id", "order_date", "total_amount"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity"),
    "user_activity": ("activity_id", "customer_id", "activity_type", "activity_time"),
}
ORDER = ("customers", "products", "orders", "order_items", "user_activity")
UPDATE = {
    "customers": ("name", "city", "signup_date", "_load_timestamp"),
    "products": ("price", "category"),
    "orders": ("total_amount",),
    "order_items": ("quantity",),
    "user_activity": ("activity_type",),
}
UPPER = {"customers": ("city",), "products": ("category",)}


def blank(v) -> bool:
    return v is None or v.strip(" ") == ""


def run_of(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)


def _key(v):
    """Sort key with NULL lowest."""
    return (0,) if v is None else (1, v)


def first_error(feed: str, row: dict, valid: dict) -> str | None:
    if feed == "customers":
        checks = [("Missing customer_id", row["customer_id"] is None),
                  ("Missing or empty full_name", blank(row["name"])),
                  ("Missing or empty city", blank(row["city"])),
                  ("Missing signup_date", row["signup_date"] is None)]
    elif feed == "products":
        checks = [("Missing product_id", row["product_id"] is None),
                  ("Missing product_name", blank(row["product_name"])),
                  ("Missing category", blank(row["category"])),
                  ("Price is NULL or <= 0", row["price"] is None or row["price"] <= 0)]
    elif feed == "orders":
        checks = [("Missing order_id", row["order_id"] is None),
                  ("Missing order_date", row["order_date"] is None),
                  ("total_amount is NULL or <= 0", row["total_amount"] is None or row["total_amount"] <= 0),
                  ("customer_id is NULL or Invalid FK", row["customer_id"] not in valid["customers"])]
    elif feed == "order_items":
        checks = [("Missing order_item_id", row["order_item_id"] is None),
                  ("quantity is NULL or <= 0", row["quantity"] is None or row["quantity"] <= 0),
                  ("order_id is NULL or Invalid FK", row["order_id"] not in valid["orders"]),
                  ("product_id is NULL or Invalid FK", row["product_id"] not in valid["products"])]
    else:
        checks = [("Missing activity_id", row["activity_id"] is None),
                  ("Missing activity_type", blank(row["activity_type"])),
                  ("Missing activity_time", row["activity_time"] is None),
                  ("customer_id is NULL or Invalid FK", row["customer_id"] not in valid["customers"])]
    for message, failed in checks:
        if failed:
            return message
    return None


class Replay:
    """State of all tables, advanced one run at a time."""

    def __init__(self):
        self.valid = {f: {} for f in ORDER}
        self.first_run = {f: {} for f in ORDER}
        self.rejects = []           # (run, feed, key, message, row)
        self.report = []            # (run, feed, rows_read, rows_rejected, keys_merged, keys_inserted)
        self.dim_customer = []      # dicts with sk, from_run, to_run
        self.dim_product = []
        self.fact_sales = {}
        self.fact_activity = {}
        self.snapshots = {}         # (sk, day) -> row
        self.next_sk = 1
        self.hits = []              # (rule, key, desc, detected_at) of every run's anomaly scan
        self.type1 = {}             # product_id -> (sk, row)
        self.fact_orders = {}
        self.fact_items = {}
        self.fact_dated_activity = {}

    def run(self, run: dt.datetime, rows_by_feed: dict[str, list[dict]], curated: bool = True):
        for feed in ORDER:
            rows = rows_by_feed.get(feed, [])
            if not rows:
                continue
            cols = FEED_COLUMNS[feed]
            key = cols[0]
            passing = []
            rejected = 0
            for row in rows:
                msg = first_error(feed, row, self.valid)
                if msg:
                    rejected += 1
                    self.rejects.append((run, feed, row[key], msg, row))
                else:
                    passing.append(row)
            winners = {}
            for row in passing:
                rank = (row["_load_timestamp"], row["_source_file"]) + tuple(_key(row[c]) for c in cols[1:])
                k = row[key]
                if k not in winners or rank > winners[k][0]:
                    winners[k] = (rank, row)
            inserted = 0
            table = self.valid[feed]
            for k, (_, row) in winners.items():
                values = {c: row[c] for c in cols[1:]}
                values["_load_timestamp"] = row["_load_timestamp"]
                for c in UPPER.get(feed, ()):
                    values[c] = values[c].upper()
                if k in table:
                    for c in UPDATE[feed]:
                        table[k][c] = values[c]
                else:
                    table[k] = dict(values)
                    self.first_run[feed][k] = run
                    inserted += 1
            self.report.append((run, feed, len(rows), rejected, len(winners), inserted))
        if curated:
            self.curate(run)
            self.hits.extend((r, k, d, run + dt.timedelta(minutes=5)) for r, k, d in self.scan(run.date()))

    def scan(self, as_of: dt.date, days: int = 30) -> list[tuple]:
        """The six anomaly rules on the current validated tables."""
        orders = self.valid["orders"]
        hits = []
        by_day = defaultdict(Decimal)
        by_cust = defaultdict(Decimal)
        for o in orders.values():
            by_day[o["order_date"]] += o["total_amount"]
            by_cust[o["customer_id"]] += o["total_amount"]
        for per, rule, text, factor, fmt in ((by_day, "SALES_SPIKE", "High daily sales: ", 2, str),
                                             (by_cust, "HIGH_SPENDER", "Customer spent unusually high: ", 3, str)):
            if per:
                total, n = sum(per.values()), len(per)
                for k, v in per.items():
                    if v * n > factor * total:
                        key = k.isoformat() if isinstance(k, dt.date) else k
                        hits.append((rule, key, text + fmt(v)))
        since = as_of - dt.timedelta(days=days)
        recent_customers = {o["customer_id"] for o in orders.values() if o["order_date"] >= since}
        for c in self.valid["customers"]:
            if c not in recent_customers:
                hits.append(("INACTIVE_CUSTOMER", c, "No activity in last 30 days"))
        if orders:
            total, n = sum(o["total_amount"] for o in orders.values()), len(orders)
            for k, o in orders.items():
                if o["total_amount"] * n > 3 * total:
                    hits.append(("ORDER_OUTLIER", k, "High order value: " + str(o["total_amount"])))
        recent_orders = {k for k, o in orders.items() if o["order_date"] >= since}
        sold = {i["product_id"] for i in self.valid["order_items"].values() if i["order_id"] in recent_orders}
        for p in self.valid["products"]:
            if p not in sold:
                hits.append(("PRODUCT_NO_SALES", p, "No sales in last 30 days"))
        counts = defaultdict(int)
        for a in self.valid["user_activity"].values():
            counts[a["customer_id"]] += 1
        for c, n in counts.items():
            if n < 2:
                hits.append(("LOW_ACTIVITY", c, "Very low activity count"))
        return hits

    # ---- curated layer -------------------------------------------------------------
    def _scd2(self, dim, feed, tracked, copy):
        as_of = self.as_of
        current = {v["key"]: v for v in dim if v["is_current"]}
        for k, v in current.items():
            row = self.valid[feed].get(k)
            if row is not None and any(v[c] != row[c] for c in tracked):
                v["effective_end_date"] = as_of
                v["is_current"] = False
                v["to_run"] = self.run_start
        current = {v["key"] for v in dim if v["is_current"]}
        for k in sorted(self.valid[feed]):
            if k not in current:
                row = self.valid[feed][k]
                dim.append(dict({c: row[c] for c in copy}, key=k, sk=self.next_sk,
                                effective_start_date=as_of, effective_end_date=None,
                                is_current=True, from_run=self.run_start, to_run=None))
                self.next_sk += 1

    def curate(self, run: dt.datetime):
        self.run_start = run
        self.as_of = run.date()
        self._scd2(self.dim_customer, "customers", ("name", "city"), ("name", "city", "signup_date"))
        self._scd2(self.dim_product, "products", ("product_name", "category", "price"),
                   ("product_name", "category", "price"))
        cur_c = {v["key"]: v["sk"] for v in self.dim_customer if v["is_current"]}
        cur_p = {v["key"]: v["sk"] for v in self.dim_product if v["is_current"]}
        orders, products = self.valid["orders"], self.valid["products"]
        for item_id, item in self.valid["order_items"].items():
            order = orders[item["order_id"]]
            if order["customer_id"] not in cur_c or item["product_id"] not in cur_p:
                continue
            amount = (Decimal(item["quantity"]) * products[item["product_id"]]["price"]).quantize(Decimal("0.01"))
            if item_id in self.fact_sales:
                self.fact_sales[item_id].update(quantity=item["quantity"], total_amount=amount)
            else:
                self.fact_sales[item_id] = dict(order_item_id=item_id, order_id=item["order_id"],
                                                customer_sk=cur_c[order["customer_id"]],
                                                product_sk=cur_p[item["product_id"]],
                                                date_id=order["order_date"], order_date=order["order_date"],
                                                quantity=item["quantity"], total_amount=amount)
        for act_id, act in self.valid["user_activity"].items():
            if act["customer_id"] not in cur_c:
                continue
            if act_id in self.fact_activity:
                self.fact_activity[act_id].update(activity_type=act["activity_type"],
                                                  activity_time=act["activity_time"])
            else:
                self.fact_activity[act_id] = dict(activity_id=act_id, customer_sk=cur_c[act["customer_id"]],
                                                  activity_type=act["activity_type"],
                                                  activity_time=act["activity_time"])
        for row in self.summary(self.as_of):
            self.snapshots[(row["customer_sk"], row["snapshot_date"])] = row
        for pid, row in self.valid["products"].items():
            sk = self.type1[pid][0] if pid in self.type1 else ("t1", pid)
            self.type1[pid] = (sk, dict(row))
        for oid, o in orders.items():
            if oid not in self.fact_orders and o["customer_id"] in cur_c:
                self.fact_orders[oid] = dict(order_id=oid, customer_sk=cur_c[o["customer_id"]],
                                             order_date=o["order_date"], total_amount=o["total_amount"],
                                             order_day=o["order_date"])
        for iid, item in self.valid["order_items"].items():
            if iid not in self.fact_items and item["product_id"] in self.type1:
                price = self.type1[item["product_id"]][1]["price"]
                self.fact_items[iid] = dict(order_item_id=iid, order_id=item["order_id"],
                                            product_id=item["product_id"], quantity=item["quantity"],
                                            item_total=(Decimal(item["quantity"]) * price).quantize(Decimal("0.01")))
        for aid, act in self.valid["user_activity"].items():
            if aid not in self.fact_dated_activity and act["customer_id"] in cur_c:
                self.fact_dated_activity[aid] = dict(activity_id=aid, customer_sk=cur_c[act["customer_id"]],
                                                     activity_type=act["activity_type"],
                                                     activity_time=act["activity_time"],
                                                     activity_date=act["activity_time"].date())

    def summary(self, as_of: dt.date) -> list[dict]:
        orders = defaultdict(set)
        spent = defaultdict(Decimal)
        last_order = {}
        for f in self.fact_sales.values():
            sk = f["customer_sk"]
            orders[sk].add(f["order_id"])
            spent[sk] += f["total_amount"]
            last_order[sk] = max(last_order.get(sk, f["order_date"]), f["order_date"])
        last_act = {}
        for a in self.fact_activity.values():
            sk = a["customer_sk"]
            last_act[sk] = max(last_act.get(sk, a["activity_time"]), a["activity_time"])
        out = []
        for v in self.dim_customer:
            if not v["is_current"]:
                continue
            sk = v["sk"]
            n = len(orders[sk])
            total = spent[sk] if n else Decimal("0.00")
            avg = (total / n).quantize(Decimal("0.01"), ROUND_HALF_UP) if n else Decimal("0.00")
            la = last_act.get(sk)
            r = next((d for d in (la.date() if la else None, last_order.get(sk), v["signup_date"]) if d is not None),
                     None)
            churn = "Yes" if r is not None and (as_of - r).days > 90 else "No"
            out.append(dict(customer_sk=sk, customer_id=v["key"], snapshot_date=as_of, total_orders=n,
                            total_spent=total, last_order_date=last_order.get(sk), avg_order_value=avg,
                            churn_flag=churn))
        return out


def replay(feeds: dict[str, list[dict]], curated: bool = True, cutoff: dt.datetime | None = None) -> Replay:
    """Replay all runs of the given raw rows (dicts with the feed and load columns)."""
    by_run = defaultdict(lambda: defaultdict(list))
    for feed, rows in feeds.items():
        for row in rows:
            by_run[run_of(row["_load_timestamp"])][feed].append(row)
    state = Replay()
    for run in sorted(by_run):
        if cutoff is not None and run > cutoff:
            break
        state.run(run, by_run[run], curated)
    return state
