import random
from datetime import datetime, timedelta

import pytest

from martflow.plans.funnel import STEPS, activity_funnel

SCHEMA = "customer_id string, activity_type string, activity_time timestamp_ntz"


def brute_force(rows, days=7):
    reached = {}
    for customer, kind, start in rows:
        if customer is None or start is None or kind.strip().lower() != STEPS[0]:
            continue
        at, step = start, 1
        while step < len(STEPS):
            after = [t for c, k, t in rows if c == customer and t and k.strip().lower() == STEPS[step] and t >= at]
            if not after or min(after) > start + timedelta(days=days):
                break
            at, step = min(after), step + 1
        key = (start.date().replace(day=1), customer)
        reached[key] = max(step, reached.get(key, 0))
    out = []
    for month in {m for m, _ in reached}:
        best = [n for (m, _), n in reached.items() if m == month]
        for k, name in enumerate(STEPS, 1):
            n = sum(b >= k for b in best)
            out.append((month, k, name, n, int(n * 10_000 / len(best) + 0.5) / 100))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_funnel_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    kinds = [*STEPS, " Page_View ", "ADD_TO_CART", "login"]
    rows = [(rng.choice(["a", "b", "c", "d", "busy", "busy", "busy", None]), rng.choice(kinds),
             datetime(2024, 1, 20) + timedelta(hours=6 * rng.randrange(200))) for _ in range(250)]
    rows += [("edge", "page_view", datetime(2024, 5, 30)), ("edge", "add_to_cart", datetime(2024, 6, 6)),
             ("edge", "checkout_start", datetime(2024, 6, 6, 0, 0, 1)), ("none", "page_view", None)]
    assert sorted(map(tuple, activity_funnel(spark.createDataFrame(rows, SCHEMA)).collect())) == brute_force(rows)


def test_no_events_give_no_rows_and_steps_are_distinct(spark):
    none = spark.createDataFrame([("a", "purchase", datetime(2024, 1, 1))], SCHEMA)
    assert activity_funnel(none).count() == 0
    with pytest.raises(ValueError, match="one step"):
        activity_funnel(none, ("purchase", "purchase"))
