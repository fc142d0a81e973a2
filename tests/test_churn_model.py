import json
import os
from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from martflow.plans import churn_model
from martflow.plans.churn_model import FEATURES, churn_scores, customer_examples, held_out
from martflow.plans.warehouse import Warehouse
from martflow.session import work_dir
from martflow.sources import fs

CUTOFF = "2024-03-31"


def tables(spark, orders=(), events=()):
    customers = [("a", date(2024, 3, 1)), ("b", date(2024, 3, 31)), ("c", date(2024, 4, 1)), ("d", None)]
    return (spark.createDataFrame(customers, "customer_id string, signup_date date"),
            spark.createDataFrame(list(orders), "customer_id string, order_date date, total_amount decimal(12,2)"),
            spark.createDataFrame(list(events), "customer_id string, activity_time timestamp_ntz"))


def test_features_end_at_the_cutoff_and_labels_begin_after_it(spark):
    before = [("a", datetime(2024, 3, 31, 23, 59)), ("a", datetime(2024, 3, 2))]
    after = [("a", datetime(2024, 6, 29, 23, 0)), ("b", datetime(2024, 6, 30))]
    examples = [{r.customer_id: r.asDict() for r in customer_examples(*tables(spark, (), events), CUTOFF).collect()}
                for events in (before, before + after)]
    assert [set(e) for e in examples] == [{"a", "b"}] * 2
    assert [[e[c].pop("label") for c in "ab"] for e in examples] == [[1, 1], [0, 1]]
    assert examples[0] == examples[1]


def test_held_out_customers_are_ranked_well_and_the_model_is_saved(spark):
    wh = Warehouse.open(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    parts = [wh.table(name) for name in ("customers", "orders", "user_activity")]
    folder = work_dir(spark, "test-churn")
    scores = churn_scores(spark, *parts, CUTOFF, folder)
    examples = customer_examples(*parts, CUTOFF)
    judged = scores.join(examples.where(held_out()), "customer_id")
    assert scores.count() == judged.count() == examples.where(held_out()).count() > 0
    assert scores.where("churn_probability between 0 and 1").count() == scores.count()
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(judged) >= 0.7
    settings = json.loads(fs.read_text(spark, f"{folder}/settings.json"))
    assert (settings["cutoff"], settings["features"]) == (CUTOFF, list(FEATURES))
    again = churn_model.score(PipelineModel.load(f"{folder}/model"), examples.where(held_out()))
    assert again.exceptAll(scores).count() == 0


def test_nobody_to_learn_from(spark):
    with pytest.raises(ValueError, match="to learn from"):
        churn_scores(spark, *tables(spark), "2020-01-01", work_dir(spark, "test-churn"))
