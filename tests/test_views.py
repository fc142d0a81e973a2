"""KPI views are readable from SQL and masking only changes the name column."""

from martflow import queries as Q


def test_kpi_views_answer_sql(spark, small_dir):
    names = Q.publish_kpi_views(spark, small_dir)
    for name in names:
        assert spark.sql(f"SELECT * FROM {name}").columns == getattr(Q, name)(spark, small_dir).columns
    row = spark.sql("SELECT total_customers, churned_customers FROM churn_rate").first()
    assert row.churned_customers <= row.total_customers


def test_masking_keeps_rows_and_other_columns(spark, small_dir):
    clear = Q.masked_customer_dimension(spark, small_dir, role="ADMIN")
    masked = Q.masked_customer_dimension(spark, small_dir)
    a = {r.customer_sk: r for r in clear.collect()}
    b = {r.customer_sk: r for r in masked.collect()}
    assert a.keys() == b.keys()
    for sk, r in a.items():
        m = b[sk]
        assert m.name == (None if r.name is None else r.name[:1] + "***")
        assert (m.customer_id, m.city, m.signup_date, m.is_current) == (r.customer_id, r.city, r.signup_date,
                                                                          r.is_current)
