from orderlake.plans import views


def test_order_view_is_shared_across_sessions(spark):
    info = spark.createDataFrame([("0021", "甲公司", "2022-01-01", "云主机"), ("9999", None, None, None)],
                                 "row_key string, company string, order_date string, product_type string")
    name = views.register_order_view(info)
    other = spark.newSession()
    rows = {tuple(r) for r in views.pairs_sql(other, name).collect()}
    assert rows == {("甲公司", "云主机"), (None, None)}


def test_feedback_views_stay_in_their_session(spark):
    surveys = spark.createDataFrame([("甲公司", "5", "d")], "company string, overall_feeling string, survey_date string")
    complaints = spark.createDataFrame([("d", "甲公司", "云主机")],
                                       "complaint_date string, company string, complaint_product string")
    views.register_feedback_views(surveys, complaints)
    assert spark.table(views.SATISFACTION_VIEW).count() == 1
    assert spark.table(views.COMPLAINT_VIEW).count() == 1
    assert not spark.newSession().catalog.tableExists(views.SATISFACTION_VIEW)
