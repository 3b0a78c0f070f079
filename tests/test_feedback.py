from collections import Counter

import pytest

from orderlake import jobs
from orderlake.functions import decode_gbk
from orderlake.operators import feedback as fb
from orderlake.plans import ratings
from orderlake.sources import feedback as src
from tests import brute
from tests.helpers import line_table, rows_of


def test_feedback_cleaning_cases(spark):
    surveys = line_table(spark, {"survey/narrow/s.csv": ["company,wholefeeling,investigatedate",
                                                           "甲公司,,d", ",5,d", '"乙,公司", 4,d', ""]})
    got = rows_of(fb.clean_satisfaction(src.read_satisfaction(surveys)),
                  ["company", "overall_feeling", "survey_date"])
    assert got == Counter({(None, "5", "d"): 1, ("乙,公司", " 4", "d"): 1})
    complaints = line_table(spark, {"complaint/narrow/c.csv": [
        "h,h,h", "d,,云主机", "d,甲公司,无", "d,甲公司,", "d,甲公司,云存储", "d,甲公司, 无"]})
    got = rows_of(fb.clean_complaints(src.read_complaints(complaints)), ["company", "complaint_product"])
    assert got == Counter({("甲公司", "云存储"): 1, ("甲公司", " 无"): 1})


def test_wide_reading_shifts_on_quoted_comma(spark):
    full = ["集团名称" + ",x" * 16, 'A公司,id,p,c,x,"意见,很多",1,2,3,4,5,1,2,3,4,2022-01-01,z',
            "B公司" + ",y" * 13 + ",5,2022-02-02,z", "short,line"]
    lines = line_table(spark, {"survey/full/f.csv": full})
    wide = {r.company: r for r in src.satisfaction_wide(lines).collect()}
    assert set(wide) == {"A公司", "B公司"}
    assert wide["A公司"].overall_feeling == "3" and wide["B公司"].overall_feeling == "5"
    parsed = {r.company: r for r in src.read_satisfaction(lines).collect()}
    assert parsed["A公司"].overall_feeling == "4" and parsed["A公司"].survey_date == "2022-01-01"


def test_rating_examples(spark):
    orders = spark.createDataFrame([("k1", "甲公司", "云主机"), ("k2", "乙公司", "云主机")],
                                   "row_key string, company string, product_type string")
    surveys = spark.createDataFrame([("甲公司", "4"), ("甲公司", " 5"), ("甲公司", "满意")],
                                    "company string, overall_feeling string")
    complaints = spark.createDataFrame([("甲公司", "云主机")], "company string, complaint_product string")
    got = {r.company: r for r in ratings.adjusted_ratings(orders, surveys, complaints).collect()}
    assert (got["甲公司"].penalty, got["甲公司"].rating) == (1, 0.45)
    assert (got["乙公司"].penalty, got["乙公司"].rating) == (0, 0.6)


def _decoded(spark, path):
    df = spark.read.parquet(path)
    return df.withColumn("text", decode_gbk("line")).select(
        "file_path", "line_no", "delivered_at", "text").toPandas()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feedback_and_ratings_match_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    surveys = brute.parse_feedback(_decoded(spark, f"{data}/survey_files.parquet"),
                                   {"survey/narrow/": [0, 1, 2], "survey/full/": [0, 14, 15]})
    complaints = brute.parse_feedback(_decoded(spark, f"{data}/complaint_files.parquet"),
                                      {"complaint/narrow/": [0, 1, 2], "complaint/full/": [0, 6, 10]})
    assert rows_of(jobs.read_satisfaction(spark, data)) == Counter(surveys)
    assert rows_of(jobs.read_complaints(spark, data)) == Counter(complaints)
    lines = _decoded(spark, f"{data}/order_files.parquet")
    cells = spark.read.parquet(f"{data}/store_cells.parquet").toPandas()
    expected = brute.adjusted_ratings(brute.load_all_orders(lines, cells), surveys, complaints)
    got = rows_of(jobs.adjusted_ratings_plan(spark, data))
    assert got == Counter((c, t, *v) for (c, t), v in expected.items())
