import math
import random

from pyspark.sql import functions as F

from orderlake.plans import recommend


def test_dense_ids_are_a_permutation(spark):
    values = spark.createDataFrame([(f"c{i % 997}",) for i in range(5000)] + [(None,)], "company string")
    ids = recommend.dense_ids(values.repartition(7), "company", "company_id").collect()
    assert sorted(r.company_id for r in ids) == list(range(997))
    assert len({r.company for r in ids}) == 997


def test_recommendations_follow_planted_blocks(spark):
    # Made-up ratings: companies in block b order only types of block b.
    rng = random.Random(7)
    rows = []
    blocks = 4
    for c in range(120):
        b = c % blocks
        types = [f"t{b}_{j}" for j in range(8)]
        for t in rng.sample(types, 5):
            rows.append((f"c{c}", t, float(rng.randint(1, 5))))
    ratings = spark.createDataFrame(rows, "company string, product_type string, rating double")
    company_ids = recommend.dense_ids(ratings, "company", "company_id").checkpoint()
    type_ids = recommend.dense_ids(ratings, "product_type", "type_id").checkpoint()
    training = recommend.training_set(ratings, company_ids, type_ids).checkpoint()
    model = recommend.fit(training, recommend.AlsParams(rank=8, max_iter=10))
    recs = recommend.recommend(model, training, company_ids, type_ids, n=3).collect()
    rated = {(c, t) for c, t, _ in rows}
    by_company = {}
    for r in recs:
        assert (r.company, r.product_type) not in rated
        assert math.isfinite(r.score)
        by_company.setdefault(r.company, []).append(r)
    in_block = total = 0
    for company, items in by_company.items():
        assert sorted(i.rank for i in items) == list(range(1, len(items) + 1))
        assert len(items) <= 3
        scores = [i.score for i in sorted(items, key=lambda i: i.rank)]
        assert scores == sorted(scores, reverse=True)
        b = int(company[1:]) % blocks
        in_block += sum(i.product_type.startswith(f"t{b}_") for i in items)
        total += len(items)
    assert total > 0 and in_block / total > 0.8
    factors = recommend.factors(model, company_ids, type_ids)
    assert factors.where(F.col("kind") == "company").count() == 120
    assert factors.where(F.col("kind") == "product_type").count() == 32
