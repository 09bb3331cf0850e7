"""The rating model learns ratings from words, and is no worse than the majority class on stored reviews."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quire.operators import rating_model
from quire.plans import text as text_plans
from quire.sources.tables import read_table


def test_held_out_accuracy_and_error(spark, data_root):
    reviews = read_table(spark, f"{data_root}/sf0.1", "reviews")
    train, test = reviews.randomSplit([0.8, 0.2], seed=3)
    model = rating_model.fit_rating_model(train)
    rated = test.where(F.col("overall").between(1, 5))
    scored = rating_model.predict_ratings(model, rated, keep=["overall"])
    acc, mae = scored.select(
        F.avg((F.col("overall") == F.col("predicted_rating")).cast("double")),
        F.avg(F.abs(F.col("overall") - F.col("predicted_rating"))),
    ).first()
    counts = {r.overall: r["count"] for r in rated.groupBy("overall").count().collect()}
    n = sum(counts.values())
    major = max(counts, key=counts.get)
    major_acc = counts[major] / n
    major_mae = sum(abs(k - major) * c for k, c in counts.items()) / n
    assert acc >= major_acc - 0.02
    assert mae <= major_mae + 0.02


def test_ratings_that_words_show_are_learned(spark):
    # Made-up reviews: one word gives the rating, the rest is noise. Five stars are the commonest.
    rng = random.Random(4)
    told = {1: "awful", 2: "poor", 3: "fair", 4: "good", 5: "superb"}

    def reviews(n: int) -> list[tuple[float, str]]:
        stars = [rng.choice([1, 2, 3, 4, 5, 5, 5]) for _ in range(n)]
        return [(float(s), " ".join([*rng.choices(["plot", "paper", "cover", "author", "chapter"], k=6), told[s], told[s]])) for s in stars]

    schema = "overall double, reviewText string"
    model = rating_model.fit_rating_model(spark.createDataFrame(reviews(300), schema))
    scored = rating_model.predict_ratings(model, spark.createDataFrame(reviews(200), schema), keep=["overall"])
    right = scored.where("overall = predicted_rating").count()
    assert right >= 195


def test_every_submission_gets_a_rating(spark, data_root):
    base = f"{data_root}/odd"
    out = text_plans.review_rating_from_text(spark, base)
    subs = read_table(spark, base, "review_submissions")
    assert out.count() == subs.count()
    assert out.where(~F.col("predicted_rating").between(1, 5)).count() == 0
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
