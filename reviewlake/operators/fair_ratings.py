"""Business ratings corrected for how generous or strict each reviewer is.

A review's stars are explained as the overall mean, plus a number of its business, plus
a number of its user. These numbers make the squared errors, plus ``penalty`` times
their own squares, smallest. With the users' numbers written in terms of the businesses',
one linear equation a business is left. Conjugate gradients solve them: each step
sends the businesses' numbers to their users and back, as two joins and two sums over
the distinct (business, user) pairs, so nothing but a few totals reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import reliable_checkpoint

#: A business or user with so many reviews keeps half of its deviation from the mean.
PENALTY = 10.0
#: No business's number is further than this from the exact solution, rounding aside.
TOLERANCE = 1e-9


def _through_users(pairs: DataFrame, numbers: DataFrame, column: str, penalty: float) -> DataFrame:
    """``business_id`` and ``pull``: what the users of each business take over from the businesses' ``column``."""
    users = (pairs.join(numbers.select("business_id", column), "business_id").groupBy("user_id")
             .agg((F.sum(F.col(column) * F.col("n")) / (F.sum("n") + penalty)).alias("own")))
    return pairs.join(users, "user_id").groupBy("business_id").agg(F.sum(F.col("own") * F.col("n")).alias("pull"))


def fair_business_ratings(reviews: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """Per business: ``reviews``, ``average_stars`` and ``fair_stars``, the mean of all stars plus the business's number.

    ``reviews`` holds one row per review_id. Reviews without stars or user are left
    out, and businesses that have no others. Several reviews of one business by one user all count.
    """
    rated = reviews.where("stars IS NOT NULL AND user_id IS NOT NULL")
    pairs = reliable_checkpoint(rated.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").cast("double").alias("total")))
    count, total = pairs.agg(F.sum("n"), F.sum("total")).first()
    mean = total / count if count else 0.0

    above = F.col("total") - mean * F.col("n")
    users = pairs.groupBy("user_id").agg((F.sum(above) / (F.sum("n") + penalty)).alias("own"))
    business = pairs.join(users, "user_id").groupBy("business_id").agg(
        F.sum("n").alias("reviews"), F.sum("total").alias("total"), F.sum(above - F.col("own") * F.col("n")).alias("rest"))
    # number: the solution so far; rest: by how much its equation is missed; step: where to look next.
    weight = F.col("reviews") + penalty
    state = business.withColumns({"number": F.lit(0.0), "step": F.col("rest") / weight})
    while True:
        pulled = _through_users(pairs, state, "step", penalty)
        state = reliable_checkpoint(state.join(pulled, "business_id").withColumn("change", weight * F.col("step") - F.col("pull")))
        size, missed, along, crossed, changed = state.agg(
            F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / weight), F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("rest") * F.col("change") / weight), F.sum(F.col("change") ** 2 / weight)).first()
        # The equations' matrix is at least ``penalty`` in every direction, which bounds the error.
        if not size or size ** 0.5 <= penalty * tolerance:
            break
        length = missed / along
        turn = max(missed - 2 * length * crossed + length**2 * changed, 0.0) / missed
        rest = F.col("rest") - length * F.col("change")
        state = state.select("business_id", "reviews", "total", (F.col("number") + length * F.col("step")).alias("number"),
                             rest.alias("rest"), (rest / weight + turn * F.col("step")).alias("step"))
    return state.select("business_id", "reviews", (F.col("total") / F.col("reviews")).alias("average_stars"),
                        (mean + F.col("number")).alias("fair_stars"))
