"""Business ratings freed from how strict their reviewers are.

Stars are explained by the overall mean, an effect of the business and one of the reviewer. The effects
that fit best, with a penalty on large ones, solve a sparse system of linear equations with one row for each business and
user. The users' rows are eliminated, and the rest is solved by conjugate gradients: a step is two joins of the
(user, business) counts with a vector and two grouped sums, and steps go on until the residual is as small as asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.plans.learn import rating_inputs
from revmine.session import materialize
from revmine.sources import tables

#: Rows up to which a vector of effects is sent to all tasks: 22-letter ids and a number, about 100 bytes each in memory.
BROADCAST_ROWS = 500_000


def business_effects(cells: DataFrame, penalty: float = 5.0, tolerance: float = 1e-10, most: int = 1000) -> DataFrame:
    """(business_id, effect) of the businesses in ``cells`` (user_id, business_id, n, rest).

    ``n`` counts a user's reviews of a business and ``rest`` adds up their stars above the mean. The effects b, with a u for
    each user, minimise the sum of (stars - mean - b - u) squared plus ``penalty`` times all b and u squared.
    The solver stops when the residual, weighed by the diagonal, is ``tolerance`` of what it was. Convergence
    is certain, as the system is positive definite; more than ``most`` steps are an error.
    """
    def by(key: str) -> DataFrame:
        return cells.groupBy(key).agg(F.sum("n").alias("d"), F.sum("rest").alias("r")).withColumn("d", F.col("d") + F.lit(penalty))

    users = materialize(by("user_id"))
    sizes = {"user_id": users.count(), "business_id": cells.select("business_id").distinct().count()}
    sent = lambda vector, key: F.broadcast(vector) if sizes[key] <= BROADCAST_ROWS else vector
    weighed = materialize(cells.join(sent(users.select("user_id", F.col("d").alias("of_user")), "user_id"), "user_id").select("user_id", "business_id", "n", "of_user"))

    def through_users(user_values: DataFrame) -> DataFrame:
        """Per business, the sum over its reviews of their users' value ``t``."""
        return weighed.join(sent(user_values, "user_id"), "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("t")).alias("s"))

    explained = through_users(users.select("user_id", (F.col("r") / F.col("d")).alias("t")))
    right = by("business_id").join(explained, "business_id").select("business_id", "d", (F.col("r") - F.col("s")).alias("r"))
    state, first = right.select("business_id", "d", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("d")).alias("p")), None
    for _ in range(most):
        if first is None:
            state = materialize(state)
        met = weighed.join(sent(state.select("business_id", "p"), "business_id"), "business_id")
        shared = through_users(met.groupBy("user_id").agg((F.sum(F.col("n") * F.col("p")) / F.max("of_user")).alias("t")))
        step = materialize(state.join(shared, "business_id").withColumn("q", F.col("d") * F.col("p") - F.col("s")).drop("s"))
        rr, pq, rq, qq = step.agg(*(F.sum(F.expr(e)) for e in ("r * r / d", "p * q", "r * q / d", "q * q / d"))).first()
        first = rr if first is None else first
        if not rr or not pq:
            return step.select("business_id", F.col("x").alias("effect"))
        length = rr / pq
        after = max(rr - 2 * length * rq + length * length * qq, 0.0)
        left = F.col("r") - length * F.col("q")
        state = step.select("business_id", "d", (F.col("x") + length * F.col("p")).alias("x"), left.alias("r"), (left / F.col("d") + after / rr * F.col("p")).alias("p"))
        if after <= tolerance ** 2 * first:
            return state.select("business_id", F.col("x").alias("effect"))
    raise RuntimeError(f"no solution within {most} steps")


def reviewer_adjusted_ratings(reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Per business its reviews, their mean stars, and the mean freed from the habits of its reviewers.

    Reviews without a user, a business or one to five whole stars are left out; repeated rows count once.
    """
    rated = rating_inputs(reviews)
    mean = rated.agg(F.avg("stars")).first()[0]
    cells = rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    cells = materialize(cells.withColumn("rest", F.col("stars") - F.lit(mean) * F.col("n")))
    plain = cells.groupBy("business_id").agg(F.sum("n").alias("n_reviews"), (F.sum("stars") / F.sum("n")).alias("avg_stars"))
    return plain.join(business_effects(cells, penalty), "business_id").select(
        "business_id", "n_reviews", "avg_stars", (F.lit(mean) + F.col("effect")).alias("adjusted_stars"))


def reviewer_adjusted_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_adjusted_ratings(tables.reviews(spark, data_dir))
