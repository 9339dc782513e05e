"""Ratings, shared reviewers and nearby places against plain computations."""

import math

import numpy as np
import pytest

import oracle
from reviewlake.operators.fair_ratings import fair_business_ratings
from reviewlake.plans.sources import ReviewSources


def solve_ratings(rows, penalty=10.0):
    """The same least squares as one dense system over all businesses and users."""
    business, users = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = sum(r[2] for r in rows) / len(rows)
    design = np.zeros((len(rows), len(business) + len(users)))
    for i, (b, u, _) in enumerate(rows):
        design[i, business.index(b)] = design[i, len(business) + users.index(u)] = 1
    stars = np.array([r[2] for r in rows]) - mean
    numbers = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ stars)
    return {b: mean + n for b, n in zip(business, numbers)}


def test_fair_ratings_solve_the_whole_system(spark, data_root):
    reviews = ReviewSources(spark, f"{data_root}/odd").review_keys("business_id", "user_id", "stars")
    rows = [tuple(r) for r in reviews.where("stars IS NOT NULL AND user_id IS NOT NULL").select("business_id", "user_id", "stars").collect()]
    wanted = solve_ratings(rows)
    found = {r.business_id: r for r in fair_business_ratings(reviews).collect()}
    assert found.keys() == wanted.keys()
    assert all(abs(found[b].fair_stars - wanted[b]) < 1e-8 for b in wanted)
    assert sum(r.reviews for r in found.values()) == len(rows)


def test_fair_ratings_of_few_reviews(spark):
    schema = "review_id string, business_id string, user_id string, stars int"
    assert fair_business_ratings(spark.createDataFrame([], schema)).collect() == []
    rows = [("1", "a", "u", 5), ("2", "a", "u", 4), ("3", "b", "u", 1), ("4", "b", None, 5), ("5", "c", "v", None), ("6", "d", "w", 3)]
    found = {r.business_id: r for r in fair_business_ratings(spark.createDataFrame(rows, schema)).collect()}
    wanted = solve_ratings([r[1:] for r in rows if r[2] and r[3]])
    assert {b: round(r.fair_stars, 8) for b, r in found.items()} == {b: round(s, 8) for b, s in wanted.items()}
    assert (found["a"].reviews, found["a"].average_stars) == (2, 4.5)
    same = spark.createDataFrame([("1", "a", "u", 4), ("2", "b", "u", 4)], schema)
    assert {r.fair_stars for r in fair_business_ratings(same).collect()} == {4.0}
