"""A published keyword index after listing changes."""

from reviewlake.operators import index


def test_changed_index_equals_a_new_one(spark):
    schema = "business_id string, name string, categories string"
    before = spark.createDataFrame([("b1", "Taco House", "Bars"), ("b2", "Noodle House House", None), ("b3", "Same", "Food")], schema)
    after = spark.createDataFrame([("b1", "Taco Corner", "Bars"), ("b2", "House", None), ("b3", "Same", "Food"), ("b4", "Corner", "")], schema)
    changes = index.posting_changes(before, after)
    assert sorted(map(tuple, changes.collect())) == [
        ("corner", "b1", 0, 1), ("corner", "b4", 0, 1), ("house", "b1", 1, 0), ("house", "b2", 2, 1), ("noodle", "b2", 1, 0)]
    rows = lambda df: sorted((r.keyword, r.business_ids) for r in df.collect())
    of = lambda business: index.keyword_index(index.keyword_postings(business))
    assert rows(index.apply_posting_changes(of(before), changes)) == rows(of(after))
