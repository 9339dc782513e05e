"""A quality classifier made of rules.

Shallow trees are grown over statistics of labelled texts. Every path from a
root is a rule, a conjunction of thresholds. A logistic regression with an L1
penalty weighs the rules and drops most of them; those left become one column
expression, so scoring a corpus needs no model object and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.text import read_documents
from reviewlake.session import reliable_checkpoint

#: Labelled documents from which the rules are learnt, at most.
TRAINING_ROWS = 20_000
#: Documents with a lower score are rejected.
ACCEPT_SCORE = 0.3
#: A label is held out of training when the remainder of its id's CRC-32 is 0.
FOLDS = 5

Condition = tuple[str, bool, float]  # statistic, whether it must exceed the threshold, threshold


@dataclass(frozen=True)
class RuleModel:
    """``rules`` with their weights; the score is the logistic function of
    ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, within: str = "") -> Column:
        """The score as an expression over the statistics' columns, or the
        fields of the struct column ``within``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule, within), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Condition, ...], within: str = "") -> Column:
    found = F.lit(True)
    for name, above, threshold in rule:
        value = F.col(f"{within}.{name}" if within else name)
        found = found & ((value > threshold) if above else (value <= threshold))
    return found


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a non-null text, all 0 for an empty one."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    chars = F.greatest(F.char_length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    share = lambda marks: (F.char_length(text) - F.char_length(F.regexp_replace(text, marks, ""))) / chars
    return {
        "log_words": F.log1p(F.size(words).cast("double")),
        "word_length": F.char_length(text) / n_words,
        "distinct_share": F.size(F.array_distinct(words)) / n_words,
        "capital_share": share(r"\p{Lu}+"),
        "mark_share": share(r"[^\p{L}\p{N}\s.,;:'\"()?-]+"),
        "digit_share": share(r"[0-9]+"),
    }


#: Their names, in the order in which the trees number them.
STATISTICS = ("log_words", "word_length", "distinct_share", "capital_share", "mark_share", "digit_share")


def _tree_paths(debug_string: str) -> list[tuple[Condition, ...]]:
    """Every path from a root to a node below it, from the printed trees."""
    found: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in debug_string.splitlines():
        if "Tree " in line:
            path = []
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (STATISTICS[int(m[2])], m[3] == ">", float(m[4]))))
            found[tuple(condition for _, condition in path)] = None
    return list(found)


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.0005) -> RuleModel:
    """Learn rules from the statistics and ``label`` (0.0 or 1.0) of each row.
    With labels of one kind only, the model is their smoothed share."""
    counts = dict(labelled.groupBy("label").count().collect())
    bad, good = counts.get(0.0, 0), counts.get(1.0, 0)
    if not bad or not good:
        return RuleModel(math.log((good + 1) / (bad + 1)), ())
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(rows)
    paths = _tree_paths(forest.toDebugString)
    flags = labelled.select("label", *[_holds(p).cast("double").alias(f"rule_{i}") for i, p in enumerate(paths)])
    flags = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(flags)
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple((p, w) for p, w in zip(paths, weights, strict=True) if w))


def _remainder(id_col: Column) -> Column:
    return F.crc32(id_col.cast("string")) % FOLDS


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Learn from up to ``rows`` labelled documents that are not held out.
    Ids that are null or labelled both ways are left out."""
    known = (labels.where(F.col("quality").isin(0, 1) & (_remainder(F.col("doc_id")) != 0))
             .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
             .where("label = other").orderBy(F.xxhash64("doc_id")).limit(rows).select("doc_id", F.col("label").cast("double")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
    # The texts are read by as many tasks as they have splits; the few rows left are then put together.
    return fit_rules(reliable_checkpoint(texts.select("label", *_named(text_statistics(F.col("text"))))).coalesce(8))


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def score_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """One row per document: doc_id and score, higher for better texts. Null counts as empty."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", *_named(text_statistics(F.col("text")))).select("doc_id", model.score().alias("score"))


def keep_good(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The documents that are not rejected, with all columns."""
    statistics = F.struct(*_named(text_statistics(F.coalesce("text", F.lit("")))))
    return docs.withColumn("_statistics", statistics).where(model.score("_statistics") >= ACCEPT_SCORE).drop("_statistics")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, with rules learnt from the labels."""
    docs = read_documents(spark, data_dir)
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    held_out = F.coalesce(_remainder(F.col("doc_id")) == 0, F.lit(False))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
