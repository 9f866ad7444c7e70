"""Which contacted leads turn into wins: a cross-validated logistic model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import present
from leadloom.session import cut_lineage

CATEGORICAL = ("source", "category", "city", "priority")
PRESENCE = ("phone", "whatsapp", "email", "website")
FOLDS = 5


def win_features(leads: DataFrame) -> DataFrame:
    """Model inputs: categorical fields (NULL as its own level), score, contactable and
    which contact fields are present. Status and contact dates are never inputs."""
    return leads.select(
        "id",
        *[F.coalesce(F.col(c), F.lit("<none>")).alias(f"f_{c}") for c in CATEGORICAL],
        F.col("score").cast("double").alias("f_score"),
        F.col("contactable").cast("double").alias("f_contactable"),
        *[present(c).cast("double").alias(f"f_has_{c}") for c in PRESENCE],
    )


def _featurizer() -> FeatureHasher:
    """Fields as one vector. Values are hashed, not indexed: cities and categories are free text without a bound."""
    columns = [f"f_{c}" for c in CATEGORICAL] + ["f_score", "f_contactable"] + [f"f_has_{c}" for c in PRESENCE]
    return FeatureHasher(inputCols=columns, outputCol="features", numFeatures=1 << 14)


def _classifier() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=40)


def labelled_leads(leads: DataFrame) -> DataFrame:
    """Leads ever contacted, with label 1 for ``won`` and their fold (id mod 5)."""
    reached = leads.filter(F.col("contacted_at").isNotNull())
    labels = reached.select(
        "id",
        F.coalesce(F.col("status") == "won", F.lit(False)).cast("int").alias("label"),
        F.pmod(F.col("id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    return win_features(reached).join(labels, "id")


def _p_win(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


def win_probability_model(leads: DataFrame) -> DataFrame:
    """(id, fold, label, p_win): each fold scored by a model fit on the other folds."""
    labelled = labelled_leads(leads)
    encoded = cut_lineage(_featurizer().transform(labelled).select("id", "fold", "label", "features"))
    parts = []
    for fold in range(FOLDS):
        model = _classifier().fit(encoded.filter(F.col("fold") != fold))
        scored = model.transform(encoded.filter(F.col("fold") == fold))
        parts.append(scored.select("id", "fold", "label", _p_win(scored).alias("p_win")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of p_win against label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_win", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col("p_win").cast("double"), F.col("label").cast("double")))


def score_open_leads(leads: DataFrame) -> DataFrame:
    """(id, p_win) for contactable ``new`` leads, from a model fit on every labelled lead."""
    labelled = labelled_leads(leads)
    model = Pipeline(stages=[_featurizer(), _classifier()]).fit(labelled)
    open_leads = leads.filter((F.col("status") == "new") & (F.col("contactable") == F.lit(True)))
    scored = model.transform(win_features(open_leads))
    return scored.select("id", _p_win(scored).alias("p_win"))
