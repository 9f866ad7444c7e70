"""A business's niche, learned from the words of its name."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import present
from leadloom.session import cut_lineage

FOLDS = 5
JOB_SOURCE = "upwork"


def _name_terms():
    """Words and pairs of neighbouring words of the lower-cased name."""
    words = F.filter(F.split(F.lower(F.coalesce("name", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    after = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.filter(F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    return F.concat(words, pairs)


def predict_niches(leads: DataFrame, niche_tags: DataFrame) -> DataFrame:
    """(id, fold, label, predicted) for every lead that is not a job.

    ``label`` is the category where it is a known niche. Labelled leads are predicted by a model of the other
    folds (id mod 5), all others by a model of every labelled lead. ``predicted`` is NULL where no lead could
    teach the model.
    """
    niches = niche_tags.select(F.col("niche").alias("label")).distinct()
    # The niches are a small fixed lookup, so their list may be held in the model.
    index = StringIndexer(inputCol="label", outputCol="niche", stringOrderType="alphabetAsc", handleInvalid="skip").fit(niches)
    names = F.array(*[F.lit(n) for n in index.labels])
    local = leads.filter(~F.col("source").eqNullSafe(JOB_SOURCE)).select(
        "id",
        F.pmod("id", F.lit(FOLDS)).cast("int").alias("fold"),
        F.when(F.col("category").isin(*index.labels), F.col("category")).alias("label"),
        _name_terms().alias("terms"),
    )
    terms = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 13)
    encoded = cut_lineage(terms.transform(local).drop("terms"))
    labelled = index.transform(encoded.filter(F.col("label").isNotNull()))

    def predicted(train: DataFrame, rows: DataFrame) -> DataFrame:
        if train.isEmpty():
            return rows.select("id", "fold", "label", F.lit(None).cast("string").alias("predicted"))
        model = NaiveBayes(featuresCol="features", labelCol="niche", smoothing=0.05).fit(train)
        return model.transform(rows).select("id", "fold", "label", F.get(names, F.col("prediction").cast("int")).alias("predicted"))

    out = predicted(labelled, encoded.filter(F.col("label").isNull()))
    for fold in range(FOLDS):
        out = out.unionByName(predicted(labelled.filter(F.col("fold") != fold), labelled.filter(F.col("fold") == fold)))
    return out


def fill_missing_categories(leads: DataFrame, predictions: DataFrame) -> DataFrame:
    """``leads`` with absent categories taken from ``predictions``; all else stays."""
    guess = predictions.select("id", "predicted")
    filled = F.when(present("category"), F.col("category")).otherwise(F.coalesce("predicted", "category"))
    return leads.join(guess, "id", "left").select(*[filled.alias(c) if c == "category" else F.col(c) for c in leads.columns])
