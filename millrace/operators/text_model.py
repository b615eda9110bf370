"""Text classification with Spark ML: hashed word and character n-grams."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_tokens(text: F.Column) -> F.Column:
    """Lower-cased words of a short text plus the character trigrams of each word.

    Trigrams let the model use parts of invented or non-space-separated words
    (such as Chinese names) that whole-word features would miss.
    """
    words = F.filter(F.split(F.lower(F.trim(text)), "\\s+"), lambda w: w != "")
    trigrams = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))),
        lambda i: F.concat(F.lit("#"), F.substring(w, i, 3)))))
    return F.concat(words, trigrams)


def train_text_classifier(train: DataFrame, text: str, label: str, features: int = 1 << 14,
                          smoothing: float = 0.1):
    """Fit a multinomial naive Bayes model on ``text`` to predict integer ``label``.

    Features are hashed counts of words, adjacent word pairs and character
    trigrams. Training is one distributed aggregation of feature counts per
    label; only the per-label totals (labels x features, dense) reach the
    driver, so ``features`` bounds that model size.
    """
    prepared = train.select(name_tokens(F.col(text)).alias("tokens"),
                            F.col(label).cast("string").alias("label_text"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        HashingTF(numFeatures=features, inputCol="tokens", outputCol="tf_tokens"),
        HashingTF(numFeatures=features, inputCol="pairs", outputCol="tf_pairs"),
        _Assembler(),
        NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features",
                   labelCol="label"),
    ])
    return pipeline.fit(prepared)


def predict_text_classifier(model, rows: DataFrame, text: str) -> DataFrame:
    """Add ``prediction`` (the predicted integer label) to ``rows``.

    The model predicts a class index; the fitted label indexer's label list
    (one entry per class) maps it back to the label value.
    """
    labels = model.stages[0].labels
    prepared = rows.withColumn("tokens", name_tokens(F.col(text))).withColumn(
        "label_text", F.lit(labels[0]))
    out = model.transform(prepared)
    lookup = F.array(*[F.lit(int(v)) for v in labels])
    return out.withColumn("prediction", F.get(lookup, F.col("prediction").cast("int"))).drop(
        "tokens", "pairs", "tf_tokens", "tf_pairs", "features", "rawPrediction", "probability",
        "label", "label_text")


def _Assembler():
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=["tf_tokens", "tf_pairs"], outputCol="features")
