"""A news classifier learned from delivered labels, so that new articles can be labelled offline.

The model is multinomial logistic regression over hashed word counts. Hashing fixes the size of the
model, whatever the vocabulary, and each training step is one distributed pass that adds up
gradients. It is an ordinary Spark ML pipeline: it can be stored, loaded elsewhere and applied to
any articles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ranking import running_total

WORD = r"[\p{L}\p{N}%]+"


def split_by_time(labelled: DataFrame, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The earlier ``share`` of the articles (rounded down) and the later rest, by publication time and identifier."""
    ordered = running_total(labelled, [F.col("published_at"), F.col("article_id")], 1, "_before")
    first = int(ordered.count() * share)
    return ordered.filter(F.col("_before") < first).drop("_before"), ordered.filter(F.col("_before") >= first).drop("_before")


def train(labelled: DataFrame, text_col: str = "full_text", label_col: str = "label", features: int = 1 << 16,
          steps: int = 20, penalty: float = 0.01) -> PipelineModel:
    """A pipeline that adds ``pred`` and its probability to articles, learned from the labels given.

    ``features`` is the number of hash buckets for words. Null texts count as empty. At least one
    labelled row is needed; with a single label the model always answers that one.
    """
    words = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, coalesce({text_col}, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORD, gaps=False),
        HashingTF(numFeatures=features, inputCol="_words", outputCol="_counts")]).fit(labelled)
    labels = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc").fit(labelled)
    learner = LogisticRegression(featuresCol="_counts", labelCol="_label", predictionCol="_best", probabilityCol="_odds",
                                 rawPredictionCol="_raw", family="multinomial", maxIter=steps, regParam=penalty, standardization=False)
    examples = labels.transform(words.transform(labelled)).select("_counts", "_label")
    name = IndexToString(inputCol="_best", outputCol="pred", labels=labels.labels)
    return PipelineModel(stages=[*words.stages, learner.fit(examples), name])


def classify(articles: DataFrame, model: PipelineModel) -> DataFrame:
    """``articles`` with ``pred``, the likeliest label, and ``confidence``, its probability."""
    judged = model.transform(articles).withColumn("confidence", F.array_max(vector_to_array("_odds")))
    return judged.select(*articles.columns, "pred", "confidence")
