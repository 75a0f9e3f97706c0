"""Rating models learned from review text, with Spark ML.

Text is the cleaned review text split into lower-case words and hashed into a
fixed-width term-count vector (no vocabulary pass, so the feature width does
not grow with the data).  The model is multinomial naive Bayes over the five
star values: training is one distributed aggregation of word counts per star
(a single pass, nothing cached), scoring is a projection, and the model is a
fixed-size 5 x FEATURES table whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow.functions.text import NON_WORD_RUN, has_kept_char, strip_text

FEATURES = 1 << 15
# Additive smoothing of the per-star word counts.
SMOOTHING = 0.1
CUTOFF_2025 = 1735689600  # 2025-01-01T00:00:00Z in seconds
# Weight of the empty row that declares each star a class (see ``fit``).
_CLASS_WEIGHT = 1e-9


def labelled(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows with a rating 1 to 5 and non-empty cleaned text, with ``text`` and ``label``.

    The emptiness test looks for one kept character instead of comparing the
    cleaned text, so the text is cleaned once per row, in the projection.
    """
    return (rated.filter(F.col(rating).between(1, 5) & has_kept_char("reviewText"))
            .withColumn("text", strip_text("reviewText"))
            .withColumn("label", (F.col(rating) - 1).cast("double")))


def featurize(df: DataFrame) -> DataFrame:
    """Add ``tf``, the hashed word counts of ``text``; stateless, so no pass."""
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=NON_WORD_RUN, toLowercase=True)
    counts = HashingTF(inputCol="_words", outputCol="tf", numFeatures=FEATURES)
    return counts.transform(words.transform(df)).drop("_words")


def fit(features: DataFrame, smoothing: float = SMOOTHING) -> NaiveBayesModel:
    """Train on featurized rows: one aggregation of word counts per star.

    Spark's naive Bayes indexes its classes by the labels it sees (and skips
    rows of weight zero), so one empty row per star with a negligible weight
    is added: every star is then a class (probability index k is always star
    k + 1), and a star with no training rows gets, to within that weight, the
    smoothed estimate of a class with no counts.
    """
    stars = features.sparkSession.createDataFrame(
        [(float(k), SparseVector(FEATURES, {}), _CLASS_WEIGHT) for k in range(5)],
        T.StructType([T.StructField("label", T.DoubleType()), T.StructField("tf", VectorUDT()),
                      T.StructField("weight", T.DoubleType())]))
    train = features.select("label", "tf", F.lit(1.0).alias("weight")).unionByName(stars)
    return NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="tf", labelCol="label",
                      weightCol="weight").fit(train)


def score(model: NaiveBayesModel, features: DataFrame, prob: str = "probability") -> DataFrame:
    """Add the class-probability vector ``prob`` (and only that) to featurized rows."""
    raw, pred = f"_{prob}_raw", f"_{prob}_pred"
    m = model.copy().setProbabilityCol(prob).setRawPredictionCol(raw).setPredictionCol(pred)
    return m.transform(features).drop(raw, pred)


def median_star(prob: Column) -> Column:
    """Star rating at the median of a class-probability vector (minimises absolute error)."""
    p = vector_to_array(prob)
    cum = []
    total = F.lit(0.0)
    for k in range(5):
        total = total + p[k]
        cum.append(total)
    return F.coalesce(*[F.when(c >= 0.5, F.lit(k + 1)) for k, c in enumerate(cum)], F.lit(5)).cast("int")


def expected_star(prob: Column) -> Column:
    """Expected star rating under a class-probability vector.

    ``prob`` appears once in the expression, so a filter on the result that
    Catalyst pushes below the projection still evaluates the model once.
    """
    return F.aggregate(vector_to_array(prob), F.struct(F.lit(0.0).alias("sum"), F.lit(1).alias("star")),
                       lambda acc, p: F.struct((acc["sum"] + p * acc["star"]).alias("sum"),
                                               (acc["star"] + 1).alias("star")),
                       lambda acc: acc["sum"])


def rating_from_text(rated: DataFrame, cutoff: int = CUTOFF_2025) -> DataFrame:
    """Train on reviews before ``cutoff``, predict the star rating of the later ones."""
    data = featurize(labelled(rated).filter(F.col("unixReviewTime").isNotNull()))
    model = fit(data.filter(F.col("unixReviewTime") < cutoff))
    return (score(model, data.filter(F.col("unixReviewTime") >= cutoff))
            .select("asin", "reviewerID", "unixReviewTime", F.col("rating").cast("int").alias("actual"),
                    median_star(F.col("probability")).alias("predicted")))


def rating_text_mismatch(rated: DataFrame, gap: float = 2.5, folds: int = 2) -> DataFrame:
    """Reviews whose text reads far more positive or negative than their stars.

    Every review is scored by a model that did not see it (``folds``-way
    cross-fitting on a hash of the review's key and raw text), so the score
    reflects the text, not a memorised label.  Each fold's model is one
    training pass; all rows are then scored in one more pass, each taking the
    probabilities of the model that left its fold out.  A review is flagged
    when the expected stars of its text differ from its rating by at least
    ``gap``.
    """
    fold = F.pmod(F.xxhash64("asin", "reviewerID", "unixReviewTime", "reviewText"), F.lit(folds))
    data = featurize(labelled(rated).withColumn("_fold", fold))
    scored = data
    for k in range(folds):
        scored = score(fit(data.filter(F.col("_fold") != k)), scored, prob=f"_p{k}")
    prob = F.coalesce(*[F.when(F.col("_fold") == k, F.col(f"_p{k}")) for k in range(folds)])
    s = scored.withColumn("text_score", expected_star(prob))
    d = F.col("text_score") - F.col("rating")
    return (s.filter(F.abs(d) >= gap)
            .select("asin", "reviewerID", "unixReviewTime", F.col("rating").cast("int").alias("rating"),
                    "text_score",
                    F.when(d > 0, F.lit("text more positive")).otherwise(F.lit("text more negative"))
                    .alias("direction")))


def _sentiment(prob: Column, priors: list[float]) -> Column:
    """Weight of the high stars less that of the low ones, as if all stars were equally common: -1 to 1."""
    p = vector_to_array(prob)
    return F.aggregate(F.arrays_zip(p.alias("p"), F.array(*[F.lit(1 / x) for x in priors]).alias("w")),
                       F.struct(F.lit(0.0).alias("all"), F.lit(0.0).alias("lean"), F.lit(0).alias("k")),
                       lambda acc, x: F.struct((acc["all"] + x["p"] * x["w"]).alias("all"),
                                               (acc["lean"] + F.signum(acc["k"] - 2) * x["p"] * x["w"]).alias("lean"), (acc["k"] + 1).alias("k")),
                       lambda acc: acc["lean"] / acc["all"])


def summary_text_agreement(rated: DataFrame, sure: float = 0.5, folds: int = 2, smoothing: float = 0.01) -> DataFrame:
    """Sentiment of every review's text and summary, from -1 to 1, and whether they clearly disagree.

    A text is scored by a model of the reviews whose text falls into another
    fold, and folds go by the cleaned text alone: equal texts get equal scores
    whatever their stars, as text or as summary.  Little smoothing keeps words
    that no star has seen from counting for the stars with few reviews.
    Reviews without text or summary have no row.
    """
    fold = lambda c: F.pmod(F.xxhash64(c), F.lit(folds))
    known = featurize(labelled(rated)).withColumn("fold", fold("text"))
    models = [fit(known.where(F.col("fold") != k), smoothing) for k in range(folds)]
    rows = (rated.where(has_kept_char("reviewText") & has_kept_char("summary"))
            .select("asin", "reviewerID", "unixReviewTime", strip_text("reviewText").alias("body"), strip_text("summary").alias("head")))
    for name in ("body", "head"):
        rows = featurize(rows.withColumnRenamed(name, "text"))
        for k, model in enumerate(models):
            rows = score(model, rows, f"_p{k}")
        lean = [F.when(fold("text") == k, _sentiment(F.col(f"_p{k}"), [math.exp(x) for x in m.pi])) for k, m in enumerate(models)]
        rows = rows.withColumn(f"{name}_lean", F.coalesce(*lean)).drop("text", "tf", *[f"_p{k}" for k in range(folds)])
    low, high = F.least("body_lean", "head_lean"), F.greatest("body_lean", "head_lean")
    return rows.select("asin", "reviewerID", "unixReviewTime", F.col("body_lean").alias("text_sentiment"), F.col("head_lean").alias("summary_sentiment"),
                       ((high >= sure) & (low <= -sure)).alias("disagree"))
