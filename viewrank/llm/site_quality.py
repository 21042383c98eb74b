"""Classify documents by quality, with evidence from their text and from the site they come from."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.texts import column
from viewrank.sources.tables import stored

FEATURES = 1 << 16
# The text classifier is fitted on at most so many labelled documents.
TRAINING_ROWS = 20_000
# Each step of the fit sends all weights from every task, so a few tasks fit faster than many.
FIT_TASKS = 4
KEEP_FROM = 0.5
# So many texts' worth of the overall variance is added to what sites show.
PRIOR_TEXTS = 10

# Probabilities are kept this far from 0 and 1, so that sums of log odds stay finite.
_EDGE = 1e-6


def features(text: Column) -> Column:
    """The distinct words of a text, without punctuation, and the shapes of its white-space separated parts.

    A shape replaces runs of small and capital letters and of digits by one
    sign each, so it shows the punctuation, symbols and capitals of words never
    seen before.
    """
    text = F.coalesce(text, F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), r"\p{N}+", "0")
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"))
    shapes = F.transform(F.array_distinct(F.split(shape, r"\s+")), lambda s: F.concat(F.lit("\t"), s))
    return F.concat(words, shapes)


def _vectors(df: DataFrame, text: str) -> DataFrame:
    hashed = HashingTF(inputCol="__words", outputCol="__features", numFeatures=FEATURES, binary=True)
    return hashed.transform(df.withColumn("__words", features(column(text).cast("string")))).drop("__words")


def fit_text_classifier(labelled: DataFrame, text: str = "text", label: str = "good", rows: int = TRAINING_ROWS) -> LogisticRegressionModel | None:
    """A logistic regression on ``features``, from at most ``rows`` labelled texts.

    Rows without a label are ignored, and copies of a text count once (good only
    if all are).  The texts with the smallest hashes are used, so every run
    fits the same model.  Without any labelled text there is no model (None).
    """
    known = labelled.select(
        F.coalesce(column(text).cast("string"), F.lit("")).alias("text"), column(label).cast("double").alias("label")
    ).filter(F.col("label").isNotNull())
    known = known.withColumn("hash", F.xxhash64("text"))
    last = known.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    if last is None:
        return None
    sample = known.filter(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    vectors = stored(_vectors(sample, "text").select("__features", "label"), "classifier")
    model = LogisticRegression(
        featuresCol="__features", regParam=0.0005, elasticNetParam=0.5, maxIter=40, tol=1e-4, standardization=False
    )
    return model.fit(vectors.coalesce(FIT_TASKS))


def score_texts(df: DataFrame, model: LogisticRegressionModel | None, text: str = "text") -> DataFrame:
    """``df`` with ``text_score``, the probability that a text is good by its words; 0.5 without a model."""
    if model is None:
        return df.withColumn("text_score", F.lit(0.5))
    quiet = model.copy().setFeaturesCol("__features").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("__p")
    scored = quiet.transform(_vectors(df, text))
    return scored.withColumn("text_score", vector_to_array("__p")[1]).drop("__p", "__features")


def classify(
    df: DataFrame,
    model: LogisticRegressionModel | None,
    text: str = "text",
    host: str = "source",
    path: str = "lang",
    keep_from: float = KEEP_FROM,
    keep=None,
) -> DataFrame:
    """``df`` with ``text_score``, ``site_score``, ``quality`` and ``kept``.

    ``text_score`` is the classifier's probability that the text is good.
    ``site_score`` is what the other texts of the site's part (``host`` and
    ``path``) let expect of it: their mean score, shrunk towards that of the
    host's other texts, which is shrunk towards the mean of all others.  Each
    level's shrinking is estimated from the data: the fewer texts a site has,
    and the less sites differ beyond what chance explains, the closer it stays
    to the level above, and a site with no other text is taken at that level.
    ``quality`` adds to the text's log odds those of its site relative to the
    mean of all, and ``kept`` says whether it reaches ``keep_from``.

    ``keep`` names the columns to return besides the new ones, all by default.
    Null hosts and paths are sites of their own.  A null text is scored as an
    empty one.  Repeated rows count repeatedly and get equal results; columns
    of the new names are replaced; an empty table stays empty.  Without a model
    nothing speaks against a text: all have the quality 0.5 and are kept by default.

    Texts are scored once; the scores are stored with the kept columns.
    """
    taken = {"text_score", "site_score", "quality", "kept"}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    given = df.select(
        *[column(c) for c in kept], column(text).alias("__text"), column(host).alias("__host"), column(path).alias("__path")
    )
    scored = stored(score_texts(given, model, "__text").drop("__text"), "text-scores")
    named = with_site_scores(scored)
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("site_score")) - _log_odds(F.col("__mean"))
    return named.select(*[column(c) for c in kept], "text_score", "site_score", (1 / (1 + F.exp(-odds))).alias("quality")).withColumn(
        "kept", F.col("quality") >= keep_from
    )


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), p))
    return F.log(p / (1 - p))


def with_site_scores(scores: DataFrame) -> DataFrame:
    """``scores`` (with ``__host``, ``__path`` and ``text_score``) with ``site_score`` and ``__mean``, the mean of all others.

    Only sums per site leave the first aggregation, which is combined before
    the shuffle, so a site with a third of all texts costs no more than others.
    """
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")]
    paths = stored(
        scores.groupBy("__host", "__path").agg(
            F.count("text_score").alias("n"),
            F.sum("text_score").alias("total"),
            F.sum(F.col("text_score") * F.col("text_score")).alias("squares"),
        ),
        "site-scores",
    )
    hosts = paths.groupBy("__host").agg(*sums)
    everything = hosts.agg(*sums).first()
    n, total = everything["n"] or 0, everything["total"] or 0.0
    mean = total / n if n else 0.5
    spread = max((everything["squares"] or 0.0) - total * mean, 0.0) / max(n - 1, 1)

    of_host = hosts.withColumn("above", F.lit(mean))
    host_weight = _prior_weight(of_host, spread)
    above = of_host.select("__host", ((F.col("total") + host_weight * mean) / (F.col("n") + host_weight)).alias("above"))
    sites = paths.join(above.withColumnRenamed("__host", "__of"), F.col("__host").eqNullSafe(F.col("__of"))).drop("__of")
    path_weight = _prior_weight(sites, spread)

    host_sums = hosts.select(F.col("__host").alias("__of"), F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    site_sums = paths.join(host_sums, F.col("__host").eqNullSafe(F.col("__of"))).select(
        F.col("__host").alias("__of"), F.col("__path").alias("__at"), "n", "total", "host_n", "host_total"
    )
    own = F.col("text_score")
    joined = scores.join(
        site_sums, F.col("__host").eqNullSafe(F.col("__of")) & F.col("__path").eqNullSafe(F.col("__at")), "left"
    )
    others = (F.lit(total) - own) / F.lit(n - 1) if n > 1 else F.lit(0.5)
    host_score = (F.col("host_total") - own + host_weight * others) / (F.col("host_n") - 1 + host_weight)
    site_score = (F.col("total") - own + path_weight * host_score) / (F.col("n") - 1 + path_weight)
    return joined.withColumn("site_score", site_score).withColumn("__mean", others)


def _prior_weight(groups: DataFrame, spread: float) -> float:
    """How many texts the level above counts for, by the method of moments.

    It is the variance within groups over the variance between their true
    means, which is what the variance of observed means has beyond chance.
    Groups of one text say nothing of the variance within; so that a few texts
    do not settle it, ``spread``, the variance of all, counts for ``PRIOR_TEXTS``.
    """
    mean = F.col("total") / F.col("n")
    sums = groups.agg(
        F.sum(F.col("squares") - F.col("total") * mean).alias("within"),
        F.sum(F.col("n") * (mean - F.col("above")) * (mean - F.col("above"))).alias("between"),
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
    ).first()
    if not sums["n"]:
        return 1.0
    within = max((sums["within"] + PRIOR_TEXTS * spread) / (sums["n"] - sums["groups"] + PRIOR_TEXTS), 1e-9)
    between = (sums["between"] - sums["groups"] * within) / sums["n"]
    return within / max(between, within * 1e-6)
