"""Train models on stored classifications to predict persona and confidence score from bio text alone."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, get, lit, when

from guildbook import vocabulary
from guildbook.learning.features import extract_bio_terms
from guildbook.operators.profiles import current_personas
from guildbook.sources.scratch import checkpoint
from guildbook.sources.store import Store

_HASHED_TERMS = 1 << 15
# Round for reproducibility: digits beyond this precision depend on task completion order.
_DIGITS = 6
_TRAINING_FILTER = "label IS NOT NULL AND NOT held_out"


def _build_examples(store: Store, label: Column) -> DataFrame:
    labels = current_personas(store).select("member_id", label.alias("label"))
    return checkpoint(
        extract_bio_terms(store.members).join(labels, "member_id", "left")
    )


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASHED_TERMS, binary=True
    )


def train_persona_classifier(store: Store, model_path: str) -> DataFrame:
    """Fit a logistic regression on the known personas, save it to a new folder, and reload it to score all members."""
    persona = col("persona_type")
    examples = _build_examples(
        store, when(persona.isin(*vocabulary.KNOWN_PERSONAS), persona)
    )
    train_df = examples.filter(_TRAINING_FILTER).withColumnRenamed("label", "persona")
    if train_df.isEmpty():
        return examples.drop("terms").selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS probability"
        )
    label_indexer = StringIndexer(
        inputCol="persona", outputCol="class", stringOrderType="alphabetAsc"
    )
    classifier = LogisticRegression(
        labelCol="class", maxIter=12, regParam=0.002, standardization=False
    )
    Pipeline(stages=[label_indexer, _build_hashing_tf(), classifier]).fit(
        train_df
    ).save(model_path)
    return _classify(examples, model_path)


def classify_bios(members: DataFrame, model_path: str) -> DataFrame:
    """Return each member's ``predicted`` persona and ``probability`` using a ``train_persona_classifier`` model."""
    return _classify(extract_bio_terms(members).drop("held_out"), model_path)


def _classify(examples: DataFrame, model_path: str) -> DataFrame:
    label_indexer, hashing_tf, classifier = PipelineModel.load(model_path).stages
    return classifier.transform(hashing_tf.transform(examples)).select(
        *examples.drop("terms").columns,
        get(lit(label_indexer.labels), col("prediction").cast("int")).alias(
            "predicted"
        ),
        F.round(array_max(vector_to_array("probability")), _DIGITS).alias(
            "probability"
        ),
    )


def train_confidence_regressor(store: Store) -> DataFrame:
    """Fit a ridge regression on bios to predict each member's confidence and flag those likely to need review.

    Fallback personas are excluded from training because their zero confidence says nothing about the bio.
    """
    is_non_fallback = ~col("persona_type").isin(*vocabulary.FALLBACK_PERSONAS)
    examples = _build_hashing_tf().transform(
        _build_examples(store, when(is_non_fallback, col("confidence_score")))
    )
    train_df = examples.filter(_TRAINING_FILTER)
    if train_df.isEmpty():
        scored = examples.withColumn("predicted", lit(None).cast("double"))
    else:
        regressor = LinearRegression(
            solver="l-bfgs", maxIter=20, regParam=0.002, standardization=False
        )
        scored = regressor.fit(train_df).transform(examples)
        scored = scored.withColumn(
            "predicted", F.round(expr("least(1D, greatest(0D, prediction))"), _DIGITS)
        )
    likely_review = col("predicted") < vocabulary.REVIEW_THRESHOLD
    return scored.select(
        "member_id",
        "held_out",
        "label",
        "predicted",
        likely_review.alias("likely_review"),
    )
