"""Attack classifier for an address's daily failed logins, trained on analyst verdicts.

A case is one client address on one day. Its features depend only on its own failures, so a case can
be scored as soon as its day is over.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, hour, max_by

from gatebook.distributed.training import repartition_deterministically
from gatebook.functions.addresses import address_kind, is_internal
from gatebook.functions.text import fold_columns
from gatebook.functions.times import to_event_date, to_seconds

CASE_KEY = ["client_address", "event_date"]
FEATURES = [
    "n_failures",
    "n_accounts",
    "n_servers",
    "failures_per_account",
    "active_seconds",
    "seconds_per_failure",
    "password_share",
    "off_hours_share",
    "is_internal",
    "is_ipv6",
]

_OFFICE_HOURS = (7, 18)


def build_case_features(failures: DataFrame) -> DataFrame:
    """Aggregate a deduplicated failure log into one row of ``FEATURES`` per case."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    normalized = failures.select(
        "client_address",
        "server_name",
        "event_ts",
        *fold_columns("login_name", "nt_user_name"),
    )
    cases = normalized.groupBy("client_address", to_event_date("event_ts")).agg(
        count("*").alias("n_failures"),
        count_distinct("login_name").alias("n_accounts"),
        count_distinct("server_name").alias("n_servers"),
        to_seconds(F.max("event_ts") - F.min("event_ts")).alias("active_seconds"),
        fraction_where(col("nt_user_name") == "").alias("password_share"),
        fraction_where(~hour("event_ts").between(*_OFFICE_HOURS)).alias(
            "off_hours_share"
        ),
    )
    return cases.withColumns(
        {
            "failures_per_account": col("n_failures") / col("n_accounts"),
            "seconds_per_failure": col("active_seconds") / col("n_failures"),
            "is_internal": is_internal(col("client_address")),
            "is_ipv6": address_kind(col("client_address")) == "ipv6",
        }
    )


def label_cases(cases: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``label``: the latest non-null verdict for each case, or null if there is none."""
    latest_verdicts = (
        verdicts.filter(col("is_attack").isNotNull())
        .groupBy(*CASE_KEY)
        .agg(max_by("is_attack", "review_id").alias("label"))
    )
    return cases.join(latest_verdicts, CASE_KEY, "left")


def fit_attack_model(labelled_cases: DataFrame, seed: int = 1) -> PipelineModel:
    """Train a random forest on the labelled cases.

    Training requires both classes. If either is missing, return a model that scores every case 0.5.
    """
    labelled = labelled_cases.filter(col("label").isNotNull())
    if labelled.select("label").distinct().count() < 2:
        constant_scorer = SQLTransformer(
            statement="SELECT *, 0.5D AS attack_score FROM __THIS__"
        )
        return PipelineModel([constant_scorer])
    training_data = repartition_deterministically(labelled, CASE_KEY).withColumn(
        "target", col("label").cast("double")
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    classifier = RandomForestClassifier(
        labelCol="target", numTrees=60, maxDepth=6, minInstancesPerNode=3, seed=seed
    )
    return Pipeline(stages=[assembler, classifier]).fit(training_data)


def score_cases(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Add ``attack_score``, from 0 to 1."""
    scored = model.transform(cases)
    if "probability" in scored.columns:
        scored = scored.withColumn("attack_score", vector_to_array("probability")[1])
    return scored.select(*cases.columns, "attack_score")
