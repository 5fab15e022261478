"""Learned models: company-size imputation and metric anomaly detection."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import COMPANY_SIZE_DEFAULT

SIZE_FEATURES = ["natureza_juridica", "qualificacao_do_responsavel"]


def _size_features(clean_companies: DataFrame) -> DataFrame:
    cap = F.col("capital_social_da_empresa")
    usable = cap.isNotNull() & ~F.isnan(cap)
    return clean_companies.withColumns(
        {
            "log_capital": F.when(usable & (cap > 0), F.log1p(cap)).otherwise(F.lit(0.0)),
            "has_capital": usable.cast("double"),
            **{
                f"{c}_text": F.when(F.col(c).isNull(), F.lit("<nulo>"))
                .when(F.col(c) == "", F.lit("<vazio>"))
                .otherwise(F.col(c))
                for c in SIZE_FEATURES
            },
        }
    )


def size_pipeline(seed: int = 7, trees: int = 30, depth: int = 6) -> Pipeline:
    """Indexers and one-hot encoders for the codes, a random forest on top."""
    indexers = [StringIndexer(inputCol=f"{c}_text", outputCol=f"{c}_idx", handleInvalid="keep") for c in SIZE_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in SIZE_FEATURES], outputCols=[f"{c}_vec" for c in SIZE_FEATURES], handleInvalid="keep"
    )
    label = StringIndexer(inputCol="porte_da_empresa", outputCol="label")
    assembler = VectorAssembler(
        inputCols=["log_capital", "has_capital"] + [f"{c}_vec" for c in SIZE_FEATURES], outputCol="features"
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label", featuresCol="features")
    return Pipeline(stages=[*indexers, encoder, label, assembler, forest])


def labelled(clean_companies: DataFrame) -> DataFrame:
    return _size_features(clean_companies).where(F.col("porte_da_empresa") != COMPANY_SIZE_DEFAULT)


def fit_size_model(clean_companies: DataFrame, seed: int = 7) -> PipelineModel:
    """Learn size from capital, legal form and responsible role on the rows
    whose size is informed."""
    return size_pipeline(seed).fit(labelled(clean_companies))


def predict_size(model: PipelineModel, clean_companies: DataFrame) -> DataFrame:
    """Predicted size for every company whose size is not informed."""
    unknown = _size_features(clean_companies).where(F.col("porte_da_empresa") == COMPANY_SIZE_DEFAULT)
    labels = model.stages[-3].labels
    scored = model.transform(unknown.drop("porte_da_empresa").withColumn("porte_da_empresa", F.lit(labels[0])))
    to_label = IndexToString(inputCol="prediction", outputCol="porte_previsto", labels=labels)
    return to_label.transform(scored).select(
        "cnpj_basico",
        "razao_social_nome_empresarial",
        "porte_previsto",
        F.array_max(vector_to_array("probability")).alias("probabilidade"),
    )


def size_model_accuracy(clean_companies: DataFrame, seed: int = 7, test_share: float = 0.2) -> DataFrame:
    """Held-out accuracy of the size model next to always guessing the
    most frequent size (one row: acuracia, acuracia_maioria, linhas_teste)."""
    rows = labelled(clean_companies)
    train, test = rows.randomSplit([1 - test_share, test_share], seed=seed)
    model = size_pipeline(seed).fit(train)
    scored = model.transform(test)
    majority = (
        train.groupBy("porte_da_empresa").count().orderBy(F.col("count").desc(), "porte_da_empresa").limit(1)
    ).select("porte_da_empresa").scalar()
    return scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acuracia"),
        F.avg((F.col("porte_da_empresa") == majority).cast("double")).alias("acuracia_maioria"),
        F.count(F.lit(1)).alias("linhas_teste"),
    )


def metric_anomalies(daily: DataFrame, lookback: int = 14, min_history: int = 7, threshold: float = 4.0) -> DataFrame:
    """Flag metric days that depart from the metric's recent behaviour.

    For each metric (zone, table, entity, instance, name) the previous
    ``lookback`` days with a value give a mean and standard deviation; a day
    is anomalous when at least ``min_history`` such days exist and its value
    lies more than ``threshold`` deviations from the mean (a constant
    history flags any change).  Windows are partitioned by metric, so each
    holds one metric's days.
    """
    key = ["zona", "tabela", "entity", "instance", "name"]
    w = Window.partitionBy(*key).orderBy("dia").rowsBetween(-lookback, -1)
    valued = daily.where(F.col("valor").isNotNull())
    stats = valued.withColumns(
        {
            "media": F.avg("valor").over(w),
            "desvio": F.stddev_samp("valor").over(w),
            "historico": F.count("valor").over(w),
        }
    )
    gap = F.abs(F.col("valor") - F.col("media"))
    z = F.when(F.col("desvio") > 0, gap / F.col("desvio"))
    anomalous = (F.col("historico") >= min_history) & (
        F.when(F.col("desvio") > 0, z > threshold).otherwise(gap > F.lit(1e-9) * F.greatest(F.abs("media"), F.lit(1.0)))
    )
    return stats.select(
        *key, "dia", "valor", "media", "desvio", z.alias("z"), anomalous.alias("anomalia")
    )
