"""Bathing-water risk: learn from past samples, score the forecast days.

Training rows are published days that have a water sample; the label is
whether the sample exceeded a bacterial limit. Features are the trailing rain
totals, the day's mean temperature and the canal gauge levels. Upcoming days
come from the current forecast: their trailing rain continues from the last
stored days, and gauge levels are carried forward from the latest stored
value. The model is a class-weighted logistic regression (Spark ML), trained
and applied in parallel.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canalcast.columns import ROLLING_COLUMNS, SITE_DAY
from canalcast.operators.history import rolling_rain

# Single-sample limits per 100 ml for inland bathing water (E. coli,
# intestinal enterococci), used as the default exceedance label.
ECOLI_LIMIT = 1000.0
ENTEROCOCCI_LIMIT = 400.0
#: A backtest fits the model anew every quarter.
REFIT_DAYS = 92

GAUGE_FEATURES = ["kanaal_afvoer_gem", "kanaal_peil_gem", "opw_peil_gem", "afw_peil_gem"]
FEATURES = [*ROLLING_COLUMNS, "temp_gemiddeld_c", *GAUGE_FEATURES]


def labelled_days(published: DataFrame, samples: DataFrame,
                  ecoli_limit: float = ECOLI_LIMIT, enterococci_limit: float = ENTEROCOCCI_LIMIT) -> DataFrame:
    """Published days with a bacteria sample, labelled 1.0 when a limit was exceeded."""
    s = samples.where(F.col("ss_ecoli").isNotNull() | F.col("ss_enterococcen").isNotNull()).select(
        *SITE_DAY,
        F.when((F.coalesce("ss_ecoli", F.lit(0.0)) > ecoli_limit)
               | (F.coalesce("ss_enterococcen", F.lit(0.0)) > enterococci_limit), 1.0)
        .otherwise(0.0).alias("label"),
    )
    return published.select(*SITE_DAY, *FEATURES).join(s, SITE_DAY, "inner")


def upcoming_days(published: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecast days with trailing rain continued from the stored days, and the
    latest stored gauge levels carried forward.

    Only the last two stored days before each site's forecast start are read
    (a per-site top-2, planned as a partial group limit).
    """
    starts = forecast.groupBy("site_id").agg(F.min("datum").alias("_start"))
    before = published.join(starts, "site_id", "inner").where(F.col("datum") < F.col("_start"))
    w = Window.partitionBy("site_id").orderBy(F.col("datum").desc())
    tail = before.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= 2)
    rain = tail.select(*SITE_DAY, "neerslag_mm", F.lit(None).cast("int").alias("pos")).unionByName(
        forecast.select(*SITE_DAY, "neerslag_mm", "pos")
    )
    summed = rolling_rain(rain).where(F.col("pos").isNotNull())
    gauges = published.groupBy("site_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("datum"))).alias(c) for c in GAUGE_FEATURES]
    )
    temps = forecast.select(*SITE_DAY, "temp_gemiddeld_c")
    return summed.join(temps, SITE_DAY, "left").join(gauges, "site_id", "left")


def fit_risk_model(train: DataFrame, max_iter: int = 100, reg: float = 0.01) -> PipelineModel:
    """Impute, scale and fit a class-weighted logistic regression on labelled days.

    Features without any value in ``train`` are left out.
    """
    known = train.agg(F.avg("label"), *(F.count(c) for c in FEATURES)).first()
    features = [c for c, n in zip(FEATURES, known[1:]) if n]
    share = known[0] or 0.0
    share = min(max(share, 1e-6), 1 - 1e-6)
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, 0.5 / share).otherwise(0.5 / (1 - share))
    )
    imputed = [f"{c}_filled" for c in features]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=max_iter, regParam=reg),
    ])
    return pipeline.fit(weighted)


def score(model: PipelineModel, days: DataFrame) -> DataFrame:
    """Exceedance probability and prediction (probability at least one half) per day."""
    scored = model.transform(days)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*days.columns, p.alias("p_exceed"), (p >= 0.5).alias("exceeds"))


def earlier_only_scores(days: DataFrame, start: dt.date, end: dt.date, refit_days: int = REFIT_DAYS) -> DataFrame:
    """Score labelled days from ``start`` to ``end``, each by a model that saw only earlier dates.

    The period is cut into blocks of ``refit_days``, and a block is scored by a model fitted on
    all days before it. If there are none, or their labels are all alike, the share of
    exceedances among them is the score (0 without any). Returns site_id, datum, label,
    p_exceed and exceeds. ``days`` is read several times; give it as written.
    """
    starts = [start + dt.timedelta(days=i) for i in range(0, (end - start).days + 1, refit_days)]
    seen = days.select([F.struct(F.count_if((F.col("datum") < F.lit(b)) & (F.col("label") == 1.0)), F.count_if(F.col("datum") < F.lit(b))).alias(f"b{i}")
                        for i, b in enumerate(starts)]).first()

    def scored(i: int) -> DataFrame:
        first, (exceeding, n) = starts[i], seen[i]
        last = min(end, first + dt.timedelta(days=refit_days - 1))
        block = days.where(F.col("datum").between(F.lit(first), F.lit(last)))
        if exceeding in (0, n):
            share = F.lit(exceeding / max(n, 1))
            result = block.withColumns({"p_exceed": share, "exceeds": share >= 0.5})
        else:
            result = score(fit_risk_model(days.where(F.col("datum") < F.lit(first))), block)
        return result.select(*SITE_DAY, "label", "p_exceed", "exceeds")

    with ThreadPoolExecutor(4) as pool:  # the fits are short Spark jobs that leave most cores idle
        return reduce(DataFrame.union, pool.map(scored, range(len(starts))))


def backtest(scored: DataFrame) -> DataFrame:
    """Per site, how well scores rank and catch exceedances.

    Columns: site_id, samples, exceedances, flagged, hits, hit_rate (null without
    exceedances) and auc, the share of pairs of an exceeding and another sample in which the
    exceeding one scores higher, equal scores counting half (null without pairs). It follows
    from the ranks of the exceeding samples, so no pairs are made.
    """
    by_score = Window.partitionBy("site_id").orderBy("p_exceed")
    equal = Window.partitionBy("site_id", "p_exceed")
    ranked = scored.withColumn("rank", F.rank().over(by_score) + (F.count("*").over(equal) - 1) / 2)
    exceeded = F.col("label") == 1.0
    counts = ranked.groupBy("site_id").agg(
        F.count("*").alias("samples"), F.count_if(exceeded).alias("exceedances"), F.count_if("exceeds").alias("flagged"),
        F.count_if(exceeded & F.col("exceeds")).alias("hits"), F.sum(F.when(exceeded, F.col("rank"))).alias("ranks"),
    )
    n = F.col("exceedances")
    pairs = n * (F.col("samples") - n)
    return counts.select(
        "site_id", "samples", "exceedances", "flagged", "hits", F.when(n > 0, F.col("hits") / n).alias("hit_rate"),
        F.when(pairs > 0, (F.col("ranks") - n * (n + 1) / 2) / pairs).alias("auc"),
    )
