"""Estimate how likely each company is to report a loss next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursework.functions.numbers import safe_divide
from boursework.models.linear import fit_linear_score
from boursework.operators.common.reuse import materialized
from boursework.operators.filings.fundamentals import metric_at_year_offset


def predict_loss_risk(annual_reports: DataFrame, year: int) -> DataFrame:
    """Return each company's ``risk`` as of its ``year`` report and the outcome, ``made_loss``.

    A logistic regression is trained on earlier reports, whose outcomes were known by then.
    Features use only the current and prior reports, to avoid look-ahead bias.
    """
    features = _build_features()
    reports = materialized(
        annual_reports.select(
            "ticker",
            "year",
            (metric_at_year_offset("net_profit", 1) < 0).alias("made_loss"),
            *(feature.alias(name) for name, feature in features.items()),
        ).filter(F.col("year") <= year)
    )
    training_data = reports.filter(
        (F.col("year") < year) & F.col("made_loss").isNotNull()
    )
    log_odds = fit_linear_score(
        LogisticRegression(regParam=0.02, tol=1e-4),
        training_data.withColumn("label", F.col("made_loss").cast("double")),
        list(features),
    )
    risk = F.lit(0.5) if log_odds is None else 1 / (1 + F.exp(-log_odds))
    return reports.filter(F.col("year") == year).select(
        "ticker", risk.alias("risk"), "made_loss"
    )


def _build_features() -> dict[str, Column]:
    """Build ratios scaled to (-1, 1), imputing missing values with the company's running mean."""

    def scale_ratio(numerator: str, denominator: str) -> Column:
        return F.tanh(3 * safe_divide(F.col(numerator), F.col(denominator)))

    ratios = {
        "net_margin": scale_ratio("net_profit", "revenue"),
        "operating_margin": scale_ratio("operating_profit", "revenue"),
        "gross_margin": scale_ratio("gross_profit", "revenue"),
        "cash_margin": scale_ratio("cash_from_operating", "revenue"),
        "return_on_assets": scale_ratio("net_profit", "total_assets"),
        "equity_share": scale_ratio("total_equity", "total_assets"),
    }
    window = Window.partitionBy("ticker", "period").orderBy("year")
    running_means = {
        name: F.coalesce(F.avg(r).over(window), F.lit(0.0))
        for name, r in ratios.items()
    }
    imputed_ratios = {
        name: F.coalesce(ratios[name], running_means[name]) for name in ratios
    }
    return imputed_ratios | {"usual_net_margin": running_means["net_margin"]}
