"""Models of film scores against female representation, and forecasts of the female share by occupation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.catalogue import filter_dated_films
from castledger.models.fitting import fit_linear, fit_logistic
from castledger.operators.rows import with_literal_columns, union_by_name
from castledger.operators.stages import materialize

# Years are centred on this value, so the intercept is the expected score of a film from this year with no women.
BASE_YEAR = 2000

OCCUPATIONS = ("actor", "director")

_EFFECTS_SCHEMA = pa.schema(
    {"term": pa.string(), "coefficient": pa.float64(), "films": pa.int64()}
)


def fit_score_effects(
    films: DataFrame, casts: DataFrame, crews: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of score on year, female cast share and a female-director indicator.

    The coefficients are null if there is no unique solution.
    """
    features = {
        "year": F.col("year") - BASE_YEAR,
        "female_share": F.col("female_cast") / F.col("cast_size"),
        "female_directed": (F.col("female_directors") > 0).cast("int"),
    }
    fit = fit_linear(
        filter_dated_films(films)
        .join(casts, "id")
        .join(crews, "id")
        .withColumns(features),
        list(features),
        "score",
    )
    coefficients = {"intercept": fit.intercept, **fit.slopes}
    rows = [
        {"term": term, "coefficient": value if fit.unique else None, "films": fit.rows}
        for term, value in coefficients.items()
    ]
    return films.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _EFFECTS_SCHEMA)
    )


def forecast_shares(gender_shares: DataFrame, years_ahead: int = 10) -> DataFrame:
    """Fit a logistic trend to each occupation's yearly female share and extrapolate it by ``years_ahead`` years.

    ``gender_shares`` is the output of the report of the same name. Occupations without a finite fit are omitted.
    """
    observed = materialize(gender_shares.dropna(subset=["female_share"]))
    fitted_share = F.lit(None).cast("double")
    for occupation in OCCUPATIONS:
        matches_occupation = F.col("occupation") == occupation
        if model := fit_logistic(
            observed.filter(matches_occupation), "year", "female", "male"
        ):
            fitted_share = F.when(
                matches_occupation, model.probability(F.col("year"))
            ).otherwise(fitted_share)

    forecast_years = F.sequence(F.max("year") + 1, F.max("year") + years_ahead)
    future = observed.groupBy("occupation").agg(F.explode(forecast_years).alias("year"))
    return (
        union_by_name(
            [
                with_literal_columns(observed, is_forecast=False),
                with_literal_columns(future, is_forecast=True),
            ]
        )
        .withColumns(
            {"observed_share": F.col("female_share"), "fitted_share": fitted_share}
        )
        .dropna(subset=["fitted_share"])
        .select("occupation", "year", "is_forecast", "observed_share", "fitted_share")
    )
