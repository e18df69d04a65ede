"""Matching sample selection and greedy nearest-neighbour matching."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    explode,
    get,
    lit,
    log,
    when,
)

from panelspark.estimators.regression import fit_logistic, sigmoid
from panelspark.operators.mahalanobis import Caliper, Moments, compute_sample_moments
from panelspark.operators.matching import greedy_pairs
from panelspark.plans.design import BUFFER_KM, CALIPER, MAIN_TREATMENT
from panelspark.plans.sample.geography import with_treated_neighbour
from panelspark.sources.scratch import materialize

COVARIATES = (
    "idhm_e",
    "densidade_tel",
    "log_populacao",
    "log_pib_per_capita",
    "taxa_homicidio",
)

# A pooled covariance needs one more unit than there are groups.
_MIN_SAMPLE_SIZE = 3


def has_covariates() -> Column:
    """Return a predicate that is true when both log-transformed covariates are defined."""
    return (col("populacao") > 0) & (col("pib_per_capita") > 0)


def with_log_covariates(master: DataFrame) -> DataFrame:
    """Add log population and log GDP per capita columns."""
    return master.withColumns(
        {"log_populacao": log("populacao"), "log_pib_per_capita": log("pib_per_capita")}
    )


@dataclass(frozen=True)
class MatchingSample:
    """Municipalities eligible for matching: one row per ``treatment`` column and municipality, with its ``arm``.

    Each treatment column has its own buffer, moments and pairs, but Spark processes them together as strata.
    """

    rows: DataFrame

    @classmethod
    def select(
        cls,
        master: DataFrame,
        treatments: Sequence[str] = (MAIN_TREATMENT,),
        buffer_km: float = BUFFER_KM,
    ) -> "MatchingSample":
        """Select treated units and controls outside the buffer, excluding those with missing covariates."""
        return cls.outside_buffer(with_treated_neighbour(master, treatments, buffer_km))

    @classmethod
    def outside_buffer(cls, labelled_df: DataFrame) -> "MatchingSample":
        """Like ``select``, but take the output of ``with_treated_neighbour`` as input."""
        eligible_df = with_log_covariates(
            labelled_df.filter(col("neighbour_km").isNull() & has_covariates())
        )
        return cls(
            materialize(
                eligible_df.select(
                    "treatment", "id_municipio", "arm", "cod_regiao", *COVARIATES
                )
            )
        )

    @cached_property
    def moments(self) -> dict[str, Moments]:
        """Covariate moments across all regions, keyed by treatment column."""
        return compute_sample_moments(self.rows, "treatment", "arm", COVARIATES)

    def units(
        self, caliper: Caliper = None, caliper_coords: Column | None = None
    ) -> DataFrame:
        """Build the input for the search operators, which match treated units to controls in the same region.

        Uses Mahalanobis distance. Eligibility is determined by applying ``caliper`` to the covariates, unless
        ``caliper_coords`` supplies the ``gauge`` column directly.
        """
        moments = {
            name: stats
            for name, stats in self.moments.items()
            if stats.size >= _MIN_SAMPLE_SIZE
        }
        if caliper_coords is None:
            caliper_coords = _array_for_treatment(
                {
                    name: stats.gauge(caliper)
                    for name, stats in moments.items()
                    if caliper is not None
                }
            )
        return self.rows.filter(col("treatment").isin(list(moments))).select(
            "treatment",
            "cod_regiao",
            col("id_municipio").alias("id"),
            (col("arm") == 1).alias("seeker"),
            _array_for_treatment(
                {name: stats.position() for name, stats in moments.items()}
            ).alias("position"),
            caliper_coords.alias("gauge"),
        )

    def pairs(self, caliper: Caliper = CALIPER) -> DataFrame:
        """Match each treated unit, in ascending id order, to its nearest unmatched control within the caliper."""
        return greedy_pairs(
            self.units(caliper),
            n_units=sum(stats.size for stats in self.moments.values()),
        )

    def with_scores(self) -> "MatchingSample":
        """Add a propensity ``score`` from a ridge logistic regression fitted per treatment column.

        Samples that lack either treated or control units are dropped. The penalty keeps the solution unique even
        under perfect separation.
        """
        moments = {
            name: stats for name, stats in self.moments.items() if stats.n_groups == 2
        }
        standardized = _array_for_treatment(
            {name: stats.standardized() for name, stats in moments.items()}
        )
        features = {
            f"z_{name}": get(standardized, i) for i, name in enumerate(COVARIATES)
        }
        features_df = self.rows.filter(
            col("treatment").isin(list(moments))
        ).withColumns(features)
        model_index = (
            array_position(lit(list(moments)).cast("array<string>"), col("treatment"))
            - 1
        ).cast("int")
        log_odds = fit_logistic(
            features_df, col("arm"), list(features), model_index, ridge=1.0
        )
        return MatchingSample(
            features_df.withColumn("score", sigmoid(log_odds)).drop(*features)
        )


def explode_pairs(pairs_df: DataFrame) -> DataFrame:
    """Explode each pair into one row per ``id_municipio``, using the treated unit's id as ``pair_id``."""
    members_df = pairs_df.withColumn(
        "id_municipio", explode(F.array("seeker_id", "target_id"))
    )
    return members_df.withColumnRenamed("seeker_id", "pair_id").drop(
        "target_id", "distance", "cod_regiao"
    )


def match_flag_name(treatment: str) -> str:
    """Return the match flag column name, e.g. ``keep_match_quintil`` for ``treat_quintil``."""
    return f"keep_match_{treatment.removeprefix('treat_')}"


def flag_matches(
    master: DataFrame,
    treatments: Sequence[str] = (MAIN_TREATMENT,),
    buffer_km: float = BUFFER_KM,
    caliper: Caliper = CALIPER,
) -> DataFrame:
    """Apply the buffer and match on each treatment column, adding a flag to ``master`` that is 1 for matched rows."""
    flags = {match_flag_name(treatment): treatment for treatment in treatments}
    members_df = explode_pairs(
        MatchingSample.select(master, treatments, buffer_km).pairs(caliper)
    )
    matched_df = members_df.groupBy("id_municipio").agg(
        *(
            count_if(col("treatment") == treatment).cast("int").alias(name)
            for name, treatment in flags.items()
        )
    )
    return master.join(matched_df, "id_municipio", "left").fillna(0, list(flags))


def _array_for_treatment(arrays: Mapping[str, Column]) -> Column:
    """Select the array for each row's treatment column, defaulting to an empty array."""
    case_expr = F.array().cast("array<double>")
    for name, array in arrays.items():
        case_expr = when(col("treatment") == name, array).otherwise(case_expr)
    return case_expr
