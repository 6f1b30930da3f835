"""Literacy indicators computed from the student microdata.

Each starts with sums that Spark partially aggregates on the map side, so the shuffle carries aggregates rather than
student rows and very large municipalities cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import percentage, wilson_interval
from cartilha.functions.targets import get_target_for_year
from cartilha.operators.reshape import union_by_name
from cartilha.plans.lookups import filter_known_states, extract_state_prefix
from cartilha.tables import (
    DEFICIT,
    MUNICIPAL_NETWORK_CODE,
    MUNICIPALITY,
    PARTICIPATION,
    RATE,
    SCORE,
    STATE,
    STATE_NETWORK_CODE,
    TARGET,
    YEAR,
)

# Minimum score for a student to count as literate. Targets refer to the second grade of public schools.
LITERACY_CUTOFF = 743
TARGET_GRADE = 2
PUBLIC_SCHOOL_CODES = (STATE_NETWORK_CODE, MUNICIPAL_NETWORK_CODE)

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96

CELL_KEY = [YEAR, MUNICIPALITY, "serie", "rede"]

_IS_PRESENT = "presenca = 1"
_IS_TESTED = f"{_IS_PRESENT} AND proficiencia IS NOT NULL"
_IS_ASSESSED = f"{_IS_TESTED} AND peso_aluno > 0"
_WEIGHT = f"IF({_IS_ASSESSED}, peso_aluno, NULL)"
_LITERATE_WEIGHT = f"IF(proficiencia >= {LITERACY_CUTOFF}, {_WEIGHT}, 0)"


def compute_literacy_by_cell(students: DataFrame) -> DataFrame:
    """Compute the literacy rate, mean score and participation per year, municipality, grade and network.

    Rate and score are weighted and cover only assessed students: those present, with a score and a positive weight.
    """
    total_weight = F.expr(f"sum({_WEIGHT})")
    return students.groupBy(CELL_KEY).agg(
        F.count("*").alias("matriculados"),
        F.expr(f"count_if({_IS_ASSESSED})").alias("avaliados"),
        percentage(F.expr(f"sum({_LITERATE_WEIGHT})"), total_weight).alias(RATE),
        F.try_divide(F.expr(f"sum(proficiencia * {_WEIGHT})"), total_weight).alias(
            SCORE
        ),
        percentage(F.expr(f"count_if({_IS_PRESENT})"), F.count("*")).alias(
            PARTICIPATION
        ),
    )


def decompose_score_variance(
    students: DataFrame, state_prefixes: DataFrame
) -> DataFrame:
    """Decompose the weighted score variance per year and grade into one component per hierarchy level.

    Schools are nested in networks, networks in municipalities, and municipalities in states. Weights and weighted
    score sums are rolled up one level at a time to compute the between-group variance at each level. Only assessed
    students with a school and a known state are included.
    """
    # Center scores on the cutoff, which is near their mean, to limit precision loss in the sums of squares.
    centered = f"(proficiencia - {LITERACY_CUTOFF})"
    hierarchy = [YEAR, "serie", "uf", MUNICIPALITY, "rede", "id_escola"]
    components = [
        "dentro_escolas",
        "entre_escolas",
        "entre_redes",
        "entre_municipios",
        "entre_ufs",
    ]
    groups = filter_known_states(
        students.filter(f"{_IS_ASSESSED} AND id_escola IS NOT NULL"), state_prefixes
    ).selectExpr(
        *hierarchy,
        "1L AS avaliados",
        "peso_aluno AS weight",
        f"peso_aluno * {centered} AS total",
    )
    for level, component in enumerate(components):
        sums = (
            F.sum(name).alias(name)
            for name in ("avaliados", "weight", "total", *components[:level])
        )
        sum_of_squares = F.expr(
            "greatest(sum(total * total / weight) - sum(total) * sum(total) / sum(weight), 0)"
        )
        groups = groups.groupBy(*hierarchy[: len(hierarchy) - level]).agg(
            sum_of_squares.alias(component), *sums
        )
    return groups.selectExpr(
        YEAR,
        "serie",
        "avaliados",
        f"round({LITERACY_CUTOFF} + total / weight, 9) AS media",
        f"round(({' + '.join(components)}) / weight, 9) AS variancia_total",
        *(
            f"round({component} / weight, 9) AS {component}"
            for component in reversed(components)
        ),
    )


def compare_public_literacy_to_target(
    students: DataFrame,
    state_targets: DataFrame,
    national_targets: DataFrame,
    state_prefixes: DataFrame,
) -> DataFrame:
    """Compare state and national public-school literacy rates to their targets. National rows have a null ``uf``."""
    # The ID prefix determines the state, so pre-aggregate students by prefix before the state lookup.
    totals_by_prefix = (
        students.filter(
            F.expr(_IS_ASSESSED)
            & (F.col("serie") == TARGET_GRADE)
            & F.col("rede").isin(*PUBLIC_SCHOOL_CODES)
        )
        .groupBy(YEAR, extract_state_prefix().alias(MUNICIPALITY))
        .agg(
            F.count("*").alias("pupils"),
            F.sum(F.expr(_LITERATE_WEIGHT)).alias("literate"),
            F.sum("peso_aluno").alias("weight"),
        )
    )
    rates = (
        filter_known_states(totals_by_prefix, state_prefixes)
        .groupingSets([[YEAR, "uf"], [YEAR]], YEAR, "uf")
        .agg(
            F.sum("pupils").alias("avaliados"),
            percentage(F.sum("literate"), F.sum("weight")).alias(RATE),
        )
    )
    targets = (
        union_by_name([state_targets.dropna(subset=STATE), national_targets])
        .groupBy(F.col(YEAR).alias("target_year"), STATE)
        .agg(F.avg(get_target_for_year()).alias(TARGET))
    )
    joined = rates.join(
        targets, F.expr(f"{YEAR} = target_year AND uf <=> {STATE}"), "left"
    )
    return joined.select(
        *rates.columns, TARGET, (F.col(RATE) - F.col(TARGET)).alias(DEFICIT)
    )


def compute_rate_confidence_intervals(
    students: DataFrame, municipal_targets: DataFrame
) -> DataFrame:
    """Compute each municipal network's rate and 95% confidence interval, and compare the interval to its target.

    ``situacao`` is ``abaixo`` or ``acima`` only if the target lies outside the interval, so that sampling error can't
    explain the difference. Uses the Wilson interval with Kish's effective sample size to account for unequal weights.
    """
    key_columns = [YEAR, MUNICIPALITY]
    weight = F.col("peso_aluno")
    sample_stats = (
        students.filter(
            F.expr(_IS_ASSESSED)
            & (F.col("serie") == TARGET_GRADE)
            & (F.col("rede") == MUNICIPAL_NETWORK_CODE)
        )
        .dropna(subset=MUNICIPALITY)
        .groupBy(key_columns)
        .agg(
            F.count("*").alias("avaliados"),
            F.try_divide(F.sum(weight) ** 2, F.sum(weight**2)).alias("amostra_efetiva"),
            percentage(F.sum(F.expr(_LITERATE_WEIGHT)), F.sum(weight)).alias(RATE),
        )
    )
    targets = municipal_targets.groupBy(key_columns).agg(
        F.avg(get_target_for_year()).alias(TARGET)
    )
    lower, upper = (
        F.round(bound, 6)
        for bound in wilson_interval(
            F.col(RATE), F.col("amostra_efetiva"), CONFIDENCE_Z
        )
    )
    target = F.col(TARGET)
    status = (
        F.when(upper < target, "abaixo")
        .when(lower > target, "acima")
        .when(target.isNotNull(), "inconclusivo")
    )
    return sample_stats.join(targets, key_columns, "left").withColumns(
        {"limite_inferior": lower, "limite_superior": upper, "situacao": status}
    )


def reconcile_published_rates(students: DataFrame, results: DataFrame) -> DataFrame:
    """Reconcile published public-school rates with those recomputed from the microdata, using a full outer join."""

    def filter_comparable_rows(df: DataFrame) -> DataFrame:
        return df.filter(F.col("rede").isin(*PUBLIC_SCHOOL_CODES)).dropna(
            subset=CELL_KEY
        )

    recomputed = compute_literacy_by_cell(filter_comparable_rows(students))
    published = (
        filter_comparable_rows(results)
        .groupBy(CELL_KEY)
        .agg(F.avg(RATE).alias("taxa_publicada"))
    )
    return recomputed.join(published, CELL_KEY, "full").selectExpr(
        *CELL_KEY,
        "coalesce(avaliados, 0) AS avaliados",
        f"{RATE} AS taxa_microdados",
        "taxa_publicada",
        f"round({RATE} - taxa_publicada, 6) AS diferenca",
    )


def compute_municipal_sample_sizes(students: DataFrame) -> DataFrame:
    """Count the tested municipal-network students per municipality and year, as ``avaliados``."""
    tested = students.filter(_IS_TESTED).filter(F.col("rede") == MUNICIPAL_NETWORK_CODE)
    return tested.groupBy(MUNICIPALITY, YEAR).agg(F.count("*").alias("avaliados"))
