"""Silver to Gold: compare rates with targets and compute gaps between school networks.

Each grain has its own source; nothing is rolled up. Indicator rows and rates come from the target tables,
with results used only for enrichment. Streamed rates therefore appear in the gap table but not the indicator.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.errors import MissingSettingError, MissingTableError, IncompleteWriteError
from cartilha.functions.targets import (
    get_added_target_for_year,
    get_target_for_year,
    drop_added_targets,
)
from cartilha.functions.times import iso_text
from cartilha.lake import Lake
from cartilha.operators.joins import large_lookup_join
from cartilha.operators.reshape import first_per_key, pivot_means
from cartilha.plans import silver
from cartilha.plans.lookups import filter_known_states
from cartilha.plans.silver import TableTransform
from cartilha.runs import (
    Outcome,
    RunSummary,
    Status,
    Years,
    write_downstream_tables,
    write_tables,
)
from cartilha.sources.bronze import Bronze
from cartilha.sources.loads import TableChange
from cartilha.sources.stored_table import Partition
from cartilha.sources.versions import Version
from cartilha.tables import (
    DEFICIT,
    MUNICIPALITY_YEAR,
    PARTICIPATION,
    RATE,
    SCORE,
    STATE_YEAR,
    TARGET,
    YEAR,
    Table,
)

# Below this percentage of pupils tested, a rate is flagged as unreliable.
MIN_RELIABLE_PARTICIPATION = 85

# Maps each compared network to its column suffix.
NETWORK_SUFFIXES = {
    tables.MUNICIPAL_NETWORK: "municipal",
    tables.STATE_NETWORK: "estadual",
    tables.PUBLIC_NETWORK: "publica",
}


def indicator(targets: DataFrame) -> DataFrame:
    """Compare each row's rate with the target for its year. A negative deficit means the rate is below target."""
    return targets.withColumn(
        TARGET, F.coalesce(get_target_for_year(), get_added_target_for_year())
    ).withColumns(
        {
            tables.NEW_COLUMNS: drop_added_targets(),
            DEFICIT: F.col(RATE) - F.col(TARGET),
            "possui_resultado": F.isnotnull(RATE),
            "possui_meta": F.isnotnull(TARGET),
            "baixa_confiabilidade": F.coalesce(
                F.col(PARTICIPATION) < MIN_RELIABLE_PARTICIPATION, F.lit(False)
            ),
            tables.UPDATED_AT: iso_text(F.col(tables.UPDATED_AT)),
            tables.INGESTED_AT: iso_text(F.col(tables.INGESTED_AT)),
        }
    )


def municipal_indicator(
    targets: DataFrame, results: DataFrame, state_prefixes: DataFrame
) -> DataFrame:
    """Build the municipal indicator with names and scores from the municipal network, which its targets apply to."""
    scores = _select_lowest_grade(
        results, tables.MUNICIPAL_NETWORK, MUNICIPALITY_YEAR, "nome_municipio"
    )
    return large_lookup_join(
        filter_known_states(indicator(targets), state_prefixes),
        scores,
        MUNICIPALITY_YEAR,
    )


def state_indicator(targets: DataFrame, results: DataFrame) -> DataFrame:
    """Build the state indicator with public network scores, since state targets apply to all public schools."""
    scores = _select_lowest_grade(results, tables.PUBLIC_NETWORK, STATE_YEAR)
    return large_lookup_join(indicator(targets), scores, STATE_YEAR)


def compute_network_gaps(
    results: DataFrame, grain: Sequence[str], attributes: Sequence[str] = ()
) -> DataFrame:
    """Mean rate and score of each network over all grades, with the municipal minus the state network's."""
    measures = (RATE, SCORE)
    means = pivot_means(
        results.dropna(subset=grain),
        grain,
        "rede",
        NETWORK_SUFFIXES,
        measures,
        attributes,
    )
    return means.withColumns(
        {
            f"gap_{name}_municipal_estadual": F.col(f"{name}_municipal")
            - F.col(f"{name}_estadual")
            for name in measures
        }
    )


def municipal_gaps(results: DataFrame) -> DataFrame:
    """Compute network gaps per municipality and year, including the state and municipality name."""
    return compute_network_gaps(results, MUNICIPALITY_YEAR, ["uf", "nome_municipio"])


def state_gaps(results: DataFrame) -> DataFrame:
    """Compute network gaps per state and year."""
    return compute_network_gaps(results, STATE_YEAR)


TABLE_TRANSFORMS = {
    tables.GOLD_MUNICIPAL_INDICATOR: TableTransform(
        municipal_indicator,
        (
            tables.SILVER_MUNICIPAL_TARGETS,
            tables.SILVER_MUNICIPAL_RESULTS,
            tables.STATE_PREFIXES,
        ),
    ),
    tables.GOLD_STATE_INDICATOR: TableTransform(
        state_indicator, (tables.SILVER_STATE_TARGETS, tables.SILVER_STATE_RESULTS)
    ),
    tables.GOLD_NATIONAL_INDICATOR: TableTransform(
        indicator, (tables.SILVER_NATIONAL_TARGETS,)
    ),
    tables.GOLD_MUNICIPAL_GAPS: TableTransform(
        municipal_gaps, (tables.SILVER_MUNICIPAL_RESULTS,)
    ),
    tables.GOLD_STATE_GAPS: TableTransform(state_gaps, (tables.SILVER_STATE_RESULTS,)),
}


def rebuild(lake: Lake, gold_tables: Iterable[Table] = tables.GOLD) -> RunSummary:
    """Rebuild the Gold tables for every year stored in Silver."""
    return RunSummary(
        write_tables(
            lake.spark, dict.fromkeys(gold_tables), partial(_write_years, lake)
        )
    )


def refresh(lake: Lake, changes: Iterable[TableChange]) -> RunSummary:
    """Rebuild each changed year once in the tables downstream of the changed Silver tables.

    The national indicator is a single file, so any change overwrites all of its years.
    """
    return RunSummary(
        write_downstream_tables(
            lake.spark, changes, dependants, partial(_write_years, lake)
        )
    )


def catch_up(
    lake: Lake, gold_tables: Iterable[Table] = tables.GOLD, years: Years = None
) -> RunSummary:
    """Rebuild only stale partitions, optionally limited to ``years``. Failed partitions remain stale."""
    stale_partitions = {
        table: [
            partition
            for partition in find_stale_partitions(lake, table)
            if years is None or partition[0] in years
        ]
        for table in gold_tables
    }

    def write_stale_partitions(table: Table, selected_years: Years) -> list[Outcome]:
        return _write_partitions(
            lake,
            table,
            [
                partition
                for partition in stale_partitions[table]
                if partition[0] in selected_years
            ],
        )

    years_by_table = {
        table: {partition[0] for partition in partitions}
        for table, partitions in stale_partitions.items()
        if partitions
    }
    return RunSummary(write_tables(lake.spark, years_by_table, write_stale_partitions))


def refresh_result_dependents(lake: Lake, years: Years = None) -> RunSummary:
    """Rebuild stale partitions of the existing Gold tables that depend on the Silver municipal results."""
    return catch_up(
        lake,
        [table for table in tables.GOLD_MUNICIPAL if lake.table(table).folder.exists()],
        years,
    )


def find_stale_partitions(lake: Lake, table: Table) -> list[Partition]:
    """Return partitions that are out of date with Silver: whole years, or individual states if only those changed."""
    gold_versions = lake.versions(table).read()
    stale_partitions = []
    base_table = TABLE_TRANSFORMS[table].base
    years = {
        *lake.versions(base_table).read(),
        *(year for (year,) in lake.table(base_table).partitions(1)),
    }
    for year, source_versions in _get_source_versions(lake, table, years).items():
        processed_versions = (
            gold_versions[year].sources
            if year in gold_versions and gold_versions[year].complete
            else {}
        )
        if any(
            name not in processed_versions
            or processed_versions[name].whole != version.whole
            for name, version in source_versions.items()
        ):
            stale_partitions.append((year,))
        else:
            unprocessed_writes = (
                version.states.items() - processed_versions[name].states.items()
                for name, version in source_versions.items()
            )
            stale_partitions += sorted(
                {(year, state) for writes in unprocessed_writes for state, _ in writes}
            )
    return stale_partitions


def register(lake: Lake) -> None:
    """Register all five Gold tables in the lake's database and make their partitions visible to SQL."""
    if not lake.catalog:
        raise MissingSettingError(
            "the lake has no database to register its Gold tables in"
        )
    for table in tables.GOLD:
        lake.catalog.register(lake.table(table))


def get_silver_inputs(gold_tables: Iterable[Table]) -> list[Table]:
    """Return the Silver tables that the given Gold tables depend on."""
    inputs = {
        source for table in gold_tables for source in TABLE_TRANSFORMS[table].inputs
    }
    return [table for table in tables.SILVER if table in inputs]


def dependants(silver_name: str) -> list[Table]:
    """Return the Gold tables that depend on the named Silver table."""
    return [
        table
        for table in tables.GOLD
        if any(source.name == silver_name for source in get_silver_inputs([table]))
    ]


def derive(bronze: Bronze, table: Table) -> DataFrame:
    """Derive a Gold table directly from Bronze. Silver storage is bypassed, so streamed values are excluded."""
    return derive_all(bronze, [table])[table]


def derive_all(
    bronze: Bronze, gold_tables: Collection[Table]
) -> dict[Table, DataFrame]:
    """Derive multiple Gold tables in the given order. See ``derive``."""
    silver_dfs = silver.derive_all(bronze, get_silver_inputs(gold_tables))
    return {table: _build_table(table, silver_dfs, bronze) for table in gold_tables}


def _select_lowest_grade(
    results: DataFrame, network: str, key: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select the network's lowest-grade result per key, breaking ties by lowest score."""
    candidates = results.filter(F.col("rede") == network).select(
        *key, "serie_codigo", SCORE, *extra_columns
    )
    return first_per_key(candidates, key, ["serie_codigo", SCORE]).drop("serie_codigo")


def _build_table(
    table: Table, silver_dfs: Mapping[Table, DataFrame], bronze: Bronze
) -> DataFrame:
    transform, inputs = TABLE_TRANSFORMS[table]
    input_dfs = (
        bronze.newest(source) if source in tables.LOOKUPS else silver_dfs[source]
        for source in inputs
    )
    return table.conform(transform(*input_dfs))


def _get_source_versions(
    lake: Lake, table: Table, years: Iterable[int]
) -> dict[int, dict[str, Version]]:
    versions = {
        source.name: lake.versions(source).read()
        for source in get_silver_inputs([table])
    }
    return {
        year: {name: by_year.get(year, Version()) for name, by_year in versions.items()}
        for year in sorted(years)
    }


def _write_years(lake: Lake, table: Table, years: Years) -> list[Outcome]:
    years = (
        lake.table(TABLE_TRANSFORMS[table].base).years()
        if years is None and table.partition_by
        else years
    )
    return _write_partitions(lake, table, [(year,) for year in years or ()])


def _write_partitions(
    lake: Lake, table: Table, partitions: Collection[Partition]
) -> list[Outcome]:
    base_table = lake.table(TABLE_TRANSFORMS[table].base)
    stored_table = lake.table(table)
    if not base_table.folder.exists():
        raise MissingTableError(
            f"table {base_table.table.name} is not stored at {base_table.path}"
        )
    if not table.partition_by:
        partitions = [(year,) for year in base_table.years()]
    years = {partition[0] for partition in partitions}
    # Read versions before data so that a concurrent change leaves Gold stale rather than incorrectly marked current.
    source_versions = _get_source_versions(lake, table, years)
    if incomplete_writes := [
        (name, year)
        for year in source_versions
        for name, version in source_versions[year].items()
        if not version.complete
    ]:
        raise IncompleteWriteError(
            f"Silver has not finished replacing {incomplete_writes}"
        )

    def read_silver(source: Table) -> DataFrame:
        if source.partitioned_by_state:
            return lake.table(source).read_partitions(partitions)
        return lake.table(source).read(years, missing_ok=True)

    df = _build_table(
        table,
        {source: read_silver(source) for source in get_silver_inputs([table])},
        lake.bronze,
    )
    if state_partitions := [
        f"{partition[0]}/{partition[1]}"
        for partition in partitions
        if len(partition) > 1
    ]:
        whole_years = [partition[0] for partition in partitions if len(partition) == 1]
        df = df.filter(
            F.col(YEAR).isin(whole_years)
            | F.concat_ws("/", YEAR, "uf").isin(state_partitions)
        )
    with lake.versions(table).replacing(partitions, source_versions):
        write_result = (
            stored_table.replace(df, partitions)
            if table.partition_by
            else stored_table.write(df, years)
        )
        if lake.catalog:
            lake.catalog.register(stored_table)
    return [
        Outcome(table.name, year, Status.WRITTEN, count)
        for year, count in write_result.rows_by_year.items()
    ]
