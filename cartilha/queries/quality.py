"""Data quality checks for keys, IDs and codes."""

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.plans import coverage, dictionary, identifiers, quality, silver
from cartilha.queries.inputs import build_silver_lake, newest
from cartilha.sources.bronze import Bronze
from cartilha.tables import Table

# No state results have been published for these years yet.
YEARS_WITHOUT_STATE_RESULTS = (2025,)

_TABLES_WITH_MUNICIPALITY_ID = (tables.MUNICIPAL_RESULTS, tables.MUNICIPAL_TARGETS)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored Silver tables for duplicates, nulls, unmapped codes and unmatched keys."""
    return quality.build_quality_report(build_silver_lake(spark, data_dir))


def duplicate_key_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in Silver and flag those with conflicting rates."""
    return quality.duplicate_keys(
        silver.derive_all(Bronze.archived(spark, data_dir), tables.SILVER)
    )


def coverage_gaps_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states with a target but no public-network result, by year."""
    return coverage.count_gaps_by_year(_find_state_coverage_gaps(spark, data_dir))


def unexpected_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states missing a public-network result in years with published state results."""
    return coverage.find_unexplained_gaps(
        _find_state_coverage_gaps(spark, data_dir), YEARS_WITHOUT_STATE_RESULTS
    )


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality-year keys with a result but no target, or a target but no result."""
    results, targets = _derive_silver(
        spark,
        data_dir,
        tables.SILVER_MUNICIPAL_RESULTS,
        tables.SILVER_MUNICIPAL_TARGETS,
    )
    return coverage.find_unmatched_municipalities(results, targets)


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipalities and states present in results only, targets only, or both."""
    return coverage.count_entity_overlap(
        newest(
            spark,
            data_dir,
            *_TABLES_WITH_MUNICIPALITY_ID,
            tables.STATE_RESULTS,
            tables.STATE_TARGETS
        )
    )


def orphan_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available results for states that have a target but no public-network result."""
    results, targets = newest(
        spark, data_dir, tables.STATE_RESULTS, tables.STATE_TARGETS
    ).values()
    return coverage.find_orphan_state_results(results, targets)


def target_network_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and rate matches by network code to identify which network the municipal targets refer to."""
    results, targets = newest(spark, data_dir, *_TABLES_WITH_MUNICIPALITY_ID).values()
    return coverage.count_target_matches_by_network(results, targets)


def check_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of municipality ID lengths."""
    return identifiers.count_id_lengths(
        newest(spark, data_dir, *_TABLES_WITH_MUNICIPALITY_ID)
    )


def check_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality ID prefixes missing from the state crosswalk."""
    sources = newest(
        spark, data_dir, *_TABLES_WITH_MUNICIPALITY_ID, tables.STATE_PREFIXES
    )
    state_prefixes = sources.pop(tables.STATE_PREFIXES.name)
    return identifiers.find_unknown_prefixes(sources, state_prefixes)


def check_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the municipality name crosswalk: row count, duplicates, code lengths and coverage."""
    municipality_names, results = newest(
        spark, data_dir, tables.MUNICIPALITY_NAMES, tables.MUNICIPAL_RESULTS
    ).values()
    return identifiers.profile_name_crosswalk(municipality_names, results)


def undecoded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find network and grade codes in the results and microdata that have no dictionary mapping."""
    sources = newest(
        spark,
        data_dir,
        tables.MUNICIPAL_RESULTS,
        tables.STATE_RESULTS,
        tables.STUDENTS,
        tables.DICTIONARY,
    )
    dictionary_entries = sources.pop(tables.DICTIONARY.name)
    return dictionary.find_unmapped_codes(sources, dictionary_entries)


def _derive_silver(
    spark: SparkSession, data_dir: str, *silver_tables: Table
) -> list[DataFrame]:
    return list(
        silver.derive_all(Bronze.archived(spark, data_dir), silver_tables).values()
    )


def _find_state_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    targets, results = _derive_silver(
        spark, data_dir, tables.SILVER_STATE_TARGETS, tables.SILVER_STATE_RESULTS
    )
    return coverage.find_states_without_results(targets, results)
