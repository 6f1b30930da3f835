"""Data profiling queries over the latest loads of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.operators import profiling
from cartilha.operators.keys import sample_distinct
from cartilha.plans import dictionary, identifiers, source_profiles
from cartilha.queries.inputs import newest
from cartilha.sources.archive import Archive
from cartilha.sources.bronze import Bronze

SAMPLE_SIZE = 5
SAMPLE_SEED = 42


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each source table, excluding the ingestion timestamp, largest table first."""
    sources = newest(spark, data_dir, *tables.SOURCES)
    return profiling.table_sizes(
        {name: df.drop(tables.INGESTED_AT) for name, df in sources.items()}
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of each source table."""
    return profiling.null_counts(newest(spark, data_dir, *tables.SOURCES))


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years covered by each source table, with row counts."""
    return profiling.period_coverage(
        newest(spark, data_dir, *tables.SOURCES), tables.YEAR
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for rates, scores, targets and participation."""
    return source_profiles.describe_measures(
        newest(spark, data_dir, *tables.RESULTS_AND_TARGETS)
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent networks and grades in each table, including nulls."""
    return source_profiles.get_top_categories(
        newest(spark, data_dir, *tables.YEARLY_SOURCES)
    )


def category_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per network in each table and flag whether the federal and private networks are present."""
    return source_profiles.count_rows_by_network(
        newest(spark, data_dir, *tables.YEARLY_SOURCES)
    )


def dictionary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and columns covered by the data dictionary, with example codes."""
    return dictionary.summarize_codes(
        Bronze.archived(spark, data_dir).newest(tables.DICTIONARY)
    )


def dictionary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct code-to-label mappings for networks and grades."""
    return dictionary.labels(Bronze.archived(spark, data_dir).newest(tables.DICTIONARY))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's network, grade, level and participation columns for presence and dictionary coverage."""
    archive = Archive(spark, data_dir)
    sources = {
        table.name: archive.read_as_stored(table) for table in tables.YEARLY_SOURCES
    }
    columns = [*tables.CODED_COLUMNS, "nivel_alfabetizacao", tables.PARTICIPATION]
    return dictionary.check_column_coverage(
        sources, Bronze(spark, [archive]).newest(tables.DICTIONARY), columns
    )


def municipalities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct municipalities per state in the results and targets tables."""
    sources = newest(
        spark,
        data_dir,
        tables.MUNICIPAL_RESULTS,
        tables.MUNICIPAL_TARGETS,
        tables.STATE_PREFIXES,
    )
    state_prefixes = sources.pop(tables.STATE_PREFIXES.name)
    return identifiers.count_municipalities_per_state(sources, state_prefixes)


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of municipality codes for spot checks."""
    municipality_names = Bronze.archived(spark, data_dir).newest(
        tables.MUNICIPALITY_NAMES
    )
    return sample_distinct(
        municipality_names, "codigo_municipio", SAMPLE_SIZE, SAMPLE_SEED
    )
