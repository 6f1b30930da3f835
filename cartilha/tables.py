"""Names, schemas and partitioning of the lake's tables.

Table and column names are in Portuguese to match the names used by data producers and consumers.
See the README for a glossary.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

YEAR = "ano"
MUNICIPALITY = "id_municipio"
STATE = "sigla_uf"
RATE = "taxa_alfabetizacao"
SCORE = "media_portugues"
TARGET = "meta_alfabetizacao"
DEFICIT = "deficit_meta"
PARTICIPATION = "percentual_participacao"
RATE_GAP = "gap_taxa_alfabetizacao_municipal_estadual"
EVENT_RATE = "taxa_alfabetizacao_atualizada"
EVENT_TIME = "timestamp_evento"
INGESTED_AT = "data_ingestao_datalake"
ORIGIN = "origem_ultimo_valor"
UPDATED_AT = "data_ultima_atualizacao"
BATCH = "lote"
NEW_COLUMNS = "colunas_novas"

MUNICIPALITY_YEAR = (MUNICIPALITY, YEAR)
STATE_YEAR = (STATE, YEAR)

# School network and grade: numeric codes in results and microdata, decoded to labels via the dictionary table.
CODED_COLUMNS = ("rede", "serie")

# Years that have a target, stored as one column per year.
TARGET_YEARS = range(2024, 2031)

# Source of the last update to a Silver row's rate.
BATCH_ORIGIN = "batch"
STREAM_ORIGIN = "streaming"

# School network codes (used in results and microdata) and labels (from the dictionary table).
FEDERAL_NETWORK_CODE = 1
STATE_NETWORK_CODE = 2
MUNICIPAL_NETWORK_CODE = 3
PRIVATE_NETWORK_CODE = 4
PUBLIC_NETWORK_CODE = 5
STATE_NETWORK = "Estadual"
MUNICIPAL_NETWORK = "Municipal"
PRIVATE_NETWORK = "Privada"
PUBLIC_NETWORK = "Pública (Estadual e Municipal)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its location, column names and SQL types, and partition columns."""

    layer: str
    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def yearly(self) -> bool:
        """Whether the table has a reference year column. Lookup tables do not."""
        return YEAR in self.columns

    @property
    def partitioned_by_state(self) -> bool:
        """Whether each year is further partitioned by state."""
        return "uf" in self.partition_by

    @property
    def file_name(self) -> str:
        """The file name that producers use to deliver a source table."""
        return f"{self.name}.csv"

    @property
    def delivered_columns(self) -> list[str]:
        """The columns supplied by the producer, in their expected order."""
        return [name for name in self.columns if name != INGESTED_AT]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order, filling any missing from ``df`` with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.conform(spark.range(0).limit(0))


def _columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


_YEAR_PARTITIONS = (YEAR,)
_YEAR_STATE_PARTITIONS = (YEAR, "uf")

_NATIONAL_KEY = {YEAR: "int"}
_STATE_KEY = {YEAR: "int", STATE: "string"}
_MUNICIPAL_KEY = {YEAR: "int", MUNICIPALITY: "string"}
_STUDENT_KEY = {"id_aluno": "bigint", **_MUNICIPAL_KEY, "id_escola": "bigint"}
_CODE_FIELDS = _columns_of_type("int", "serie", "rede")
_RESULT_FIELDS = _columns_of_type(
    "double", RATE, SCORE, *(f"proporcao_aluno_nivel_{level}" for level in range(9))
)
_TARGET_FIELDS = {"rede": "string"} | _columns_of_type(
    "double", RATE, *(f"{TARGET}_{year}" for year in TARGET_YEARS), PARTICIPATION
)
_LITERACY_LEVEL_FIELD = {"nivel_alfabetizacao": "double"}
_ASSESSMENT_FIELDS = {
    "presenca": "int",
    "proficiencia": "double",
    "peso_aluno": "double",
}
_INGESTED_AT_FIELD = {INGESTED_AT: "timestamp"}

# Captures schema drift: undeclared source columns, stored as a map of column name to string value.
_NEW_COLUMNS_FIELD = {NEW_COLUMNS: "map<string,string>"}

# Files awaiting ingestion, stored as one row per file.

LANDING_FILES = Table(
    "landing",
    "landing_csv",
    {"caminho": "string", "recebido_em": "timestamp", "conteudo": "string"},
)
STAGED_FILES = Table(
    "staging",
    "staging_json",
    {"id_objeto": "bigint", "recebido_em": "timestamp", "conteudo": "string"},
)

# Every file received from a staging area, partitioned by the poll that discovered it.
RECEIVED_FILES = Table(
    "inbox",
    "arquivos",
    STAGED_FILES.columns | {"caminho": "string", BATCH: "bigint"},
    (BATCH,),
)

# Bronze: every raw load of the source tables, plus the events.

MUNICIPAL_RESULTS = Table(
    "bronze",
    "municipio",
    _MUNICIPAL_KEY | _CODE_FIELDS | _RESULT_FIELDS | _INGESTED_AT_FIELD,
    _YEAR_PARTITIONS,
)
STATE_RESULTS = Table(
    "bronze",
    "uf",
    _STATE_KEY | _CODE_FIELDS | _RESULT_FIELDS | _INGESTED_AT_FIELD,
    _YEAR_PARTITIONS,
)
MUNICIPAL_TARGETS = Table(
    "bronze",
    "meta_alfabetizacao_municipio",
    _MUNICIPAL_KEY | _TARGET_FIELDS | _LITERACY_LEVEL_FIELD | _INGESTED_AT_FIELD,
    _YEAR_PARTITIONS,
)
STATE_TARGETS = Table(
    "bronze",
    "meta_alfabetizacao_uf",
    _STATE_KEY | _TARGET_FIELDS | _INGESTED_AT_FIELD,
    _YEAR_PARTITIONS,
)
NATIONAL_TARGETS = Table(
    "bronze",
    "meta_alfabetizacao_brasil",
    _NATIONAL_KEY | _TARGET_FIELDS | _INGESTED_AT_FIELD,
    _YEAR_PARTITIONS,
)
STUDENTS = Table(
    "bronze",
    "alunos",
    _STUDENT_KEY | _CODE_FIELDS | _ASSESSMENT_FIELDS | _INGESTED_AT_FIELD,
    _YEAR_PARTITIONS,
)
DICTIONARY = Table(
    "bronze",
    "dicionario",
    _columns_of_type(
        "string", "id_tabela", "nome_coluna", "chave", "valor", "cobertura_temporal"
    )
    | _INGESTED_AT_FIELD,
)
STATE_PREFIXES = Table(
    "bronze", "ibge_uf_map", {"ibge_code": "int", "uf": "string"} | _INGESTED_AT_FIELD
)
MUNICIPALITY_NAMES = Table(
    "bronze",
    "ibge_municipios",
    _columns_of_type("string", "codigo_municipio", "nome_municipio")
    | _INGESTED_AT_FIELD,
)

RESULTS_AND_TARGETS = (
    MUNICIPAL_RESULTS,
    STATE_RESULTS,
    MUNICIPAL_TARGETS,
    STATE_TARGETS,
    NATIONAL_TARGETS,
)
YEARLY_SOURCES = (*RESULTS_AND_TARGETS, STUDENTS)
LOOKUPS = (DICTIONARY, STATE_PREFIXES, MUNICIPALITY_NAMES)
SOURCES = (*YEARLY_SOURCES, *LOOKUPS)

EVENT_FIELDS = {
    "evento_id": "string",
    MUNICIPALITY: "string",
    YEAR: "int",
    "rede": "int",
    EVENT_RATE: "double",
    "tipo_evento": "string",
    EVENT_TIME: "timestamp",
}
ARCHIVED_EVENTS = Table("bronze", "eventos", EVENT_FIELDS | _INGESTED_AT_FIELD)
LANDED_EVENTS = Table(
    "bronze",
    "eventos",
    EVENT_FIELDS
    | _INGESTED_AT_FIELD
    | STAGED_FILES.columns
    | {"defeito": "string", BATCH: "bigint"},
    (YEAR, BATCH),
    "json",
)

# Every event delivery, excluding the raw payload, partitioned by the micro-batch that ingested it.
EVENT_JOURNAL = Table(
    "bronze",
    "entregas_de_eventos",
    {
        name: sql_type
        for name, sql_type in LANDED_EVENTS.columns.items()
        if name != "conteudo"
    },
    (BATCH,),
)

# Silver: current records, decoded and enriched with location and provenance columns.

_DECODED_FIELDS = {
    "serie": "string",
    "serie_codigo": "int",
    "rede": "string",
    "rede_codigo": "int",
}
_ENRICHED_MUNICIPAL_KEY = {YEAR: "int"} | _columns_of_type(
    "string", "uf", MUNICIPALITY, "nome_municipio"
)
_PROVENANCE_FIELDS = {
    ORIGIN: "string",
    UPDATED_AT: "timestamp",
    INGESTED_AT: "timestamp",
}
_SILVER_METADATA_FIELDS = _NEW_COLUMNS_FIELD | _PROVENANCE_FIELDS

# Identifies the delivery that last updated a row's rate. Incoming events are compared against it.
LAST_EVENT_FIELDS = {
    "ultimo_evento_id": "string",
    "ultima_chegada": "timestamp",
    "ultimo_objeto": "bigint",
}

SILVER_MUNICIPAL_RESULTS = Table(
    "silver",
    "municipio",
    _ENRICHED_MUNICIPAL_KEY
    | _DECODED_FIELDS
    | _RESULT_FIELDS
    | _SILVER_METADATA_FIELDS
    | LAST_EVENT_FIELDS,
    _YEAR_STATE_PARTITIONS,
)
SILVER_STATE_RESULTS = Table(
    "silver",
    "uf",
    _STATE_KEY | _DECODED_FIELDS | _RESULT_FIELDS | _SILVER_METADATA_FIELDS,
    _YEAR_PARTITIONS,
)
SILVER_MUNICIPAL_TARGETS = Table(
    "silver",
    "meta_alfabetizacao_municipio",
    _MUNICIPAL_KEY | _TARGET_FIELDS | _LITERACY_LEVEL_FIELD | _SILVER_METADATA_FIELDS,
    _YEAR_PARTITIONS,
)
SILVER_STATE_TARGETS = Table(
    "silver",
    "meta_alfabetizacao_uf",
    _STATE_KEY | _TARGET_FIELDS | _SILVER_METADATA_FIELDS,
    _YEAR_PARTITIONS,
)
SILVER_NATIONAL_TARGETS = Table(
    "silver",
    "meta_alfabetizacao_brasil",
    _NATIONAL_KEY | _TARGET_FIELDS | _SILVER_METADATA_FIELDS,
)
SILVER = (
    SILVER_MUNICIPAL_RESULTS,
    SILVER_STATE_RESULTS,
    SILVER_MUNICIPAL_TARGETS,
    SILVER_STATE_TARGETS,
    SILVER_NATIONAL_TARGETS,
)

# Built on demand only: no Gold table depends on it, and it is by far the largest table.
SILVER_STUDENTS = Table(
    "silver",
    "alunos",
    {"id_aluno": "bigint"}
    | _ENRICHED_MUNICIPAL_KEY
    | {"id_escola": "bigint"}
    | _DECODED_FIELDS
    | _ASSESSMENT_FIELDS,
    _YEAR_STATE_PARTITIONS,
)

RESULTS_WITHOUT_STATE = Table(
    "quarantine", "municipio_sem_uf", MUNICIPAL_RESULTS.columns, _YEAR_PARTITIONS
)

# Gold: rate vs. target at municipal, state and national grain, and network gaps at municipal and state grain.

GOLD_METADATA_FIELDS = _NEW_COLUMNS_FIELD | _columns_of_type(
    "string", *_PROVENANCE_FIELDS
)
_INDICATOR_FIELDS = (
    {"rede": "string"}
    | _columns_of_type("double", RATE, PARTICIPATION, TARGET, DEFICIT)
    | _columns_of_type(
        "boolean", "possui_resultado", "possui_meta", "baixa_confiabilidade"
    )
)
_GAP_FIELDS = {
    pattern.format(measure): "double"
    for measure in (RATE, SCORE)
    for pattern in (
        "{}_municipal",
        "{}_estadual",
        "{}_publica",
        "gap_{}_municipal_estadual",
    )
}

GOLD_MUNICIPAL_INDICATOR = Table(
    "gold",
    "indicador_vs_meta_municipal",
    _ENRICHED_MUNICIPAL_KEY
    | _INDICATOR_FIELDS
    | _LITERACY_LEVEL_FIELD
    | {SCORE: "double"}
    | GOLD_METADATA_FIELDS,
    _YEAR_STATE_PARTITIONS,
)
GOLD_STATE_INDICATOR = Table(
    "gold",
    "indicador_vs_meta_uf",
    _STATE_KEY | _INDICATOR_FIELDS | {SCORE: "double"} | GOLD_METADATA_FIELDS,
    _YEAR_PARTITIONS,
)
GOLD_NATIONAL_INDICATOR = Table(
    "gold",
    "indicador_vs_meta_brasil",
    _NATIONAL_KEY | _INDICATOR_FIELDS | GOLD_METADATA_FIELDS,
)
GOLD_MUNICIPAL_GAPS = Table(
    "gold",
    "desigualdade_por_rede_municipio",
    _MUNICIPAL_KEY | _ENRICHED_MUNICIPAL_KEY | _GAP_FIELDS,
    _YEAR_STATE_PARTITIONS,
)
GOLD_STATE_GAPS = Table(
    "gold", "desigualdade_por_rede_uf", _STATE_KEY | _GAP_FIELDS, _YEAR_PARTITIONS
)
GOLD_MUNICIPAL = (GOLD_MUNICIPAL_INDICATOR, GOLD_MUNICIPAL_GAPS)
GOLD = (
    GOLD_MUNICIPAL_INDICATOR,
    GOLD_STATE_INDICATOR,
    GOLD_NATIONAL_INDICATOR,
    GOLD_MUNICIPAL_GAPS,
    GOLD_STATE_GAPS,
)
