"""Parsing and validation of staged event files, each expected to contain one JSON object."""

import math
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.json_text import json_object, get_scalar_field
from cartilha.functions.parsing import parse
from cartilha.functions.predicates import all_of
from cartilha.tables import (
    EVENT_FIELDS,
    EVENT_RATE,
    EVENT_TIME,
    INGESTED_AT,
    MUNICIPALITY,
    YEAR,
)

# These fields must be present in every update, although their values may be null.
REQUIRED_FIELDS = (MUNICIPALITY, "rede", EVENT_RATE, EVENT_TIME)


class RejectionReason(StrEnum):
    """Reasons an event can't be applied. Only the first matching reason is reported."""

    INVALID_JSON = "json_invalido"
    NO_KEY = "sem_chave"
    MISSING_FIELD = "campo_ausente"
    UNKNOWN_STATE = "uf_desconhecida"
    UNKNOWN_NETWORK = "rede_desconhecida"
    INVALID_RATE = "taxa_invalida"


def parse_events(files_df: DataFrame) -> DataFrame:
    """Parse each file's content (``conteudo``) into typed event columns and a rejection reason (``defeito``).

    Every field is read as a string first, so quoted numbers are accepted and one malformed field doesn't
    affect the others. ``defeito`` covers only checks that need no lookup and is null if they all pass.
    """
    fields = F.col("_fields")

    def parse_field(name: str, sql_type: str) -> Column:
        return (
            get_scalar_field(F.col("conteudo"), fields, name)
            if sql_type == "string"
            else parse(fields[name], sql_type)
        )

    parsed_df = (
        files_df.withColumn("_fields", json_object(F.col("conteudo")))
        .withColumns(
            {
                name: parse_field(name, sql_type)
                for name, sql_type in EVENT_FIELDS.items()
            }
        )
        .withColumn(EVENT_RATE, F.when(F.abs(EVENT_RATE) < math.inf, F.col(EVENT_RATE)))
    )
    rejection_reason = (
        F.when(fields.isNull(), RejectionReason.INVALID_JSON)
        .when(
            (F.coalesce("evento_id", F.lit("")) == "") | F.isnull(YEAR),
            RejectionReason.NO_KEY,
        )
        .when(
            ~all_of(F.map_contains_key(fields, name) for name in REQUIRED_FIELDS),
            RejectionReason.MISSING_FIELD,
        )
        .when(
            fields[EVENT_RATE].isNotNull() & F.isnull(EVENT_RATE),
            RejectionReason.INVALID_RATE,
        )
    )
    return parsed_df.withColumn("defeito", rejection_reason).drop("_fields")


def is_event() -> Column:
    """Check whether a parsed file has an event ID and a year, the only requirements for Bronze."""
    return F.isnull("defeito") | ~F.col("defeito").isin(
        RejectionReason.INVALID_JSON, RejectionReason.NO_KEY
    )


def deliveries(files_df: DataFrame) -> DataFrame:
    """Return one row per file containing an event, including redeliveries, using arrival time as ingestion time."""
    return (
        parse_events(files_df)
        .filter(is_event())
        .withColumn(INGESTED_AT, F.col("recebido_em"))
    )
