"""Synthetic lake data, small enough to compute every expected result by hand."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from cartilha import tables
from cartilha.tables import (
    EVENT_RATE,
    EVENT_TIME,
    INGESTED_AT,
    MUNICIPALITY,
    PARTICIPATION,
    RATE,
    SCORE,
    STATE,
    YEAR,
)

LOADED_AT = datetime(2025, 3, 1, 8, 30, 0, 123456, UTC)
RELOADED_AT = datetime(2025, 9, 1, tzinfo=UTC)
FIRST_EVENT_AT = datetime(2025, 6, 1, 10, tzinfo=UTC)

ALFA = "1100015"
BETA = "1100023"
GAMA = "3500105"
DELTA = "3500204"
STATELESS = "9900001"

PUBLIC = tables.PUBLIC_NETWORK
LABELS = {
    "rede": {
        1: "Federal",
        2: "Estadual",
        3: "Municipal",
        4: "Privada",
        5: PUBLIC,
        13: "Municipal",
    },
    "serie": {2: "2º ano", 3: "3º ano"},
}

RESULT_COLUMNS = (YEAR, MUNICIPALITY, "serie", "rede", RATE, SCORE)
TARGET_COLUMNS = (
    RATE,
    "meta_alfabetizacao_2024",
    "meta_alfabetizacao_2025",
    PARTICIPATION,
)


def load(
    columns: Sequence[str], *rows: Sequence, stamp: datetime = LOADED_AT
) -> list[dict]:
    """Build a batch of records with ``stamp`` as their ingestion timestamp."""
    return [dict(zip(columns, row, strict=True)) | {INGESTED_AT: stamp} for row in rows]


def at_minute(minutes: int) -> datetime:
    """Return the timestamp the given number of minutes after ``FIRST_EVENT_AT``."""
    return FIRST_EVENT_AT + timedelta(minutes=minutes)


def make_event(
    event_id: str,
    municipality: str | None,
    rate: float | None,
    landed: int,
    sent: int | None = 0,
    network: int = 3,
    year: int = 2024,
) -> dict:
    """Build a Bronze event with event time ``sent`` and ingestion time ``landed``, both given as minute offsets."""
    return {
        "evento_id": event_id,
        MUNICIPALITY: municipality,
        YEAR: year,
        "rede": network,
        EVENT_RATE: rate,
        EVENT_TIME: None if sent is None else at_minute(sent),
        INGESTED_AT: at_minute(landed),
    }


def make_event_json(
    event_id: str, municipality: object, rate: object, **overrides: object
) -> str:
    """Build a staged event's JSON payload. Defaults to the municipal network in 2024 unless set in ``overrides``."""
    fields = {
        "evento_id": event_id,
        MUNICIPALITY: municipality,
        YEAR: 2024,
        "rede": 3,
        EVENT_RATE: rate,
    }
    return json.dumps(fields | {EVENT_TIME: FIRST_EVENT_AT.isoformat()} | overrides)


SOURCES = {
    tables.STATE_PREFIXES: load(
        ("ibge_code", "uf"),
        (11, "RO"),
        (35, "SP"),
        (35, "SP"),
        (99, None),
        (None, "XX"),
    ),
    tables.MUNICIPALITY_NAMES: load(
        ("codigo_municipio", "nome_municipio"),
        (ALFA, "ALFA"),
        (ALFA, "Alfa"),
        (BETA, "Beta"),
        (BETA, None),
        (GAMA, "Gama"),
        (DELTA, "Delta"),
    ),
    tables.DICTIONARY: load(
        ("id_tabela", "nome_coluna", "chave", "valor"),
        *(
            (table, column, str(code), label)
            for table in ("municipio", "uf")
            for column, labels in LABELS.items()
            for code, label in labels.items()
        ),
        ("alunos", "rede", "3", "Rede do aluno"),
        ("Municipio", "rede", "9", "Wrong table"),
        ("municipio", "rede", "09", "Wrong spelling"),
    ),
    tables.MUNICIPAL_RESULTS: load(
        RESULT_COLUMNS,
        (2023, BETA, 2, 3, 30, 690),
        (2024, ALFA, 2, 3, 60, 740),
        (2024, ALFA, 3, 3, 70, 730),
        (2024, ALFA, 2, 2, 55, 720),
        (2024, BETA, 2, 3, 80, None),
        (2024, GAMA, 2, 5, None, None),
        (2024, GAMA, 2, 9, 50, 700),
        (2024, STATELESS, 2, 3, 40, 710),
    ),
    tables.STATE_RESULTS: load(
        (YEAR, STATE, "serie", "rede", RATE, SCORE),
        (2024, "RO", 2, 5, 62, 738),
        (2024, "RO", 2, 3, 64, 741),
        (2024, "RO", 2, 2, 59, 735),
        (2024, "SP", 2, 3, 71, 752),
    ),
    tables.MUNICIPAL_TARGETS: load(
        (YEAR, MUNICIPALITY, *TARGET_COLUMNS),
        (2023, ALFA, 58, 66, 70, 90),
        (2024, ALFA, 60, 66, 70, 85),
        (2024, GAMA, None, 50, 55, None),
        (2024, DELTA, 72, 70, 75, 84.75),
    ),
    tables.STATE_TARGETS: load(
        (YEAR, STATE, *TARGET_COLUMNS),
        (2024, "RO", 62, 65, 68, 91),
        (2024, "SP", None, 70, 73, 80),
    ),
    tables.NATIONAL_TARGETS: load(
        (YEAR, *TARGET_COLUMNS), (2024, 59, 60, 64, 88), (2023, 56, 60, 64, 86)
    ),
    tables.STUDENTS: load(
        (
            "id_aluno",
            YEAR,
            MUNICIPALITY,
            "serie",
            "rede",
            "presenca",
            "proficiencia",
            "peso_aluno",
        ),
        (1, 2024, ALFA, 2, 3, 1, 743, 3),
        (2, 2024, ALFA, 2, 3, 1, 703, 1),
        (3, 2024, ALFA, 2, 3, 1, 800, 0),
        (4, 2024, ALFA, 2, 3, 1, None, 1),
        (5, 2024, ALFA, 2, 3, 0, 800, 1),
        (6, 2024, DELTA, 2, 2, 1, 742.5, 2),
        (7, 2024, STATELESS, 2, 3, 1, 800, 1),
    ),
}
