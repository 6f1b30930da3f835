"""Readers for delivered CSV files, each with its own header and one record per line."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.csv_text import (
    exceeds_field_limit,
    find_header_index,
    split_fields,
)
from cartilha.functions.literals import nested_literal
from cartilha.functions.parsing import parse, without_null_markers
from cartilha.operators.joins import lookup_join
from cartilha.operators.keys import find_missing_keys
from cartilha.operators.reshape import create_literal_df
from cartilha.runtime.filesystem import Folder, list_input_files, escape_glob
from cartilha.runtime.scratch import materialize, materialized
from cartilha.runtime.sizing import rebalance
from cartilha.tables import SOURCES, Table

LINES_PER_CHUNK = 5_000

NO_HEADER_ERROR = "file has no header"
TOO_MANY_FIELDS_ERROR = "a record has more fields than the header"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class Delivery(ABC):
    """A set of delivered files, exposed as file metadata, raw lines or typed table records.

    ``files`` has one row per file: path (``caminho``), name (``arquivo``), size (``bytes``), header line
    (``cabecalho``), column names (``nomes``) and error (``erro``). The error is set if the file's fields
    can't be mapped to column names. In that case the entire file is rejected and yields no lines.
    """

    files: DataFrame

    @abstractmethod
    def lines(self, tables: Collection[Table], **per_file_columns: Column) -> DataFrame:
        """Return one row per record in the files for ``tables``, with its raw text (``linha``) and file metadata.

        ``per_file_columns`` adds columns derived from ``files``, evaluated once per file rather than per line.
        """

    @contextmanager
    def filed_by_table(self) -> Iterator["Delivery"]:
        """Yield a delivery for table-by-table processing, in which each table scans only its own files."""
        yield self

    def fields(
        self, tables: Collection[Table], **per_file_columns: Column
    ) -> DataFrame:
        """Return ``lines`` with each line split into the array column ``campos``."""
        return self.lines(tables, **per_file_columns).withColumn(
            "campos", split_fields(F.col("linha"))
        )

    def records(self, table: Table) -> DataFrame:
        """Return ``caminho`` and the table's columns, matched by header name and parsed to their declared types."""

        def parse_column(index: int, name: str) -> Column:
            raw_value = F.expr(f"get(campos, posicoes[{index}])")
            sql_type = table.columns[name]
            return (
                without_null_markers(raw_value)
                if sql_type == "string"
                else parse(raw_value, sql_type)
            ).alias(name)

        columns = table.delivered_columns
        fields_df = self.fields(
            [table], posicoes=get_header_positions({table: columns})
        )
        return fields_df.select(
            "caminho",
            *(parse_column(index, name) for index, name in enumerate(columns)),
        )


class PackedDelivery(Delivery):
    """A delivery backed by a DataFrame with one row per file: path (``caminho``) and content (``conteudo``)."""

    def __init__(self, packed_files_df: DataFrame):
        contents_df = packed_files_df.select(
            "caminho",
            _extract_file_name(),
            F.octet_length("conteudo").cast("bigint").alias("bytes"),
            F.ltrim("conteudo", F.lit(f"{_BYTE_ORDER_MARK}\r\n")).alias("texto"),
        )
        first_line = _strip_line_ending(F.substring_index("texto", "\n", 1))
        with_header_df = _with_header(
            contents_df, F.when(F.col("texto") != "", first_line)
        )
        self._texts = _with_error(
            with_header_df, exceeds_field_limit(F.col("texto"), F.size("nomes"))
        )
        self.files = self._texts.drop("texto")

    @contextmanager
    def filed_by_table(self) -> Iterator[Delivery]:
        """Materialize the contents partitioned by table, so headers and field counts are validated only once."""
        is_valid_source = is_table_file(SOURCES) & F.isnull("erro")
        contents_df = self._texts.withColumns(
            {
                "texto": F.when(is_valid_source, F.col("texto")),
                "pasta": F.when(is_valid_source, F.col("arquivo")),
            }
        )
        with materialized(contents_df, ["pasta"]) as materialized_df:
            partitioned_delivery = copy.copy(self)
            partitioned_delivery._texts = materialized_df.withColumn(
                "arquivo", F.col("pasta")
            )
            partitioned_delivery.files = materialized_df.select(*self.files.columns)
            yield partitioned_delivery

    def lines(self, tables: Collection[Table], **per_file_columns: Column) -> DataFrame:
        # File sizes are heavily skewed, so rebalance chunks of lines across the cluster before parsing.
        chunk_starts = F.sequence(
            F.lit(2), F.greatest(F.size("linhas"), F.lit(2)), F.lit(LINES_PER_CHUNK)
        )
        line_chunks = F.transform(
            chunk_starts, lambda start: F.slice("linhas", start, LINES_PER_CHUNK)
        )
        file_columns = [*self.files.columns, *per_file_columns]
        chunks_df = (
            self._texts.filter(is_table_file(tables) & F.isnull("erro"))
            .withColumns({"linhas": F.split("texto", "\n"), **per_file_columns})
            .select(*file_columns, F.posexplode(line_chunks).alias("trecho", "linhas"))
        )
        return (
            rebalance(chunks_df, "caminho", "trecho")
            .selectExpr(*file_columns, "explode(linhas) AS linha")
            .withColumn("linha", _strip_line_ending(F.col("linha")))
            .filter(F.col("linha") != "")
        )


class FolderDelivery(Delivery):
    """A delivery backed by a directory tree of files of any size. Only files named after a source table are opened.

    The constructor eagerly reads the headers and validates each record's field count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        hidden_folders, self._hidden_files = self._folder.hidden_entries()
        # Spark skips hidden directories unless they are passed explicitly as input paths.
        self._roots = [
            escape_glob(root) for root in (self._folder.path, *hidden_folders)
        ]
        line = F.col("linha")
        header_field_count = F.size("nomes")
        # Counting commas rules out most lines and is cheaper than the quote-aware check.
        has_extra_fields = (
            F.expr("substring_index(linha, ',', size(nomes))") != line
        ) & exceeds_field_limit(line, header_field_count)
        with materialized(self._headers()) as headers_df:
            malformed_files_df = (
                lookup_join(self._record_lines(SOURCES), headers_df, ["uri"])
                .filter(has_extra_fields)
                .select("caminho", F.lit(True).alias("largo"))
                .distinct()
            )
            metadata_df = (
                self._sizes()
                .join(headers_df, "caminho", "left")
                .join(malformed_files_df, "caminho", "left")
            )
            self._located = materialize(
                _with_error(metadata_df, F.col("largo")).drop("largo")
            )
        self.files = self._located.drop("uri")

    def lines(self, tables: Collection[Table], **per_file_columns: Column) -> DataFrame:
        valid_files_df = self._located.filter(
            is_table_file(tables) & F.isnull("erro")
        ).withColumns(per_file_columns)
        return lookup_join(
            self._record_lines(tables), valid_files_df, ["uri"], "inner"
        ).drop("uri")

    def _reader(self, tables: Iterable[Table] | None = None) -> DataFrameReader:
        file_glob = (
            "*"
            if tables is None
            else "{" + ",".join(table.file_name for table in tables) + "}"
        )
        return self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=file_glob
        )

    def _record_lines(self, tables: Iterable[Table]) -> DataFrame:
        # With the delimiter and quoting disabled, the CSV source is a splittable line reader that skips each header.
        lines_df = self._reader(tables).csv(
            self._roots, "linha string", sep="\0", quote="", header=True
        )
        return lines_df.selectExpr("_metadata.file_path AS uri", "linha")

    def _headers(self) -> DataFrame:
        first_lines_df = (
            self._reader(SOURCES)
            .text(self._roots)
            .filter("_metadata.file_block_start = 0 AND trim(value) != ''")
            .selectExpr(
                "_metadata.file_path AS uri",
                "value",
                "monotonically_increasing_id() AS line_order",
            )
            .groupBy("uri")
            .agg(F.min_by("value", "line_order").alias("cabecalho"))
        )
        return _with_header(first_lines_df, F.col("cabecalho")).withColumn(
            "caminho", self._relative_path("uri")
        )

    def _sizes(self) -> DataFrame:
        scan_df = self._reader().load(self._roots, "binaryFile")
        sizes_df = scan_df.select(
            self._relative_path("_metadata.file_path"), F.col("length").alias("bytes")
        )
        # Scans return no rows for empty files, so take the file list from the scan's input files.
        visible_df = (
            list_input_files(scan_df)
            .select(self._relative_path("uri"))
            .join(sizes_df, "caminho", "left")
        )
        hidden_df = create_literal_df(
            self._spark, self._hidden_files.items(), "uri string, bytes bigint"
        )
        files_df = (
            visible_df.fillna({"bytes": 0})
            .union(hidden_df.select(self._relative_path("uri"), "bytes"))
            .distinct()
        )
        return files_df.select("caminho", _extract_file_name(), "bytes")

    def _relative_path(self, uri_column: str) -> Column:
        root = self._folder.absolute_path().rstrip("/")
        path = F.url_decode(
            F.replace(F.parse_url(uri_column, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )
        return F.substr(path, F.lit(len(f"{root}/") + 1)).alias("caminho")


def is_table_file(tables: Iterable[Table]) -> Column:
    """Check whether the file name exactly matches that of one of the tables, regardless of directory."""
    return F.col("arquivo").isin([table.file_name for table in tables])


def extract_table_name() -> Column:
    """Extract the table name from the file name, aliased as ``tabela``."""
    return F.regexp_replace("arquivo", r"\.csv\z", "").alias("tabela")


def get_table_column_names(columns_by_table: Mapping[Table, Sequence[str]]) -> Column:
    """Look up the array of column names for each file's table in ``columns_by_table``."""
    columns_by_file = {
        table.file_name: names for table, names in columns_by_table.items()
    }
    return F.try_element_at(
        nested_literal(columns_by_file, "map<string,array<string>>"), "arquivo"
    )


def get_header_positions(columns_by_table: Mapping[Table, Sequence[str]]) -> Column:
    """Return the header index of each column listed for the file's table, or -1 for missing columns."""
    return F.transform(
        get_table_column_names(columns_by_table),
        lambda name: find_header_index(F.col("nomes"), name),
    )


def find_missing_files(files_df: DataFrame, tables: Collection[Table]) -> DataFrame:
    """Return the expected file name (``arquivo``) of each table that has no file in ``files_df``."""
    expected_df = create_literal_df(
        files_df.sparkSession, [[table.file_name] for table in tables], "arquivo string"
    )
    return find_missing_keys(
        expected_df, files_df.filter(is_table_file(tables)), ["arquivo"]
    )


def _extract_file_name() -> Column:
    return F.substring_index("caminho", "/", -1).alias("arquivo")


def _strip_line_ending(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r"))


def _with_header(files_df: DataFrame, header: Column) -> DataFrame:
    return files_df.withColumn("cabecalho", header).withColumn(
        "nomes", split_fields(F.col("cabecalho"))
    )


def _with_error(files_df: DataFrame, has_extra_fields: Column) -> DataFrame:
    return files_df.withColumn(
        "erro",
        F.when(F.isnull("cabecalho"), NO_HEADER_ERROR).when(
            has_extra_fields, TOO_MANY_FIELDS_ERROR
        ),
    )
