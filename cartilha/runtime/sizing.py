"""Size checks that guard broadcasts and other small-data optimizations."""

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

SMALL_INPUT_BYTES_KEY = "spark.cartilha.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 32 * 1024 * 1024

BROADCAST_BYTES_KEY = "spark.cartilha.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

SMALL_INPUT_TASKS = 8

# Fixed memory per field, excluding variable-length data, and overhead per row in a join's hash table.
_SLOT_BYTES = 8
_ENTRY_BYTES = 64


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all inputs to ``df`` from file listings, without triggering a Spark job.

    Spark assigns a very large default to sources of unknown size, so they are never treated as small.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch DataFrame whose total input is within the session's small-input threshold."""
    threshold = int(
        df.sparkSession.conf.get(SMALL_INPUT_BYTES_KEY, str(DEFAULT_SMALL_INPUT_BYTES))
    )
    return not df.isStreaming and estimate_input_bytes(df) <= threshold


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as a hash table from its row count and value sizes.

    Triggers a Spark job unless a result is cached for the same plan and input size, e.g. from an earlier micro-batch.
    """
    return _measure_plan_bytes(
        _PlanCacheKey(df.semanticHash(), estimate_input_bytes(df), df)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold.

    On-disk size is a poor proxy for memory usage because repeated values compress very well. It is only
    used to decide whether the DataFrame is cheap enough to measure.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return is_small(df) and estimate_memory_bytes(df) <= threshold


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``df`` by ``columns`` into similarly sized partitions.

    The rebalance hint splits skewed partitions, but would coalesce a small input into a single task even when
    parsing it or opening its files is slow. Small inputs therefore use a fixed number of partitions instead.
    """
    if is_small(df):
        return df.repartition(SMALL_INPUT_TASKS, *columns)
    return df.hint("rebalance", *columns)


@dataclass(frozen=True)
class _PlanCacheKey:
    semantic_hash: int
    stored_bytes: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _measure_plan_bytes(plan: _PlanCacheKey) -> int:
    return plan.rows.selectExpr(
        f"coalesce(sum({_ENTRY_BYTES} + {_width('', plan.rows.schema)}), 0)"
    ).collect()[0][0]


def _width(column_path: str, data_type: DataType) -> str:
    """Build a SQL expression for the byte size of a column value, or of the whole row if ``column_path`` is empty."""
    if isinstance(data_type, StructType):
        field_paths = (
            f"{column_path}.`{name.replace('`', '``')}`".lstrip(".")
            for name in data_type.names
        )
        return " + ".join(
            [
                f"{_SLOT_BYTES}L",
                *(
                    _width(path, child.dataType)
                    for path, child in zip(field_paths, data_type)
                ),
            ]
        )
    if isinstance(data_type, AtomicType) and not isinstance(
        data_type, StringType | BinaryType
    ):
        return f"{_SLOT_BYTES}L"
    value_expr = (
        column_path if isinstance(data_type, AtomicType) else f"string({column_path})"
    )
    return f"{_SLOT_BYTES}L + coalesce(octet_length({value_expr}), 0)"
