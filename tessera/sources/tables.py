"""The retail star schema as private sub-sampled analytics receives it.

Every table is one Parquet file ``<root>/<name>.parquet``. Reading checks the
declared schema, so a missing or mistyped column fails at plan time instead
of producing wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column types of the nine tables (money DECIMAL(15,2), dates DATE).
TABLE_SCHEMAS: dict[str, str] = {
    "zones": "r_regionkey bigint, r_name string, r_comment string",
    "countries": "n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string",
    "shoppers": (
        "c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string, "
        "c_acctbal decimal(15,2), c_mktsegment string, c_comment string"
    ),
    "makers": (
        "s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, s_phone string, "
        "s_acctbal decimal(15,2), s_comment string"
    ),
    "goods": (
        "p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int, "
        "p_container string, p_retailprice decimal(15,2), p_comment string"
    ),
    "offers": (
        "ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost decimal(15,2), "
        "ps_comment string"
    ),
    "purchases": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(15,2), "
        "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string"
    ),
    "purchase_lines": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity decimal(15,2), l_extendedprice decimal(15,2), l_discount decimal(15,2), "
        "l_tax decimal(15,2), l_returnflag string, l_linestatus string, l_shipdate date, "
        "l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string, "
        "l_comment string, l_loaded_at timestamp_ntz"
    ),
    "run_timings": (
        "experiment string, step string, label string, elapsed_time double, scale_factor double, "
        "max_mi double, trial int, logged_at timestamp_ntz"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


def declared_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_SCHEMAS[name])


def check_schema(df: DataFrame, name: str) -> None:
    """Raise if a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared_schema(name).fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one table with its declared columns, in declared order."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}{suffix}")
    check_schema(df, name)
    return df.select(*[f.name for f in declared_schema(name).fields])


class Tables:
    """Lazy access to the tables under one folder, named with ``suffix``; each is read once per instance."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.suffix)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def register_views(self, names: tuple[str, ...] = TABLE_NAMES) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names:
            self[name].createOrReplaceTempView(name)
