"""Reading raw tables with their declared schema, and writing marts.

Raw tables are Parquet folders or files named after the table under a root
folder.  The file schema is checked against ``SOURCE_SCHEMAS`` from the Parquet
footer only (no data is scanned), then the declared columns are selected and
widened to the declared types, so the scan reads just the columns a plan uses
and filters still reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A file lacks a declared column or holds an incompatible type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    """True when ``found`` converts to ``declared`` without losing values."""
    if found == declared:
        return True
    if type(found) in _INTEGRAL_RANK and type(declared) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(found)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(found, T.DecimalType):
            return (
                found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale
            )
        if type(found) in _INTEGRAL_RANK:
            digits = {1: 3, 2: 5, 3: 10, 4: 19}[_INTEGRAL_RANK[type(found)]]
            return digits <= declared.precision - declared.scale
    return False


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a raw table: ``<root>/<name>.parquet`` (file or folder) if
    it exists, else the folder ``<root>/<name>``."""
    base = root.rstrip("/")
    with_suffix = f"{base}/{name}.parquet"
    return with_suffix if _exists(spark, with_suffix) else f"{base}/{name}"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df``, widened to the declared types.

    Raises ``SchemaMismatch`` for a missing column or an incompatible type.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan raw table ``name`` under ``root`` with its declared schema."""
    df = spark.read.parquet(table_path(spark, root, name))
    return conform(df, SOURCE_SCHEMAS[name], name)


class RawTables:
    """Lazy accessor for the raw tables under one root: ``raw.raw_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV ingest: header row, quoted commas, empty field as NULL.

    Malformed rows fail the read instead of turning into NULLs.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def mart_path(root: str, name: str, layer: str | None = None) -> str:
    """Folder of a written table: ``<root>/<layer>/<name>``, or ``<root>/<name>``."""
    base = root.rstrip("/")
    layer = layer.strip() if layer else None
    return f"{base}/{layer}/{name}" if layer else f"{base}/{name}"


def write_table(df: DataFrame, root: str, name: str, layer: str | None = None) -> str:
    """Rebuild table ``name`` as Parquet under its layer folder; returns the path."""
    path = mart_path(root, name, layer)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, layer: str | None = None) -> DataFrame:
    """Read back a table written by ``write_table``."""
    return spark.read.parquet(mart_path(root, name, layer))


def read_raw_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """Raw table ``name`` of a catalog schema, with its declared columns and types."""
    return conform(spark.table(f"{schema}.{name}"), SOURCE_SCHEMAS[name], name)


def save_table(df: DataFrame, name: str, layer: str, root: str | None = None) -> str:
    """Rebuild catalog table ``name`` in the schema of its layer; returns the full name.

    With ``root`` its files lie in ``<root>/<layer>/<name>``, so that a session whose catalog
    doesn't know the table yet replaces it as well.
    """
    df.sparkSession.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
    if root:
        writer = writer.option("path", mart_path(root, name, layer))
    writer.saveAsTable(f"{layer}.{name}")
    return f"{layer}.{name}"


def publish_source(spark: SparkSession, root: str, name: str, layer: str) -> str:
    """Name raw table ``name`` in a catalog schema, without ``raw_``, and leave its files where they are."""
    table = f"{layer}.{name.removeprefix('raw_')}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    schema = read_raw(spark, root, name).schema
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=table_path(spark, root, name), source="parquet", schema=schema)
    return table


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy staging result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def warehouse_root(spark: SparkSession) -> str:
    """Folder for written marts: the session's ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/bazaar"
