"""Typed scans of the ledger tables.

Each table has a declared schema; a scan selects and casts exactly those columns, so a Parquet, ORC or JDBC
source with looser types is read the same way. Casting a column to the type it already has is removed by the
optimizer, so Parquet scans keep their column pruning and filter pushdown. Optional columns that a source
lacks are added as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
QTY = "decimal(18,3)"
PCT = "decimal(9,4)"
RATE = "decimal(18,6)"
TS = "timestamp_ntz"

PRODUCT_EDITABLE = [
    ("product_code", "string"), ("product_name", "string"), ("alias", "string"), ("vat_commodity", "string"),
    ("description", "string"), ("barcode", "string"), ("category", "string"), ("purchase_unit", "string"),
    ("sales_unit", "string"), ("purchase_cost", MONEY), ("sales_cost", MONEY), ("reorder_point", "int"),
    ("margin_pct", PCT), ("show_ps", "boolean"), ("button_ui_color", "string"), ("photo", "binary"),
    ("hs_code", "string"), ("batch_no", "string"),
]

_PRODUCT_COLUMNS = [
    ("product_id", "bigint"), ("product_code", "string"), ("product_name", "string"), ("alias", "string"),
    ("vat_commodity", "string"), ("description", "string"), ("barcode", "string"), ("category", "string"),
    ("purchase_unit", "string"), ("sales_unit", "string"), ("purchase_cost", MONEY), ("sales_cost", MONEY),
    ("reorder_point", "int"), ("added_ts", TS), ("margin_pct", PCT), ("show_ps", "boolean"),
    ("button_ui_color", "string"), ("photo", "binary"), ("hs_code", "string"), ("batch_no", "string"),
    ("stock", QTY),
]

_SALE_LINE = (
    "struct<productId:bigint,productCode:string,barcode:string,quantity:decimal(18,3),salesRate:decimal(18,2),"
    "purchaseRate:decimal(18,2),discountPer:decimal(9,4),discount:decimal(18,2),vatPer:decimal(9,4),"
    "vat:decimal(18,2),totalAmount:decimal(18,2),margin:decimal(18,2),mfgDate:string,expiryDate:string>"
)
_SALE_PAYMENT = "struct<paymentMode:string,amount:decimal(18,2)>"

# Column names and types of every table, in table order.
TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "invoices": [
        ("invoice_id", "bigint"), ("invoice_no", "string"), ("invoice_ts", TS), ("customer_name", "string"),
        ("salesman_name", "string"), ("grand_total", MONEY), ("discount", MONEY), ("discount_pct", PCT),
        ("tendered", MONEY), ("change_due", MONEY), ("tax_type", "string"), ("currency_code", "string"),
        ("exchange_rate", RATE), ("open_id", "string"), ("member_id", "bigint"), ("salesman_id", "string"),
        ("customer_id", "bigint"), ("loyalty_member_id", "bigint"), ("lp", MONEY), ("bill_note", "string"),
        ("is_merged", "boolean"),
    ],
    "invoice_lines": [
        ("line_id", "bigint"), ("invoice_id", "bigint"), ("product_id", "bigint"), ("barcode", "string"),
        ("qty", QTY), ("sales_rate", MONEY), ("purchase_rate", MONEY), ("discount_pct", PCT), ("discount", MONEY),
        ("vat_pct", PCT), ("vat", MONEY), ("total_amount", MONEY), ("margin", MONEY), ("mfg_date", TS),
        ("expiry_date", TS), ("till_id", "string"),
    ],
    "payments": [
        ("payment_id", "bigint"), ("invoice_id", "bigint"), ("payment_mode", "string"), ("amount", MONEY),
        ("payment_ts", TS), ("payment_ref", "string"),
    ],
    "products": _PRODUCT_COLUMNS,
    "stock_lots": [
        ("product_id", "bigint"), ("barcode", "string"), ("qty", QTY), ("purchase_rate", MONEY),
        ("sales_rate", MONEY),
    ],
    "sales_returns": [("return_ts", TS), ("grand_total", MONEY)],
    "purchases": [
        ("purchase_id", "bigint"), ("invoice_no", "string"), ("purchase_ts", TS), ("purchase_type", "string"),
        ("sub_total", MONEY), ("grand_total", MONEY), ("supplier_name", "string"), ("product_name", "string"),
        ("status", "string"),
    ],
    "customers": [
        ("customer_id", "bigint"), ("customer_name", "string"), ("contact_no", "string"), ("email", "string"),
        ("address", "string"), ("city", "string"), ("state", "string"), ("country", "string"), ("added_ts", TS),
    ],
    "suppliers": [
        ("supplier_id", "bigint"), ("supplier_name", "string"), ("contact_no", "string"), ("email", "string"),
        ("address", "string"), ("city", "string"), ("state", "string"), ("country", "string"), ("added_ts", TS),
    ],
    "users": [
        ("user_id", "string"), ("name", "string"), ("user_type", "string"), ("email", "string"),
        ("contact_no", "string"), ("joined_ts", TS), ("active", "string"), ("payroll_type", "string"),
    ],
    "user_rights": [
        ("user_id", "string"), ("module_name", "string"), ("can_save", "boolean"), ("can_update", "boolean"),
        ("can_delete", "boolean"), ("can_view", "boolean"),
    ],
    "sale_requests": [
        ("seq", "bigint"), ("invId", "bigint"), ("invoiceNo", "string"), ("invoiceDate", "string"),
        ("userId", "string"), ("salesmanName", "string"), ("customerName", "string"), ("grandTotal", MONEY),
        ("totalDiscount", MONEY), ("amountTendered", MONEY), ("changeAmount", MONEY),
        ("products", f"array<{_SALE_LINE}>"), ("payments", f"array<{_SALE_PAYMENT}>"),
    ],
    "product_edits": [("seq", "bigint"), ("action", "string"), ("product_id", "bigint")] + PRODUCT_EDITABLE,
}

# Columns a source may lack; they read as NULL.
OPTIONAL_COLUMNS = {"products": {"stock"}}


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in TABLE_SCHEMAS[name]))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df`` with their declared types."""
    present = set(df.columns)
    cols = []
    for column, dtype in TABLE_SCHEMAS[name]:
        if column in present:
            cols.append(F.col(f"`{column}`").cast(dtype).alias(column))
        elif column in OPTIONAL_COLUMNS.get(name, ()):
            cols.append(F.lit(None).cast(dtype).alias(column))
        else:
            raise ValueError(f"table {name} lacks column {column}")
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, source: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Typed scan of one table.

    ``source`` is a folder holding ``<name>.parquet`` (a file or a folder of files) for file formats, a database of
    catalogue tables for ``fmt='catalog'``, or a table name for ``fmt='jdbc'`` (pass url, partitionColumn and bounds in
    ``options`` to read in parallel).
    """
    if fmt == "catalog":
        return conform(spark.table(f"{source}.{name}"), name)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        df = reader.option("dbtable", source).load()
    else:
        df = reader.load(table_path(source, name))
    return conform(df, name)


def _stream_glob(spark: SparkSession, path: str) -> str:
    """File streams need a folder or a glob; a single file is turned into a glob that matches only itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, _, leaf = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{leaf}}}"
    return path


def stream_table(spark: SparkSession, name: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of one table's Parquet files, typed like ``read_table``; new files arrive as batches."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(_stream_glob(spark, table_path(source, name))), name)


class Ledger:
    """Lazy bundle of the tables in one folder: ``Ledger(spark, folder).invoices`` is a typed DataFrame."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, name, self.folder, self.fmt)
        return self._cache[name]

    def has(self, name: str) -> bool:
        """Whether the folder holds the table, for reports whose inputs are optional."""
        if self.fmt == "catalog":
            return self.spark.catalog.tableExists(f"{self.folder}.{name}")
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(table_path(self.folder, name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
