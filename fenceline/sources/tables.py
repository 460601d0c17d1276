"""Source tables and their schemas. Each table is stored in the source folder as ``<name>.parquet``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fenceline.functions.columns import quote_identifier
from fenceline.sources import files


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def table_path(source_dir: str, name: str) -> str:
    return files.join_path(source_dir, f"{name}.parquet")


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Load a source table by name, inferring its schema from the Parquet files."""
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Table:
    """A table with an explicit schema, which avoids a schema inference job on every read."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(table_path(source_dir, self.name))

    def stream(
        self, spark: SparkSession, source_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a streaming file source."""
        path = table_path(source_dir, self.name)
        if files.is_file(spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = files.join_path(source_dir, f"{{{self.name}}}.parquet")
        reader = spark.readStream.schema(self.ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(path)

    def check_schema(self, spark: SparkSession, source_dir: str) -> None:
        """Raise :class:`SchemaMismatch` if any declared column is missing or has a different type."""
        actual_types = dict(load_table(spark, source_dir, self.name).dtypes)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: " + "; ".join(mismatches))


@dataclass(frozen=True)
class Lookup(Table):
    """A lookup table that maps one type ID column of the properties table to labels."""

    key: str
    label: str


def _make_lookup(prefix: str) -> Lookup:
    key, label = f"{prefix}typeid", f"{prefix}desc"
    return Lookup(f"{prefix}type", {key: "bigint", label: "string"}, key, label)


HEATING = _make_lookup("heatingorsystem")
LAND_USE = _make_lookup("propertylanduse")
LOOKUPS = (
    _make_lookup("airconditioning"),
    _make_lookup("architecturalstyle"),
    _make_lookup("buildingclass"),
    HEATING,
    _make_lookup("story"),
    LAND_USE,
    _make_lookup("typeconstruction"),
)

# The properties table: one row per parcel.
PROPERTIES = Table(
    "properties_2017",
    {
        "parcelid": "bigint",
        "airconditioningtypeid": "bigint",
        "architecturalstyletypeid": "bigint",
        "basementsqft": "double",
        "bathroomcnt": "double",
        "bedroomcnt": "double",
        "buildingclasstypeid": "bigint",
        "calculatedbathnbr": "double",
        "finishedfloor1squarefeet": "double",
        "calculatedfinishedsquarefeet": "double",
        "finishedsquarefeet12": "double",
        "finishedsquarefeet13": "double",
        "finishedsquarefeet15": "double",
        "finishedsquarefeet50": "double",
        "finishedsquarefeet6": "double",
        "fips": "bigint",
        "fireplacecnt": "bigint",
        "fullbathcnt": "double",
        "garagecarcnt": "bigint",
        "garagetotalsqft": "double",
        "hashottuborspa": "bigint",
        "heatingorsystemtypeid": "bigint",
        "latitude": "double",
        "longitude": "double",
        "lotsizesquarefeet": "double",
        "poolcnt": "bigint",
        "poolsizesum": "double",
        "pooltypeid10": "bigint",
        "pooltypeid2": "bigint",
        "pooltypeid7": "bigint",
        "propertycountylandusecode": "string",
        "propertylandusetypeid": "bigint",
        "propertyzoningdesc": "string",
        "rawcensustractandblock": "double",
        "regionidcity": "bigint",
        "regionidcounty": "bigint",
        "regionidneighborhood": "bigint",
        "regionidzip": "bigint",
        "roomcnt": "double",
        "storytypeid": "bigint",
        "threequarterbathnbr": "double",
        "typeconstructiontypeid": "bigint",
        "unitcnt": "bigint",
        "yardbuildingsqft17": "double",
        "yardbuildingsqft26": "double",
        "yearbuilt": "bigint",
        "numberofstories": "bigint",
        "fireplaceflag": "bigint",
        "structuretaxvaluedollarcnt": "double",
        "taxvaluedollarcnt": "double",
        "assessmentyear": "bigint",
        "landtaxvaluedollarcnt": "double",
        "taxamount": "double",
        "taxdelinquencyflag": "string",
        "taxdelinquencyyear": "bigint",
        "censustractandblock": "double",
    },
)

# One row per reported sale. Can be heavily skewed: a parcel may have no sales, or a large share of all rows.
TRANSACTIONS = Table(
    "predictions_2017",
    {"parcelid": "bigint", "logerror": "double", "transactiondate": "string"},
)

CUSTOMERS = Table(
    "mall_customers",
    {
        "customer_id": "bigint",
        "gender": "string",
        "age": "bigint",
        "annual_income": "bigint",
        "spending_score": "bigint",
    },
)

# Raw lines from the customer CSV exports. Later lines have higher IDs.
CUSTOMER_LINES = Table(
    "mall_customer_lines",
    {"line_id": "bigint", "file_name": "string", "line": "string"},
)

FLOWERS = Table(
    "iris_flowers",
    {
        "flower_id": "bigint",
        "sepal_length": "double",
        "sepal_width": "double",
        "petal_length": "double",
        "petal_width": "double",
        "species": "string",
    },
)
