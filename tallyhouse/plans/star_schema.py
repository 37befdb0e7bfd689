"""The warehouse's 18 relations: six raw tables, six staging views and six marts."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import marts
from tallyhouse.operators.health import count_table_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.staging import stage
from tallyhouse.session import map_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.patches import PATCH_SUFFIX, Patch
from tallyhouse.sources.schemas import SHORT_NAMES, SOURCES
from tallyhouse.sources.tables import read_table, store, table_path

# Maps each raw and staging relation to its source.
RAW = {f"raw.{source}": source for source in SOURCES}
STAGING = {f"stg_{source}": source for source in SOURCES}

# Maps each mart to its builder function and input relations.
MARTS = {
    "dim_school": (marts.dim_school, ["stg_schools"]),
    "dim_product": (marts.dim_product, ["stg_products"]),
    "dim_user": (marts.dim_user, ["stg_app_users", "stg_schools"]),
    "fct_purchase": (
        marts.fct_purchase,
        ["stg_purchases", "stg_app_users", "stg_products"],
    ),
    "fct_referral": (
        marts.fct_referral,
        ["stg_referrals", "stg_app_events", "stg_purchases"],
    ),
    "fct_rewards": (marts.fct_rewards, ["stg_app_events"]),
}

LAYERS = {"raw": RAW, "staging": STAGING, "marts": MARTS}


class StarSchema(Mapping[str, DataFrame]):
    """A mapping of relation names to DataFrames, backed by a directory of raw tables.

    Marts materialized in that directory, as in a snapshot, are read from it. The rest are computed on demand.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self.marts_dir = raw_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name in RAW:
                self._opened[name] = self._raw(RAW[name])
            elif name in STAGING:
                self._opened[name] = stage(self[f"raw.{STAGING[name]}"], STAGING[name])
            elif name in MARTS:
                self._opened[name] = self._mart(name)
            else:
                raise KeyError(f"no relation is named {name}")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (name for layer in LAYERS.values() for name in layer)

    def __len__(self) -> int:
        return sum(map(len, LAYERS.values()))

    def only(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load the named relations concurrently and return them by name."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def holds(self, mart: str) -> bool:
        """Return whether a mart is fully materialized rather than computed on read."""
        path = table_path(self.marts_dir, mart)
        return (
            Location(self.spark, f"{path}/_SUCCESS").exists()
            or Patch(self.spark, path).exists()
        )

    def compute_mart(self, name: str) -> DataFrame:
        """Compute a mart from the staging views."""
        builder, inputs = MARTS[name]
        return builder(*[self[relation] for relation in inputs])

    def create_views(self, names: Iterable[str]) -> None:
        """Register relations as temporary views for SQL queries.

        If ``spark.sql.globalTempDatabase`` is 'raw', raw tables are also available under their qualified names.
        """
        has_raw_database = self.spark.conf.get("spark.sql.globalTempDatabase") == "raw"
        for name, df in self.only(names).items():
            for view in get_view_names(name):
                df.createOrReplaceTempView(view)
                if has_raw_database and name in RAW:
                    df.createOrReplaceGlobalTempView(view.removeprefix("raw_"))

    def sizes(self) -> DataFrame:
        """Return the layer, kind and row count of every relation."""
        return union_all(
            count_table_rows(self.only(names)).select(
                F.col("table_name").alias("relation"),
                F.lit(layer).alias("layer"),
                F.lit("view" if names is STAGING else "table").alias("kind"),
                F.col("cnt").alias("row_count"),
            )
            for layer, names in LAYERS.items()
        )

    def _raw(self, source: str) -> DataFrame:
        return read_table(self.spark, self.raw_dir, source)

    def _mart(self, name: str) -> DataFrame:
        return self._stored_mart(name) if self.holds(name) else self.compute_mart(name)

    def _stored_mart(self, name: str) -> DataFrame:
        return Patch(self.spark, table_path(self.marts_dir, name)).read(self.spark.read)


class StoredStarSchema(StarSchema):
    """A star schema whose marts are materialized in ``marts_dir``.

    All tables are read with their on-disk schema, so that staging casts or rejects a raw column
    with an unexpected type, and schema snapshots capture the drift.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, marts_dir: str):
        super().__init__(spark, raw_dir)
        self.marts_dir = marts_dir

    def store_mart(self, name: str, df: DataFrame) -> None:
        """Overwrite a mart."""
        self._opened[name] = store(df, table_path(self.marts_dir, name))

    def build_marts(self, names: Iterable[str] = MARTS) -> None:
        """Compute and write marts. They are independent of each other, so they are written concurrently."""
        map_concurrently(
            self.spark,
            lambda name: self.store_mart(name, self.compute_mart(name)),
            names,
        )

    def available(self) -> list[str]:
        """Return the names of the relations whose underlying tables exist."""
        raw_tables, mart_tables = (
            {
                name.removesuffix(PATCH_SUFFIX)
                for name in Location(self.spark, directory).names()
            }
            for directory in (self.raw_dir, self.marts_dir)
        )
        source_relations = [
            name
            for name, source in (RAW | STAGING).items()
            if f"{source}.parquet" in raw_tables
        ]
        return source_relations + [
            name for name in MARTS if f"{name}.parquet" in mart_tables
        ]

    def _raw(self, source: str) -> DataFrame:
        return Patch(self.spark, table_path(self.raw_dir, source)).read(self.spark.read)

    def _mart(self, name: str) -> DataFrame:
        return self._stored_mart(name)


def get_view_names(relation: str) -> set[str]:
    """Return a relation's SQL view names, e.g. ``raw_app_users`` and ``raw_users`` for ``raw.app_users``."""
    name = relation.replace(".", "_")
    return {
        name,
        *[name.replace(source, alias) for source, alias in SHORT_NAMES.items()],
    }
