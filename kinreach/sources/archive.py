"""Reader for logs and settings archived as one Parquet table each, with the original partition values as columns."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kinreach import schemas
from kinreach.functions.times import prefix_date_range
from kinreach.operators.bounded import collect_bounded, collect_distinct_values
from kinreach.sources import bids, lines


@dataclass(frozen=True)
class Archive:
    """A directory containing ``<table>.parquet`` for each table. Each table's schema is validated on first read."""

    spark: SparkSession
    path: str
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def days(self) -> list[date]:
        """Return the days that have an id map and can therefore be processed."""
        return collect_distinct_values(self.idmap_lines(), "log_day")

    def bid_log(self, day_prefix: str | None = None) -> DataFrame:
        return _filter_by_day_prefix(
            self._table("bid_log", schemas.BID_LOG_SCHEMA), day_prefix
        )

    def idmap_lines(self, day_prefix: str | None = None) -> DataFrame:
        return _filter_by_day_prefix(
            self._table("idmap_lines", schemas.IDMAP_LINES_SCHEMA), day_prefix
        )

    def match_lines(self, cid: str | None = None) -> DataFrame:
        match_lines = self._table("match_lines", schemas.MATCH_LINES_SCHEMA)
        return match_lines if cid is None else match_lines.filter(col("cid") == cid)

    def tag_lines(self) -> DataFrame:
        return self._table("tag_lines", schemas.TAG_LINES_SCHEMA)

    def training_rows(self, day_prefix: str | None = None) -> DataFrame:
        return _filter_by_day_prefix(
            self._table("training_rows", schemas.TRAINING_ROWS_SCHEMA),
            day_prefix,
            "run_day",
        )

    def device_tags(self) -> DataFrame:
        return self._table("device_tags", schemas.DEVICE_TAGS_SCHEMA)

    def ua_rules(self) -> DataFrame:
        return self._table("ua_rules", schemas.UA_RULES_SCHEMA)

    def audience_sizes(self) -> dict[str, int]:
        """Return the number of users to tag for each active campaign."""
        return dict(
            sorted(collect_bounded(self._table("campaigns", schemas.CAMPAIGNS_SCHEMA)))
        )

    def cids(self) -> list[str]:
        """Return the ids of the active campaigns."""
        return list(self.audience_sizes())

    def web_bids(self) -> DataFrame:
        return bids.web_bids(self.bid_log())

    def training_bids(self) -> DataFrame:
        return bids.training_bids(self.bid_log())

    def pairs(self) -> DataFrame:
        return lines.parse_id_pairs(self.idmap_lines())

    def conversions(self) -> DataFrame:
        return lines.conversions(self.match_lines())

    def _table(self, name: str, schema: StructType) -> DataFrame:
        if name not in self._opened:
            path = f"{self.path}/{name}.parquet"
            table = self.spark.read.parquet(path)
            schemas.check_schema(table.schema, schema, path)
            self._opened[name] = table.select(schema.names)
        return self._opened[name]


def _filter_by_day_prefix(
    df: DataFrame, day_prefix: str | None, day_column: str = "log_day"
) -> DataFrame:
    return (
        df
        if day_prefix is None
        else df.filter(col(day_column).between(*prefix_date_range(day_prefix)))
    )
