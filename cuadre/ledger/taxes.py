"""Effective-dated tax rates, looked up by tax id and date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    struct,
    year,
)

from cuadre.operators.changes import conform_to_schema
from cuadre.operators.lineage import stage
from cuadre.settings import Settings
from cuadre.sources.csv_files import read_csv
from cuadre.sources.schemas import DATE, ID, PERCENT, SchemaError, make_struct

# Both date bounds are inclusive, and a null bound makes the range open-ended.
TAX_RATES_SCHEMA = make_struct(
    tax_id=ID, percent=PERCENT, first_day=DATE, last_day=DATE
)


class TaxRates:
    """A `TAX_RATES_SCHEMA` lookup table of any size, validated and materialized for joins with lines.

    Duplicate or overlapping rows are allowed if their rates match. Conflicting rates for the same
    tax and date, or an incomplete row, raise `ValueError`.
    """

    def __init__(self, rates: DataFrame) -> None:
        if missing := [
            name for name in TAX_RATES_SCHEMA.names if name not in rates.columns
        ]:
            raise SchemaError(f"the tax rates lack the columns {missing}")
        ranges = stage(
            _trim_overlapping_ranges(
                _fill_open_date_bounds(conform_to_schema(rates, TAX_RATES_SCHEMA))
            )
        )
        previous_end = _max_previous_last_day("tax_id")
        conflicts = ranges.withColumn("reached", previous_end).filter(
            "first_day <= reached"
        )
        if conflict := conflicts.orderBy("tax_id", "first_day").first():
            raise ValueError(
                f"tax {conflict.tax_id} has two rates on {conflict.first_day}"
            )

        # Add the year to the join key, so a line is only compared with its tax's ranges for that year.
        # Years before or after all rate changes are equivalent, so clamp them to avoid exploding an
        # open-ended range into thousands of rows.
        start_year = nullif(year("first_day"), lit(1))
        min_year, max_year = ranges.agg(
            F.min(start_year) - 1, F.max(start_year)
        ).first()
        self._years = (min_year or 0, max_year or 0)
        years = sequence(self._year(col("first_day")), self._year(col("last_day")))
        range_struct = struct("tax_id", "percent", "first_day", "last_day")
        self._spans = stage(
            ranges.select(range_struct.alias("_span"), explode(years).alias("_year"))
        )

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> "TaxRates | None":
        """Load rates from the CSV files at `settings.tax_rates`, or return None if it is unset."""
        if settings.tax_rates is None:
            return None
        return cls(
            read_csv(spark, settings.tax_rates, TAX_RATES_SCHEMA, line_breaks=False)
        )

    def with_rate(self, df: DataFrame, tax_id: Column, date: Column) -> DataFrame:
        """Add `rate`, the percentage in effect for `tax_id` on `date`, or null if there is none."""
        join_condition = (
            (tax_id == col("_span.tax_id"))
            & (self._year(date) == col("_year"))
            & date.between(col("_span.first_day"), col("_span.last_day"))
        )
        joined = df.join(self._spans, join_condition, "left")
        return joined.withColumn("rate", col("_span.percent")).drop("_span", "_year")

    def _year(self, date: Column) -> Column:
        min_year, max_year = self._years
        return least(greatest(year(date), lit(min_year)), lit(max_year))


def _fill_open_date_bounds(rates: DataFrame) -> DataFrame:
    """Replace null bounds with the minimum and maximum dates, then validate and deduplicate rows."""
    defaults = {"first_day": "0001-01-01", "last_day": "9999-12-31"}
    bounded = rates.withColumns(
        {name: coalesce(name, lit(date).cast(DATE)) for name, date in defaults.items()}
    )
    invalid = bounded.filter(
        "tax_id IS NULL OR percent IS NULL OR last_day < first_day"
    )
    if row := invalid.first():
        raise ValueError(
            f"a tax rate needs an id, a percent and days in order: {row.asDict()}"
        )
    return bounded.distinct()


def _trim_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Trim each date range to start after all earlier ranges with the same tax and percent."""
    earliest_start = date_add(_max_previous_last_day("tax_id", "percent"), 1)
    trimmed = ranges.withColumn("first_day", greatest("first_day", earliest_start))
    return trimmed.filter("first_day <= last_day")


def _max_previous_last_day(*partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy("first_day", "last_day")
    return F.max("last_day").over(window.rowsBetween(Window.unboundedPreceding, -1))
