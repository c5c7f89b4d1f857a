"""The zone file: one town centre per row, read as text and typed here.

A zone has no border: it is every point closer to its centre than to any
other centre.  The file is hand-edited, so numbers are text with decimal
commas and names may carry stray blanks.  Rows that do not parse are kept
out of the zones and reported in a quarantine table with a reason.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.text import decimal_comma_to_double

# The zone file as stored: every column is text.
ZONE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
        T.StructField("tz", T.StringType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tz", T.StringType()),
    ]
)


class ZoneFileError(ValueError):
    """The zone file has repeated ids or unparsable rows."""


@dataclass(frozen=True)
class Zone:
    zone_id: int
    city: str
    lat: float
    lon: float
    tz: str | None


def read_zone_text(spark: SparkSession, path: str, fmt: str = "parquet", sep: str = ";") -> DataFrame:
    """Read the zone file with a declared all-text schema.

    ``fmt`` is ``"parquet"`` or ``"csv"``; the CSV dialect has a header, a
    ``;`` separator and may end records with CR.  A CSV without a ``tz``
    column yields NULL time zones.
    """
    if fmt == "csv":
        df = spark.read.csv(path, header=True, sep=sep, inferSchema=False)
        cols = {c.lower(): c for c in df.columns}
        return df.select(
            *[
                (F.col(cols[f.name]) if f.name in cols else F.lit(None)).cast("string").alias(f.name)
                for f in ZONE_TEXT_SCHEMA.fields
            ]
        )
    return spark.read.schema(ZONE_TEXT_SCHEMA).parquet(path)


def zone_text_of_files(files: DataFrame) -> DataFrame:
    """The records of whole zone files, one file's text per row in ``content``.

    Records end with CR, LF or CR LF; the first one is the header
    ``id;city;lat;lng`` and blank ones are skipped.  A field may stand in double
    quotes, and a ``;`` inside them is text.  Fields that a record lacks are NULL.
    """
    records = files.select(F.posexplode(F.split("content", r"\r\n|\r|\n")).alias("at", "record"))
    records = records.where((F.col("at") > 0) & (F.trim(F.col("record"), F.lit(" \t")) != ""))
    fields = F.from_csv("record", F.lit("id string, city string, lat string, lng string"), {"sep": ";", "escape": '"'})
    return records.select(fields.alias("f")).select("f.*", F.lit(None).cast("string").alias("tz"))


def _reasons(df: DataFrame) -> DataFrame:
    zone_id = F.col("id").try_cast("int")
    lat = decimal_comma_to_double("lat")
    lon = decimal_comma_to_double("lng")
    reason = (
        F.when(zone_id.isNull(), F.lit("bad_id"))
        .when(lat.isNull(), F.lit("bad_lat"))
        .when(lon.isNull(), F.lit("bad_lon"))
        .when(~lat.between(-90.0, 90.0), F.lit("lat_out_of_range"))
        .when(~lon.between(-180.0, 180.0), F.lit("lon_out_of_range"))
    )
    return df.select(
        "*",
        zone_id.alias("_zone_id"),
        F.trim(F.col("city"), F.lit(" \t\r\n")).alias("_city"),
        lat.alias("_lat"),
        lon.alias("_lon"),
        reason.alias("reason"),
    )


def parse_zones(zone_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the zone text.  Returns ``(zones, quarantine)``.

    ``zones`` has ``zone_id int, city string, lat double, lon double, tz
    string``: the id as an integer, the name without surrounding white space
    (inner spaces, case and accents kept), the coordinates with the decimal
    comma read as a point.  ``quarantine`` holds the original text columns of
    every row whose id or coordinates do not parse or lie out of range, plus
    a ``reason``.
    """
    typed = _reasons(zone_text)
    zones = typed.where(F.col("reason").isNull()).select(
        F.col("_zone_id").alias("zone_id"),
        F.col("_city").alias("city"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.col("tz"),
    )
    quarantine = typed.where(F.col("reason").isNotNull()).select(
        *[f.name for f in ZONE_TEXT_SCHEMA.fields], "reason"
    )
    return zones, quarantine


@dataclass(frozen=True)
class ZoneSet:
    """Validated zones on the driver, with the zone file they came from."""

    zones: tuple[Zone, ...]
    text: DataFrame

    @property
    def frame(self) -> DataFrame:
        """The zones as a DataFrame: ``zone_id, city, lat, lon, tz``."""
        rows = [(z.zone_id, z.city, z.lat, z.lon, z.tz) for z in self.zones]
        return self.text.sparkSession.createDataFrame(rows, ZONE_SCHEMA)

    @property
    def quarantine(self) -> DataFrame:
        """Rows of the zone file that do not parse, with the reason."""
        return parse_zones(self.text)[1]


def load_zones(zone_text: DataFrame, strict: bool = True) -> ZoneSet:
    """Parse and validate zones and bring them to the driver.

    Fails on repeated zone ids.  With ``strict`` it also fails when any row
    does not parse.  The zone table describes towns and does not grow with the
    events; ``operators.zones`` writes it into the plan.
    """
    rows = _reasons(zone_text).collect()
    bad = [r for r in rows if r.reason is not None]
    if strict and bad:
        raise ZoneFileError(f"zone rows do not parse: {[(r.id, r.reason) for r in bad[:5]]}")
    good = [r for r in rows if r.reason is None]
    ids = [r._zone_id for r in good]
    if len(ids) != len(set(ids)):
        dup = sorted(i for i, n in Counter(ids).items() if n > 1)
        raise ZoneFileError(f"repeated zone ids: {dup}")
    zs = tuple(sorted((Zone(r._zone_id, r._city, r._lat, r._lon, r.tz) for r in good), key=lambda z: z.zone_id))
    return ZoneSet(zones=zs, text=zone_text)
