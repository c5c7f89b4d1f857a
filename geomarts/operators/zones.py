"""Nearest-zone tagging: give every point the zone whose centre is closest.

The zone table is a small dimension (town centres), validated by
``sources.zones.load_zones``.  Instead of joining every event with every zone,
up to some hundred zones are written into the plan as literals and each row picks its nearest
centre as the largest of its per-zone dot products.  The fact table is never
shuffled or expanded, and the arithmetic is compiled to generated code.  More
zones are looked up in a spatial index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, unit_vector
from geomarts.operators.zone_index import look_up_zones
from geomarts.sources.zones import Zone, ZoneSet

#: Zones that are written into the plan; a longer expression would not be compiled.
INLINE_ZONES = 200

#: Dot products closer than this may rank two centres wrongly: rounding moves
#: each by less than 1e-15.
NEARLY_EQUAL = 1e-13


def _zones(zones: ZoneSet | Sequence[Zone]) -> tuple[Zone, ...]:
    return zones.zones if isinstance(zones, ZoneSet) else tuple(zones)


def _zone_vector(z: Zone) -> tuple[float, float, float]:
    import math

    phi, lam = math.radians(z.lat), math.radians(z.lon)
    return math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)


def _double(x: float) -> str:
    """A SQL double literal that reads back as exactly ``x``."""
    return f"{float(x)!r}D"


def _sql_literal(value, typ: str) -> str:
    if value is None:
        return f"CAST(NULL AS {typ.upper()})"
    if typ == "double":
        return _double(value)
    if typ == "int":
        return f"CAST({int(value)} AS INT)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def tag_nearest_zone(
    df: DataFrame,
    zones: ZoneSet | Sequence[Zone],
    lat: str = "lat",
    lon: str = "lon",
    columns: Sequence[str] = ("zone_id", "city"),
    distance: str | None = None,
) -> DataFrame:
    """Add the nearest zone's fields to every row.

    ``columns`` picks from ``zone_id``, ``city``, ``tz``, ``zone_lat`` and
    ``zone_lon``.  With ``distance`` set, the haversine distance in km to the
    chosen centre is added under that name.  Rows lacking either coordinate,
    or an empty zone table, give NULLs.  The row count never changes: there
    is no distance cap, so far points still get a zone.

    For unit vectors the squared chord is ``2 - 2 p.z``, so the nearest
    centre is the one with the largest dot product with the point: three
    multiplications per zone, compared in compact loops of generated code.
    Only where a second centre comes within rounding of the largest are the
    haversine distances of those centres compared; equal distances go to the
    lowest zone id.
    """
    zs = tuple(sorted(_zones(zones), key=lambda z: z.zone_id))
    values = {
        "zone_id": ([z.zone_id for z in zs], "int"),
        "city": ([z.city for z in zs], "string"),
        "tz": ([z.tz for z in zs], "string"),
        "zone_lat": ([z.lat for z in zs], "double"),
        "zone_lon": ([z.lon for z in zs], "double"),
    }
    wanted = list(columns) + (["zone_lat", "zone_lon"] if distance else [])
    if not zs:
        out = {c: F.lit(None).cast(values[c][1]) for c in columns}
        if distance:
            out[distance] = F.lit(None).cast("double")
        return df.withColumns(out)
    if len(zs) > INLINE_ZONES:
        return look_up_zones(df, zs, lat, lon, columns, distance)
    # Non-nullable inputs keep the generated code small enough for the JIT;
    # unlocated rows are masked out below.
    ux, uy, uz = (F.coalesce(c, F.lit(0.0)) for c in unit_vector(lat, lon))
    tmp = df.withColumns({"_ux": ux, "_uy": uy, "_uz": uz})
    # The per-zone arithmetic is written as one SQL expression: parsing it
    # once on the JVM is far cheaper than building hundreds of Column objects.
    dots = ", ".join(
        f"_ux * {_double(zx)} + _uy * {_double(zy)} + _uz * {_double(zz)}" for zx, zy, zz in map(_zone_vector, zs)
    )
    tmp = tmp.withColumn("_dots", F.expr(f"array({dots})"))
    best = F.array_max("_dots")
    others = F.array_remove("_dots", best)
    alone = (F.size(others) == len(zs) - 1) & (F.coalesce(F.array_max(others), F.lit(-2.0)) < best - NEARLY_EQUAL)
    lats, lons = (F.expr(f"array({', '.join(_double(v) for v in values[c][0])})") for c in ("zone_lat", "zone_lon"))

    def candidate(dot, i):
        km = haversine_km(F.col(lat), F.col(lon), F.get(lats, i), F.get(lons, i))
        return F.when(dot >= best - NEARLY_EQUAL, F.struct(km.alias("km"), (i + 1).alias("at")))

    # 1-based position in order of zone ids.
    nearest = F.array_min(F.transform("_dots", candidate))["at"]
    idx = F.when(alone, F.array_position("_dots", best).cast("int")).otherwise(nearest)
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    out = []
    for c in dict.fromkeys(wanted):
        vals, typ = values[c]
        arr = F.expr(f"array({', '.join(_sql_literal(v, typ) for v in vals)})")
        # element_at over a literal array ignores a NULL index, so guard it.
        out.append(F.when(F.col("_zi").isNotNull(), F.element_at(arr, F.col("_zi"))).alias(c if c in columns else "_" + c))
    # The zone fields leave through a one-row generator.  Catalyst pushes no
    # filter through it, so a later filter on a zone column cannot inline the
    # per-zone arithmetic into the scan's filter (which would repeat it).
    keep = [F.col(c) for c in df.columns]
    tmp = tmp.select(*keep, F.when(located, idx).alias("_zi")).select(*keep, F.inline(F.array(F.struct(*out))))
    if distance:
        zl = "zone_lat" if "zone_lat" in columns else "_zone_lat"
        zo = "zone_lon" if "zone_lon" in columns else "_zone_lon"
        tmp = tmp.withColumn(distance, haversine_km(F.col(lat), F.col(lon), F.col(zl), F.col(zo)))
    return tmp.drop("_zi", "_zone_lat", "_zone_lon")


def nearest_zone(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """Every event with its nearest zone and the distance to that centre.

    One row per input row, repeats kept.  Columns: ``event_type, date,
    message_id, message_from, lat, lon, zone_id, city, distance_km``.
    """
    e = F.col("event")
    base = events.select(
        "event_type",
        "date",
        e["message_id"].alias("message_id"),
        e["message_from"].alias("message_from"),
        "lat",
        "lon",
    )
    return tag_nearest_zone(base, zones, columns=("zone_id", "city"), distance="distance_km")


def nearest_zone_by_message(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """Located events tagged at one row per message id.

    All rows sharing a message id, and all rows without one, form one group
    each.  The group keeps the row with the least ``(distance_km, zone_id,
    date, event_type, message_from, lat, lon)``, nulls lowest.  The choice is
    a ``min`` aggregate, which Spark combines map-side, so even the group of
    rows without an id never lands whole on one task.
    """
    tagged = nearest_zone(events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), zones)
    best = F.min(
        F.struct("distance_km", "zone_id", "date", "event_type", "message_from", "lat", "lon")
    ).alias("b")
    return tagged.groupBy("message_id").agg(best).select(
        "message_id",
        F.col("b.event_type").alias("event_type"),
        F.col("b.date").alias("date"),
        F.col("b.message_from").alias("message_from"),
        F.col("b.lat").alias("lat"),
        F.col("b.lon").alias("lon"),
        F.col("b.zone_id").alias("zone_id"),
        F.col("b.distance_km").alias("distance_km"),
    )


def zone_changes(events: DataFrame, old: ZoneSet | Sequence[Zone], new: ZoneSet | Sequence[Zone]) -> DataFrame:
    """How located events would move between zones if ``new`` replaced ``old``.

    Columns: ``old_zone_id, new_zone_id, events, senders`` (different senders of
    messages), also for events that stay where they are.
    """
    rows = events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(F.col("event")["message_from"].alias("sender"), "lat", "lon")
    before = tag_nearest_zone(rows, old, columns=("zone_id",)).withColumnRenamed("zone_id", "old_zone_id")
    after = tag_nearest_zone(before, new, columns=("zone_id",)).withColumnRenamed("zone_id", "new_zone_id")
    return after.groupBy("old_zone_id", "new_zone_id").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("sender").alias("senders"))


def point_timezone(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """Timezone of every distinct located point, through its nearest zone.

    Points are counted first (a map-side combined aggregation) and tagged
    afterwards, so each distinct point is tagged once.  Only approximate near
    real timezone borders, since it uses the nearest centre alone.
    """
    points = (
        events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    tagged = tag_nearest_zone(points, zones, columns=("zone_id", "tz"))
    return tagged.select("lat", "lon", "zone_id", "tz", "events")


def zone_attribute(zone_id, zones: ZoneSet | Sequence[Zone], attribute: str = "tz"):
    """Look up a zone's ``city``, ``tz``, ``lat`` or ``lon`` by its id, as a
    literal map in the plan (the zone table is small and bounded)."""
    zs = _zones(zones)
    zone_id = F.col(zone_id) if isinstance(zone_id, str) else zone_id
    pairs = [F.lit(v) for z in zs for v in (z.zone_id, getattr(z, attribute))]
    if not pairs:
        return F.lit(None)
    return F.element_at(F.create_map(*pairs), zone_id)
