"""The nearest competitors of each business, exact and anywhere on the globe.

Positions become points on a sphere in space, cut into cubes of halving size. This has no seam at the date line and
no poles. A business whose cube holds enough competitors knows that they are no further than the cube's diagonal.
The finest such cube bounds its search: all points within that diagonal lie in the next larger cubes around
it, so nothing nearer can be missed. Lonely businesses search far, but few of them share a cube.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.plans.enrich import business_categories
from revmine.session import materialize
from revmine.sources import tables

EARTH_KM = 6371.0
#: Halvings of the cube around the sphere; the smallest cubes are about 12 m wide.
LEVELS = 20


def _cube(x: Column, level: Column) -> Column:
    """Number of the cube of ``level`` that holds the coordinate ``x``, from 0."""
    cubes = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
    return F.greatest(F.lit(0), F.least(F.floor((x + 1) / 2 * cubes), cubes - 1))


def _key(*cubes: Column) -> Column:
    return cubes[0] * (1 << 2 * LEVELS) + cubes[1] * (1 << LEVELS) + cubes[2]


def positions(businesses: DataFrame) -> DataFrame:
    """Distinct positions of each business, in degrees (``lat``, ``lon``) and as a point (``x``, ``y``, ``z``)."""
    known = businesses.where(F.col("business_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    lat, lon = F.radians("lat"), F.radians("lon")
    return known.select("business_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct().select(
        "*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def nearest_competitors(businesses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest businesses that share a category with each: business_id, rank, competitor_id, distance_km.

    A business is as near as the nearest of its positions; equally near ones are ordered by id. Rows without a valid position give none.
    """
    points = materialize(positions(businesses).join(business_categories(businesses), "business_id"))
    # of the businesses of a category at one position, no more than the first k + 1 can be among anyone's nearest
    first = F.row_number().over(Window.partitionBy("category", "lat", "lon").orderBy("business_id"))
    reachable = points.withColumn("_first", first).where(F.col("_first") <= k + 1).drop("_first")

    def in_cubes(found: DataFrame, lowest: int) -> DataFrame:
        levels = F.explode(F.sequence(F.lit(lowest), F.lit(LEVELS)))
        return found.withColumn("level", levels).withColumn("cube", _key(*(_cube(F.col(c), F.col("level")) for c in "xyz")))

    full = in_cubes(reachable, 1).groupBy("category", "level", "cube").agg(F.count_distinct("business_id").alias("n")).where(F.col("n") > k)
    own = in_cubes(points, 1).select("business_id", "category", "level", "cube").join(full, ["category", "level", "cube"], "left_semi")
    finest = own.groupBy("business_id").agg(F.max("level").alias("finest"))

    level, reach = F.col("finest") - 1, F.sqrt(F.lit(3.0)) * F.pow(F.lit(2.0), 1 - F.col("finest"))
    asked = points.join(finest, "business_id", "left").select(
        "business_id", "category", "lat", "lon", "x", "y", "z", F.coalesce(level, F.lit(0)).alias("level"), F.coalesce(reach * (1 + 1e-9) + 1e-12, F.lit(3.0)).alias("reach"))
    for c in "xyz":
        low, high = (_cube(F.col(c) + way * F.col("reach"), F.col("level")) for way in (-1, 1))
        asked = asked.withColumn(f"c{c}", F.explode(F.sequence(low, high)))
    asked = asked.select("business_id", "category", "level", _key(F.col("cx"), F.col("cy"), F.col("cz")).alias("cube"), "lat", "lon", "reach")
    others = in_cubes(reachable, 0).select("category", "level", "cube", F.col("business_id").alias("competitor_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    apart = half("lat", "lat2") + F.cos(F.radians("lat")) * F.cos(F.radians("lat2")) * half("lon", "lon2")
    met = asked.join(others, ["category", "level", "cube"]).where(F.col("business_id") != F.col("competitor_id")).withColumn("apart", apart)
    # ``apart`` is a quarter of the squared length of the straight line between the points
    near = met.where(4 * F.col("apart") <= F.col("reach") ** 2).groupBy("business_id", "competitor_id").agg(F.min("apart").alias("apart"))
    distances = near.withColumn("distance_km", 2 * EARTH_KM * F.asin(F.sqrt(F.least("apart", F.lit(1.0)))))
    rank = F.row_number().over(Window.partitionBy("business_id").orderBy("distance_km", "competitor_id"))
    return distances.withColumn("rank", rank).where(F.col("rank") <= k).select("business_id", "rank", "competitor_id", "distance_km")


def nearest_competitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_competitors(tables.businesses(spark, data_dir))


NEAREST_COMPETITORS_SQL = f"""
WITH c AS (SELECT DISTINCT business_id, trim(unnest(string_split(categories, ','))) AS category FROM businesses WHERE business_id IS NOT NULL),
p AS (SELECT DISTINCT business_id, radians(latitude) AS lat, radians(longitude) AS lon FROM businesses
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT DISTINCT a.business_id, b.business_id AS competitor_id FROM c a JOIN c b
          ON a.category = b.category AND a.business_id <> b.business_id WHERE a.category <> ''),
d AS (SELECT business_id, competitor_id, min(power(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((a.lon - b.lon) / 2), 2)) AS h
      FROM pairs JOIN p a USING (business_id) JOIN p b ON b.business_id = competitor_id GROUP BY 1, 2),
k AS (SELECT *, {2 * EARTH_KM} * asin(sqrt(least(h, 1))) AS distance_km FROM d)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS INTEGER) AS rank,
       competitor_id, distance_km FROM k QUALIFY rank <= 5
"""
